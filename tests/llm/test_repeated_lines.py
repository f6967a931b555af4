import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    reference_line_removal,
    generate_text,
)
from wardwatch.llm import bloom
from wardwatch.llm.batches import HASH_BASE, mix_hashes
from wardwatch.llm.repeated_lines import remove_repeated_lines

FOOTER = "Subscribe to our made-up newsletter"


def generate_pages() -> list:
    rng = random.Random(3)
    lines = [generate_text(seed, 4) for seed in range(150)]
    lines += ["", "short", "é" * 19, "é" * 20, "É" * 20, f" {FOOTER.upper()}\r"]
    texts = [
        "\n".join([*rng.choices(lines, k=4), *rng.choices(lines[-6:]), FOOTER])
        for _ in range(90)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        "\n".join([FOOTER, generate_text(1, 9)] * 20_000),
        f"{FOOTER}\n{FOOTER}\n",
    ]


@pytest.mark.parametrize(
    "keep, choose, min_documents", [("last", max, 3), ("first", min, 2)]
)
def test_line_removal_matches_reference(
    spark, either_join, keep, choose, min_documents
):
    texts = generate_pages()
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            create_documents_df(spark, texts), min_documents=min_documents, keep=keep
        )
    )
    assert [row.text or "" for row in rows] == reference_line_removal(
        texts, 20, min_documents, choose
    )
    assert [row.n_lines for row in rows] == [
        (text or "").count("\n") + 1 for text in texts
    ]
    assert (rows[90].text, rows[90].n_dropped, rows[-2].n_dropped) == (None, 0, 20_000)


@pytest.mark.parametrize("limit", ["MAX_TWICE_WORDS", "MAX_USEFUL_HASHES"])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, limit):
    monkeypatch.setattr(bloom, limit, 1)
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            create_documents_df(spark, generate_pages()), keep="last", expected_lines=1
        )
    )
    assert [row.text or "" for row in rows] == reference_line_removal(generate_pages())


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    def hash_texts(texts):
        return mix_hashes(
            np.array(list(map(int, texts.to_pylist())), np.uint64) * HASH_BASE
        )

    ids_df = (
        spark.range(100_000, numPartitions=5)
        .union(spark.range(0, 100_000, 50))
        .repartition(4)
    )
    duplicate_filter = bloom.build_duplicate_filter(
        ids_df.select(F.expr("binary(string(id)) AS text")), hash_texts, 102_000
    )
    is_candidate = duplicate_filter.suspects(
        mix_hashes(np.arange(100_000, dtype=np.uint64) * HASH_BASE)
    )
    assert is_candidate[::50].all() and is_candidate.sum() < 3_000


def test_document_frequency_counts_distinct_non_null_ids(spark):
    other_line = "A second line of enough length"
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (2, FOOTER),
        (None, FOOTER),
        (1, other_line),
        (2, other_line),
        (3, other_line),
        (None, other_line),
    ]
    ids, texts = zip(*rows)
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts, ids)), "text", "doc_id"
    )
    assert actual == [
        ("", None),
        ("", 2),
        ("", 3),
        (other_line, 1),
        *[(FOOTER, doc_id) for doc_id in (None, 1, 1, 2)],
    ]
