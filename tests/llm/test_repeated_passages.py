import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    reference_passage_spans,
    generate_text,
)
from wardwatch.llm import queries
from wardwatch.llm.repeated_passages import remove_repeated_passages
from wardwatch.llm.suffix_array import sort_suffixes
from wardwatch.sources.tables import table_path


def assert_matches_reference(spark, texts, window_size):
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window_size)
    )
    expected = reference_passage_spans(texts, window_size)
    assert [list(map(tuple, row.removed_spans)) for row in rows] == expected
    for row, text, spans in zip(rows, texts, expected):
        removed_offsets = {offset for span in spans for offset in range(*span)}
        assert row.kept_bytes == bytes(
            byte
            for offset, byte in enumerate((text or "").encode())
            if offset not in removed_offsets
        )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=50).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    suffixes = [
        (offset, text[n:], offset + n)
        for text, offset in zip(texts, offsets)
        for n in range(len(text))
    ]
    expected = [position for *_, position in sorted(suffixes)]
    assert (
        sort_suffixes(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize("size", [1, 13, 20])
def test_binary_alphabet_texts_match_reference(spark, size):
    rng = random.Random(size)
    assert_matches_reference(
        spark,
        ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(120)],
        size,
    )


def test_finds_exact_boundaries_of_long_passages_with_hot_keys(spark, either_join):
    passage = generate_text(1, 200)
    hot_passage = generate_text(2, 70)
    short_passage = generate_text(3, 99)[:396]
    boundary_texts = [
        f"<{passage[:399]}>",
        f"({passage[:399]})",
        f"[{passage[500:900]}]",
        f"{{{passage[500:900]}}}",
    ]
    split_passage_texts = [
        passage[1000:1200],
        passage[1200:1400],
        f"#{passage[1000:1400]}",
    ]
    skewed_texts = [
        f"{generate_text(seed, 9)}{shared}{generate_text(seed + 999, 9)}"
        for seed in range(10, 110)
        for shared in (hot_passage, short_passage)
    ]
    self_repeating_text = f"{generate_text(4, 80, 'fr')} | {generate_text(5, 20_000)} {generate_text(4, 80, 'fr')}"
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *split_passage_texts,
        *skewed_texts,
        *[hot_passage] * 50,
        self_repeating_text,
        "z" * 40_000,
    ]
    assert_matches_reference(spark, texts, 400)


def test_treats_rows_with_duplicate_or_null_ids_as_separate_documents(spark):
    text_a, text_b, text_c = (generate_text(seed, 90) for seed in range(3))
    rows = remove_repeated_passages(
        create_documents_df(
            spark, [text_a, text_a, text_b, text_c, text_c], [1, 1, 1, None, 2]
        )
    ).collect()
    assert sorted(bytes(row.kept_bytes) for row in rows) == [b""] * 4 + [
        text_b.encode()
    ]


@pytest.mark.parametrize(("own", "expected"), [(None, "256"), ("1000", "1000")])
def test_uses_small_reader_batch_size_unless_configured(spark, out, own, expected):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    if own:
        session.conf.set(config_key, own)
    texts = [generate_text(seed % 550, 90) for seed in range(600)]
    create_documents_df(spark, texts).coalesce(1).write.parquet(out)
    rows = collect_sorted_by_id(remove_repeated_passages(session.read.parquet(out)))
    assert session.conf.get(config_key) == expected
    assert [
        list(map(tuple, row.removed_spans)) for row in rows
    ] == reference_passage_spans(texts, 400)


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    spans_by_doc = reference_passage_spans(sample_texts, 400)
    expected = [
        (len(text.encode()), sum(end - start for start, end in spans), len(spans))
        for text, spans in zip(sample_texts, spans_by_doc)
    ]
    assert [
        row[1:4]
        for row in collect_sorted_by_id(
            queries.repeated_passage_report(spark, sample_dir)
        )
    ] == expected


def test_report_flags_only_documents_with_removed_bytes(spark, out):
    shared_passage = generate_text(1, 99)[:400]
    short_passage = generate_text(2, 99)[:399]
    repeated_passage = generate_text(3, 99)[:400]
    flagged_texts = [
        f"<{shared_passage}>",
        f"({shared_passage})",
        f"{repeated_passage}|{repeated_passage}",
    ]
    unflagged_texts = [
        f"<{short_passage}>",
        f"({short_passage})",
        generate_text(4, 2_000, "fr"),
        "",
        None,
    ]
    create_documents_df(spark, flagged_texts + unflagged_texts).write.parquet(
        table_path(out, "documents")
    )
    report_df = queries.repeated_passage_report(spark, out)
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
    ]
    expected = [
        (400, True),
        (400, True),
        (800, True),
        *[(0, False)] * len(unflagged_texts),
    ]
    assert [
        (row.n_removed, row.has_repeats) for row in collect_sorted_by_id(report_df)
    ] == expected
