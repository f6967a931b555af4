import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm import queries
from wardwatch.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from wardwatch.llm.documents import read_benchmark

# The benchmark items in this file are synthetic test data.
BENCHMARK_ITEM = generate_text(1000, 30)


def create_benchmark_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def reference_has_overlap(text: str | None, items: list[str]) -> bool:
    """Detect benchmark overlap by comparing all word pairs and counting matches in 13-word diagonal windows."""

    def hash_words(content):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (content or "").lower())],
            np.int64,
        )

    text_hashes = hash_words(text)
    for item_hashes in map(hash_words, items):
        match_matrix = np.pad(text_hashes[:, None] == item_hashes, 13).astype(np.int8)
        match_counts = sum(
            match_matrix[offset : offset - 13, offset : offset - 13]
            for offset in range(13)
        )
        if len(item_hashes) >= 7 and match_counts.max() >= min(11, len(item_hashes)):
            return True
    return False


def test_flags_13_word_window_with_two_substitutions_but_not_three(spark):
    def build_text(positions):
        words = [
            "other" if index in positions else word
            for index, word in enumerate(BENCHMARK_ITEM.split()[5:18])
        ]
        return f"{generate_text(1, 20)} {' '.join(words)} {generate_text(2, 20)}"

    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = collect_sorted_by_id(
        flag_contamination(
            create_documents_df(spark, list(map(build_text, substitutions))),
            create_benchmark_df(spark, [BENCHMARK_ITEM]),
        )
    )
    assert [row.contaminated for row in rows] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_small_vocabulary_texts_match_reference(spark, either_join):
    rng = random.Random(2)
    items = [
        " ".join(rng.choices("abc", k=size)) for size in (3, 6, 7, 9, 11, 12, 40, 60)
    ]
    texts = (
        [" ".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(200)]
        + items
        + EDGE_CASE_TEXTS
    )
    rows = collect_sorted_by_id(
        flag_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, [*items, None, ""]),
        )
    )
    expected = [reference_has_overlap(text, items) for text in texts]
    assert [row.contaminated for row in rows] == expected and 20 < sum(expected) < 180


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    cjk_text = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    texts = [
        f"{generate_text(1, 100_000)} “{BENCHMARK_ITEM.upper().replace(' ', ' — ')}”",
        f"前文{cjk_text}。",
    ]
    rows = collect_sorted_by_id(
        flag_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, [cjk_text, BENCHMARK_ITEM, BENCHMARK_ITEM]),
        )
    )
    assert [list(map(tuple, row.overlaps)) for row in rows] == [
        [(100_000, 100_029, 1)],
        [(2, 16, 0)],
    ]


def test_drops_rows_by_text_with_duplicate_and_null_ids(spark, either_join):
    docs_df = create_documents_df(
        spark,
        [BENCHMARK_ITEM, BENCHMARK_ITEM, "clean", BENCHMARK_ITEM, "clean", None],
        [1, 1, 1, None, None, 2],
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, create_benchmark_df(spark, [BENCHMARK_ITEM])),
        "doc_id",
    ) == [(None,), (1,), (2,)]
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == 6


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("1111111",))


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    items = [row.text for row in read_benchmark(spark, sample_dir).collect()]
    expected = [reference_has_overlap(text, items) for text in sample_texts]
    assert [
        row.contaminated
        for row in collect_sorted_by_id(queries.contamination_report(spark, sample_dir))
    ] == expected
    assert any(expected)
