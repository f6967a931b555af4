import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm import winnowing


def reference_fingerprints(
    word_hashes: list[int], shingle_size: int, window_size: int
) -> list[tuple[int, int]]:
    """Compute rolling shingle hashes and return the (hash, position) of each window's rightmost minimum."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [word_hash % 2**64 for word_hash in word_hashes] + [0] * (
        shingle_size - len(word_hashes) if word_hashes else 0
    )
    hashes, rolling_hash = [], 0
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (
                rotate_left(word_hashes[pos - shingle_size], shingle_size)
                if pos >= shingle_size
                else 0
            )
        )
        hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    hashes = hashes[shingle_size - 1 :]
    windows = [
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(1, len(hashes) - window_size + 1))
    ]
    min_positions = {
        min(positions, key=lambda pos: (hashes[pos] >> 31, -pos))
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(min_positions)]


@pytest.mark.parametrize("size, window", [(5, 8), (1, 1), (7, 5), (2, 13)])
def test_fingerprints_match_reference_implementation(spark, size, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(num_words, num_words) for num_words in range(1, 25)),
        generate_text(1, 30_000),
    ]
    fingerprints_df = winnowing.fingerprint_documents(
        create_documents_df(spark, texts), size, window
    )
    for row in fingerprints_df.withColumn(
        "words", winnowing.word_hashes("text")
    ).collect():
        assert list(map(tuple, row.marks)) == reference_fingerprints(
            row.words, size, window
        )


def test_shared_twelve_word_passage_yields_shared_fingerprint_at_expected_position(
    spark,
):
    texts = [
        f"{generate_text(seed + seed_offset, prefix_length)} {generate_text(seed, 12)} {generate_text(seed + 2 * seed_offset, 9)}"
        for seed in range(100)
        for seed_offset, prefix_length in ((1000, 20), (5000, 33))
    ]
    fingerprints = [
        dict(row.marks)
        for row in collect_sorted_by_id(
            winnowing.fingerprint_documents(create_documents_df(spark, texts))
        )
    ]
    for left, right in zip(fingerprints[::2], fingerprints[1::2]):
        positions = [
            (left[hash_value], right[hash_value])
            for hash_value in left.keys() & right.keys()
        ]
        assert positions and all(
            20 <= left_pos <= 27 and right_pos == left_pos + 13
            for left_pos, right_pos in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 500) for seed in range(3))
    pairs = [
        (text_a, text_a.upper().replace(" ", ",\n")),
        (None, " "),
        (text_a, text_b),
        (text_a, None),
        (text_a + text_b, text_a + text_c),
    ]
    pairs_df = create_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    scored_df = pairs_df.select(
        "doc_id",
        winnowing.jaccard_similarity(
            winnowing.winnow("a"), winnowing.winnow(F.col("b"))
        ),
    )
    assert [row[1] for row in collect_sorted_by_id(scored_df)] == [
        1.0,
        1.0,
        0.0,
        0.0,
        pytest.approx(1 / 3, abs=0.05),
    ]


def test_cjk_text_is_compared_at_character_level(spark):
    text = "".join(chr(0x4E00 + 7 * i) for i in range(600))
    pair_df = create_df(spark, [(text[:400], text[200:])], "a string, b string")
    assert (
        0.25
        < pair_df.select(
            winnowing.jaccard_similarity(winnowing.winnow("a"), winnowing.winnow("b"))
        ).first()[0]
        < 0.4
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        winnowing.fingerprint_documents(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
