import random

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    reference_components,
    plain_simhash,
    generate_text,
)
from wardwatch.llm import gray_index, queries
from wardwatch.llm.components import find_component_roots
from wardwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups


def clustered_fingerprints() -> list[int]:
    """Generate chains of similar fingerprints, plus one dense cluster with about a third of all values."""
    rng = random.Random(5)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(300)]
    for _ in range(100):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(flip_bits(values[-1], rng.randint(3, 6)))
    return sorted({value - 2**64 * (value >= 2**63) for value in values})


def test_index_finds_exactly_the_pairs_within_hamming_distance():
    values = np.array(clustered_fingerprints()).view(np.uint64)
    actual = {
        pair
        for batch in gray_index.GrayIndex(values).search(values, 4, earlier_only=True)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.tril(np.bitwise_count(values[:, None] ^ values) <= 4, -1).nonzero())
    )


@pytest.mark.parametrize(
    "distance, page_size, per_lead",
    [(4, 2**16, 256), (4, 32, 256), (3, 50, 0), (0, 8, 256)],
)
def test_connected_components_match_reference_across_page_sizes(
    spark, monkeypatch, distance, page_size, per_lead
):
    monkeypatch.setattr(gray_index, "FINGERPRINTS_PER_LEAD", per_lead)
    values = clustered_fingerprints()
    edges_df = gray_index.find_near_duplicate_edges(
        create_df(spark, list(zip(values)), "fingerprint bigint"), distance, page_size
    )
    expected = {
        value: values[root]
        for value, root in zip(values, reference_components(values, distance))
    }
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_long_chain_forms_single_component(spark, either_join):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = create_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node bigint, root bigint",
    )
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        (node, 0) for node in range(1, 60)
    ]


def test_plan_size_estimate_stays_realistic_after_many_iterations(spark):
    roots_df = find_component_roots(
        spark.range(1, 300).selectExpr("id AS node", "id - 1 AS root")
    )
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 300)]
    assert (
        roots_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .simpleString()
        .endswith(("KiB", ".0 B"))
    )


def test_fingerprints_and_groups_match_reference_for_edge_case_and_long_texts(spark):
    long_text = generate_text(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} and one more", "TWO \t words"]
    rows = collect_sorted_by_id(
        near_duplicate_groups(create_documents_df(spark, texts))
    )
    expected = list(map(plain_simhash, texts))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == reference_components(expected)
    assert rows[-2].component_id == rows[-3].doc_id


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    fingerprints = list(map(plain_simhash, sample_texts))
    expected = zip(
        [f"{value:016x}" for value in fingerprints], reference_components(fingerprints)
    )
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.simhash_components(spark, sample_dir))
    ] == list(expected)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark, either_join):
    text_a, text_b, text_c, text_d = (generate_text(seed) for seed in range(4))
    rows = [
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
        (3, None),
        (2, ""),
    ]
    ids, texts = zip(*rows, (1, text_d))
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts, ids))
    assert sorted(collect_sorted_rows(deduplicated_df, "text", "doc_id")) == sorted(
        [(text_a, 7), (text_b, 7), (text_c, None), ("", 2), (text_d, 1)]
    )
