import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm import queries
from wardwatch.llm.sharding import assign_shards, fit_shard_tree, write_shards


def shard_bytes(rows) -> list[int]:
    """Return the size in bytes of each non-empty shard, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in sorted(sizes)]


def reference_kd_tree_leaves(
    points: list[tuple], num_shards: int, scales: list[float]
) -> list[list[int]]:
    """Partition ``(doc_id, text, x, y)`` points with an in-memory k-d tree and return the ids in each leaf."""
    if num_shards == 1:
        return [sorted(point[0] for point in points)]
    axis = max(
        (2, 3),
        key=lambda dim: (max(p[dim] for p in points) - min(p[dim] for p in points))
        / scales[dim - 2],
    )
    points, left_shards = (
        sorted(points, key=lambda point: point[axis]),
        num_shards - num_shards // 2,
    )
    remaining_bytes = (
        sum(len(point[1]) + 1 for point in points) * left_shards / num_shards
    )
    split_index = 0
    while (size := len(points[split_index][1]) + 1) / 2 <= remaining_bytes:
        remaining_bytes = remaining_bytes - size
        split_index = split_index + 1
    return reference_kd_tree_leaves(
        points[:split_index], left_shards, scales
    ) + reference_kd_tree_leaves(points[split_index:], num_shards - left_shards, scales)


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(4)
    points = [
        (n, generate_text(n, rng.randint(1, 30)), rng.random() ** 4, 1000 * rng.gauss())
        for n in range(5000)
    ]
    docs_df = create_df(
        spark, points, "doc_id bigint, text string, x double, y double"
    ).repartition(4)
    target_bytes = sum(len(point[1]) + 1 for point in points) // 7 + 1
    rows = collect_sorted_by_id(
        assign_shards(
            docs_df, fit_shard_tree(docs_df, ["x", "y"], target_bytes=target_bytes)
        )
    )
    scales = [max(values) - min(values) for values in list(zip(*points))[2:]]
    assert [
        [row.doc_id for row in rows if row.shard == shard] for shard in range(7)
    ] == reference_kd_tree_leaves(points, 7, scales)
    assert shard_bytes(rows) == [pytest.approx(target_bytes, abs=400)] * 7


def test_splits_skewed_group_and_colocates_small_groups(spark, tmp_path):
    texts = [generate_text(0, 9)] * 1000 + [
        generate_text(1 + seed % 700, 9) for seed in range(2100)
    ]
    docs_df = create_documents_df(spark, texts)
    tree = fit_shard_tree(docs_df, ["lang", "source", "n_chars"], shards=8)
    sharded_df = assign_shards(docs_df, tree)
    rows = sharded_df.collect()
    sizes = shard_bytes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop(texts[0]) >= 3 and set(shards_per_text.values()) == {1}
    write_shards(docs_df, tree, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        (file.parent.name, doc_id)
        for file in files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written == [
        (f"shard={shard}", doc_id)
        for shard, _, doc_id in collect_sorted_rows(
            sharded_df, "shard", "slot", "doc_id"
        )
    ]


def test_assigns_one_slot_per_row_with_non_finite_values_and_duplicates(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1, 1, 2] * (len(EDGE_CASE_TEXTS) // 2)
    )
    non_finite_col = F.when(F.col("n_chars") > 40, float("inf")).when(
        F.col("n_chars") > 2, float("nan")
    )
    rows = assign_shards(
        docs_df, fit_shard_tree(docs_df, [non_finite_col, "source"], shards=4)
    ).collect()
    assert sum(shard_bytes(rows)) == 2 * sum(
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    )
    assert {row.shard for row in rows} <= {0, 1, 2, 3}


def test_sample_corpus_splits_into_eight_balanced_shards(
    spark, sample_dir, sample_texts
):
    rows = collect_sorted_by_id(queries.shard_manifest(spark, sample_dir))
    encoded = [text.encode() for text in sample_texts]
    assert [row[1:4] for row in rows] == [
        (len(data) + 1, zlib.crc32(data), "bytes") for data in encoded
    ]
    sizes = shard_bytes(rows)
    assert sizes == [pytest.approx(sum(sizes) / 8, abs=max(map(len, encoded)))] * 8
