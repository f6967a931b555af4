"""SimHash near-duplicate detection: texts that share most shingles have fingerprints close in Hamming distance."""

from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardwatch.llm.batches import apply_arrow_udf
from wardwatch.llm.components import find_component_roots
from wardwatch.llm.documents import ROW_KEY_BYTES, join_by_key, row_key, utf8
from wardwatch.llm.gray_index import BITS, find_near_duplicate_edges
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts):
        return [
            _compute_fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.to_pylist()
        ]

    return apply_arrow_udf(compute_fingerprints, "bigint", utf8(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    for batch in batched(shingles, SHINGLE_BATCH_SIZE):
        hashes = np.fromiter(
            map(xxh64_intdigest, batch, repeat(HASH_SEED)), "<u8", len(batch)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with only ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts therefore share a component, as do duplicate rows.
    Edges depend only on text, so a shared id creates none. A component with only null ids has a null ``component_id``.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    group_stats = members.groupBy("group").agg(
        F.min("key.doc_id").alias("smallest"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(group_stats.filter(F.col("size") > 1).drop("size"))
    return left_join_lookup(members, duplicate_groups, ["group"], "key").select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("smallest", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group from :func:`near_duplicate_groups`.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", "key")
        .agg(F.count("*").alias("repeats"))
    )
    key_counts = materialize(key_counts)
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    group_stats = key_counts.groupBy("group").agg(
        canonical_key.alias("keeper"), F.sum("repeats").alias("size")
    )
    duplicates = left_join_lookup(
        key_counts, materialize(group_stats.filter(F.col("size") > 1)), ["group"], "key"
    ).dropna(subset="size")
    is_canonical = F.col("key") == F.col("keeper")
    keys_to_drop = materialize(
        duplicates.filter(~is_canonical | (F.col("repeats") > 1)).select(
            "key", is_canonical.alias("is_keeper")
        )
    )
    num_keys, has_canonical_duplicates = keys_to_drop.agg(
        F.count("*"), F.bool_or("is_keeper")
    ).first()
    deduplicated = join_by_key(
        docs,
        row_key(),
        keys_to_drop.select("key"),
        num_keys * ROW_KEY_BYTES,
        "left_anti",
    )
    if not has_canonical_duplicates:
        return deduplicated
    canonical_duplicates = join_by_key(
        docs,
        row_key(),
        keys_to_drop.filter("is_keeper").select("key"),
        num_keys * ROW_KEY_BYTES,
        "semi",
    )
    return deduplicated.union(canonical_duplicates.dropDuplicates(["doc_id", "text"]))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``.

    Exact duplicates share a fingerprint, so they are indexed only once.
    """
    fingerprints = materialize(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = left_join_lookup(fingerprints, roots, ["fingerprint"], "key")
    return members.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )
