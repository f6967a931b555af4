"""Queries that apply each corpus operator to a data directory and return a compact per-document report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import sharding
from wardwatch.llm.byte_bpe import round_trip_documents
from wardwatch.llm.decontamination import flag_contamination
from wardwatch.llm.documents import read_benchmark, read_documents, utf8
from wardwatch.llm.language import fit_language_model, identify_languages
from wardwatch.llm.license_rules import RULES, Priority, Rule
from wardwatch.llm.licenses import scan_licenses
from wardwatch.llm.repeated_lines import remove_repeated_lines
from wardwatch.llm.repeated_passages import remove_repeated_passages
from wardwatch.llm.simhash import near_duplicate_groups
from wardwatch.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048

# Rules whose matches always appear in the licence report, even when suppressed by a higher-precedence rule.
BASE_RULES = (
    Rule(Priority.GRANT, "mit", "mit license", "under the mit license"),
    Rule(
        Priority.VERSIONED_NAME,
        "apache-2",
        "apache license",
        "apache license version 2",
    ),
    Rule(Priority.VERSIONED_NAME, "cc-by-nc", "cc by nc", "cc by nc"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, plus the count and first and last position of base rule matches."""

    def format_labels(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    scanned_df = scan_licenses(read_documents(spark, data_dir), BASE_RULES + RULES)
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(BASE_RULES)
    )
    return scanned_df.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels(F.concat("base.label", "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over four-word shingles and the smallest id in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of four.
    """
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document. A long line in three or more documents is kept only in the last one."""
    deduplicated_df = remove_repeated_lines(
        read_documents(spark, data_dir), min_chars=20, min_documents=3, keep="last"
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(utf8(), 256).alias("kept_sha256")
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_documents(spark, data_dir), WORD_TOKENIZER).select(
        "doc_id",
        F.octet_length(utf8()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with about a quarter of the documents held out."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and longest overlap in words."""
    flagged_df = flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    overlap_lengths = F.transform(
        "overlaps", lambda overlap: overlap.last_word - overlap.first_word + 1
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max(overlap_lengths)).alias("longest_overlap_words"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing every 400-byte substring that occurs more than once in the corpus.

    ``n_bytes`` is the document's size before deduplication, and ``has_repeats`` indicates whether anything was removed.
    """
    n_bytes = F.octet_length(utf8()).cast("bigint")
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of roughly equal byte size.

    Documents are partitioned by length, line length and bytes per character. Exact duplicates match on all three, so
    they are assigned to the same shard.
    """
    docs = read_documents(spark, data_dir)
    size = sharding.stored_size()
    dimensions = [
        F.log(size),
        F.log(size / (F.regexp_count("text", F.lit("\n")) + 1)),
        size / (F.length("text") + 1),
    ]
    tree = sharding.fit_shard_tree(docs, dimensions, shards=8)
    assignments_df = sharding.assign_shards(
        docs, tree, ["doc_id", F.crc32(utf8()).alias("text_crc32")]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and SHA-256 digests of its byte-level token ids and decoded bytes."""
    return round_trip_documents(read_documents(spark, data_dir), BYTE_RANKS).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
