"""Commands for the corpus operators. ``docs`` is the input Parquet path and ``output`` is a new directory."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from wardwatch.llm import (
    byte_bpe,
    decontamination,
    language,
    licenses,
    repeated_lines,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    winnowing,
)


def scan_licenses(spark: SparkSession, docs: str, output: str) -> None:
    """Add the licenses mentioned in each document, with their positions."""
    licenses.scan_licenses(spark.read.parquet(docs)).write.parquet(output)


def identify_languages(
    spark: SparkSession, docs: str, output: str, labelled: str | None = None
) -> None:
    """Add each document's language, using a model trained on the lang column of LABELLED (default: DOCS)."""
    model = language.fit_language_model(spark.read.parquet(labelled or docs))
    language.identify_languages(spark.read.parquet(docs), model).write.parquet(output)


def drop_repeated_lines(
    spark: SparkSession,
    docs: str,
    output: str,
    min_chars: int = repeated_lines.MIN_CHARS,
    min_documents: int = repeated_lines.MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
) -> None:
    """Deduplicate long lines across documents, keeping each in only one document."""
    repeated_lines.remove_repeated_lines(
        spark.read.parquet(docs), min_chars, min_documents, keep
    ).write.parquet(output)


def drop_repeated_passages(
    spark: SparkSession,
    docs: str,
    output: str,
    min_bytes: int = repeated_passages.MIN_BYTES,
) -> None:
    """Add each document's duplicate spans and the bytes that remain after removing them."""
    repeated_passages.remove_repeated_passages(
        spark.read.parquet(docs), min_bytes
    ).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Keep one document of each group of near duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, max_distance
    ).write.parquet(output)


def drop_contaminated(
    spark: SparkSession, docs: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark passage."""
    decontamination.drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


def fingerprint(
    spark: SparkSession,
    docs: str,
    output: str,
    gram_words: int = winnowing.GRAM_WORDS,
    window: int = winnowing.WINDOW,
) -> None:
    """Add each document's winnowing fingerprints, with their positions."""
    winnowing.fingerprint_documents(
        spark.read.parquet(docs), gram_words, window
    ).write.parquet(output)


def count_tokens(spark: SparkSession, docs: str, tokenizer: str, output: str) -> None:
    """Add each document's token count, using a .json or .model tokenizer."""
    token_counts.count_tokens(spark.read.parquet(docs), tokenizer).write.parquet(output)


def encode(spark: SparkSession, docs: str, ranks: str, output: str) -> None:
    """Replace each text with its token ids, using a .tiktoken rank file."""
    byte_bpe.encode_documents(spark.read.parquet(docs), ranks).drop(
        "text"
    ).write.parquet(output)


def decode(spark: SparkSession, docs: str, ranks: str, output: str) -> None:
    """Replace each list of token ids with its decoded bytes."""
    byte_bpe.decode_documents(spark.read.parquet(docs), ranks).drop(
        "token_ids"
    ).write.parquet(output)


def shard(
    spark: SparkSession,
    docs: str,
    output: str,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    target_bytes: int = 2**30,
) -> None:
    """Write the documents as shards of about TARGET_BYTES of text, clustered by the given dimensions."""
    corpus = spark.read.parquet(docs)
    sharding.write_shards(
        corpus, sharding.fit_shard_tree(corpus, dimensions, target_bytes), output
    )
