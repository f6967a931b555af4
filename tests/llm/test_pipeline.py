"""Tests for the pipeline, the reports' reference SQL, and invariants shared by all operators and stages."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.helpers import to_arrow_table, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm import queries
from wardwatch.llm.byte_bpe import decode_documents, encode_documents
from wardwatch.llm.decontamination import flag_contamination
from wardwatch.llm.language import fit_language_model, identify_languages
from wardwatch.llm.licenses import scan_licenses
from wardwatch.llm.repeated_lines import remove_repeated_lines
from wardwatch.llm.repeated_passages import remove_repeated_passages
from wardwatch.llm.sharding import assign_shards, fit_shard_tree
from wardwatch.llm.simhash import near_duplicate_groups
from wardwatch.llm.token_counts import count_tokens
from wardwatch.llm.winnowing import fingerprint_documents
from wardwatch.plain_sql import load_query_sql
from wardwatch.sources.tables import table_path

# The footer, the benchmark item and all texts are synthetic test data.
FOOTER = "Under the MIT license, CC BY-NC or the Apache License, Version 2.0"
BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_TEXTS = [
    generate_text(1, 4000),
    generate_text(2, 80, "de"),
    generate_text(3, 80, "fr"),
    generate_text(4),
]
TEXTS = [
    CLEAN_TEXTS[0],
    *(f"{text}\n{FOOTER}" for text in CLEAN_TEXTS[1:]),
    f"{CLEAN_TEXTS[0]} edited",
    f"{generate_text(5)} {BENCHMARK_ITEM} {generate_text(6)}",
    CLEAN_TEXTS[3],
    "12345 !!!",
    None,
]

OPERATORS = {
    "licenses": scan_licenses,
    "near duplicates": near_duplicate_groups,
    "lines": remove_repeated_lines,
    "token counts": lambda df: count_tokens(df, queries.WORD_TOKENIZER),
    "languages": lambda df: identify_languages(df, fit_language_model(df)),
    "fingerprints": fingerprint_documents,
    "leaks": lambda df: flag_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "passages": remove_repeated_passages,
    "shards": lambda df: assign_shards(
        df, fit_shard_tree(df, ["n_chars", "lang"], target_bytes=2000)
    ),
    "encoding": lambda df: decode_documents(
        encode_documents(df, queries.BYTE_RANKS), queries.BYTE_RANKS
    ),
}
OUTPUT_COLUMNS = "score fingerprint marks size shard slot n_tokens n_words n_lines overlaps kept_bytes token_ids".split()
INTERNAL_COLUMNS = "key _key _result _lines _spans _overlaps _slice item row group point text_hash offset a.b".split()


def write_corpus(data_dir, texts: list, langs: list) -> str:
    rows = [
        (doc_id, text, lang, "web", 0)
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]
    pq.write_table(to_arrow_table(rows, SCHEMA), table_path(data_dir, "documents"))
    pq.write_table(
        to_arrow_table([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
        table_path(data_dir, "benchmark"),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), TEXTS, ["en", "de", "fr", None, *["en"] * 5]
    )


@pytest.fixture(scope="module")
def awkward(spark):
    """Create documents with nulls, duplicate rows and ids, and columns that collide with output and internal names."""
    texts = [
        CLEAN_TEXTS[1],
        CLEAN_TEXTS[1],
        CLEAN_TEXTS[2],
        BENCHMARK_ITEM,
        None,
        "",
        None,
    ]
    ids = [1, 1, 1, None, None, 2, 3]
    docs_df = create_documents_df(
        spark, texts, ids, ["de", "de", "fr", "en", None, None, "en"]
    )
    extra_columns = {name: F.lit("extra") for name in OUTPUT_COLUMNS + INTERNAL_COLUMNS}
    return docs_df.withColumns(
        extra_columns | {"n_chars": F.when(F.col("doc_id") == 1, F.col("n_chars"))}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(awkward, name):
    baseline_df = OPERATORS[name](awkward.select(*awkward.columns[:5]))
    result_df = OPERATORS[name](awkward)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sorted(
        map(repr, result_df.select(*baseline_df.columns).collect())
    ) == sorted(map(repr, baseline_df.collect()))
    assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
        awkward, "doc_id"
    )
    empty_df = OPERATORS[name](awkward.limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_recovers_from_lost_shuffle_files_and_cached_blocks(spark, name):
    result_df = OPERATORS[name](
        create_documents_df(spark, [*TEXTS[1:4], *TEXTS[5:], CLEAN_TEXTS[3]])
    )
    expected = collect_sorted_by_id(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_by_id(result_df) == expected


@pytest.mark.parametrize(
    "query", [queries.license_report, queries.repeated_line_report]
)
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, query):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, f"not licensed {FOOTER} cc by nc sa"]
    for data_dir in (sample_dir, write_corpus(tmp_path, texts, [None] * len(texts))):
        with duckdb.connect() as connection:
            connection.read_parquet(table_path(data_dir, "documents")).create_view(
                "documents"
            )
            expected = connection.sql(load_query_sql(query))
            assert_same_rows(
                query(spark, data_dir).select(*expected.columns).collect(),
                expected.fetchall(),
            )
