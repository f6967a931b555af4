import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    load_tiktoken_encoding,
    generate_text,
    vocabulary_path,
)
from wardwatch.llm import byte_bpe, queries, token_counts
from wardwatch.llm.byte_bpe import (
    TreeEncoder,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from wardwatch.llm.pretokens import WorkerCache, pretokenize, read_vocabulary
from wardwatch.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    find_frequent_pretokens,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1),
    generate_text(2, lang="fr"),
    generate_text(3, 150_000, "de"),
    "ha" * 40_000,
]
FRAGMENTS = [
    *" \n\t\r 　\x1c\x85.,!'sSt1é́Σ日\x00",
    "  ",
    "the",
    "'re",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def reference_token_counts(name: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=vocabulary_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = collect_sorted_by_id(
        count_tokens(create_documents_df(spark, TEXTS), vocabulary_path(name))
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(name, TEXTS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pretokenization_and_lookup_table_preserve_token_counts(name):
    counter = TokenCounter(read_vocabulary(name), False)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    table_keys = to_binary_array(
        [left + right for left in ["", *FRAGMENTS[:-1]] for right in FRAGMENTS[:-1]]
    )
    table = TokenCountTable(table_keys, counter.encoded_lengths(table_keys.to_pylist()))
    assert counter.takes_pretokens and (table.lengths_of(table_keys) >= 0).mean() > 0.99

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(to_binary_array(texts), table).tolist() == expected

    assert_matches_reference()


def test_token_count_report_matches_reference_without_shuffle(
    spark, sample_dir, sample_texts
):
    report_df = queries.token_count_report(spark, sample_dir)
    counts = reference_token_counts(queries.WORD_TOKENIZER, sample_texts)
    expected = [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(sample_texts, counts)
    ]
    assert [row[1:] for row in collect_sorted_by_id(report_df)] == expected
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fanout", [2, 32])
def test_frequent_pretokens_are_aggregated_across_partitions(
    spark, monkeypatch, fanout
):
    monkeypatch.setattr(token_counts, "MERGE_FANOUT", fanout)
    text_expr = "concat(id, ' always', if(id < 12000, ' early', ' late'), ' longerthananyslotis') AS text"
    docs_df = spark.range(30_000, numPartitions=5).selectExpr(text_expr)
    assert find_frequent_pretokens(docs_df).to_pylist() == [
        b" always",
        b" late",
        b" early",
    ]
    assert (
        find_frequent_pretokens(docs_df.limit(1)).to_pylist()
        == find_frequent_pretokens(docs_df.limit(0)).to_pylist()
        == []
    )


def test_pretokenize_splits_words_and_punctuation():
    pretokens, offsets = pretokenize(to_binary_array(["One,  two.\nIt's ", "", "x"]))
    assert pretokens.to_pylist() == [
        b"One",
        b", ",
        b" two",
        b".",
        b"\n",
        b"It's ",
        b"x",
    ]
    assert offsets.tolist() == [0, 6, 6, 7]


def test_worker_cache_retains_recent_keys_and_evicts_unused_keys():
    computed_keys = []
    cache = WorkerCache(
        lambda keys: computed_keys.extend(keys) or list(map(len, keys)), size=2
    )
    for keys in ([b"a", b"bb"], [b"a", b"ccc"], [b"a", b"dddd"], [b"bb"]):
        assert cache.values_of(pa.array(keys), pa.int8()).to_pylist() == list(
            map(len, keys)
        )
    assert computed_keys == [b"a", b"bb", b"ccc", b"dddd", b"bb"]


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    reference = load_tiktoken_encoding(name)
    rows = collect_sorted_by_id(
        decode_documents(
            encode_documents(create_documents_df(spark, TEXTS), name), name
        )
    )
    assert [row.token_ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in TEXTS
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in TEXTS
    ]


def test_encoder_matches_tiktoken_on_edge_cases_and_all_assigned_code_points():
    encoder = TreeEncoder(parse_ranks(read_vocabulary(queries.BYTE_RANKS)))
    reference = load_tiktoken_encoding(queries.BYTE_RANKS)

    def assert_matches_reference(texts):
        assert encoder.encode(to_binary_array(texts)).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )

    settings(max_examples=500, deadline=None, derandomize=True)(
        given(EDGE_CASE_TEXTS_STRATEGY)(assert_matches_reference)
    )()
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    assert_matches_reference([f"  {character}'s" for character in characters])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=6, max_size=60),
)
def test_joined_segments_match_full_encoding_for_any_split_and_ranks(
    merged_tokens, text
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "made up", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = TreeEncoder(ranks)
    num_splits = len(text) - 1
    data = np.frombuffer(text.encode() * num_splits, np.uint8)
    starts = np.arange(num_splits) * len(text)
    ids = encoder.byte_ids[data]
    split_points = starts + np.arange(1, len(text))
    ends = starts + len(text)
    encoder.reduce(
        data, ids, np.append(starts, split_points), np.append(split_points, ends)
    )
    encoder.join(data, ids, starts, split_points, ends)
    assert (
        ids[ids != byte_bpe.TOKEN_CONTINUATION].tolist()
        == reference.encode_ordinary(text) * num_splits
    )


@pytest.mark.parametrize("short_window, at_once", [(0, 2**17), (5, 100), (10**6, 1000)])
def test_token_ids_are_independent_of_window_and_batch_size(
    monkeypatch, short_window, at_once
):
    monkeypatch.setattr(byte_bpe, "SHORT_WINDOW", short_window)
    monkeypatch.setattr(byte_bpe, "REDUCED_AT_ONCE", at_once)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 300, "fr"),
        generate_text(2, 300).replace(" ", ""),
    ]
    encoded = TreeEncoder(parse_ranks(read_vocabulary(queries.BYTE_RANKS))).encode(
        to_binary_array(texts)
    )
    assert encoded.to_pylist() == list(
        map(load_tiktoken_encoding(queries.BYTE_RANKS).encode_ordinary, texts)
    )


def test_merge_cost_is_linear_for_repeated_character(monkeypatch):
    encoder = TreeEncoder(parse_ranks(read_vocabulary(queries.BYTE_RANKS)))
    text = "a" * 37_501
    merge_sizes = []
    merge_long = encoder._merge_long
    monkeypatch.setattr(
        encoder,
        "_merge_long",
        lambda data: merge_sizes.append(len(data)) or merge_long(data),
    )
    assert encoder.encode(to_binary_array([text])).to_pylist() == [
        load_tiktoken_encoding(queries.BYTE_RANKS).encode_ordinary(text)
    ]
    assert 0 < sum(merge_sizes) < 5 * len(text)


def test_custom_split_pattern_is_applied_to_full_text():
    pattern = r"[^.]+|\."
    text = "One two, three. Four"
    encoded = TreeEncoder(
        parse_ranks(read_vocabulary(queries.BYTE_RANKS)), pattern
    ).encode(to_binary_array([text]))
    assert encoded.to_pylist() == [
        load_tiktoken_encoding(queries.BYTE_RANKS, pattern).encode_ordinary(text)
    ]


def test_null_lists_and_unknown_ids_decode_to_null(spark):
    token_ids_df = create_df(
        spark,
        list(enumerate([None, [10**6], [-5], [1, None], []])),
        "doc_id bigint, token_ids array<int>",
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(
            decode_documents(token_ids_df, queries.BYTE_RANKS)
        )
    ] == [None] * 4 + [b""]


def test_sample_corpus_round_trips(spark, sample_dir, sample_texts):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids_per_doc = map(
        load_tiktoken_encoding(queries.BYTE_RANKS).encode_ordinary, sample_texts
    )
    expected = [
        (len(ids), digest(",".join(map(str, ids))), digest(text))
        for ids, text in zip(ids_per_doc, sample_texts)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_round_trip(spark, sample_dir))
    ] == expected
