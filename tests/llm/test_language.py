import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm import language, queries
from wardwatch.llm.documents import read_documents

LANGS = sorted(SYLLABLES) * 10
TRAINING_TEXTS = [generate_text(seed, 80, lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_documents_df(
            spark, [*TRAINING_TEXTS, "never labelled"], langs=[*LANGS, None]
        )
    )


def plain_buckets(text: str) -> Counter:
    normalized = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text
    )
    counts = Counter()
    for word in (f"\0{word}\0" for word in re.findall("[^ ]+", normalized)):
        for ngram in (
            word[start : start + size]
            for size in range(1, 5)
            for start in range(len(word) - size + 1)
        ):
            ngram_hash = 1
            for character in ngram:
                ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - language.BUCKET_BITS] += ngram != "\0"
    return +counts


def test_sparse_ngram_counts_match_reference_in_mixed_batch():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 12_000, "fr"),
        *["a"] * 20_000,
        "Last",
    ]
    actual = [Counter() for _ in texts]
    for rows, starts, buckets, counts in language.iter_sparse_ngram_counts(
        pa.array([text.encode() for text in texts]), 4
    ):
        for row, start, end in zip(rows, starts, [*starts[1:], len(buckets)]):
            actual[row].update(
                dict(zip(buckets[start:end].tolist(), counts[start:end].tolist()))
            )
    assert actual == list(map(plain_buckets, texts))


def test_counts_all_ngrams_in_multi_megabyte_text():
    text = f"{generate_text(1, 500, 'fr')}\n"
    actual = Counter()
    for _, _, buckets, counts in language.iter_sparse_ngram_counts(
        pa.array([text.encode() * 700]), 4
    ):
        actual.update(dict(zip(buckets.tolist(), counts.tolist())))
    assert actual == {
        bucket: 700 * count for bucket, count in plain_buckets(text).items()
    }


def test_scores_match_reference_naive_bayes(spark, model):
    counts_by_lang = {lang: Counter() for lang in model.languages}
    for text, lang in zip(TRAINING_TEXTS, LANGS):
        counts_by_lang[lang].update(plain_buckets(text))
    vocab = set().union(*counts_by_lang.values())
    texts = ["e", "in au", "Le tre!", "er ж"]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            language.identify_languages(create_documents_df(spark, texts), model)
        ),
    ):
        buckets = list(plain_buckets(text).elements())
        in_vocab = [bucket for bucket in buckets if bucket in vocab]
        likelihoods = {
            lang: math.prod(
                (counts[bucket] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for bucket in in_vocab
            )
            ** 0.25
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values())
            / sum(likelihoods.values())
            * len(in_vocab)
            / len(buckets),
            rel=1e-4,
        )


def test_filter_drops_only_non_alphabetic_and_unknown_language_texts(spark, model):
    mostly_french = f"{generate_text(91, 50)} {generate_text(92, 90_000, 'fr')}"
    texts = [
        None,
        "",
        "12 !?",
        "съешь ещё этих булок",
        generate_text(90, 6, "de"),
        mostly_french,
    ]
    docs_df = create_documents_df(spark, texts)
    rows = collect_sorted_by_id(language.identify_languages(docs_df, model))
    assert [row[-2:] for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in model.languages and [
        row.lang_pred for row in rows[4:]
    ] == ["de", "fr"]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            language.filter_by_language_score(docs_df, model)
        )
    ] == [4, 5]


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    docs_df = create_documents_df(spark, ["words", "123"], langs=[None, None])
    model = language.fit_language_model(docs_df)
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(language.identify_languages(docs_df, model))
    ] == ["und", "und"]
    assert [
        row.text for row in language.filter_by_language_score(docs_df, model).collect()
    ] == ["words"]


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark, monkeypatch):
    docs_df = create_documents_df(spark, ["same", "same"], langs=["zz", "aa"])
    assert {
        row[-2:]
        for row in language.identify_languages(
            docs_df, language.fit_language_model(docs_df)
        ).collect()
    } == {("aa", 0.5)}
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit_language_model(docs_df)


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    rows = collect_sorted_by_id(queries.language_report(spark, sample_dir))
    ground_truth = collect_sorted_by_id(read_documents(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows
    ]
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, ground_truth)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )
