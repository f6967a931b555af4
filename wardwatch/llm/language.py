"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted within lowercased words, with a boundary marker at each end. Digits and punctuation carry little
language signal and only act as word separators. Training aggregates n-gram counts over all labelled texts. The model
is a matrix of log-probabilities with one row per language and ``BUCKETS`` columns, regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.batches import (
    normalize_code_points,
    map_arrow_partitions,
    apply_arrow_udf,
    run_lengths,
    run_starts,
    slice_batches,
    chunk_long_text,
)
from wardwatch.llm.documents import utf8, with_struct_fields

UNDETERMINED = "und"
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

# A block holds at most _BLOCK_SIZE / 2 texts with letters, so a text index and a bucket can be packed into 32 bits.
_BLOCK_SIZE = 2 ** (32 - BUCKET_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` has one row per language, with zeros for buckets unseen in training."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language index (-1 if undetermined) and confidence score."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        log_scores = np.zeros((len(self.languages), len(texts)))
        total_ngrams = np.zeros(len(texts))
        seen_ngrams = np.zeros(len(texts))
        for rows, row_starts, buckets, counts in iter_sparse_ngram_counts(
            texts, self.longest_gram
        ):
            weights = self.log_likelihoods.take(buckets, axis=1)
            log_scores[:, rows] += np.add.reduceat(weights * counts, row_starts, axis=1)
            total_ngrams[rows] += np.add.reduceat(counts, row_starts)
            seen_ngrams[rows] += np.add.reduceat(counts * (weights[0] != 0), row_starts)
        # N-grams of different lengths cover the same letters, so scale the log-likelihood to avoid overcounting.
        log_scores = log_scores / self.longest_gram + self.log_priors[:, None]
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        return np.where(
            total_ngrams > 0, log_scores.argmax(axis=0), -1
        ), posterior * seen_ngrams / np.maximum(total_ngrams, 1)


def iter_sparse_ngram_counts(
    texts: pa.Array, max_ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of a sparse text-by-bucket count matrix as (row indices, row start offsets, buckets, counts).

    A long text spans multiple blocks, so its counts must be summed across them.
    """
    for chunk in chunk_long_text(texts):
        yield from _iter_count_blocks(chunk, max_ngram_size)


def _iter_count_blocks(
    texts: pa.Array, max_ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    codes, offsets = normalize_code_points(texts, keep_digits=False)
    positions = np.flatnonzero((codes[:-1] | codes[1:]) != 0)
    codes = np.append(codes[positions], np.zeros(max_ngram_size, np.uint32))
    offsets = positions.searchsorted(offsets)
    for start in range(0, len(positions), _BLOCK_SIZE):
        stop = min(start + _BLOCK_SIZE, len(positions))
        sizes = np.diff(offsets.clip(start, stop))
        rows = np.flatnonzero(sizes)
        row_bits = (np.arange(len(rows), dtype=np.uint32) << BUCKET_BITS).repeat(
            sizes[rows]
        )
        hashes = np.ones(stop - start, np.uint32)
        in_word = np.ones(stop - start, bool)
        packed_keys = []
        for char_offset in range(max_ngram_size):
            last_codes = codes[start + char_offset : stop + char_offset]
            hashes = (hashes + last_codes) * _HASH_MULTIPLIER
            packed_keys.append(
                (row_bits | hashes >> 32 - BUCKET_BITS)[
                    in_word if char_offset else last_codes != 0
                ]
            )
            if char_offset:
                in_word &= last_codes != 0
        packed_keys = np.sort(np.concatenate(packed_keys))
        if len(packed_keys):
            key_starts = run_starts(packed_keys)
            local_rows = packed_keys[key_starts] >> BUCKET_BITS
            row_starts = run_starts(local_rows)
            yield rows[local_rows[row_starts]], row_starts, packed_keys[
                key_starts
            ] & BUCKETS - 1, run_lengths(key_starts, len(packed_keys))


def fit_language_model(
    train_df: DataFrame, max_ngram_size: int = 4, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang``, including duplicates. Only ``lang`` and ``text`` are read.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages. With no labelled rows, the model has no languages.
    """
    train_df = train_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), utf8().alias("text")
    )
    doc_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = list(doc_counts)
    schema = "language int, bucket int, count bigint"
    partial_counts_df = map_arrow_partitions(
        train_df,
        lambda batches: _count_partition_ngrams(batches, languages, max_ngram_size),
        schema,
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    counts[:, seen_mask] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(list(doc_counts.values())), counts, max_ngram_size
    )


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], languages: list[str], max_ngram_size: int
) -> Iterator[tuple]:
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in slice_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, _, buckets, counts in iter_sparse_ngram_counts(
                texts, max_ngram_size
            ):
                np.add.at(totals[language.as_py()], buckets, counts)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield np.full(len(buckets), languages.index(language)), buckets, counts[buckets]


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column with ``lang_pred`` and ``score``; see :func:`identify_languages`."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Iterable[tuple]:
        language_indices, scores = broadcast_model.value.predict(texts)
        return zip(
            np.array([*broadcast_model.value.languages, UNDETERMINED], object)[
                language_indices
            ],
            scores,
        )

    return apply_arrow_udf(predict_batch, "lang_pred string, score double", utf8(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and a confidence ``score`` from 0 to 1.

    The score is that language's posterior multiplied by the fraction of the text's n-grams seen in training, so
    unseen scripts also score low. Ties are broken alphabetically by language. The result is ``UNDETERMINED`` with a
    score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    return with_struct_fields(docs, predict_language("text", model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents scoring above ``min_score``. If the model has no languages, keep all that contain a letter."""
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(predict_language("text", model)["score"] > min_score)
