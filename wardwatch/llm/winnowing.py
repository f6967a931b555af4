"""Document fingerprinting with the winnowing algorithm, using only built-in column functions.

Each n-gram of ``gram_words`` words gets a rolling hash, and the minimum of each window of ``window`` hashes is selected
(the rightmost on ties). The selected hashes and their positions form the fingerprint. Selection is local to the window,
so two texts that share ``window + gram_words - 1`` consecutive words share a selected hash in that passage (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).

The rolling hash is a cyclic polynomial: rotate by one bit, remove the outgoing word and add the incoming one.
Column functions carry no state between elements, so all positions are computed together by doubling: n-gram hashes are
combined into 2n-gram hashes. Window minima use the same technique. All computation is per row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8

# Unicode blocks for Chinese and Japanese, which are written without spaces.
_CJK_RANGE = r"\u2E80-\u9FFF"

_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def fingerprint_documents(
    docs: DataFrame, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a ``marks`` column with the :func:`winnow` fingerprint of each row's text."""
    return docs.withColumn("marks", winnow("text", gram_words, window))


def winnow(
    text: Column | str, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Return the fingerprint as an ordered array of each selected n-gram's ``hash`` and zero-based word ``position``.

    A text shorter than an n-gram is padded to one n-gram, and fewer n-grams than a window are padded to one window.
    The fingerprint is therefore empty only when the text has no words, e.g. when it is null or empty.
    """
    if min(gram_words, window) < 1:
        raise ValueError("Grams and windows need a size of at least 1.")
    return _bind_once(
        gram_hashes(word_hashes(text), gram_words),
        lambda hashes: window_minima(hashes, window),
    )


def word_hashes(text: Column | str) -> Column:
    """Hash each lowercased token, splitting on ASCII whitespace and punctuation. Each CJK character is one token."""
    token_pattern = F.lit(rf"[^\s\p{{Punct}}{_CJK_RANGE}]+|[{_CJK_RANGE}]")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), token_pattern, 0
    )
    return F.transform(tokens, lambda token: F.xxhash64(token))


def gram_hashes(token_hashes: Column, size: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram of ``size`` tokens."""

    def hash_ngrams(length: int, unigrams: Column) -> Column:
        if length == 1:
            return unigrams
        if length % 2:
            return _zip_with_offset(
                hash_ngrams(length - 1, unigrams),
                unigrams,
                length - 1,
                lambda a, b: _roll_hash(a, 1, b),
            )
        half = length // 2
        return _bind_once(
            hash_ngrams(half, unigrams),
            lambda hashes: _zip_with_offset(
                hashes, hashes, half, lambda a, b: _roll_hash(a, half, b)
            ),
        )

    return _bind_once(
        _pad_array(token_hashes, size, 0), lambda unigrams: hash_ngrams(size, unigrams)
    )


def window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima, comparing each hash's upper bits with its position packed below."""

    def unpack_position(sort_key: Column) -> Column:
        return (_POSITION_MASK - sort_key.bitwiseAND(_POSITION_MASK)).cast("int")

    sort_keys = F.transform(
        hashes, lambda value, pos: value.bitwiseOR(_POSITION_MASK) - pos
    )
    minima = _pad_array(sort_keys, window, 2**63 - 1)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = _bind_once(
            minima, lambda arr: _zip_with_offset(arr, arr, step, F.least)
        )
        span = span + step
    positions = F.transform(F.array_distinct(minima), unpack_position)
    return F.transform(
        positions,
        lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    left, right = left["hash"], right["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``hash@position`` entries, with hashes in hexadecimal."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda entry: F.concat(F.hex(entry.hash), F.lit("@"), entry.position),
        ),
        " ",
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _pad_array(values: Column, size: int, fill_value: int) -> Column:
    """Right-pad an array to at least ``size`` elements. Empty arrays stay empty."""

    def pad(arr: Column) -> Column:
        padding = F.array_repeat(F.lit(fill_value).cast("bigint"), size - F.size(arr))
        return F.when(
            F.size(arr).between(1, size - 1), F.concat(arr, padding)
        ).otherwise(arr)

    return _bind_once(values, pad)


def _zip_with_offset(
    left: Column, right: Column, offset: int, combine: Callable[..., Column]
) -> Column:
    """Combine each ``left[i]`` with ``right[i + offset]``."""
    length = F.greatest(F.size(right) - offset, F.lit(0))
    return F.zip_with(
        F.slice(left, 1, length),
        F.slice(right, offset + 1, length),
        lambda a, b: combine(a, b),
    )


def _roll_hash(prefix_hash: Column, shift: int, suffix_hash: Column) -> Column:
    return (
        F.shiftleft(prefix_hash, shift)
        .bitwiseOR(F.shiftrightunsigned(prefix_hash, 64 - shift))
        .bitwiseXOR(suffix_hash)
    )
