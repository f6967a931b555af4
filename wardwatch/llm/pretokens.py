"""Utilities shared by the token counter and the encoder: vocabulary loading, pre-tokenization and worker caches."""

import os
from collections.abc import Callable
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa

from wardwatch.llm.batches import build_binary_array, flatten_binary_array

MAX_VOCABULARY_BYTES = 64 * 2**20
MAX_CACHED_BYTES = 64

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\r\n"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
# Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_BYTE_CLASSES = bytes(
    (_IS_WHITESPACE + 2 * _IS_VISIBLE + 4 * _IS_LETTER + 8 * _IS_PUNCTUATION).tolist()
)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths resolve against the ``TOKENIZER_DIR`` environment variable, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to send to every executor.")
    return file.read_bytes()


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's start offset into it, followed by the final end offset.

    Texts are split only where common BPE patterns split regardless of context: before a whitespace character that
    precedes a visible character, after that whitespace unless it is a space, and between an ASCII letter and a
    punctuation mark. No Unicode category tables are used. Anything left unsplit, such as ``don't``, is split by the
    tokenizer's own pattern when it is first encoded.
    """
    data, offsets = flatten_binary_array(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    pair_flags = byte_classes[:-1] & byte_classes[1:] >> 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(pair_flags)] = pair_flags & 1
    is_boundary[1:-1] |= pair_flags & 4 != 0
    is_boundary[1:-1] |= (pair_flags & 1).view(bool) & (data[:-1] != ord(" "))
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), boundaries.searchsorted(offsets)


class WorkerCache:
    """Cache ``compute_fn`` results for short byte strings in two generations of about ``size`` entries each."""

    def __init__(self, compute_fn: Callable[[list[bytes]], list], size: int):
        self._compute = compute_fn
        self._size = size
        self._young, self._old = {}, {}

    def values_of(self, pretokens: pa.Array, value_type: pa.DataType) -> pa.Array:
        """Return the value for each pre-token, deduplicating first so Python processes each distinct one only once."""
        dict_encoded = pretokens.dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._young) >= self._size:
            self._young, self._old = {}, self._young
        young_misses = list(filterfalse(self._young.__contains__, keys))
        uncached_keys = list(filterfalse(self._old.__contains__, young_misses))
        self._old.update(zip(uncached_keys, self._compute(uncached_keys)))
        self._young.update(zip(young_misses, map(self._old.pop, young_misses)))
        values = list(map(self._young.__getitem__, keys))
        for key in uncached_keys:
            if len(key) > MAX_CACHED_BYTES:
                del self._young[key]
        return pa.array(values, value_type).take(dict_encoded.indices)
