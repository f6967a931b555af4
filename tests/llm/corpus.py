"""Small synthetic corpora and reference implementations of the operators."""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, Row, SparkSession
from xxhash import xxh64_intdigest

from tests.helpers import create_df
from wardwatch.llm.byte_bpe import SPLIT_PATTERN, parse_ranks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Syllables used to generate synthetic text for each language.
SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly ble".split(),
    "de": "sch ein ung keit ver ge ich au ü ö tz zu lich".split(),
    "fr": "eau oi ou que ment é è ç eux aux elle ier tre".split(),
}

# Synthetic texts that cover the operators' edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 34 !!",
    "two words",
    "Tabs\tand\r\nreturns\x0b\x0c \x1c\x1f\x85 end \n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é J̌ ́x",
    "no break   wide　  x   ",
    "日本語の文、 中文 한국어 🙂🙂 \x00 nul",
    "don't I'll we've 'S it's... (a), b.c; 3,141.59!? »so«,",
    "<|endoftext|> a<|startoftext|>b, <|ENDOFTEXT|>.",
    "a" * 3000,
    "ab " * 700,
    "=" * 1500 + " " * 300 + "1" * 200,
]


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame; ids default to a sequence starting at 0."""
    rows = zip(ids or range(len(texts)), texts, langs or ["en"] * len(texts))
    return create_df(
        spark, [(*row, None, len(row[1] or "")) for row in rows], SCHEMA
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tiktoken_encoding(
    name: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(vocabulary_path(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def plain_simhash(text: str | None, size: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + size] for start in range(max(1, len(words) - size + 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, using pairwise Hamming distances."""
    component_ids = {}
    for root in range(len(fingerprints)):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for index, candidate in enumerate(fingerprints):
                if (
                    index not in component_ids
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[index] = root
                    stack.append(index)
    return [component_ids[index] for index in range(len(fingerprints))]


def reference_line_removal(
    texts: list, min_chars: int = 20, min_documents: int = 3, select_doc_id=max
) -> list[str]:
    def normalize(line: str) -> str:
        return line.encode().lower().decode().strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == select_doc_id(doc_ids)
        )

    return [
        "\n".join(line for line in (text or "").split("\n") if should_keep(line, i))
        for i, text in enumerate(texts)
    ]


def reference_passage_spans(texts: list, size: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated ``size``-byte windows, counted by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + size]
        for data in encoded
        for start in range(len(data) - size + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                mask[start : start + size] = b"x" * size
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans
