"""Rule-based licence detection in text.

A single Aho-Corasick keyword pass selects the candidate rules for each text, so the cost is largely independent of
the number of rules. Detections are then processed by descending priority, longest first. A detection is suppressed if
it is contained in an accepted detection or overlaps an accepted one of higher priority: ``CC BY-NC-SA`` does not also
report ``CC BY-NC``, and ``not licensed under the GPL`` reports no licence. Scanning requires no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from wardwatch.llm.batches import apply_arrow_udf
from wardwatch.llm.documents import utf8, with_struct_fields
from wardwatch.llm.license_rules import RULES, Priority, Rule

CONFIDENCE_BY_PRIORITY = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.VERSIONED_NAME: 0.8,
    Priority.GRANT: 0.9,
    Priority.ADDRESS: 0.9,
    Priority.LEGAL_TEXT: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}

_RESULT_SCHEMA = """n_words bigint, licenses array<string>, license_score double, detections array<struct<
    rule: int, label: string, first_word: bigint, last_word: bigint, suppressed: boolean>>"""

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Detection(NamedTuple):
    rule: int
    label: str | None
    first_word: int
    last_word: int
    suppressed: bool = False


class LicenseScanner:
    """Match licence rules against text, using an Aho-Corasick automaton to prefilter them by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            self._keywords.add_word(
                rule.keyword, (*self._keywords.get(rule.keyword, ()), rule_id)
            )
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[str], float, list[Detection]]:
        """Return the word count, licences, score and detections for one text; see :func:`scan_licenses`."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidate_ids = {
            rule_id
            for _, rule_ids in self._keywords.iter(normalized_text)
            for rule_id in rule_ids
        }
        detections = list(
            self._resolved(
                [
                    detection
                    for rule_id in candidate_ids
                    for detection in self._matches(rule_id, normalized_text)
                ]
            )
        )
        accepted_rules = {
            self._rules[detection.rule]
            for detection in detections
            if detection.label and not detection.suppressed
        }
        score = 1.0 - math.prod(
            1 - CONFIDENCE_BY_PRIORITY[priority]
            for priority in sorted({rule.priority for rule in accepted_rules})
        )
        detections.sort(key=lambda detection: (detection.first_word, detection.rule))
        return (
            len(words),
            sorted({rule.label for rule in accepted_rules}),
            score,
            detections,
        )

    def _matches(self, rule_id: int, normalized_text: str) -> Iterator[Detection]:
        word_index = char_offset = 0
        for match in self._patterns[rule_id].finditer(normalized_text):
            word_index = word_index + normalized_text.count(
                " ", char_offset, match.start()
            )
            char_offset = match.start()
            yield Detection(
                rule_id,
                self._rules[rule_id].label,
                word_index,
                word_index + match[0].count(" ") - 1,
            )

    def _resolved(self, detections: list[Detection]) -> Iterator[Detection]:
        """Resolve overlaps by tracking, per word, the maximum priority and end of accepted detections covering it."""
        max_priority, max_end = {}, {}
        for detection in sorted(detections, key=self._precedence):
            priority, span = self._rules[detection.rule].priority, range(
                detection.first_word, detection.last_word + 1
            )
            is_contained = max_end.get(detection.first_word, -1) >= detection.last_word
            if is_contained or any(
                max_priority.get(word_index, 0) > priority for word_index in span
            ):
                yield detection._replace(suppressed=True)
                continue
            for word_index in span:
                max_priority[word_index], max_end[word_index] = priority, max(
                    detection.last_word, max_end.get(word_index, -1)
                )
            yield detection

    def _precedence(self, detection: Detection) -> tuple[int, int, int]:
        return (
            -self._rules[detection.rule].priority,
            detection.first_word - detection.last_word,
            detection.rule,
        )


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> LicenseScanner:
    """Return a scanner, cached per process to avoid recompiling the rules."""
    return LicenseScanner(rules)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, the sorted ``licenses`` found, a ``license_score`` from 0 to 1, and all ``detections``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each detection holds its rule's index in
    ``rules``, its label, its zero-based first and last word indices, and whether it was suppressed; ties go to the
    earlier rule. The score increases with each distinct priority among the accepted licence detections. A null or
    empty text has no words, no detections and a score of 0. Rows are scanned independently.
    """
    rules = tuple(rules)
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            lambda texts: map(_get_scanner(rules).scan, texts.to_pylist()),
            _RESULT_SCHEMA,
            utf8(),
        ),
    )
