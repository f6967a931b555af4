import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from wardwatch.llm.license_rules import RULES, Priority, Rule
from wardwatch.llm.licenses import LicenseScanner, scan_licenses

SCANNER = LicenseScanner(RULES)

# The license notices in this file are synthetic test data.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "the GNU General Public License, version 3": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "The song is not in the public domain.": [],
    "Please submit licenses at the summit license desk.": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_assigns_most_specific_license_labels(notice):
    _, labels, score, _ = SCANNER.scan(
        f"{generate_text(1)} {notice}\n{generate_text(2)}".encode()
    )
    assert labels == NOTICES[notice]
    assert (0 < score <= 1) if labels else score == 0


def test_keyword_prefilter_accepts_matches_for_every_rule():
    for rule_index, rule in enumerate(RULES):

        @settings(
            max_examples=6,
            phases=[Phase.generate],
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(
                re.compile(rule.pattern.replace("[^ ]", "[a-z]"), re.ASCII),
                fullmatch=True,
            )
        )
        def assert_detected(example):
            assert rule_index in [
                detection.rule for detection in SCANNER.scan(example.encode())[3]
            ], rule

        assert_detected()


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    def scan_labels(*rules):
        scanner = LicenseScanner(
            [
                Rule(priority, label, pattern, pattern)
                for priority, label, pattern in rules
            ]
        )
        return scanner.scan(b"a b c d")[1]

    assert scan_labels(
        (Priority.NAME, "long", "a b c"), (Priority.TAG, "strong", "c d")
    ) == ["strong"]
    assert scan_labels(
        (Priority.NAME, "inner", "b"), (Priority.NAME, "outer", "a b c")
    ) == ["outer"]
    assert scan_labels(
        (Priority.NAME, "left", "a b c"), (Priority.NAME, "right", "c d")
    ) == ["left", "right"]
    assert scan_labels(
        (Priority.NAME, "written first", "b c"), (Priority.NAME, "second", "b c")
    ) == ["written first"]


def test_word_counts_and_offsets_cover_entire_text(spark):
    texts = [*EDGE_CASE_TEXTS, f"cc0 {generate_text(3, 200_000)} CC0"]
    rows = collect_sorted_by_id(scan_licenses(create_documents_df(spark, texts)))
    assert [row.n_words for row in rows] == [
        len(re.findall("[0-9a-zA-Z\x80-\U0010ffff]+", t or "")) for t in texts
    ]
    assert all(row.licenses == row.detections == [] for row in rows[:-1])
    assert [
        (detection.label, detection.first_word) for detection in rows[-1].detections
    ] == [("cc0", 0), ("cc0", 200_001)]
