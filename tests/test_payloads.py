"""Tests that JSON payload parsing matches a strict parser. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from tests.helpers import create_messages_df, payload, collect_sorted_rows
from wardwatch.functions import payloads
from wardwatch.ingest import feed

PAYLOADS = [
    None,
    "",
    "   ",
    "{}",
    ' \n{"a": "padded"}\t',
    '{"a": "first", "a": "last"}',
    '{"a": "first", "a": null}',
    '{"a": "7", "a": 7}',
    '{"a": 7, "a": "7"}',
    '{"A": "other case"}',
    r'{"a": "escaped key é 🏥"}',
    '{"b": {"a": "nested"}}',
    '{"a": ""}',
    '{"a": null}',
    '{"a": "null"}',
    '{"a": true}',
    '{"a": "true"}',
    '{"a": -1.5}',
    '{"a": "-1.5"}',
    '{"a": [ 1, "x", null ]}',
    '{"a": "[1]"}',
    '{"a": { "b" : { } }}',
    '{"_broken": "an ordinary key", "a": "x"}',
    '{"a": "cut off',
    '{"a": "x"',
    '{"a": "x",}',
    '{"a": "x"} trailing',
    '{"a": "x"}{"a": "y"}',
    '{"a": "x"},{"a": "y"}',
    '{"a": "x"}]}',
    '{"a": "x"},{"_end_of_payload":""}]}',
    '{"a": 12345678.9}',
    '{"a": "1.50, 2e5]", "b": 0.1}',
    r'{"b": "\\", "c": "\"1.5}", "a": [0.5, -3, {"b": "2.5"}]}',
    '{"a": 1.5.5}',
    '{"a": +1.5}',
    '{"a": 01.5}',
    '{1.5: "a"}',
    "{'a': 'x'}",
    '{a: "x"}',
    '{"a": NaN}',
    '{"a": 007}',
    '{"a": "raw\ttab"}',
    '[{"a": "x"}]',
    '"a"',
    "7",
    "null",
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def strictly_parsed(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_field_accessors_match_strict_parser(spark):
    accessors = [
        payloads.is_object(),
        payloads.has_key("a"),
        payloads.is_string("a"),
        payloads.text("a"),
    ]
    rows = (
        payloads.with_payload_fields(create_messages_df(spark, PAYLOADS), ["a"])
        .select("payload", *accessors)
        .collect()
    )
    assert len(rows) == len(PAYLOADS)
    for text, *actual in rows:
        fields = strictly_parsed(text)
        value = (fields or {}).get("a")
        expected_text = (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        assert actual == [
            fields is not None,
            "a" in (fields or {}),
            isinstance(value, str),
            expected_text,
        ], text


def test_key_types_match_strict_parser(spark):
    expected = set()
    for message_id, fields in enumerate(map(strictly_parsed, PAYLOADS)):
        if fields is None:
            expected.add((message_id, None, "not_an_object"))
        else:
            expected |= {
                (message_id, key, JSON_TYPES.get(type(value), "null"))
                for key, value in fields.items()
            }
    actual = collect_sorted_rows(
        payloads.explode_key_types(create_messages_df(spark, PAYLOADS)),
        "message_id",
        "key_name",
        "json_kind",
    )
    assert set(actual) == expected and len(actual) == len(expected)


def test_timestamps_are_parsed_strictly(spark):
    expected_timestamps = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "2025-02-29 10:00:00": None,
        "2025-03-01 24:00:00": None,
        "2025-03-01 10:00:60": None,
        "0000-01-01 00:00:00": None,
        "2025-3-1 10:00:00": None,
        "2025-03-01 10:00:00.5": None,
        "2025-03-01 10:00:00Z": None,
        "2025-03-01 10:00:00\n": None,
        " 2025-03-01 10:00:00": None,
        "2025-03-01": None,
    }
    decoded_df = feed.decode(
        create_messages_df(
            spark, [payload(Timestamp=text) for text in expected_timestamps]
        )
    )
    assert collect_sorted_rows(decoded_df, "message_id", "event_time", "severity") == [
        (message_id, event_time, "low")
        for message_id, event_time in enumerate(expected_timestamps.values())
    ]


@pytest.mark.parametrize(
    ("changes", "is_usable", "is_verdict"),
    [
        ({"Is_Anomaly": 1}, True, True),
        ({"Is_Anomaly": 0.0, "Details": ...}, True, True),
        ({"Is_Anomaly": 1, "Details": 7}, True, False),
        ({"Is_Anomaly": "1"}, False, False),
        ({"Is_Anomaly": True}, False, False),
        ({"Is_Anomaly": -1}, False, False),
        ({"Is_Anomaly": 1, "Location": None}, False, False),
        ({"Is_Anomaly": 1, "Timestamp": "soon"}, False, False),
        ({}, False, False),
    ],
)
def test_outcome_requires_valid_fields_and_numeric_label(
    spark, changes, is_usable, is_verdict
):
    outcomes_df = feed.decode_outcomes(create_messages_df(spark, [payload(**changes)]))
    assert collect_sorted_rows(outcomes_df, "is_usable", "is_verdict") == [
        (is_usable, is_verdict)
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "12345678.9",
        "0.1234567890123456789012345678901234567890123",
        "1e400",
        "-1.50E-7",
        '[1.10,{"b":2e1}]',
    ]
    parsed_df = payloads.with_payload_fields(
        create_messages_df(spark, [f'{{"a" : {literal} }}' for literal in literals]),
        ["a"],
    )
    actual = collect_sorted_rows(
        parsed_df.select("message_id", payloads.text("a"), payloads.is_string("a"))
    )
    assert actual == [
        (message_id, literal, False) for message_id, literal in enumerate(literals)
    ]
