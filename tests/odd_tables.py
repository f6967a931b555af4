"""Small versions of the standard tables with edge-case rows. All events, locations and malformed text are synthetic.

The data is skewed: one location has a third of the events. The label correlates with event type, severity and location
strongly enough for models to learn.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from math import exp, inf
from random import Random
from wardwatch.schema import EVENT_KEYS, EVENT_TYPES, SEVERITIES

HOT_LOCATION = "Ashford"
LOCATIONS = [HOT_LOCATION] * 3 + [
    "Brill",
    "Crayke, Upper",
    "D'Arcy",
    "Évry",
    "Fenwick",
    "東村",
]

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_LOCATIONS = [
    None,
    "",
    " Brill",
    "brill",
    "Évry",
    "vaccination",
    "null",
    "7",
    "Ａ",
    "\U0001f3e5",
]
EDGE_CASE_TYPES = [None, "", "other", "Vaccination", "vaccination ", "high"]
EDGE_CASE_SEVERITIES = [None, "", "critical", "HIGH", "low ", "vaccination"]
DETAILS = [
    "routine",
    "follow-up",
    None,
    "",
    'said "ouch", twice',
    "tab\tand\\slash",
    "two\nlines",
    "long " * 4_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29),
]
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2025-02-30 10:00:00",
    "01/03/2025 10:00",
    "2025-03-01 24:00:00",
    "2025-03-01",
]
NON_STRING_VALUES = [None, 7, 1.5, True, ["a", 1], {"EventType": "vaccination"}]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "plain text",
    "7",
    "null",
    '"text"',
    "[]",
    '[{"EventType": "x"}]',
    '{"EventType": "x"} x',
]

_random = Random(7)


def _maybe_edge_case(default, edge_cases: list, probability: float = 0.05):
    return _random.choice(edge_cases) if _random.random() < probability else default


def _with_duplicates(rows: list) -> list:
    """Return the rows in random order, with 5% of them duplicated and the first row repeated many times."""
    all_rows = (
        rows + _random.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 20)
    )
    return _random.sample(all_rows, len(all_rows))


def _generate_events(count: int, start: datetime, span: timedelta) -> list[tuple]:
    """Generate typed events, with about 20% concentrated in a short burst to simulate an outbreak."""

    def generate_timestamp() -> datetime:
        fraction = (
            _random.uniform(0.5, 0.51) if _random.random() < 0.2 else _random.random()
        )
        return start + timedelta(seconds=int(fraction * span.total_seconds()))

    return [
        (
            _maybe_edge_case(_random.choice(EVENT_TYPES), EDGE_CASE_TYPES),
            _maybe_edge_case(generate_timestamp(), EDGE_CASE_TIMESTAMPS, 0.02),
            _maybe_edge_case(_random.choice(LOCATIONS), EDGE_CASE_LOCATIONS),
            _maybe_edge_case(_random.choice(SEVERITIES), EDGE_CASE_SEVERITIES),
            _maybe_edge_case(DETAILS[0], DETAILS, 0.2),
        )
        for _ in range(count)
    ]


def _generate_label(event: tuple) -> int:
    event_type, _, location, severity, _ = event
    log_odds = (
        -5
        + {"medium": 1.5, "high": 4}.get(severity, 0)
        + 2.5 * (event_type == "emergency_incident")
    )
    return int(
        _random.random() < 1 / (1 + exp(-log_odds - 2 * (location == HOT_LOCATION)))
    )


def _stringify_event(event: tuple) -> tuple:
    event_type, event_time, *rest = event
    timestamp_str = event_time and event_time.isoformat(
        _maybe_edge_case(" ", ["T"]), "seconds"
    )
    return event_type, _maybe_edge_case(timestamp_str, INVALID_TIMESTAMP_STRINGS), *rest


def _generate_payload(stringified_event: tuple, **extra_fields) -> str | None:
    fields = dict(zip(EVENT_KEYS.values(), stringified_event)) | extra_fields
    fields = {
        _maybe_edge_case(key, [key.lower()], 0.02): _maybe_edge_case(
            value, NON_STRING_VALUES, 0.02
        )
        for key, value in fields.items()
    }
    payload = json.dumps(
        fields, ensure_ascii=_random.random() < 0.5, sort_keys=_random.random() < 0.5
    )
    return _maybe_edge_case(payload, [*NON_OBJECT_PAYLOADS, payload[:-9], "{}"], 0.08)


def _generate_messages(
    payloads: list[str | None], start: datetime, span: timedelta
) -> list[tuple]:
    """Generate messages with whole-minute arrival times, to produce many ties, and IDs unrelated to arrival order."""
    ids = _random.sample(range(10 * len(payloads)), len(payloads))
    minutes = span // timedelta(minutes=1)
    return [
        (id_, start + timedelta(minutes=_random.randrange(minutes)), payload)
        for id_, payload in zip(ids, payloads)
    ]


def _generate_file_line(event_id: int, event: tuple) -> str:
    event_type, event_time, location, _, _ = (
        field or "" for field in _stringify_event(event)
    )
    line = f"EVT{event_id},{event_type},{event_time},{location},some, details"
    edge_case_lines = [
        "",
        " \t",
        "a,b,c",
        ",,,",
        f"\t {line} \r",
        f"1,{event_type},,{location} \r",
        ",a\tb,,c\t9",
    ]
    return _maybe_edge_case(line, edge_case_lines, 0.2)


def _generate_score(version: int, label: int) -> float:
    score = 1 / (
        1 + exp(-_random.gauss((label - 0.5) * (1, 2, 1.5, 3)[version - 1], 1))
    )
    return round(score, 1) if version == 3 else score
