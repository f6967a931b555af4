"""Tests that approximate aggregations match exact results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import at, create_df
from wardwatch.reports import summaries


def assert_profile_matches(profile, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    tolerance = 0.01 * counts.total()
    assert profile.value_count == counts.total()
    assert profile.distinct_estimate == pytest.approx(len(counts), rel=0.05)
    assert profile.top_value in (counts or [None])
    assert counts[profile.top_value] >= max(counts.values(), default=0) - tolerance
    assert abs(profile.top_count_estimate - counts[profile.top_value]) <= tolerance


def test_sketches_handle_high_cardinality_and_all_null_columns(spark):
    columns = {
        "all_different": [str(i) for i in range(40_000)],
        "one_frequent": [str(i) if i % 30 else "" for i in range(40_000)],
        "all_null": [None] * 40_000,
    }
    df = create_df(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} string" for name in columns),
    )
    profiles = summaries.approx_describe_text_columns(df, list(columns)).collect()
    for profile, values in zip(profiles, columns.values(), strict=True):
        assert_profile_matches(profile, values)


def test_merged_sketches_do_not_double_count_locations(spark):
    rows = [
        (at(3_600 * hour), str(location))
        for hour in range(2)
        for location in range(10_000 * hour, 30_000)
    ]
    events_df = create_df(
        spark, rows, "event_time timestamp_ntz, event_location string"
    )
    daily_row = (
        summaries.estimate_locations_by_period(events_df)
        .filter("grain = 'day'")
        .first()
    )
    assert daily_row.location_estimate == pytest.approx(30_000, rel=0.05)
