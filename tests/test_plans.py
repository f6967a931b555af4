"""Tests for the outputs and rerun behaviour of multi-step jobs."""

from pathlib import Path

import pytest

from tests.helpers import at, create_df, payload
from wardwatch.plans import backfill, quality
from wardwatch.plans.daily import DailyRun
from wardwatch.sources.tables import read_table

SECONDS_PER_DAY = 86_400


def test_quality_gate_passes_at_threshold_and_fails_above_it(spark, out):
    rows = [
        (i, "flu", str(at(i)), "Brill", "low" if i >= 29 else "odd", "")
        for i in range(100)
    ]
    events_df = create_df(spark, rows, "stored_events")
    quality.run_quality_gate(events_df, out, limit=0.29).require_open()
    with pytest.raises(quality.QualityError, match="unknown_severity"):
        quality.run_quality_gate(events_df, out, limit=0.28).require_open()
