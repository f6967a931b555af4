"""Tests for CLI argument handling and for chaining one job's output into the next job."""

from datetime import date

import pytest

from tests.helpers import at, payload, collect_sorted_rows
from wardwatch.cli.main import JOBS, build_parser, main
from wardwatch.sources.outputs import OutputTable


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"wardwatch {job}" in capsys.readouterr().out


def test_arguments_are_parsed_to_job_parameter_types():
    args = build_parser().parse_args(
        "train-risk-model in out --as-of 2025-01-02 --depths 3 4 --folds 2".split()
    )
    assert (args.history, args.as_of, args.depths, args.folds) == (
        "in",
        date(2025, 1, 2),
        [3, 4],
        2,
    )
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            "train-risk-model in out --classifier unknown".split()
        )


def test_route_output_feeds_explore_and_check_quality(spark, inbox, out, capsys):
    inbox.deliver([(1, at(0), payload()), (2, at(0), payload(Severity="critical"))])
    main(["route", inbox.path, f"{out}/topics", f"{out}/store", f"{out}/router"])
    main(["explore", f"{out}/store", f"{out}/findings"])
    assert "critical" in capsys.readouterr().out
    assert collect_sorted_rows(
        OutputTable(spark, f"{out}/findings/top_locations").read()
    ) == [(1, "Ashford", 2)]
    assert collect_sorted_rows(
        OutputTable(spark, f"{out}/findings/mean_severity").read()
    ) == [("Ashford", 2, 1, 1.0)]
    with pytest.raises(SystemExit, match="unknown_severity"):
        main(["check-quality", f"{out}/store", f"{out}/quality"])


def test_watch_prints_running_counts(spark, inbox, capsys):
    inbox.deliver([(message_id, at(0), payload()) for message_id in range(3)])
    main(["watch", inbox.path, "--count-by", "event_type"])
    assert "|vaccination|    3|" in capsys.readouterr().out
