"""Tests for future-dated readings, with and without the clock skew guard."""

from datetime import timedelta
from functools import partial

import pytest

from curbrate.cli import main
from curbrate.operators.clock_faults import measure_clock_skew_impact
from curbrate.streaming.clock_guard import guard_clock
from curbrate.streaming.lot_prices import publish_lot_prices
from tests.builders import make_features_df, march, make_reading, collect_sorted_rows

PUBLISH_WITHOUT_WAIT = partial(publish_lot_prices, wait=timedelta(0))
FIRST_BATCH = [
    make_reading("A", march(1, "08:00")),
    make_reading("B", march(20), received_at=march(1, "08:00")),
]
SECOND_BATCH = [
    make_reading("A", march(1, "09:00"), batch_no=2),
    make_reading("A", march(2), batch_no=2),
]


def test_clock_skew_closes_daily_window_of_another_lot_early(site):
    run = site.runner(PUBLISH_WITHOUT_WAIT, "lot_id", "t", "queue_count")
    assert run(*FIRST_BATCH) == run(*SECOND_BATCH) == [("A", march(2), 1)]


def test_guard_keeps_window_open_and_quarantines_once_across_restart(site):
    run = site.runner(
        partial(guard_clock, start=PUBLISH_WITHOUT_WAIT), "lot_id", "t", "queue_count"
    )
    assert run(*FIRST_BATCH) == []
    assert run(*SECOND_BATCH) == [("A", march(2), 2)]
    assert collect_sorted_rows(site.spark.read.parquet(f"{site.folder}/ahead")) == [
        tuple(FIRST_BATCH[1].values())
    ]


def test_cli_running_prices_quarantines_readings_beyond_max_lead(site):
    timestamps = [march(1, "01:00"), march(1, "01:00:01"), None]
    site.deliver(*(make_reading("A", ts, received_at=march(1)) for ts in timestamps))
    options = [
        f"--input={site.inbox}",
        f"--output={site.folder}",
        "--set=max_lead_hours=1",
    ]
    main(["stream", "running-prices", *options])
    read_parquet = site.spark.read.parquet
    assert collect_sorted_rows(read_parquet(f"{site.folder}/prices"), "t") == [
        (timestamps[0],)
    ]
    assert collect_sorted_rows(
        read_parquet(f"{site.folder}/ahead"), "last_updated_time"
    ) == [("01:00:01",)]
    with pytest.raises(SystemExit, match="no parameter max_lead_hours"):
        main(["stream", "pooled-prices", *options])


def test_clock_skew_report_counts_drops_preventable_by_guard(spark):
    features_df = make_features_df(
        spark, FIRST_BATCH + SECOND_BATCH + [make_reading("A", march(1), batch_no=3)]
    )
    assert collect_sorted_rows(measure_clock_skew_impact(features_df)) == [
        (1, None, None, 2, 1, 0, 0),
        (2, march(20), march(1, "08:00"), 2, 0, 2, 2),
        (3, march(20), march(2), 1, 0, 1, 0),
    ]
    assert (
        collect_sorted_rows(measure_clock_skew_impact(make_features_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        measure_clock_skew_impact(features_df, timedelta(seconds=-1))
