"""Tests for the streaming jobs, with restarts between input batches."""

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from curbrate.files import Location
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.sources.inbox import csv_line_stream
from curbrate.streaming import feed, idle_flush, lot_prices, monitoring, running_prices
from curbrate.streaming.progress import read_drop_reports
from curbrate.streaming.replay import replay_as_csv
from curbrate.streaming.tariffs import publish_tariffs
from tests.builders import feed_line, make_df, march, make_reading, collect_sorted_rows
from tests.measuring import count_shuffled_rows
from tests.sites import lines
from tests.stopping import stops_before_commit, expect_failure_before_marker


def test_daily_window_is_published_once_and_never_updated(site):
    run = site.runner(feed.publish_pooled_prices, "t", "queue_count")
    assert run("cut,off", *lines((4, "08:00"), (4, "23:59:59"), (5, "00:00"))) == [
        (march(5), 2)
    ]
    assert run(*lines((4, "10:00"), (5, "09:00"))) == [(march(5), 2)]
    assert run(*lines((5, "03:00"), (6, "08:00"))) == [(march(5), 2), (march(6), 3)]
    quarantine_df = site.spark.read.parquet(f"{site.folder}/quarantine")
    assert collect_sorted_rows(quarantine_df) == [("cut,off", "field_count")]
    drop_reports_df = read_drop_reports(site.spark, site.folder).filter(
        "dropped_groups > 0"
    )
    assert collect_sorted_rows(drop_reports_df, "watermark", "dropped_groups") == [
        (march(5), 1)
    ]


def test_ingest_keeps_late_and_duplicate_lines(site, tmp_path):
    run = site.runner(feed.ingest_feed, "day_key")
    run(*lines((5, "08:00")))
    day_keys = run("cut,off", *lines((4, "08:00"), (5, "08:00")))
    assert day_keys == [
        ("2024-03-04T00:00:00",),
        ("2024-03-05T00:00:00",),
        ("2024-03-05T00:00:00",),
    ]
    assert (
        len({path.name for path in tmp_path.glob("output/features/*/reading_date=*")})
        == 2
    )
    quarantine_df = site.spark.read.parquet(f"{site.folder}/quarantine")
    assert collect_sorted_rows(quarantine_df, "line_text", "reason") == [
        ("cut,off", "field_count")
    ]


@pytest.mark.parametrize("max_files, micro_batches", [(4, 2), (100, 1)])
def test_ingest_processes_backlog_in_micro_batches_with_one_file_per_day(
    site, max_files, micro_batches
):
    event_times = [(day, f"0{hour}:00") for day in (4, 5) for hour in range(6)]
    for hour in range(6):
        site.deliver(*lines(*event_times[hour::6]))
    stream_df = csv_line_stream(site.spark, str(site.inbox), max_files)
    features_df = feed.ingest_feed(stream_df, site.folder).finish()
    assert collect_sorted_rows(features_df, "t") == [
        (march(*event_time),) for event_time in event_times
    ]
    assert len(list(Path(site.folder).glob("features/*/*/part-*"))) == 2 * micro_batches


def test_ingest_reads_file_with_old_modification_time(site):
    run = site.runner(feed.ingest_feed, "t")
    run(*lines((5, "08:00")))
    site.deliver(*lines((4, "08:00")))
    os.utime(site.inbox / "1", (1e9, 1e9))
    assert run() == [(march(4, "08:00"),), (march(5, "08:00"),)]


@pytest.mark.parametrize("atomic_moves", [True, False])
def test_replay_preserves_batch_boundaries_on_any_file_system(
    spark, monkeypatch, atomic_moves
):
    monkeypatch.setattr(Location, "moves_atomically", lambda _: atomic_moves)
    batch_days = [(1, 4), (1, 5), (2, 4), (2, 5), (3, 6)]
    rows = [
        (line_id, batch_id, feed_line(march(day)))
        for line_id, (batch_id, day) in enumerate(batch_days)
    ]
    prices_df = replay_as_csv(
        make_df(spark, "feature_lines", rows), feed.publish_pooled_prices
    )
    assert collect_sorted_rows(prices_df, "t", "queue_count") == [
        (march(5), 1),
        (march(6), 2),
    ]


def test_lines_for_closed_windows_are_captured_as_late(site):
    run = site.runner(feed.capture_late_lines, "ts", "stream_time")
    assert run(*lines((6, "08:00"), (4, "08:00"))) == []
    assert run(*lines((6, "00:00"))) == []
    assert run(*lines((5, "23:00"), (9, "08:00"))) == [
        (march(5, "23:00"), march(6, "08:00"))
    ]


def test_outage_flushes_window_only_after_midnight_and_idle_timeout(site):
    clock_times = []

    def run_at(job, *day_and_time) -> list[tuple]:
        clock_times.append(march(*day_and_time))
        job.drain()
        return collect_sorted_rows(job.read(), "t", "queue_count")

    start_job = partial(idle_flush.publish_despite_outages, now=lambda: clock_times[-1])
    site.deliver(*lines((4, "08:00")))
    with start_job(site.stream, site.folder) as job:
        assert run_at(job, 4, "08:00") == []
        assert run_at(job, 4, "23:00") == []
        site.deliver(*lines((4, "09:00")))
        assert run_at(job, 5, "00:10") == []
        assert run_at(job, 5, "00:39") == []
        assert run_at(job, 5, "00:40") == [(march(5), 2)]
    site.deliver(*lines((4, "10:00"), (5, "10:00"), (6, "10:00")))
    with start_job(site.stream, site.folder) as job:
        assert run_at(job, 6, "10:00") == [(march(5), 2), (march(6), 1)]


def test_publishes_backlog_and_captures_late_lines_after_long_outage(site):
    clock_times = iter(
        [march(4, "08:00"), march(7, "12:00"), march(7, "13:00"), march(8, "09:00")]
    )
    site.deliver(*lines((4, "08:00")))
    start_job = partial(
        idle_flush.publish_despite_outages, now=lambda: next(clock_times)
    )
    with start_job(site.stream, site.folder) as job:
        for _ in range(3):
            job.drain()
        assert collect_sorted_rows(job.read(), "t") == [(march(5),)]
        site.deliver("cut,off", *lines(*((day, "09:00") for day in range(4, 9))))
        job.drain()
    assert collect_sorted_rows(job.read(), "t", "queue_count") == [
        (march(day), 1) for day in range(5, 9)
    ]
    assert collect_sorted_rows(job.read_late(), "ts") == [(march(4, "09:00"),)]


def test_idle_job_auto_flushes_open_window_and_still_processes_backlog(site):
    def wait_for_published_rows(job, expected_count: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while job.read().count() < expected_count and time.monotonic() < deadline:
            time.sleep(0.3)
        return collect_sorted_rows(job.read(), "t", "queue_count")

    site.deliver(*lines((4, "08:00")))
    flush_options = {
        "patience": timedelta(seconds=0.5),
        "check_every": timedelta(seconds=0.2),
    }
    with idle_flush.publish_despite_outages(
        site.stream, site.folder, **flush_options
    ) as job:
        assert wait_for_published_rows(job, 1) == [(march(5), 1)]
        site.deliver(*lines((4, "09:00"), (5, "09:00"), (6, "09:00")))
        assert wait_for_published_rows(job, 3) == [(march(day), 1) for day in (5, 6, 7)]
    assert collect_sorted_rows(job.read_late(), "ts") == [(march(4, "09:00"),)]


@pytest.mark.parametrize(
    "start, watermark, dropped",
    [
        (lot_prices.publish_lot_prices, march(19), 2),
        (running_prices.publish_price_feed, march(20), 1),
        (monitoring.keep_first_arrivals, march(13), 3),
        (monitoring.alert_on_silence, march(19, "23:59:59"), 2),
    ],
)
def test_job_reports_groups_dropped_by_watermark(site, start, watermark, dropped):
    run = site.runner(start)
    run(make_reading("A", march(20)))
    late_readings = [
        make_reading("A", march(1)),
        make_reading("A", march(1, "09:00")),
        make_reading("B", march(1)),
    ]
    run(*late_readings, make_reading("B", march(20)))
    drop_reports_df = read_drop_reports(site.spark, site.folder)
    actual = collect_sorted_rows(
        drop_reports_df, "readings", "watermark", "dropped_groups"
    )
    assert actual == [(1, None, 0), (4, watermark, dropped)]


def test_streaming_windows_reset_at_midnight(site):
    start_job = partial(
        lot_prices.publish_lot_prices, size=timedelta(hours=5), wait=timedelta(hours=1)
    )
    run = site.runner(start_job, "t", "queue_count")
    assert (
        run(
            make_reading("A", march(4, "23:30")),
            make_reading("A", march(5, "00:59:59")),
        )
        == []
    )
    assert run(
        make_reading("A", march(4, "20:00")), make_reading("A", march(5, "01:00"))
    ) == [(march(5), 2)]
    closed_windows = run(
        make_reading("A", march(4, "23:59")), make_reading("A", march(5, "06:00"))
    )
    assert closed_windows == [(march(5), 2), (march(5, "05:00"), 2)]


@pytest.mark.parametrize(
    "start", [running_prices.publish_running_prices, lot_prices.keep_live_board]
)
def test_new_reading_does_not_shuffle_state_of_other_lots(site, start):
    site.deliver(*(make_reading(f"lot {i}", march(1)) for i in range(500)))
    start(site.stream, site.folder).finish()
    site.deliver(make_reading("lot 7", march(2)))
    assert (
        0
        < count_shuffled_rows(
            site.spark, lambda: start(site.stream, site.folder).finish()
        )
        < 50
    )


def test_running_prices_recover_from_failure_between_sink_write_and_commit(site):
    run = site.runner(running_prices.publish_running_prices, "t", "price")
    first_reading = make_reading("A", march(2))
    assert run(first_reading, first_reading) == [(march(2), 11)]
    with stops_before_commit(site.folder, "checkpoints/prices/commits/1"):
        run(first_reading, make_reading("A", march(1)), make_reading("A", march(2)))
    assert run(make_reading("A", march(3))) == [
        (march(2), 11),
        (march(2), 12),
        (march(3), 13),
    ]


def test_price_feed_recovers_running_prices_and_open_windows(site):
    run = site.runner(running_prices.publish_price_feed, "model", "price")
    assert run(make_reading("A", march(1, "09:00"), 100)) == [("linear", 12)]
    out_of_order_reading = make_reading("A", march(1, "08:00"), 0)
    commit_files = ("checkpoints/prices/commits/3", "prices/_spark_metadata/3")
    with stops_before_commit(site.folder, *commit_files):
        run(out_of_order_reading, make_reading("A", march(2)))
    assert run() == [("demand", pytest.approx(10.12)), ("linear", 12), ("linear", 13)]
    assert site.spark.read.parquet(f"{site.folder}/prices").count() == 3


def test_lot_prices_wait_for_lagging_lots_then_evict_window_state(site):
    run = site.runner(lot_prices.publish_lot_prices, "lot_id", "t")
    assert (
        run(make_reading("A", march(1)), make_reading("A", march(2, "23:59:59"))) == []
    )
    closed_windows = [("A", march(2)), ("B", march(2))]
    assert (
        run(make_reading("B", march(1)), make_reading("A", march(3))) == closed_windows
    )
    assert run(make_reading("C", march(1))) == closed_windows
    assert site.state_rows == [2]


def test_competitor_prices_are_published_once_when_window_closes(site):
    lots_df = make_df(site.spark, "lots", [(lot, None, None, 10, 20) for lot in "AB"])
    start_job = partial(
        lot_prices.publish_competitor_prices, neighbourhoods=Neighbourhoods.of(lots_df)
    )
    run = site.runner(start_job, "lot_id", "price")
    assert run(make_reading("A", march(1), 30)) == []
    adjusted_prices = [("A", pytest.approx(10.11)), ("B", pytest.approx(10.13))]
    assert (
        run(make_reading("B", march(1), 70), make_reading("A", march(2)))
        == adjusted_prices
    )
    assert run(make_reading("B", march(2))) == adjusted_prices


def test_tariffs_preserve_corrections_open_windows_and_last_prices_across_restarts(
    site,
):
    lots_df = make_df(site.spark, "lots", [(lot, None, None, 10, 20) for lot in "AB"])
    start_job = partial(publish_tariffs, neighbourhoods=Neighbourhoods.of(lots_df))
    run = site.runner(
        start_job, "vehicle_type", "t", "lot_id", "readings", "target_price", "price"
    )

    def run_and_get_car_tariffs(*readings: dict) -> list:
        return [
            (*row[1:4], pytest.approx(row[4:]))
            for row in run(*readings)
            if row[0] == "car"
        ]

    assert (
        run_and_get_car_tariffs(
            make_reading("A", march(1)), make_reading("B", march(1))
        )
        == []
    )
    correction = make_reading("A", march(1), queue_length=80, received_at=march(2))
    with expect_failure_before_marker("in_force", 3):
        run(correction, make_reading("A", march(3), queue_length=80))
    first_day_tariffs = [
        (march(2), "A", 1, (13.12, 10.2)),
        (march(2), "B", 1, (11.12, 10.2)),
    ]
    late_reading = make_reading("B", march(1, "09:00"))
    tariffs = run_and_get_car_tariffs(late_reading, make_reading("B", march(5)))
    assert tariffs == [*first_day_tariffs, (march(4), "A", 1, (14.12, 10.404))]


def test_tariffs_store_open_window_in_few_state_rows(site):
    lots_df = make_df(site.spark, "lots", [("lot 0", None, None, 10, 20)])
    start_job = partial(publish_tariffs, neighbourhoods=Neighbourhoods.of(lots_df))
    run = site.runner(start_job, "vehicle_type", "readings", "own_price")
    readings = [
        make_reading(f"lot {i}", march(1, time))
        for i in range(200)
        for time in ("08:00", "08:05")
    ]
    correction = make_reading(
        "lot 0", march(1, "08:00"), queue_length=80, received_at=march(2)
    )
    assert run(correction, *readings, *readings[:1] * 100) == []
    assert site.state_rows == [4]
    car_tariffs = [
        row[1:]
        for row in run(readings[0], make_reading("lot 0", march(3)))
        if row[0] == "car"
    ]
    assert car_tariffs == [(2, pytest.approx(10.12))] * 199 + [
        (2, pytest.approx(12.12))
    ]


def test_live_board_does_not_double_count_retried_batch(site):
    run = site.runner(lot_prices.keep_live_board, "lot_id", "occupancy", "queue_count")
    run(make_reading("A", march(2, "09:00"), 10), make_reading("B", march(2), 20))
    with expect_failure_before_marker("board", 1):
        run(make_reading("A", march(2, "08:00"), 30), make_reading("A", march(1), 40))
    assert run(make_reading("B", march(3), 60)) == [("A", 10, 2), ("B", 60, 1)]


def test_deduplication_state_survives_restart_and_expires(site):
    start_job = partial(monitoring.keep_first_arrivals, memory=timedelta(days=2))
    run = site.runner(start_job, "occupancy")
    assert run(
        make_reading("A", march(1), 2, received_at=march(2)),
        make_reading("A", march(1), 1),
    ) == [(1,)]
    assert run(
        make_reading("A", march(1), 3, obs_id=-1), make_reading("A", march(3), 4)
    ) == [(1,), (4,)]
    assert run(make_reading("B", march(1), 5)) == [(1,), (4,)]
    assert site.state_rows == [1]


def test_open_session_survives_restart(site):
    def make_queue_reading(lot: str, time: str) -> dict:
        return make_reading(lot, march(1, time), queue_length=5)

    run = site.runner(monitoring.report_queue_sessions, "lot_id", "last_ts", "readings")
    assert run(make_queue_reading("A", "08:00"), make_queue_reading("B", "09:30")) == []
    assert run(make_queue_reading("A", "09:30"), make_queue_reading("B", "11:00")) == []
    assert run(make_queue_reading("B", "11:00:01")) == [("A", march(1, "09:30"), 2)]


def test_inactive_lot_triggers_one_alert_before_its_next_reading(site):
    run = site.runner(monitoring.alert_on_silence, "lot_id", "alert_ts")
    assert run(make_reading("A", march(1)), make_reading("B", march(2))) == []
    assert run(make_reading("B", march(2, "00:00:01"))) == [("A", march(2))]
    assert run(make_reading("A", march(3))) == [("A", march(2))]
