"""Tests for batch job outputs, including reruns and failure recovery."""

from random import Random

import pytest
from pyspark.sql.functions import col

from curbrate.jobs import backfill, loading
from curbrate.jobs.clean_table import CleanReadingTable
from curbrate.jobs.daily_price_table import DailyPriceTable
from curbrate.jobs.end_to_end import csv_to_daily_prices
from curbrate.jobs.running_price_table import RunningPriceTables
from curbrate.operators.csv_records import HEADERS
from curbrate.operators.features import extract_reading_features
from curbrate.operators.running_price import STEP_COLUMNS, compute_running_prices
from curbrate.operators.skew import HEAVY_KEY_ROWS_CONF
from curbrate.session import session_settings
from curbrate.sources.csv_files import folder_records
from curbrate.sources.deliveries import ChangedDeliveryError
from tests.builders import (
    read_current_table,
    feed_line,
    make_df,
    march,
    make_reading,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from tests.measuring import corrupt_files, count_shuffled_rows, count_written_rows
from tests.stopping import expect_failure_before_marker


@pytest.fixture
def raw(spark):
    return lambda *readings: make_df(spark, "lot_readings", list(readings))


def test_feature_table_is_partitioned_by_date_and_replaced_on_rerun(raw, tmp_path):
    loading.write_feature_table(raw(make_reading("A", march(1))), str(tmp_path))
    readings = raw(make_reading("A", march(2)), make_reading("B", None))
    table = loading.write_feature_table(readings, str(tmp_path))
    assert collect_sorted_rows(table, "lot_id", "ts") == [("A", march(2)), ("B", None)]
    partitions = sorted(
        path.name.split("=")[1] for path in tmp_path.glob("run-2/reading_date=*")
    )
    assert partitions == ["2024-03-02", "__HIVE_DEFAULT_PARTITION__"]


@pytest.mark.usefixtures("as_if_large")
def test_export_is_sorted_by_timestamp_across_files(raw, tmp_path):
    times = [march(day, "02:30") for day in range(1, 31)]
    readings = [make_reading("A", None, None, vehicle_type="bus")]
    readings += [make_reading("A", ts) for ts in reversed(times)]
    loading.export_features(raw(make_reading("earlier run", march(31))), str(tmp_path))
    loading.export_features(raw(*readings), str(tmp_path))

    files = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("current/*.csv"))
    ]
    header = (
        "Timestamp,Occupancy,Capacity,QueueLength,Traffic,IsSpecialDay,VehicleWeight"
    )
    assert len(files) > 1 and {lines[0] for lines in files} == {header}
    records = [line for lines in files for line in lines[1:]]
    assert records == [*map(feed_line, times), ",,100,0,1,0,"]


def test_screening_preserves_raw_values_of_quarantined_readings(raw, tmp_path):
    invalid = make_reading(None, march(1), last_updated_time="noon", vehicle_type="Car")
    valid_edge_case = make_reading("", march(1), -5)
    accepted, quarantine = loading.screen_readings(
        raw(valid_edge_case, invalid), str(tmp_path)
    )
    assert collect_sorted_rows(accepted, "system_code_number", "occupancy") == [
        ("", -5)
    ]
    assert quarantine.first().asDict() == invalid | {
        "reasons": "no_lot,bad_time,bad_vehicle"
    }


def test_screening_fails_on_row_count_mismatch(raw, tmp_path, monkeypatch):
    monkeypatch.setattr(loading, "replace_table", lambda df, path: df.limit(0))
    with pytest.raises(RuntimeError, match="1 readings gave 0"):
        loading.screen_readings(raw(make_reading("A", march(1))), str(tmp_path))


def test_rejected_feed_lines_preserve_raw_text(spark, tmp_path):
    lines = make_df(
        spark, "feature_lines", [(1, 1, feed_line(march(1))), (2, 1, "cut,off")]
    )
    accepted, quarantine = loading.load_feed_lines(lines, str(tmp_path))
    assert collect_sorted_rows(accepted, "line_id", "ts") == [(1, march(1))]
    assert collect_sorted_rows(quarantine, "line_text", "reason") == [
        ("cut,off", "field_count")
    ]


def test_rerun_replaces_price_feed(raw, tmp_path):
    for _ in range(2):
        feed = backfill.write_price_feed(
            raw(make_reading("A", march(1, "08:00"))), str(tmp_path)
        )
    assert collect_sorted_rows(feed) == [
        ("demand", None, march(2), pytest.approx(10.12)),
        ("linear", "A", march(1, "08:00"), 11),
    ]


def test_pipeline_recovers_from_failure_and_ingests_new_files(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output_dir = str(tmp_path / "run")
    upload_dir.mkdir()

    def upload_csv(name: str, *days: int, vehicle: str = "car") -> None:
        records = [f"A,{day}-3-2024,8:00:00,50,100,0,low,0,{vehicle}" for day in days]
        (upload_dir / name).write_text("\n".join([",".join(HEADERS), *records]))

    def run_pipeline() -> list[tuple]:
        daily_prices = csv_to_daily_prices(
            folder_records(spark, str(upload_dir)), output_dir
        )
        return collect_sorted_rows(daily_prices, "seq", "t", "queue_count")

    upload_csv("first.csv", 1, 1, 2)
    upload_csv("buses.csv", 9, vehicle="bus")
    with expect_failure_before_marker("daily_prices", 0):
        run_pipeline()
    assert run_pipeline() == [(1, march(2), 2)]
    upload_csv("second.csv", 1, 2, 3)
    assert run_pipeline() == [(1, march(2), 2), (2, march(3), 2)]
    running_prices = read_current_table(spark, f"{output_dir}/running_prices")
    assert collect_sorted_rows(running_prices, "seq", "price") == [
        (n, 10 + n) for n in range(1, 8)
    ]
    assert collect_sorted_rows(
        read_current_table(spark, f"{output_dir}/rejected"), "reason"
    ) == [("vehicle_weight",)]


def test_older_version_does_not_overwrite_newer_version(spark, raw, tmp_path):
    original = make_reading("A", march(1), 10, batch_no=1)
    correction = make_reading("A", march(1), 20, batch_no=2, received_at=march(3))
    others = [
        make_reading("A", march(2), 30, batch_no=1),
        make_reading("B", march(1), 40, batch_no=2),
    ]
    readings = raw(original, original, correction, *others)
    for batch_no in (2, 1, 1):
        table = CleanReadingTable(spark, str(tmp_path))
        table.catch_up(readings.filter(col("batch_no") == batch_no))
    assert collect_sorted_rows(table.read(), "occupancy", "versions") == [
        (20, 2),
        (30, 1),
        (40, 1),
    ]


def test_batch_rewrites_only_affected_dates_and_is_idempotent(spark, raw, tmp_path):
    readings = raw(
        make_reading("A", march(1), 20),
        make_reading("B", march(1), 20),
        make_reading("C", march(2), 20),
        make_reading("A", march(1), 80, batch_no=2),
    )
    table = DailyPriceTable(spark, str(tmp_path))
    with expect_failure_before_marker(tmp_path.name, 2):
        table.catch_up(readings)
    assert collect_sorted_rows(table.read(), "lot_id", "versions") == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
    ]

    for _ in range(2):
        DailyPriceTable(spark, str(tmp_path)).catch_up(readings)
    assert collect_sorted_rows(
        table.read(), "lot_id", "versions", "first_price", "price"
    ) == [
        pytest.approx(("A", 2, 10.09, 10.12)),
        pytest.approx(("B", 1, 10.09, 10.09)),
        pytest.approx(("C", 1, 10.09, 10.09)),
    ]
    assert table.table.parts() == {"2024-03-01": 2, "2024-03-02": 1}


def test_late_reading_reprices_only_from_its_timestamp_onward(spark, raw, tmp_path):
    readings = raw(
        *(make_reading(lot, march(day)) for lot in "AB" for day in (1, 3)),
        make_reading("A", march(2), 100, batch_no=2),
        make_reading("B", march(4), batch_no=2),
        make_reading("C", march(1), batch_no=2),
    )
    with expect_failure_before_marker("state", 2):
        RunningPriceTables(spark, str(tmp_path)).catch_up(readings)
    for _ in range(2):
        tables = RunningPriceTables(spark, str(tmp_path))
        tables.catch_up(readings)

    changed_df = tables.prices.read().exceptAll(tables.prices.read(before=2))
    changed_rows = collect_sorted_rows(changed_df, "lot_id", "seq", "price")
    assert changed_rows == [("A", 2, 13), ("A", 3, 14), ("B", 3, 13), ("C", 1, 11)]
    state = collect_sorted_rows(
        tables.read(), "lot_id", "readings", "price", "late_deliveries"
    )
    assert state == [("A", 3, 14, 1), ("B", 3, 13, 0), ("C", 1, 11, 0)]


def test_incremental_running_prices_match_full_recompute(spark, raw, tmp_path):
    rng = Random(4)

    def make_random_reading(batch_no: int) -> dict:
        lot = rng.choice("ABCDEF")
        day = rng.randrange(1, 9)
        return make_reading(
            lot, march(day), rng.randrange(-300, 900), batch_no=batch_no
        )

    readings = raw(
        *(make_random_reading(batch_no) for batch_no in range(4) for _ in range(8))
    )
    tables = RunningPriceTables(spark, str(tmp_path))
    with session_settings(spark, {HEAVY_KEY_ROWS_CONF: "2"}):
        tables.catch_up(readings)
    expected = compute_running_prices(
        extract_reading_features(readings).select(*STEP_COLUMNS)
    )
    assert_same_rows(tables.prices.read().select(*expected.columns), expected)


def test_single_lot_batch_skips_unaffected_lots_and_dates(spark, raw, tmp_path):
    history = [
        make_reading(f"lot {index}", march(day))
        for index in range(500)
        for day in (1, 2, 3)
    ]
    tables = RunningPriceTables(spark, str(tmp_path))
    tables.catch_up(raw(*history))
    corrupt_files(tmp_path, "*/batch=1/reading_date=2024-03-01/part-*")
    late_batch = raw(make_reading("lot 7", march(2, "12:00"), 100, batch_no=2))
    assert count_shuffled_rows(spark, lambda: tables.catch_up(late_batch)) < 100
    repriced = tables.prices.scan(2).filter("lot_id = 'lot 7'")
    assert collect_sorted_rows(repriced, "seq", "price") == [(2, 12), (3, 14), (4, 15)]


def test_large_batch_is_priced_once_without_shuffling_full_history(
    spark, raw, tmp_path
):
    def make_daily_readings(lots: range, day: int, batch_no: int) -> list[dict]:
        times = [march(day, f"08:{minute:02}") for minute in range(50)]
        return [
            make_reading(f"lot {lot}", ts, 1, batch_no=batch_no)
            for lot in lots
            for ts in times
        ]

    history = [
        row for day in range(2, 12) for row in make_daily_readings(range(20), day, 1)
    ]
    batch = make_daily_readings(range(20), 12, 2) + [
        make_reading("lot 7", march(1), batch_no=2)
    ]
    tables = RunningPriceTables(spark, str(tmp_path))
    readings = history + batch
    rows_written = []
    tables.catch_up(raw(*history))

    def apply_batch() -> None:
        rows_written.append(
            count_written_rows(spark, lambda: tables.catch_up(raw(*batch)))
        )

    with session_settings(spark, {HEAVY_KEY_ROWS_CONF: "1000"}):
        assert count_shuffled_rows(spark, apply_batch) < len(history) / 2
    assert rows_written[0] < len(readings) + 1.5 * len(batch)
    expected = compute_running_prices(
        extract_reading_features(raw(*readings)).select(*STEP_COLUMNS)
    )
    assert_same_rows(tables.prices.read().select(*expected.columns), expected)


@pytest.mark.parametrize("kind", [DailyPriceTable, RunningPriceTables])
def test_rejects_remainder_of_partially_applied_batch(spark, raw, tmp_path, kind):
    first = make_reading("A", march(1))
    remainder = make_reading("B", march(1))
    kind(spark, str(tmp_path)).catch_up(raw(first))
    with pytest.raises(ChangedDeliveryError, match="delivery 1 has 2 rows"):
        kind(spark, str(tmp_path)).catch_up(raw(first, remainder))
    with pytest.raises(ValueError, match="delivery 0 comes too late"):
        kind(spark, str(tmp_path)).catch_up(raw(first, remainder | {"batch_no": 0}))


def test_incremental_clean_readings_match_full_load(spark, raw, tmp_path):
    original = make_reading("A", march(1), 10)
    other = make_reading("B", march(1), 30)
    correction = make_reading("A", march(1), 20, received_at=march(2))
    duplicates = [original | {"batch_no": 2}, correction | {"batch_no": 2}]
    readings = [original, correction, other, *duplicates]
    incremental, full_load = (
        CleanReadingTable(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for row_count in (1, 3, 5):
        incremental.catch_up(raw(*readings[:row_count]))
    full_load.catch_up(raw(*readings))
    assert collect_sorted_rows(incremental.read(), "occupancy", "versions") == [
        (20, 2),
        (30, 1),
    ]
    assert_same_rows(incremental.read(), full_load.read())
