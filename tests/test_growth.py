"""Scalability tests for shuffle volume, data sent to the driver and per-task memory."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, randstr, spark_partition_id

from curbrate.files import Location
from curbrate.jobs.clean_table import CleanReadingTable
from curbrate.models.forecast import utilization_forecast
from curbrate.operators.equilibrium import solve_equilibrium_prices
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.skew import HEAVY_KEY_ROWS_CONF
from curbrate.plans.catalog import QUERIES
from curbrate.session import session_settings
from curbrate.sources.deliveries import stage_deliveries
from curbrate.streaming import monitoring, replay
from tests import measuring
from tests.builders import (
    make_clean_df,
    make_df,
    march,
    make_reading,
    collect_sorted_rows,
)


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_is_deduplicated_and_merged_in_one_shuffle(spark, tmp_path):
    timestamps = [
        march(day) + timedelta(minutes=minute) for day in (1, 2) for minute in range(20)
    ]
    history = [make_reading(f"lot {n}", ts, 10) for n in range(20) for ts in timestamps]
    updates = [
        make_reading(f"lot {n}", ts, 20, batch_no=2)
        for n in range(10)
        for ts in timestamps[20:]
    ]
    raw_df = make_df(
        spark, "lot_readings", history + updates + updates[:5] + updates[:1] * 1000
    )
    table = CleanReadingTable(spark, str(tmp_path))
    table.catch_up(raw_df.filter(col("batch_no") == 1))

    assert measuring.count_shuffled_rows(spark, lambda: table.catch_up(raw_df)) < 800
    counts_df = table.read().groupBy("occupancy", "versions").count()
    assert collect_sorted_rows(counts_df) == [(10, 1, 600), (20, 2, 200)]
    assert table.table.parts() == {"2024-03-01": 0, "2024-03-02": 1}


def test_dense_neighbourhoods_are_built_without_broadcast(spark):
    coordinates = [
        (10 + col("id") / 20_000).alias("latitude"),
        lit(20.0).alias("longitude"),
    ]
    lots_df = spark.range(300).select(F.hex("id").alias("lot_id"), *coordinates)
    results = []
    assert (
        measuring.count_broadcasts(
            spark, lambda: results.append(Neighbourhoods.of(lots_df))
        )
        == 0
    )
    assert results[0].members is not None


@pytest.mark.parametrize(
    "name, bounded_tables",
    [
        ("competitor_price", 0),
        ("reroute_suggestions", 0),
        ("price_model_evaluation", 0),
        ("learned_price_policy", 0),
        ("stream_competitor_price", 0),
        ("rival_rate_gap", 0),
        ("trial_price_policy", 1),
        ("price_response_check", 0),
        ("stream_weighted_price", 0),
        ("competitor_equilibrium", 0),
    ],
)
def test_only_bounded_tables_are_broadcast(spark, sample_dir, name, bounded_tables):
    query = QUERIES[name]
    assert (
        measuring.count_broadcasts(spark, lambda: query(spark, sample_dir).collect())
        == bounded_tables
    )


@pytest.mark.parametrize(
    "name", ["stuck_sensors", "capacity_history", "congestion_episodes"]
)
def test_gaps_and_islands_queries_avoid_in_memory_aggregation(
    spark, sample_dir, capsys, name
):
    QUERIES[name](spark, sample_dir).explain()
    assert "Aggregate" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_forecast_scales_out_with_bounded_partition_size(spark):
    readings = [
        make_reading(f"lot {n}", march(day)) for n in range(300) for day in (1, 20)
    ]
    forecasts_df = utilization_forecast(make_clean_df(spark, readings))
    partition_sizes = [
        size for _, size in forecasts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) <= 30


def test_stage_deliveries_does_not_buffer_rows(spark, tmp_path):
    df = spark.range(800)
    staging_dir = Location(spark, f"{tmp_path}/staged")
    assert (
        measuring.measure_peak_task_memory(
            spark, lambda: stage_deliveries(df, df.id % 8, staging_dir)
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(staging_dir.path)) == [
        (n, n % 8) for n in range(800)
    ]


@pytest.mark.parametrize("name", ["stream_queue_sessions", "stream_silent_lots"])
def test_replay_stages_time_ranges_without_buffering_rows(
    spark, sample_dir, monkeypatch, name
):
    memory_peaks = []

    def stage_and_measure(*args) -> dict:
        deliveries = {}
        peak_memory = measuring.measure_peak_task_memory(
            spark, lambda: deliveries.update(stage_deliveries(*args))
        )
        memory_peaks.append(peak_memory)
        return deliveries

    monkeypatch.setattr(replay, "stage_deliveries", stage_and_measure)
    QUERIES[name](spark, sample_dir)
    assert memory_peaks == [0]


def test_silence_detection_splits_large_batch_across_tasks(spark):
    lot_ids = [f"lot {n:02}" for n in range(100)]
    timestamps = [march(1) + timedelta(minutes=minute) for minute in range(40)] + [
        march(9)
    ]
    readings = [make_reading(lot_id, ts) for ts in timestamps for lot_id in lot_ids]
    alerts = []
    # Pad with random, incompressible labels so that this small dataset takes up 40 MB.
    raw_df = make_df(spark, "lot_readings", readings).withColumn(
        "vehicle_type", randstr(10_000, 1)
    )

    def run() -> None:
        alerts.append(
            replay.replay_in_time_order(raw_df.coalesce(1), monitoring.alert_on_silence)
        )

    # Mimic a large table, where Spark has no idle cores to fill by shrinking input splits.
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert measuring.measure_peak_task_rows(spark, run) <= len(readings) / 4
    assert collect_sorted_rows(alerts[0]) == [
        (lot_id, march(1, "00:39"), march(2, "00:39")) for lot_id in lot_ids
    ]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_queue_sessions_scale_out_with_bounded_rows_per_task(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    lot_ids = [f"lot {n:05}" for n in range(40 * num_partitions)]
    sessions = []
    queue_readings = [
        make_reading(lot_id, march(1), queue_length=6) for lot_id in lot_ids
    ]
    raw_df = make_df(
        spark,
        "lot_readings",
        [*queue_readings, make_reading("last", march(2), queue_length=5)],
    )

    def run() -> None:
        start_query = monitoring.report_queue_sessions
        sessions.append(replay.replay_in_time_order(raw_df.coalesce(1), start_query))

    settings = {
        HEAVY_KEY_ROWS_CONF: "5",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_settings(spark, settings):
        assert measuring.measure_peak_task_rows(spark, run) <= 80
    assert collect_sorted_rows(sessions[0]) == [
        (lot_id, march(1), march(1), 1, 6) for lot_id in lot_ids
    ]


def test_equilibrium_solver_uses_numeric_join_keys(spark, capsys):
    lots_df = make_df(
        spark, "lots", [("A", None, None, 10, 20), ("B", None, None, 10.001, 20)]
    )
    own_prices = [
        ("A", march(1), 10.0),
        ("B", march(1), 15.0),
        ("unlisted", march(1), 7.0),
    ]
    daily_df = make_df(
        spark, "lot_id string, t timestamp_ntz, price double", own_prices
    )
    equilibrium_df = solve_equilibrium_prices(daily_df, Neighbourhoods.of(lots_df))
    equilibrium_df.explain("formatted")
    assert "site:string" not in capsys.readouterr().out
    prices = dict(collect_sorted_rows(equilibrium_df, "lot_id", "price"))
    assert prices == pytest.approx({"A": 11, "B": 14, "unlisted": 7}, abs=1e-9)
