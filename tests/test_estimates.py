"""Tests for approximate queries against exact counts and ranks."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curbrate.operators.usage import (
    estimate_active_lots,
    build_daily_lot_sketches,
    aggregate_quantiles,
)
from curbrate.plans.catalog import QUERIES
from tests.builders import collect_sorted_rows
from tests.comparing import run_sql_definition


def assert_quantile_bands(
    result_df, values: pd.Series, keys: list, quantiles: list[float]
) -> None:
    groups = {}
    for value, *key in zip(values, *keys):
        groups.setdefault(tuple(key), []).append(value)
    rows = result_df.collect()
    assert len(rows) == len(groups)
    for row in rows:
        group, (size, *estimates) = np.array(groups[row[: len(keys)]]), row[len(keys) :]
        assert size == len(group) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert np.abs(group - estimate).min() < 1e-9
            assert (group < estimate - 1e-9).mean() <= quantile + 0.01
            assert (group <= estimate + 1e-9).mean() >= quantile - 0.01


def test_utilization_quantiles(spark, any_dir):
    readings_pdf = run_sql_definition("clean_readings", any_dir).to_pandas()
    town_by_lot = pd.read_parquet(f"{any_dir}/lots.parquet").set_index("lot_id").town
    keys = [list(map(town_by_lot.get, readings_pdf.lot_id)), readings_pdf.ts.dt.hour]
    result_df = QUERIES["utilization_quantiles"](spark, any_dir)
    assert_quantile_bands(result_df, readings_pdf.utilization, keys, [0.5, 0.9, 0.99])


def test_quantiles_are_accurate_for_group_much_larger_than_sketch(spark):
    quantiles_df = aggregate_quantiles(
        spark.range(500_000), [], "id", "rows", {"p10": 0.1, "p99": 0.99}
    )
    assert collect_sorted_rows(quantiles_df) == [
        pytest.approx((500_000, 50_000, 495_000), abs=1_000)
    ]


def test_active_lots(spark, any_dir):
    readings_pdf = run_sql_definition("timed_readings", any_dir).to_pandas()
    dates = readings_pdf.ts.dt.date
    result = collect_sorted_rows(QUERIES["active_lots_approx"](spark, any_dir))
    assert [row[:2] for row in result] == sorted(dates.value_counts().items())
    for day, _, *estimates in result:
        window_starts = [day, day - timedelta(days=6), dates.min()]
        exact_counts = [
            readings_pdf.lot_id[dates.between(start, day)].nunique()
            for start in window_starts
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_merges_sketches_from_separate_batches(spark):
    def build_sketches(start_id: int, end_id: int, day: int):
        ts = lit(f"2024-03-{day}").cast("timestamp_ntz").alias("ts")
        lots_df = spark.range(start_id, end_id).select(F.hex("id").alias("lot_id"), ts)
        return build_daily_lot_sketches(lots_df)

    sketches_df = build_sketches(0, 60_000, 1).union(build_sketches(40_000, 100_000, 1))
    sketches_df = sketches_df.union(build_sketches(80_000, 150_000, 7)).union(
        build_sketches(0, 30_000, 8)
    )
    assert [
        row[1:] for row in collect_sorted_rows(estimate_active_lots(sketches_df))
    ] == [
        pytest.approx((120_000, 100_000, 100_000, 100_000), rel=0.03),
        pytest.approx((70_000, 70_000, 150_000, 150_000), rel=0.03),
        pytest.approx((30_000, 30_000, 100_000, 150_000), rel=0.03),
    ]
