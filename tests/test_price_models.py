"""Test both price models against hand-calculated prices and a sequential reference loop."""

import math
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_from_unix_date, lit, pandas_udf

from curbrate.functions.pricing import demand_price
from curbrate.operators.demand import (
    compute_lot_prices,
    compute_pooled_prices,
    aggregate_trailing_metrics,
)
from curbrate.operators.folds import clamped_cumsum
from curbrate.operators.price_history import smooth_prices
from curbrate.operators.running_price import STEP_COLUMNS, compute_running_prices
from curbrate.plans.catalog import QUERIES
from curbrate.rules import DemandRule, LinearRule
from curbrate.session import session_settings
from tests.builders import (
    make_features_df,
    make_df,
    march,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

STEPS_SCHEMA = "lot_id string, ts timestamp_ntz, obs_id bigint, ratio double"


@pytest.fixture
def three_days(spark):
    """Return features for two lots covering a day boundary, special day, all labels and zero capacity."""
    columns = "capacity queue_length traffic_condition_nearby is_special_day vehicle_type".split()
    rows = [
        ("A", march(4, "08:00"), 20, 100, 1, "low", 0, "car"),
        ("B", march(4, "08:00"), 50, 200, 2, "average", 0, "bike"),
        ("A", march(4, "12:00"), 80, 100, 6, "high", 0, "truck"),
        ("B", march(4, "23:59:59"), 150, 200, 3, "average", 0, "cycle"),
        ("A", march(5, "00:00"), 50, 100, 4, "high", 1, "car"),
        ("B", march(5, "09:00"), 100, 200, 0, "low", 0, "car"),
        ("A", march(6, "08:00"), 120, 0, 0, "low", 0, "bike"),
    ]
    return make_features_df(
        spark, [make_reading(*row[:3], **dict(zip(columns, row[3:]))) for row in rows]
    )


def reference_running_prices(
    steps, price: float, floor: float = 5, ceiling: float = 50
) -> list[float]:
    prices = []
    for step in steps:
        price = floor if math.isnan(step) else sorted([floor, price + step, ceiling])[1]
        prices.append(price)
    return prices


def test_running_prices_match_expected_values(three_days):
    prices_df = compute_running_prices(three_days.select(*STEP_COLUMNS))
    prices = [price for _, price in collect_sorted_rows(prices_df, "obs_id", "price")]
    assert prices == pytest.approx([10.4, 10.5, 12, 12, 13, 13, 50])


def test_pooled_prices_match_expected_values(three_days):
    rows = collect_sorted_rows(compute_pooled_prices(three_days))
    assert [row[0] for row in rows] == [march(5), march(6), march(7)]
    assert [row[1:] for row in rows] == [
        pytest.approx((150, 20, 200, 12, 4, 8, 0, 3.3, 10.215)),
        pytest.approx((100, 50, 200, 4, 2, 4, 1, 2.0, 10.3775)),
        pytest.approx((120, 120, 0, 0, 1, 1, 0, 0.5, 20.0)),
    ]


def test_lot_prices_match_expected_values(three_days):
    prices = [row[-1] for row in collect_sorted_rows(compute_lot_prices(three_days))]
    assert prices == pytest.approx([10.29, 10.46, 20, 10.155, 10.12])


def test_price_bounds_scale_with_base_price(three_days):
    formula = partial(demand_price, rule=DemandRule(base_price=4))
    prices = [
        row[-1]
        for row in collect_sorted_rows(compute_pooled_prices(three_days, formula))
    ]
    assert prices == pytest.approx([4.086, 4.151, 8])


def test_pooled_prices_accept_pandas_udf_formula(three_days):
    @pandas_udf("double")
    def price_by_range(occ_max: pd.Series, occ_min: pd.Series) -> pd.Series:
        return (occ_max - occ_min) / 10

    prices = compute_pooled_prices(
        three_days, lambda metrics: price_by_range(metrics.occ_max, metrics.occ_min)
    )
    assert [row[-1] for row in collect_sorted_rows(prices)] == [13, 5, 0]


def test_trailing_window_excludes_start_and_includes_ties(spark):
    times = [
        march(4, "08:00"),
        march(4, "08:00:01"),
        march(5, "08:00"),
        march(5, "08:00"),
    ]
    features = make_features_df(
        spark, [make_reading("A", ts, 10 * n) for n, ts in enumerate(times, 1)]
    )
    metrics = collect_sorted_rows(
        aggregate_trailing_metrics(features), "ts", "queue_count", "occ_min", "occ_max"
    )
    assert [row[1:] for row in metrics] == [(1, 10, 10), (2, 10, 20), (3, 20, 40)]


def test_smoothing_limit_does_not_widen_after_date_gap(spark):
    rows = [
        ("A", march(1), 20),
        ("A", march(9), 20),
        ("A", march(10), 10.3),
        ("B", march(1), 5),
    ]
    smoothed = smooth_prices(
        make_df(spark, "lot_id string, t timestamp_ntz, price double", rows)
    )
    assert [row[-1] for row in collect_sorted_rows(smoothed)] == pytest.approx(
        [10.2, 10.404, 10.3, 9.8]
    )


@pytest.mark.parametrize(
    "steps, prices",
    [
        ([45, -10, -60, 1], [50, 40, 5, 6]),
        ([1, None, 1], [11, 5, 6]),
        ([1] * 41, [*range(11, 51), 50]),
    ],
)
def test_clamped_price_carries_forward(spark, steps, prices):
    df = make_df(
        spark,
        STEPS_SCHEMA,
        [("A", None, index, step) for index, step in enumerate(steps)],
    )
    prices_df = compute_running_prices(df, LinearRule(step_size=1))
    assert collect_sorted_rows(prices_df, "seq", "price") == list(enumerate(prices, 1))


@pytest.mark.parametrize(
    "rule, odd_ratio, crosses_into_python",
    [
        (LinearRule(), 0.0, False),
        (LinearRule(step_size=-3, start_price=70, target_ratio=2), 2.0, False),
        (LinearRule(start_price=1), 0.0, True),
        (LinearRule(), -0.1, True),
        (LinearRule(), math.nan, True),
    ],
)
def test_monotonic_fast_path_skips_python_and_matches_reference(
    spark, capsys, rule, odd_ratio, crosses_into_python
):
    rng = Random(6)
    ratios = {lot: [rng.random() for _ in range(70)] for lot in (None, "A")}
    ratios["A"][60] = odd_ratio
    rows = [
        (lot, None, index, ratio)
        for lot in ratios
        for index, ratio in enumerate(ratios[lot])
    ]
    prices_df = compute_running_prices(make_df(spark, STEPS_SCHEMA, rows[::-1]), rule)
    prices_df.explain()
    assert ("MapInArrow" in capsys.readouterr().out) == crosses_into_python

    steps = [
        rule.step_size * (np.array(lot_ratios) - rule.target_ratio)
        for lot_ratios in ratios.values()
    ]
    expected = [
        row
        for lot_steps in steps
        for row in enumerate(reference_running_prices(lot_steps, rule.start_price), 1)
    ]
    actual = [
        row[1:] for row in collect_sorted_rows(prices_df, "lot_id", "seq", "price")
    ]
    np.testing.assert_allclose(actual, expected, 1e-12)


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(-60, 60) | st.sampled_from([math.nan, 1e18, -1e18]), min_size=1),
    st.floats(-100, 100),
)
def test_prefix_scan_matches_reference(steps, start_price):
    restarts = np.r_[start_price, np.full(len(steps) - 1, np.nan)]
    actual = clamped_cumsum(np.array(steps), restarts, 5, 50)
    assert list(actual) == pytest.approx(reference_running_prices(steps, start_price))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("heavy_lots", [{}, {"hub": 200, None: 200}])
@pytest.mark.parametrize("step_size", [0.01, 6.0])
def test_splitting_skewed_lots_preserves_prices(spark, heavy_lots, step_size):
    rng = Random(5)
    initial_states = {"hub": (70, 30.0), None: (0, 10.0), "small": (3, 49.0)}
    ratios = {lot: [rng.uniform(-1, 1) for _ in range(200)] for lot in initial_states}
    rows = [
        (lot, march(2 + index // 50), index, ratio)
        for lot in initial_states
        for index, ratio in enumerate(ratios[lot])
    ]
    history = [
        (lot, march(1), 0, 0.0, *initial_states[lot]) for lot in ("hub", "small")
    ]
    result = compute_running_prices(
        make_df(spark, STEPS_SCHEMA, rng.sample(rows, len(rows)) + history),
        LinearRule(step_size=step_size),
        resume_after=make_df(
            spark, f"{STEPS_SCHEMA}, seq bigint, price double", history
        ),
        heavy_lots=heavy_lots,
    )
    result = collect_sorted_rows(result, "lot_id", "obs_id", "seq", "price")

    for lot, (seq, price) in initial_states.items():
        expected = reference_running_prices(
            [step_size * ratio for ratio in ratios[lot]], price
        )
        actual = [row[2:] for row in result if row[0] == lot]
        assert actual == [pytest.approx(row) for row in enumerate(expected, seq + 1)]


def test_lot_partitioning_is_preserved_when_aqe_broadcasts_upstream_join(spark):
    def to_lot_id(column):
        return column.cast("string").alias("lot_id")

    # The size estimate is too large to broadcast; AQE only sees the actual size after the shuffle.
    lots = spark.range(3_000_000).where("id < 4").select(to_lot_id(col("id")))
    readings = spark.range(0, 80, numPartitions=8).select(
        to_lot_id(col("id") % 4),
        date_from_unix_date(col("id").cast("int")).cast("timestamp_ntz").alias("ts"),
        col("id").alias("obs_id"),
        lit(0.5).alias("ratio"),
    )
    joined = readings.join(lots, "lot_id", "left")
    daily_prices = joined.select(
        "lot_id", col("ts").alias("t"), lit(20.0).alias("price")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(compute_running_prices(joined), "seq", "price")[-4:]
            == [(20, 30)] * 4
        )
        assert collect_sorted_rows(smooth_prices(daily_prices), "price")[
            -1
        ] == pytest.approx((10 * 1.02**20,))


def test_scenarios_support_many_price_settings(spark, tmp_path):
    setting_ids = range(501)
    price_settings = [
        (n, "made up", n, 10, 5, 1000, 1, 0.5, -0.3, 2, 0.1, n) for n in setting_ids
    ]
    data_dir = write_tables(
        tmp_path,
        lot_readings=[make_reading("A", march(1))],
        price_settings=price_settings,
    )
    linear = collect_sorted_rows(
        QUERIES["linear_price_scenarios"](spark, data_dir), "setting_id", "final_price"
    )
    assert linear == [(n, 10 + n / 2) for n in setting_ids]
    demand = collect_sorted_rows(
        QUERIES["demand_price_scenarios"](spark, data_dir), "setting_id", "mean_price"
    )
    assert demand == [(n, pytest.approx(n * 1.012)) for n in setting_ids]
