"""Test ML models against reference solutions, synthetic ground truth and holdout weeks."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from curbrate.models import congestion, forecast, traffic
from curbrate.models.demand_weights import PREDICTORS, fit_weights
from curbrate.models.policy import build_price_policy
from curbrate.models.segments import PERIODS, lot_segments
from curbrate.plans import inputs
from curbrate.plans.learning import queries
from tests.builders import (
    make_clean_df,
    make_df,
    march,
    make_reading,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import run_sql_definition

PROFILES_SCHEMA = "lot_id string, " + ", ".join(f"{name} double" for name in PERIODS)


def clean_rows(data_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition("clean_readings", data_dir)
        .to_pandas()
        .sort_values(["lot_id", "ts"])
    )


def get_cutoff(pdf: pd.DataFrame) -> pd.Timestamp:
    return pdf.ts.max().normalize() - timedelta(days=6)


def to_sorted_pandas(df, *keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(keys))


def fit_least_squares(pdf: pd.DataFrame, ridge: float) -> np.ndarray:
    design = np.c_[np.ones(len(pdf)), pdf[list(PREDICTORS)]]
    penalty = np.sqrt(ridge) * np.eye(5)[1:]
    return np.linalg.lstsq(np.r_[design, penalty], np.r_[pdf.utilization, np.zeros(4)])[
        0
    ]


def test_pooled_weights(spark, any_dir):
    pdf = clean_rows(any_dir).dropna()
    fitted = queries.fit_demand_weights(spark, any_dir).collect()
    expected = dict(zip(["intercept", *PREDICTORS], fit_least_squares(pdf, 0)))
    assert {row.term: row.weight for row in fitted} == pytest.approx(
        expected, abs=1e-10
    )
    assert [row.readings for row in fitted] == [len(pdf)] * 5


def test_weights_by_lot(spark, any_dir):
    expected = [
        pytest.approx((lot, len(pdf), *fit_least_squares(pdf, 1)), abs=1e-10)
        for lot, pdf in clean_rows(any_dir).dropna().groupby("lot_id")
    ]
    assert (
        collect_sorted_rows(queries.fit_demand_weights_by_lot(spark, any_dir))
        == expected
    )


def test_rank_deficient_fit_returns_null_weights_unless_regularized(spark):
    rng = Random(2)

    def make_random_reading(lot: str, day: int, **overrides) -> dict:
        is_special_day = rng.randrange(2)
        defaults = {
            "queue_length": (
                rng.randrange(9) if lot != "collinear" else 3 * is_special_day + 1
            ),
            "traffic_condition_nearby": rng.choice(["low", "high"]),
            "is_special_day": is_special_day,
            "vehicle_type": rng.choice(["cycle", "car"]),
        }
        return make_reading(
            lot, march(day), rng.randrange(100), **(defaults | overrides)
        )

    rows = [
        make_random_reading(lot, day)
        for lot in ("free", "collinear")
        for day in range(1, 30)
    ]
    rows += [
        make_random_reading("constant", day, vehicle_type="cycle")
        for day in range(1, 30)
    ]
    readings = make_clean_df(spark, [*rows, make_reading("single", march(1), 40)])

    ols = {row.lot_id: row[2:] for row in fit_weights(readings, ["lot_id"]).collect()}
    assert None not in ols.pop("free") and set(ols.values()) == {(None,) * 5}
    ridge = {
        row.lot_id: row[2:] for row in fit_weights(readings, ["lot_id"], 1.0).collect()
    }
    assert ridge["single"] == (0.4, 0, 0, 0, 0) and ridge["constant"][-1] == 0


def test_forecast_covers_holdout_week_and_beats_mean_baseline(
    spark, any_dir, sample_dir
):
    pdf = clean_rows(any_dir)
    is_train = pdf.ts < get_cutoff(pdf)
    holdout = pdf[~is_train & pdf.lot_id.isin(pdf.lot_id[is_train])]
    actual = holdout.groupby(["lot_id", holdout.ts.dt.floor("h")]).utilization.mean()
    baselines = pdf[is_train].groupby("lot_id").utilization.mean()

    result = to_sorted_pandas(
        queries.utilization_forecast(spark, any_dir), "lot_id", "hour_start"
    )
    assert list(zip(result.lot_id, result.hour_start)) == list(actual.index)
    np.testing.assert_allclose(result.actual, actual)
    np.testing.assert_allclose(result.baseline, baselines[result.lot_id])
    assert result.forecast.between(0, 1).all()
    if any_dir == sample_dir:
        mae = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().mean()
        assert mae.forecast <= 0.4 * mae.baseline


def test_congestion_risk_covers_holdout_week_and_beats_base_rate(
    spark, any_dir, sample_dir
):
    pdf = clean_rows(any_dir)
    next_reading = pdf.groupby("lot_id")[["ts", "utilization"]].shift(-1)
    has_label = next_reading.ts <= pdf.ts + np.timedelta64(2, "h")
    congested = next_reading.utilization >= 0.9
    is_scored = has_label & (pdf.ts >= get_cutoff(pdf))

    result = to_sorted_pandas(queries.congestion_risk(spark, any_dir), "lot_id", "ts")
    assert list(result.ts) == list(pdf.ts[is_scored])
    assert list(result.congested_next) == list(congested[is_scored])
    assert result.risk.between(0, 1).all()
    if any_dir == sample_dir:
        base_rate = congested[has_label & (next_reading.ts < get_cutoff(pdf))].mean()
        brier_score = ((result.risk - result.congested_next) ** 2).mean()
        assert brier_score <= 0.3 * ((base_rate - result.congested_next) ** 2).mean()


def test_imputation_fills_all_nulls_and_beats_majority_class(
    spark, any_dir, sample_dir
):
    pdf = clean_rows(any_dir)
    is_train = pdf.traffic.notna() & (pdf.ts < get_cutoff(pdf))
    result = to_sorted_pandas(
        queries.traffic_imputation(spark, any_dir), "lot_id", "ts"
    )
    assert list(result.ts) == list(pdf.ts[~is_train])
    assert result.predicted.isin([1, 2, 3]).all()
    if any_dir == sample_dir:
        labelled = result.dropna()
        majority_class = pdf.traffic[is_train].mode()[0]
        accuracy = (labelled.traffic == labelled.predicted).mean()
        assert accuracy >= (labelled.traffic == majority_class).mean() + 0.25


def test_repairs_correct_spikes_and_price_days_with_missing_traffic(spark, tmp_path):
    def make_8am_reading(
        day: int, occupancy: int, label: str | None = "high", **overrides
    ) -> dict:
        ts = march(day, "08:00")
        return make_reading(
            "A", ts, occupancy, traffic_condition_nearby=label, **overrides
        )

    spike = make_8am_reading(4, 65535)
    correction = make_8am_reading(4, 50, received_at=march(5))
    readings = [
        spike,
        spike,
        correction,
        make_8am_reading(5, 50, "jam"),
        make_8am_reading(6, -50),
    ]
    data_dir = write_tables(
        tmp_path, lot_readings=[*readings, make_reading(None, None)]
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(queries.demand_price_repaired(spark, data_dir))
    ] == [
        pytest.approx((3, 20, 1, 10.06)),
        pytest.approx((0, None, 1, 10.06)),
        pytest.approx((1, 9.96, 0, None)),
    ]


@pytest.mark.parametrize(
    "model, hidden, keys",
    [
        (
            forecast.utilization_forecast,
            "utilization",
            ["lot_id", "hour_start", "forecast"],
        ),
        (traffic.traffic_imputation, "traffic", ["lot_id", "ts", "predicted"]),
    ],
)
def test_predictions_ignore_holdout_labels_and_partitioning(
    spark, sample_dir, model, hidden, keys
):
    readings = inputs.load_clean_readings(spark, sample_dir)
    is_train = col("ts") < lit(str(get_cutoff(clean_rows(sample_dir)))).cast(
        "timestamp_ntz"
    )
    altered = readings.withColumn(hidden, when(is_train, col(hidden)).otherwise(1))
    assert collect_sorted_rows(
        model(altered.repartition(5)), *keys
    ) == collect_sorted_rows(model(readings), *keys)


def test_congestion_risk_does_not_leak_future_data(spark, sample_dir):
    readings = inputs.load_clean_readings(spark, sample_dir)
    noon = get_cutoff(clean_rows(sample_dir)) + timedelta(days=2, hours=12)
    is_past = col("ts") <= lit(str(noon)).cast("timestamp_ntz")
    altered = readings.withColumn(
        "utilization", when(is_past, col("utilization")).otherwise(1)
    )
    before, after = (
        collect_sorted_rows(
            congestion.predict_congestion_risk(df).where(is_past),
            "lot_id",
            "ts",
            "risk",
        )
        for df in (readings, altered.repartition(5))
    )
    assert before and before == after


def test_segments_include_lot_utilization_profiles(spark, any_dir):
    pdf = clean_rows(any_dir)
    lot_means = pdf.groupby("lot_id").utilization.mean()
    result = to_sorted_pandas(queries.lot_segments(spark, any_dir), "lot_id")
    for period, hours in PERIODS.items():
        means = pdf[pdf.ts.dt.hour.between(*hours)].groupby("lot_id").utilization.mean()
        np.testing.assert_allclose(
            result[period], means.reindex(lot_means.index).fillna(lot_means)
        )
    assert set(result.segment) == {0, 1, 2, 3}


def test_clustering_assigns_nearest_centroid_regardless_of_partitioning(spark):
    points = np.random.default_rng(1).random((400, 4))
    profiles = make_df(
        spark, PROFILES_SCHEMA, [(f"{i:03}", *point) for i, point in enumerate(points)]
    )
    labels = to_sorted_pandas(lot_segments(profiles), "lot_id").segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    assert list(
        to_sorted_pandas(lot_segments(profiles.repartition(3)), "lot_id").segment
    ) == list(labels)


@pytest.mark.parametrize("levels", [[0.1], [0.1, 0.7, 0.3], [0.0, 0.1, 0.1001, 1.0]])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, levels):
    rows = [
        (f"{level} {index}", *[level] * 4) for level in levels for index in range(7)
    ]
    segments = collect_sorted_rows(
        lot_segments(make_df(spark, PROFILES_SCHEMA, rows)), "segment", "morning"
    )
    assert set(segments) == set(enumerate(sorted(levels)))


def test_policy_reaches_target_utilization_in_synthetic_market(spark):
    base_utilization = {8: 0.22, 12: 0.55, 17: 0.93}
    capacity = 10_000

    def simulate_utilization(hour: int, rate: float) -> float:
        return base_utilization[hour] * (rate / 10) ** -0.8

    def simulate_occupancy(hour: int, rate: float) -> int:
        return int(capacity * simulate_utilization(hour, rate))

    lots = [f"lot {index}" for index in range(40)]
    rates = {day: (9.5, 10, 10.5)[day % 3] for day in range(1, 31)}
    readings = [
        make_reading(
            lot,
            march(day, f"{hour:02}:00"),
            simulate_occupancy(hour, rate),
            capacity=capacity,
        )
        for lot in lots
        for day, rate in rates.items()
        for hour in base_utilization
    ]
    rate_rows = [(lot, march(day), rate) for lot in lots for day, rate in rates.items()]
    rate_rows += [("rival", march(1), 14), ("lot 1", march(2, "12:00"), 1000)]
    lot_rows = [(lot, "Town", None, index, 0) for index, lot in enumerate(lots)]
    policy = build_price_policy(
        make_clean_df(spark, [*readings, make_reading("unlisted", march(1, "12:00"))]),
        make_df(
            spark,
            "posted_rates",
            [(rate_id, *row) for rate_id, row in enumerate(rate_rows)],
        ),
        make_df(spark, "lots", [*lot_rows, ("rival", "Town", None, 0, 0.001)]),
    )
    prices = {(row.lot_id, row.hour_of_day): row.price for row in policy.collect()}

    assert simulate_utilization(8, prices["lot 1", 8]) == pytest.approx(0.31, abs=0.01)
    assert simulate_utilization(17, prices["lot 1", 17]) == pytest.approx(
        0.88, abs=0.02
    )
    assert prices["lot 1", 12] == prices["unlisted", 12] == 10
    assert prices["lot 0", 12] == 11


def test_policy_prices_every_lot_and_hour_within_bounds(spark, any_dir):
    pdf = clean_rows(any_dir)
    policy = to_sorted_pandas(
        queries.learned_price_policy(spark, any_dir), "lot_id", "hour_of_day"
    )
    lot_hours = sorted(set(zip(pdf.lot_id, pdf.ts.dt.hour)))
    assert list(zip(policy.lot_id, policy.hour_of_day)) == lot_hours
    with_rate = policy[policy.posted_rate.notna()]
    without_rate = policy[policy.posted_rate.isna()]
    ratios = with_rate.price / with_rate.posted_rate
    assert (
        ratios.between(0.5, 2).all()
        and ratios[with_rate.is_bounded].isin([0.5, 2]).all()
    )
    assert (
        without_rate.expected_utilization.isna().all()
        and not without_rate.is_bounded.any()
    )
    observed_lots = set(run_sql_definition("sightings", any_dir)["lot_id"].to_pylist())
    assert (
        set(with_rate.lot_id) <= observed_lots
        and not set(without_rate.lot_id) & observed_lots
    )


def test_response_model_is_evaluated_on_holdout_week(spark, tmp_path):
    def simulate_occupancy(rate: float) -> int:
        return round(5000 * (rate / 10) ** -0.5)

    lots = [f"lot {index}" for index in range(60)]
    rates = (8, 10, 12.5)
    rate_rows = [
        (lot, march(day, "12:00"), rates[day % 3])
        for lot in lots
        for day in range(1, 31)
    ]
    # Use implausible readings in the holdout week so that leakage into training is detectable.
    readings = [
        make_reading(
            lot, ts, simulate_occupancy(rate) if ts.day < 24 else 1, capacity=10_000
        )
        for lot, ts, rate in rate_rows
    ]
    trial_grid = [
        (march(day, "12:00"), rate) for day in (23, 24, 30) for rate in (5, 20)
    ]
    data_dir = write_tables(
        tmp_path,
        lot_readings=readings,
        lots=[(lot, "Town") for lot in lots],
        posted_rates=[(rate_id, *row) for rate_id, row in enumerate(rate_rows)],
        price_trials=[
            (trial_id, "lot 1", hour, 0, rate, simulate_occupancy(rate), 10_000)
            for trial_id, (hour, rate) in enumerate(trial_grid)
        ],
    )
    scores = to_sorted_pandas(
        queries.price_response_check(spark, data_dir), "tried_rate"
    )
    assert scores.trials.tolist() == [2, 2] and (scores.model_error < 0.005).all()
    assert scores.no_response_error.tolist() == pytest.approx([0.207, 0.146], abs=0.005)


def test_trial_policy_generalizes_to_lots_without_trials(spark, tmp_path):
    base_occupancy = {8: 16, 12: 60, 17: 100}
    readings = [
        make_reading(lot, march(1, f"{hour:02}:00"), occupancy)
        for lot in ("tried", "untried")
        for hour, occupancy in [*base_occupancy.items(), (22, 40)]
    ]

    def simulate_occupancy(day: int, hour: int, rate: float) -> float:
        # Invert the price response in the holdout week so that leakage into training is detectable.
        demand = 170 if hour == 17 else base_occupancy[hour]
        return round(demand * (10 / rate if day < 3 else rate / 10))

    trial_grid = [
        (d, h, r)
        for d in range(1, 10)
        for h in base_occupancy
        for r in (5, 7, 10, 14, 20)
    ]
    trials = [
        (
            trial_id,
            "tried",
            march(day, f"{hour:02}:00"),
            0,
            rate,
            simulate_occupancy(day, hour, rate),
            100,
        )
        for trial_id, (day, hour, rate) in enumerate(trial_grid)
    ]
    data_dir = write_tables(tmp_path, lot_readings=readings, price_trials=trials)
    policy = queries.trial_price_policy(spark, data_dir).where("lot_id = 'untried'")
    actual = collect_sorted_rows(policy, "hour_of_day", "price", "trials")
    assert actual == [(8, 5, 2), (12, 10, 2), (17, 20, 2), (22, 10, 0)]
