"""Hourly pricing policy that keeps lot utilization between underuse and congestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log10,
    median,
    stddev_pop,
    when,
)

from curbrate.functions.pricing import clamp
from curbrate.models.elasticity import (
    get_daily_rates,
    compute_lot_response_stats,
    estimate_town_elasticities,
)
from curbrate.models.training import get_holdout_start
from curbrate.operators.cleaning import CONGESTION_THRESHOLD, UNDERUSE_THRESHOLD
from curbrate.operators.competition import with_neighbour_mean
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.skew import (
    find_heavy_keys,
    hint_shuffle_join,
    salted_shuffle_join,
)
from curbrate.operators.usage import get_lot_towns
from curbrate.rules import CompetitionRule, DemandRule
from curbrate.workspace import materialize, scaffolding

# The elasticity commonly assumed for parking, and its weight as a prior in lot-days.
_PRIOR_ELASTICITY = -0.3
_PRIOR_LOT_DAYS = 50
# Upper bound on elasticity: near-zero or positive estimates would produce unrealistic prices.
_WEAKEST_ELASTICITY = -0.05
# The model is unreliable when extrapolating beyond this factor of the posted rate.
_MAX_PRICE_CHANGE_FACTOR = 2.0


def build_price_policy(
    readings: DataFrame,
    posted_rates: DataFrame,
    lots: DataFrame,
    competition: CompetitionRule = CompetitionRule(),
) -> DataFrame:
    """Compute a `price` and its `expected_utilization` for each lot and hour of day.

    Utilization is assumed to scale with `(price / posted_rate) ** elasticity`, with elasticity
    estimated per town. The price moves toward nearby competitors' rates, constrained so that the
    hour is neither underused on quiet days (mean minus one standard deviation) nor congested on
    busy days (mean plus one). If the constraints conflict, avoiding congestion takes priority.
    `is_bounded` flags prices that were clamped to the maximum change from the posted rate.

    A lot's price response can't be estimated without an observed rate. Such lots get the base price
    adjusted toward competitors' rates, with null `posted_rate` and `expected_utilization`.
    """
    rate = col("posted_rate")
    elasticity = col("elasticity")
    mean_utilization = col("utilization")
    stddev = col("deviation")

    def solve_for_price(utilization: Column, target: float) -> Column:
        return rate * F.pow(greatest(utilization, lit(0.0)) / target, -1 / elasticity)

    anchor_price = coalesce(rate, lit(DemandRule.base_price))
    market_price = (
        anchor_price
        + (coalesce("rival_rate", anchor_price) - anchor_price) * competition.pull
    )
    target_price = clamp(
        market_price,
        floor=solve_for_price(mean_utilization + stddev, CONGESTION_THRESHOLD),
        ceiling=solve_for_price(mean_utilization - stddev, UNDERUSE_THRESHOLD),
    )
    bounded_price = clamp(
        target_price, rate / _MAX_PRICE_CHANGE_FACTOR, rate * _MAX_PRICE_CHANGE_FACTOR
    )
    model = _fit_response_model(readings, posted_rates, lots, competition.radius_m)
    return model.withColumn(
        "price", when(rate.isNull(), market_price).otherwise(bounded_price)
    ).select(
        "lot_id",
        "hour_of_day",
        "readings",
        "utilization",
        "posted_rate",
        "rival_rate",
        "elasticity",
        "price",
        (rate.isNotNull() & (bounded_price != target_price)).alias("is_bounded"),
        predict_utilization(col("price")).alias("expected_utilization"),
    )


def evaluate_response_model(
    readings: DataFrame, posted_rates: DataFrame, lots: DataFrame, trials: DataFrame
) -> DataFrame:
    """Evaluate the policy's response model per `tried_rate` on the last week of `trials`.

    `trials` is the output of `filter_valid_trials`. Training excludes all trials, as well as the
    holdout week's readings and posted rates. `model_error` is the mean absolute error in
    utilization, and `no_response_error` is the same metric for a baseline that ignores rates.
    """
    cutoff = get_holdout_start(trials, "hour_start")
    model = fit_response_model_before(cutoff, readings, posted_rates, lots)
    holdout_df = trials.filter(col("hour_start") >= cutoff).withColumnRenamed(
        "utilization", "seen"
    )
    scored_df = salted_shuffle_join(
        holdout_df.withColumn("hour_of_day", hour("hour_start")),
        model.filter(isnotnull("posted_rate")),
        ["lot_id", "hour_of_day"],
        heavy=find_heavy_keys(holdout_df, "lot_id"),
        spread_by=["trial_id"],
    )
    expected = predict_utilization(col("tried_rate"))
    return scored_df.groupBy("tried_rate").agg(
        count("*").alias("trials"),
        avg("seen").alias("utilization"),
        avg(expected).alias("expected_utilization"),
        avg(F.abs(expected - col("seen"))).alias("model_error"),
        avg(F.abs(col("utilization") - col("seen"))).alias("no_response_error"),
    )


def fit_response_model_before(
    cutoff: Column, readings: DataFrame, posted_rates: DataFrame, lots: DataFrame
) -> DataFrame:
    """Fit the response model for each lot and hour on readings and rates before `cutoff`."""
    return _fit_response_model(
        readings.filter(col("ts") < cutoff),
        posted_rates.filter(col("observed_at") < cutoff),
        lots,
        CompetitionRule.radius_m,
    )


def _fit_response_model(
    readings: DataFrame, posted_rates: DataFrame, lots: DataFrame, radius_m: float
) -> DataFrame:
    """Compute utilization mean and stddev per lot and hour of day, joined with market features."""
    with scaffolding(readings.sparkSession, "response-model") as persist_result:
        readings = materialize(
            readings.select("lot_id", "ts", "utilization"), "utilization"
        )
        hourly_stats = readings.groupBy("lot_id", hour("ts").alias("hour_of_day")).agg(
            count("*").alias("readings"),
            avg("utilization").alias("utilization"),
            stddev_pop("utilization").alias("deviation"),
        )
        market_features = hint_shuffle_join(
            _compute_lot_market_features(readings, posted_rates, lots, radius_m)
        )
        return persist_result(
            hourly_stats.join(market_features, "lot_id", "left").fillna(
                {"elasticity": _PRIOR_ELASTICITY}
            )
        )


def predict_utilization(price: Column) -> Column:
    """Predict utilization at `price` for a response model row, or null if it has no posted rate."""
    predicted = col("utilization") * F.pow(
        price / col("posted_rate"), col("elasticity")
    )
    return when(predicted > 1, 1.0).otherwise(predicted)


def _compute_lot_market_features(
    readings: DataFrame, posted_rates: DataFrame, lots: DataFrame, radius_m: float
) -> DataFrame:
    """Compute each lot's median `posted_rate`, mean nearby `rival_rate` and `elasticity`."""
    median_rate = median("rate").over(Window.partitionBy("lot_id"))
    rates = get_daily_rates(posted_rates).withColumn("posted_rate", median_rate)
    # Drop outliers: a rate 10x off the lot's median is a decimal point error, not an experiment.
    plausible_rates = rates.filter(F.abs(log10(col("rate") / col("posted_rate"))) < 1)

    lot_days = col("lot_days")
    weighted_sum = col("elasticity") * lot_days + _PRIOR_ELASTICITY * _PRIOR_LOT_DAYS
    elasticity = least(
        weighted_sum / (lot_days + _PRIOR_LOT_DAYS), lit(_WEAKEST_ELASTICITY)
    )
    lot_towns = get_lot_towns(lots)
    town_elasticities = estimate_town_elasticities(
        compute_lot_response_stats(readings, plausible_rates), lots
    )
    elasticities = salted_shuffle_join(
        lot_towns,
        town_elasticities,
        ["town"],
        heavy=find_heavy_keys(lot_towns, "town"),
        spread_by=["lot_id"],
    ).select("lot_id", elasticity.alias("elasticity"))

    median_rates = lots.select("lot_id").join(
        rates.select("lot_id", "posted_rate").distinct(), "lot_id", "full"
    )
    return (
        with_neighbour_mean(
            median_rates, "posted_rate", Neighbourhoods.of(lots, radius_m)
        )
        .select("lot_id", "posted_rate", col("competitor_mean").alias("rival_rate"))
        .join(hint_shuffle_join(elasticities), "lot_id", "left")
    )
