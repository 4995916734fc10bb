"""Choose prices per lot and hour from randomized trial results, with no assumed elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    struct,
    zeroifnull,
)

from curbrate.models.policy import fit_response_model_before, predict_utilization
from curbrate.models.training import get_holdout_start
from curbrate.operators.cleaning import CONGESTION_THRESHOLD, UNDERUSE_THRESHOLD
from curbrate.operators.skew import hint_shuffle_join
from curbrate.rules import DemandRule

_DEMAND_BANDS = 10
# Pseudo-count of trials used to smooth each context toward its demand band's overall result.
_PRIOR_TRIALS = 20


def fit_trial_policy(
    readings: DataFrame, posted_rates: DataFrame, lots: DataFrame, trials: DataFrame
) -> DataFrame:
    """Select the tested rate most likely to keep utilization healthy for each lot and hour of day.

    An hour is healthy if it is neither underused nor congested. Trials are pooled by context (the
    `situation` column): typical demand, and whether competitors are cheaper, more expensive or
    absent. This lets results generalize to lots without trials. `healthy_chance` is the estimated
    probability for the selected `price`, and `trials` is its sample size. Contexts with no trials
    fall back to the base price.

    The last week of trials (from `filter_valid_trials`) and of all other inputs is held out for
    evaluation.
    """
    cutoff = get_holdout_start(trials, "hour_start")
    base_price = lit(DemandRule.base_price)
    demand = coalesce(predict_utilization(base_price), "utilization")
    context = struct(
        floor(F.round(demand * _DEMAND_BANDS, 9)).alias("demand"),
        (F.round(col("rival_rate") - col("posted_rate"), 9) > 0).alias(
            "has_dearer_rivals"
        ),
    )
    hourly_contexts = fit_response_model_before(
        cutoff, readings, posted_rates, lots
    ).select("lot_id", "hour_of_day", context.alias("situation"))

    is_healthy = (col("utilization") >= UNDERUSE_THRESHOLD) & (
        col("utilization") < CONGESTION_THRESHOLD
    )
    band_window = Window.partitionBy("situation.demand", "price")
    prior = (F.sum("healthy").over(band_window) + 1) / (
        F.sum("trials").over(band_window) + 2
    )
    healthy_prob = (col("healthy") + prior * _PRIOR_TRIALS) / (
        col("trials") + _PRIOR_TRIALS
    )
    ranking_key = struct(
        "healthy_chance", -F.abs(col("price") - base_price), "price", "trials"
    )
    best_prices = (
        trials.filter(col("hour_start") < cutoff)
        .groupBy("lot_id", hour("hour_start").alias("hour_of_day"), "tried_rate")
        .agg(count("*").alias("trials"), count_if(is_healthy).alias("healthy"))
        .join(hint_shuffle_join(hourly_contexts), ["lot_id", "hour_of_day"])
        .groupBy("situation", col("tried_rate").alias("price"))
        .agg(F.sum("trials").alias("trials"), F.sum("healthy").alias("healthy"))
        .withColumn("healthy_chance", healthy_prob)
        .groupBy("situation")
        .agg(F.max(ranking_key).alias("best"))
    )
    # Small enough to broadcast: one row per context, and three contexts per demand band.
    return hourly_contexts.join(broadcast(best_prices), "situation", "left").select(
        "lot_id",
        "hour_of_day",
        coalesce("best.price", base_price).alias("price"),
        "best.healthy_chance",
        zeroifnull("best.trials").alias("trials"),
    )
