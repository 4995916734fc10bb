"""Estimate the elasticity of utilization with respect to the posted rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, ln, try_divide, var_pop

from curbrate.functions.clock import epoch_day
from curbrate.operators.competition import latest_rate_observation, filter_valid_rates
from curbrate.operators.skew import hint_shuffle_join
from curbrate.operators.usage import get_lot_towns


def get_daily_rates(posted_rates: DataFrame) -> DataFrame:
    """Return the latest valid `rate` for each lot and `day`."""
    return (
        filter_valid_rates(posted_rates)
        .groupBy(epoch_day(col("observed_at")).alias("day"), "lot_id")
        .agg(latest_rate_observation()["hourly_rate"].alias("rate"))
    )


def compute_lot_response_stats(
    readings: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Compute log-log regression statistics for each lot whose daily rate varies.

    `variation` is the centered sum of squares of the log rate over the lot's `lot_days`, and
    `covariation` is its centered cross-product sum with log utilization. For any set of lots, total
    `covariation` over total `variation` is the pooled slope with a fixed effect per lot.
    """
    log_rate = ln("rate")
    log_utilization = ln("utilization")
    day_count = count("*")
    return (
        readings.groupBy(epoch_day(col("ts")).alias("day"), "lot_id")
        .agg(avg("utilization").alias("utilization"))
        .filter(col("utilization") > 0)
        .join(hint_shuffle_join(daily_rates), ["day", "lot_id"])
        .groupBy("lot_id")
        .agg(
            day_count.alias("lot_days"),
            (var_pop(log_rate) * day_count).alias("variation"),
            (covar_pop(log_rate, log_utilization) * day_count).alias("covariation"),
            (F.min(log_rate) < F.max(log_rate)).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def estimate_town_elasticities(response_stats: DataFrame, lots: DataFrame) -> DataFrame:
    """Estimate each town's elasticity: the percent change in utilization per 1% rate increase."""
    return (
        response_stats.join(hint_shuffle_join(get_lot_towns(lots)), "lot_id")
        .groupBy("town")
        .agg(
            count("*").alias("lot_count"),
            F.sum("lot_days").alias("lot_days"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
