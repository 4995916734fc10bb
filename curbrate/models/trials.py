"""Off-policy evaluation of pricing models using randomised price trials.

In each trial, a section of a lot charged an independently drawn random rate for an hour. Trials
whose rate matches a model's quote therefore give an unbiased estimate of that model's effect.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    when,
)

from curbrate.functions import clock
from curbrate.functions.pricing import clamp
from curbrate.operators.cleaning import (
    CONGESTION_THRESHOLD,
    UNDERUSE_THRESHOLD,
    utilization,
)
from curbrate.operators.skew import hint_shuffle_join
from curbrate.rules import DemandRule

# The hourly rates that trials draw from.
TRIAL_RATES = (5.0, 7.0, 10.0, 14.0, 20.0)
# Below this total weight, no trial is close enough to a model's quotes to support an estimate.
_MIN_WEIGHT = 0.001
_TIMESTAMPED_MODELS = ("linear", "demand", "competitor")


def filter_valid_trials(trials: DataFrame) -> DataFrame:
    """Return distinct trials with a lot, an hour, a listed rate and a plausible `utilization`."""
    return (
        trials.dropna(subset=["lot_id", "hour_start"])
        .filter(col("tried_rate").isin(*TRIAL_RATES))
        .filter((col("occupancy") >= 0) & (col("capacity") > 0))
        .withColumn("utilization", utilization())
        .select("trial_id", "lot_id", "hour_start", "tried_rate", "utilization")
        .distinct()
    )


def evaluate_models(
    trials: DataFrame,
    running_prices: DataFrame,
    adjusted_prices: DataFrame,
    lots: DataFrame,
    base_price: float = DemandRule.base_price,
) -> DataFrame:
    """Estimate utilization, underuse and congestion per `model` and `town`.

    Args:
        trials: Output of `filter_valid_trials`.
        running_prices: Output of `compute_running_prices` for readings with a lot and a timestamp.
            Provides the `linear` model.
        adjusted_prices: Output of `competitor_prices`. Provides the `demand` and `competitor`
            models.
        lots: The lot register. Unregistered lots are grouped under a null town.
        base_price: The `flat` model's quote, and the other models' default until a lot has a price.
    """
    utilization_col = col("utilization")
    metrics = {
        "mean_utilization": utilization_col,
        "underused_share": (utilization_col < UNDERUSE_THRESHOLD).cast("int"),
        "congested_share": (utilization_col >= CONGESTION_THRESHOLD).cast("int"),
    }
    hourly = trials.groupBy("lot_id", col("hour_start").alias("ts"), "tried_rate").agg(
        count("*").alias("trials"),
        *(F.sum(value).alias(n) for n, value in metrics.items()),
    )
    quotes = (
        _with_quotes(hourly, running_prices, adjusted_prices)
        .fillna(float(base_price), _TIMESTAMPED_MODELS)
        .withColumn("flat", lit(float(base_price)))
        .join(hint_shuffle_join(lots.select("lot_id", "town")), "lot_id", "left")
        .unpivot(
            ["town", *hourly.columns], ["flat", *_TIMESTAMPED_MODELS], "model", "quote"
        )
        .withColumn("nearness", _interpolation_weight(col("quote"), col("tried_rate")))
    )
    weight = F.sum(col("nearness") * col("trials"))
    return quotes.groupBy("model", "town").agg(
        F.sum("trials").alias("trials"),
        (F.sum(col("quote") * col("trials")) / F.sum("trials")).alias("mean_quote"),
        weight.alias("weight"),
        *(
            when(weight >= _MIN_WEIGHT, F.sum(col("nearness") * col(n)) / weight).alias(
                n
            )
            for n in metrics
        ),
    )


def _with_quotes(
    hourly: DataFrame, running_prices: DataFrame, adjusted_prices: DataFrame
) -> DataFrame:
    """As-of join each timestamped model's latest price at or before `ts`, if any.

    Running prices are forward-filled within each lot-day. Only the closing price is carried across
    days, so no window partition holds more than one day of a busy lot's running prices.
    """

    def forward_fill(name: str, *keys: Column | str) -> Column:
        window = Window.partitionBy(*keys).orderBy("ts", asc_nulls_first("trials"))
        return last(name, True).over(window.rowsBetween(Window.unboundedPreceding, 0))

    intraday = running_prices.groupBy("lot_id", "ts").agg(
        max_by("price", "seq").alias("today")
    )
    day = clock.day_end(col("ts"))
    last_priced_at = F.max(when(isnull("trials"), col("ts")))
    is_closing = col("ts") == last_priced_at.over(Window.partitionBy(day, "lot_id"))
    daily = adjusted_prices.select("lot_id", "t", "own_price", "price")
    return (
        hourly.unionByName(intraday, allowMissingColumns=True)
        .withColumns(
            {"linear": forward_fill("today", day, "lot_id"), "is_closing": is_closing}
        )
        .filter(isnotnull("trials") | col("is_closing"))
        .unionByName(
            daily.toDF("lot_id", "ts", "demand", "competitor"), allowMissingColumns=True
        )
        .withColumns(
            {name: forward_fill(name, "lot_id") for name in _TIMESTAMPED_MODELS}
        )
        .filter(isnotnull("trials"))
    )


def _interpolation_weight(quote: Column, rate: Column) -> Column:
    """Return 1 if `quote` equals `rate`, decreasing linearly to 0 at the adjacent trial rates."""
    quote_index = sum(
        clamp((quote - a) / (b - a), 0.0, 1.0) for a, b in pairwise(TRIAL_RATES)
    )
    rate_index = array_position(lit(list(TRIAL_RATES)), rate) - 1
    return greatest(1 - F.abs(quote_index - rate_index), lit(0.0))
