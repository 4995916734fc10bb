"""Detect clock skew from sensors that run ahead of the collector.

A stream's watermark is the maximum event time seen so far. A single future-dated reading therefore
closes every lot's daily windows early, and all readings until that time are dropped as late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from curbrate.functions import clock
from curbrate.operators.features import filter_complete_lot_readings
from curbrate.workspace import materialize

MAX_CLOCK_SKEW = timedelta(minutes=1)


def is_future_dated(ts: Column, max_lead: timedelta = MAX_CLOCK_SKEW) -> Column:
    """Return whether `ts` is more than `max_lead` after `received_at`; false if either is null."""
    if max_lead < timedelta(0):
        raise ValueError("max_lead must not be negative")
    return coalesce(ts > col("received_at") + max_lead, lit(False))


def measure_clock_skew_impact(
    features: DataFrame, max_lead: timedelta = MAX_CLOCK_SKEW
) -> DataFrame:
    """Measure, per `batch_no`, how clock skew affects a daily price stream with no watermark delay.

    `readings` counts the batch's complete lot readings and `ahead_readings` the future-dated ones.
    `stream_time` is the watermark applied to the batch, and `late_readings` counts readings for
    days it has closed. `guarded_time` is the watermark excluding future-dated readings, and
    `saved_readings` counts the late readings it would accept that are not themselves future-dated.
    """
    is_ahead = col("ahead")
    ts = col("ts")
    count = col("count")
    daily_counts = (
        filter_complete_lot_readings(features)
        .groupBy(
            "batch_no",
            clock.day_end(ts).alias("t"),
            is_future_dated(ts, max_lead).alias("ahead"),
        )
        .agg(F.count("*").alias("count"), F.max(ts).alias("ts"))
    )
    daily_counts = materialize(daily_counts, "delivered-days")
    # This unpartitioned window processes only one row per batch.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = daily_counts.groupBy("batch_no").agg(
        F.max(F.max(ts)).over(prior_batches).alias("stream_time"),
        F.max(F.max(when(~is_ahead, ts))).over(prior_batches).alias("guarded_time"),
    )

    def is_late(watermark_col: str) -> Column:
        return coalesce(col("t") <= col(watermark_col), lit(False))

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    is_recoverable = ~is_ahead & is_late("stream_time") & ~is_late("guarded_time")
    return (
        daily_counts.join(watermarks, "batch_no")
        .groupBy(*watermarks.columns)
        .agg(
            F.sum(count).alias("readings"),
            count_readings_if(is_ahead).alias("ahead_readings"),
            count_readings_if(is_late("stream_time")).alias("late_readings"),
            count_readings_if(is_recoverable).alias("saved_readings"),
        )
    )
