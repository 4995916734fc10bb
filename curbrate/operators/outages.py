"""Feed outage analysis: the latency and completeness trade-off of flushing on an idle timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    when,
)

from curbrate.functions import clock
from curbrate.operators.features import conform_lines
from curbrate.workspace import materialize


def evaluate_flush_tradeoff(
    lines: DataFrame, idle_timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute when each day's price can be published, given feed `lines` with `received_at`.

    `closed_at` is the first arrival of a line for a later day. `flushed_at` is the earliest time
    before that, if any, when the day had data, had ended, and the feed had been idle for
    `idle_timeout`. Of the day's `lines`, `late_lines` arrived after `closed_at`. `flushed_out`
    counts those that were on time but arrived after `flushed_at`, which an early flush would drop.
    """
    arrivals = conform_lines(lines).select(
        "received_at", clock.day_end(col("ts")).alias("t")
    )
    arrivals = materialize(arrivals, "arrivals")
    timestamped = arrivals.filter(isnotnull("t"))
    received_at = col("received_at")
    later_days = Window.orderBy(desc("t")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        timestamped.groupBy("t")
        .agg(F.min(received_at).alias("first"))
        .select(
            "t",
            F.min("first").over(later_days).alias("closed_at"),
            greatest("t", "first").alias("moment"),
        )
    )

    # A running minimum in reverse time order finds the first idle period ending after a day is due.
    desc_window = Window.orderBy(desc("moment"), asc_nulls_first("idle_from"))
    idle_from = F.min("idle_from").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_before_close = isnull("closed_at") | (col("idle_at") < col("closed_at"))
    closing_times = (
        days.unionByName(
            _find_idle_periods(arrivals, idle_timeout), allowMissingColumns=True
        )
        .withColumn("idle_at", greatest("moment", idle_from))
        .filter(isnotnull("t"))
        .select(
            "t", "closed_at", when(is_before_close, col("idle_at")).alias("flushed_at")
        )
    )
    late_count = count_if(received_at > col("closed_at"))
    dropped_count = (
        count_if(received_at > coalesce("flushed_at", "closed_at")) - late_count
    )
    # Safe to broadcast: one narrow row per calendar day, under 3.7 million with four-digit years.
    return (
        timestamped.join(broadcast(closing_times), "t")
        .groupBy(*closing_times.columns)
        .agg(
            count("*").alias("lines"),
            late_count.alias("late_lines"),
            dropped_count.alias("flushed_out"),
        )
    )


def _find_idle_periods(arrivals: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Find idle periods, from `idle_from` to the next arrival (`moment`). The last is open-ended.

    No gap within a bucket of width `idle_timeout` can exceed the timeout, so only each bucket's
    first and last arrivals are needed.
    """
    bucket = floor(
        clock.epoch_seconds(col("received_at")) / clock.to_whole_seconds(idle_timeout)
    )
    far_future = expr("TIMESTAMP_NTZ '+99999-01-01 00:00:00'")
    next_arrival = coalesce(lead("first").over(Window.orderBy("first")), far_future)
    return (
        arrivals.groupBy(bucket)
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .select(
            (col("last") + idle_timeout).alias("idle_from"),
            next_arrival.alias("moment"),
        )
        .filter("idle_from < moment")
    )
