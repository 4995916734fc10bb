"""Calibrate each lot's step size so that its mean running price reaches a target."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from curbrate.functions.clock import epoch_day
from curbrate.rules import LinearRule


def calibrate_step_size(
    readings: DataFrame, target: float = 20.0, rule: LinearRule = LinearRule()
) -> DataFrame:
    """Find the smallest `step_size` per lot whose `mean_price` reaches `target`.

    Clean utilization never lowers the price, so the price at reading k with step size s is
    `start + min(headroom, s * load[k])`, where `headroom` is the ceiling minus the start price and
    `load` is the running sum of utilization. Readings below the ceiling always form a prefix, so
    the mean of n readings reaches the target iff

        s * (load[1] + ... + load[k]) + headroom * (n - k) >= n * (target - start)    for every k.

    The smallest such s is a maximum over k, so no search is needed.

    A target at or below the start price gives a step size of zero. The result is capped at
    `rule.step_size`, which is also used for unreachable targets.
    """
    headroom = rule.ceiling_price - rule.start_price
    target_increase = target - rule.start_price
    shortfall = col("n") * target_increase - (col("n") - col("k")) * headroom
    max_step = lit(float(rule.step_size))
    required_step = when(
        shortfall > 0, coalesce(try_divide(shortfall, "area"), max_step)
    )
    step = (
        max_step
        if target_increase > headroom
        else least(zeroifnull(F.max(required_step)), max_step)
    )
    effective_target = lit(float(max(target, rule.start_price)))
    max_mean_price = (
        avg(least(col("load") * max_step, lit(headroom))) + rule.start_price
    )
    return (
        _with_running_sums(readings)
        .groupBy("lot_id")
        .agg(
            count("*").alias("readings"),
            step.alias("step_size"),
            least(max_mean_price, effective_target).alias("mean_price"),
        )
    )


def _with_running_sums(readings: DataFrame) -> DataFrame:
    """Compute each reading's row number `k` of `n` within its lot, plus `load` and `area`.

    `load` is the running sum of utilization and `area` is the running sum of `load`. Both are
    computed per lot-day partition, then offset by the totals of the lot's earlier days.
    """
    start = Window.unboundedPreceding
    day_window = Window.partitionBy("day", "lot_id").orderBy("ts").rowsBetween(start, 0)
    intraday_sums = (
        readings.withColumn("day", epoch_day(col("ts")))
        # The join below would add this filter to one side only, and Spark would then scan twice.
        .filter(isnotnull("day"))
        .withColumns(
            {
                "k": count("*").over(day_window),
                "load": F.sum("utilization").over(day_window),
            }
        )
        .withColumn("area", F.sum("load").over(day_window))
    )

    lot_window = Window.partitionBy("lot_id").orderBy("day")

    def sum_previous_days(value: Column | str) -> Column:
        return zeroifnull(F.sum(value).over(lot_window.rowsBetween(start, -1)))

    day_to_date_area = col("area") + col("k") * col("load_before")
    offsets = (
        intraday_sums.groupBy("day", "lot_id")
        .agg(*(F.max(name).alias(name) for name in ("k", "load", "area")))
        .withColumns(
            {
                "n": F.sum("k").over(
                    lot_window.rowsBetween(start, Window.unboundedFollowing)
                ),
                "k_before": sum_previous_days("k"),
                "load_before": sum_previous_days("load"),
            }
        )
        .withColumn("area_before", sum_previous_days(day_to_date_area))
        .drop("k", "load", "area")
    )
    return intraday_sums.join(offsets, ["day", "lot_id"]).select(
        "lot_id",
        "n",
        (col("k_before") + col("k")).alias("k"),
        (col("load_before") + col("load")).alias("load"),
        (col("area_before") + day_to_date_area).alias("area"),
    )
