"""Lot usage metrics: weekly profiles, special-day uplift, town aggregates and active lot counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    least,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from curbrate.functions.clock import is_weekend
from curbrate.operators.cleaning import clean_readings
from curbrate.operators.features import filter_timestamped_lot_readings
from curbrate.operators.medians import with_median
from curbrate.operators.skew import find_heavy_keys, spread_join

# Approximate quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1_000
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def aggregate_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    count: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each key's exact row count as `count`, and the named quantiles from one sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count), estimates.alias("bands")
    )
    quantile_cols = [
        col("bands")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select(*keys, count, *quantile_cols)


def get_lot_towns(lots: DataFrame) -> DataFrame:
    """Return `lot_id` and `town` for lots with a non-null town."""
    return lots.filter(col("town").isNotNull()).select("lot_id", "town")


def weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each lot's typical demand by weekday (Monday is 1) and hour from clean readings."""
    time_cols = {"day_of_week": weekday("ts") + 1, "hour_of_day": hour("ts")}
    mean_sources = {
        "mean_utilization": "utilization",
        "mean_queue": "queue_length",
        "mean_traffic": "traffic",
    }
    group_keys = ["lot_id", *time_cols]
    partial_aggs = [
        struct(
            F.sum(col(column).cast("double")).alias("sum"),
            F.count(column).alias("count"),
        )
        for column in mean_sources.values()
    ]
    mean_utilization, *other_means = (
        try_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.count")).alias(name)
        for name in mean_sources
    )
    median = F.max("median").alias("median_utilization")
    return (
        readings.withColumns(time_cols)
        .groupBy(*group_keys, "utilization")
        .agg(
            F.count("*").alias("count"),
            *(agg.alias(name) for name, agg in zip(mean_sources, partial_aggs)),
        )
        .transform(with_median, group_keys, col("utilization"), "median")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("readings"), mean_utilization, median, *other_means)
    )


def compute_special_day_uplift(readings: DataFrame) -> DataFrame:
    """Compute each lot's ratio of special-day to ordinary-day utilization over matching hours."""
    means = [
        avg(when(col("is_special_day") == flag, col("utilization"))).alias(name)
        for name, flag in (("special", 1), ("ordinary", 0))
    ]
    return (
        readings.groupBy("lot_id", hour("ts"), is_weekend(col("ts")))
        .agg(*means)
        .dropna(subset=["special", "ordinary"])
        .groupBy("lot_id")
        .agg(
            F.count("*").alias("slots"),
            avg("special").alias("special_utilization"),
            avg("ordinary").alias("ordinary_utilization"),
        )
        .withColumn("uplift", try_divide("special_utilization", "ordinary_utilization"))
    )


def compute_town_peak_load(grid: DataFrame, lots: DataFrame) -> DataFrame:
    """Find the `occupancy_grid` timestamp with the most parked vehicles per town and day."""
    parked = least("occupancy", "capacity")
    load_aggs = {
        "parked": F.sum(parked),
        "free_spaces": F.sum(col("capacity") - parked),
        "lot_count": F.count("*"),
        "full_lots": count_if(col("occupancy") >= col("capacity")),
    }
    peak = min_by(struct("mark", *load_aggs), struct(-col("parked"), "mark"))
    return (
        grid.join(get_lot_towns(lots), "lot_id")
        .groupBy("town", "mark")
        .agg(*(agg.alias(name) for name, agg in load_aggs.items()))
        .groupBy("town", col("mark").cast("date").alias("reading_date"))
        .agg(peak.alias("peak"))
        .select("town", "reading_date", "peak.*")
    )


def utilization_quantiles(features: DataFrame, lots: DataFrame) -> DataFrame:
    """Estimate clean utilization quantiles per town and hour, grouping unknown towns under null."""
    heavy_keys = find_heavy_keys(features, "lot_id")
    readings = spread_join(
        clean_readings(features),
        get_lot_towns(lots),
        ["lot_id"],
        "left",
        heavy=heavy_keys,
        spread_by=["ts"],
    )
    return aggregate_quantiles(
        readings.withColumn("hour_of_day", hour("ts")),
        keys=["town", "hour_of_day"],
        value="utilization",
        count="readings",
        quantiles={"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def build_daily_lot_sketches(features: DataFrame) -> DataFrame:
    """Return each day's reading count and a HyperLogLog sketch of its reporting lots."""
    # Hash the lot ID first: the sketch ignores empty strings, which are valid lot IDs.
    lot_sketch = hll_sketch_agg(xxhash64("lot_id"), _SKETCH_BITS)
    return (
        filter_timestamped_lot_readings(features)
        .groupBy(col("ts").cast("date").alias("reading_date"))
        .agg(F.count("*").alias("readings"), lot_sketch.alias("lots"))
    )


def estimate_active_lots(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct lot counts.

    `sketches` comes from `build_daily_lot_sketches` and may have several rows per day, e.g. one per
    batch. These are merged into one row per calendar day before the windows are applied.
    """
    date_window = Window.orderBy(unix_date("reading_date"))
    frame_starts = {
        "lots_day": 0,
        "lots_week": -6,
        "lots_so_far": Window.unboundedPreceding,
    }
    sketch_union = hll_union_agg("lots")
    estimates = [
        hll_sketch_estimate(
            sketch_union.over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return (
        sketches.groupBy("reading_date")
        .agg(F.sum("readings").alias("readings"), sketch_union.alias("lots"))
        .select("reading_date", "readings", *estimates)
    )
