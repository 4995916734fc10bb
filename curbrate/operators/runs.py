"""Run detection (gaps and islands) over consecutive clean readings."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, struct, when

from curbrate.functions.clock import epoch_day
from curbrate.operators.cleaning import CONGESTION_THRESHOLD


def find_runs(
    readings: DataFrame,
    value: Column,
    keep: Column | None = None,
    max_gap: timedelta | None = None,
    peak_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find each lot's maximal runs of consecutive readings with the same non-null `value`.

    Each run has `lot_id`, `value`, `first_ts`, `last_ts`, `readings`, the `previous_value` before
    it and the `next_ts` after it. `peak_columns` maps output names to columns to take the maximum
    of. A gap longer than `max_gap` ends a run, and `keep` filters the completed runs.

    Runs are first found within each lot-day. Only those at a day boundary, at most two per day,
    are then merged across the lot, so no task ever holds all of a lot's readings.
    """
    peak_columns = peak_columns or {}
    keep = lit(True) if keep is None else keep
    segments = readings.select(
        "lot_id",
        value.alias("value"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("readings"),
        lit(None).alias("previous_value"),
        lit(None).alias("next_ts"),
        *(col(source).alias(name) for name, source in peak_columns.items()),
    )
    day = epoch_day(col("first_ts"))
    is_interior = col("previous_value").isNotNull() & col("next_ts").isNotNull()
    daily_runs = _merge_adjacent_runs(
        segments, day, max_gap, list(peak_columns)
    ).filter(~is_interior | keep)
    return _merge_adjacent_runs(
        daily_runs, when(is_interior, day), max_gap, list(peak_columns)
    ).filter(keep)


def _merge_adjacent_runs(
    segments: DataFrame,
    scope: Column,
    max_gap: timedelta | None,
    peak_columns: list[str],
) -> DataFrame:
    """Merge adjacent segments of the same run within each lot and scope.

    A null `previous_value` or `next_ts` marks a boundary whose neighbour is not yet known.
    Each run is emitted from its last segment, as a `groupBy` would hold state for nearly every one.
    """
    window = Window.partitionBy("scope", "lot_id").orderBy("first_ts")
    previous_value = lag("value").over(window)
    continues_run = col("previous_value").isNull() & previous_value.eqNullSafe(
        col("value")
    )
    if max_gap is not None:
        continues_run &= col("first_ts") <= lag("last_ts").over(window) + max_gap
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    readings_before = (col("reached") - col("readings")).alias("before")
    run_start = when(
        col("starts"), struct("first_ts", "previous_value", readings_before)
    )

    def max_within_run(name: str) -> Column:
        # Structs compare by run start time first, so the running maximum resets with each run.
        return F.max(struct("opening.first_ts", name)).over(running_window)[name]

    return (
        segments.withColumn("scope", scope)
        .withColumns(
            {
                "starts": ~continues_run | lag("first_ts").over(window).isNull(),
                "previous_value": coalesce("previous_value", previous_value),
                "next_ts": coalesce("next_ts", lead("first_ts").over(window)),
                "reached": F.sum("readings").over(running_window),
            }
        )
        .withColumns(
            {
                "opening": last(run_start, ignorenulls=True).over(running_window),
                "ends": lead("starts", default=True).over(window),
            }
        )
        .select(
            "lot_id",
            "value",
            "opening.first_ts",
            "last_ts",
            (col("reached") - col("opening.before")).alias("readings"),
            "opening.previous_value",
            "next_ts",
            *(max_within_run(name).alias(name) for name in peak_columns),
            "ends",
        )
        .filter("ends")
        .drop("ends")
    )


def stuck_sensors(
    readings: DataFrame,
    min_readings: int = 5,
    min_duration: timedelta = timedelta(hours=4),
) -> DataFrame:
    """Find runs of constant occupancy spanning at least `min_duration` and `min_readings`."""
    meets_duration = col("first_ts") + min_duration <= col("last_ts")
    stuck_runs = find_runs(
        readings,
        col("occupancy"),
        keep=meets_duration & (col("readings") >= min_readings),
    )
    occupancy = col("value").alias("occupancy")
    return stuck_runs.select("lot_id", "first_ts", "last_ts", occupancy, "readings")


def capacity_history(readings: DataFrame) -> DataFrame:
    """Build each lot's SCD Type 2 capacity history: contiguous periods, the last open-ended."""
    return find_runs(readings, col("capacity")).select(
        "lot_id",
        col("first_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        col("value").alias("capacity"),
        col("previous_value").alias("previous_capacity"),
        "readings",
    )


def congestion_episodes(
    readings: DataFrame,
    threshold: float = CONGESTION_THRESHOLD,
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find continuous periods in which a lot's utilization was at least `threshold`."""
    peak_columns = {"peak_utilization": "utilization", "peak_queue": "queue_length"}
    episodes = find_runs(
        readings, col("utilization") >= threshold, col("value"), max_gap, peak_columns
    )
    return episodes.select("lot_id", "first_ts", "last_ts", "readings", *peak_columns)
