"""Validity intervals for clean readings: each lasts until the lot's next one, up to a maximum."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    sequence,
    when,
)

from curbrate.functions import clock
from curbrate.operators.cleaning import CONGESTION_THRESHOLD, UNDERUSE_THRESHOLD

MAX_HOLD = timedelta(hours=2)


def with_next_reading(
    readings: DataFrame, max_gap: timedelta = MAX_HOLD, columns: Sequence[str] = ("ts",)
) -> DataFrame:
    """Add `next_<column>` from the lot's next reading, or null if there is none within `max_gap`.

    The window is partitioned by lot and day. Readings shortly after midnight are replicated into
    the previous day's partition, so that `lead` works across the day boundary.
    """
    ts = col("ts")
    lot_day_window = Window.partitionBy("_day", "lot_id").orderBy("ts")
    is_within_gap = lead(ts).over(lot_day_window) <= ts + max_gap
    days = sequence(clock.epoch_day(ts - max_gap), clock.epoch_day(ts))
    return (
        readings.withColumn("_day", explode(days))
        .withColumns(
            {
                f"next_{c}": when(is_within_gap, lead(c).over(lot_day_window))
                for c in columns
            }
        )
        .filter(col("_day") == clock.epoch_day(ts))
        .drop("_day")
    )


def with_hold_intervals(
    readings: DataFrame, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Add `held_from` (inclusive) and `held_to` (exclusive) in epoch seconds."""
    end = coalesce("next_ts", col("ts") + max_hold)
    interval = {
        "held_from": clock.epoch_seconds(col("ts")),
        "held_to": clock.epoch_seconds(end),
    }
    return with_next_reading(readings, max_hold).withColumns(interval).drop("next_ts")


def compute_daily_utilization(
    readings: DataFrame, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Compute time-weighted utilization and congested and underused seconds per lot and day.

    Intervals that cross midnight are split at the day boundary.
    """
    start = col("held_from")
    end = col("held_to")
    day = col("day")
    seconds = col("seconds")
    utilization = col("utilization")
    days = sequence(floor(start / clock.DAY), floor((end - 1) / clock.DAY))
    overlap = least(end, (day + 1) * clock.DAY) - greatest(start, day * clock.DAY)
    return (
        with_hold_intervals(readings, max_hold)
        .withColumn("day", explode(days))
        .withColumn("seconds", overlap)
        .groupBy("lot_id", date_from_unix_date(day.cast("int")).alias("reading_date"))
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            (F.sum(seconds * utilization) / F.sum(seconds)).alias("mean_utilization"),
            F.sum(seconds * (utilization >= CONGESTION_THRESHOLD).cast("int")).alias(
                "congested_seconds"
            ),
            F.sum(seconds * (utilization < UNDERUSE_THRESHOLD).cast("int")).alias(
                "underused_seconds"
            ),
        )
    )


def occupancy_grid(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=30),
    max_hold: timedelta = MAX_HOLD,
) -> DataFrame:
    """Resample all lots to a common time grid (`mark`), forward-filling for up to `max_hold`."""
    step_seconds = clock.to_whole_seconds(step)
    first_slot = ceil(col("held_from") / step_seconds)
    last_slot = ceil(col("held_to") / step_seconds) - 1
    slot_start = col("slot") * step_seconds
    return (
        with_hold_intervals(readings, max_hold)
        .withColumn(
            "slot",
            explode(when(first_slot <= last_slot, sequence(first_slot, last_slot))),
        )
        .select(
            "lot_id",
            clock.from_epoch_seconds(slot_start).alias("mark"),
            "occupancy",
            "capacity",
            (slot_start - col("held_from")).alias("age_seconds"),
        )
    )
