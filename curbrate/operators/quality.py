"""Data quality reports on readings, intended for sensor operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hour,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from curbrate.functions import clock
from curbrate.operators.features import filter_complete_lot_readings
from curbrate.operators.medians import with_median
from curbrate.operators.projection import computed_once


def with_rejection_reasons(features: DataFrame) -> DataFrame:
    """Add `reasons`, the failed checks that exclude a reading from per-lot pricing (empty if none)."""
    has_time_text = (
        col("last_updated_date").isNotNull() & col("last_updated_time").isNotNull()
    )
    checks = {
        "no_lot": isnull("lot_id"),
        "no_time": ~has_time_text,
        "bad_time": has_time_text & isnull("ts"),
        "no_occupancy": isnull("occupancy"),
        "no_capacity": isnull("capacity"),
        "no_queue": isnull("queue_length"),
        "no_special_day": isnull("is_special_day"),
        "bad_traffic": isnull("traffic"),
        "bad_vehicle": isnull("vehicle_weight"),
    }
    reasons = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    return computed_once(features, "reasons", reasons)


def find_unmapped_labels(features: DataFrame) -> DataFrame:
    """Report labels with no encoding, with reading and lot counts and first and last arrivals."""

    def if_unmapped(field: str, label_col: str, encoded_col: str) -> Column:
        entry = struct(lit(field).alias("field"), col(label_col).alias("label"))
        return when(isnull(encoded_col), entry)

    labels = array(
        if_unmapped("traffic", "traffic_condition_nearby", "traffic"),
        if_unmapped("vehicle", "vehicle_type", "vehicle_weight"),
    )
    return (
        features.select("lot_id", "received_at", inline(labels))
        .filter(col("field").isNotNull())
        .groupBy("field", "label")
        .agg(
            count("*").alias("readings"),
            count_distinct("lot_id").alias("lot_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def reconcile_lot_register(features: DataFrame, lots: DataFrame) -> DataFrame:
    """Return a reconciliation `status` for every lot in the readings or the lot register."""
    reporting_lots = (
        features.filter(col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(count("*").alias("sent"), F.max("capacity").alias("reported_capacity"))
    )
    listed_lots = lots.select("lot_id", "listed_capacity", lit(True).alias("listed"))
    capacities_match = col("reported_capacity") == col("listed_capacity")
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("sent"), "silent")
        .when(capacities_match.isNull(), "capacity_unknown")
        .when(capacities_match, "ok")
        .otherwise("capacity_differs")
    )
    return reporting_lots.join(listed_lots, "lot_id", "full").select(
        "lot_id",
        zeroifnull("sent").alias("readings"),
        "reported_capacity",
        "listed_capacity",
        status.alias("status"),
    )


def occupancy_anomalies(
    readings: DataFrame, min_score: float = 6.0, min_readings: int = 10
) -> DataFrame:
    """Return clean readings over `min_score` median absolute deviations from their slot's median.

    A slot is a combination of lot, hour of day and weekend flag. Each distinct occupancy in a slot
    is counted and scored once, and the few anomalous values are joined back to the readings.
    """
    slot_keys = ["lot_id", "hour", "weekend"]
    slotted = readings.withColumns(
        {"hour": hour("ts"), "weekend": clock.is_weekend(col("ts"))}
    )
    deviation = F.abs(col("occupancy") - col("median_occupancy"))
    anomalies = (
        slotted.groupBy(*slot_keys, "occupancy")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*slot_keys)))
        .filter(col("size") >= min_readings)
        .transform(with_median, slot_keys, col("occupancy"), "median_occupancy")
        .transform(with_median, slot_keys, deviation, "median_deviation")
        .withColumn("score", deviation / greatest("median_deviation", lit(1.0)))
        .filter(col("score") > min_score)
    )
    return slotted.join(anomalies, [*slot_keys, "occupancy"]).select(
        "lot_id", "ts", "occupancy", "median_occupancy", "median_deviation", "score"
    )


def lateness_tradeoff(
    features: DataFrame, delay_hours: Sequence[int] = (0, 1, 6, 24, 72, 168)
) -> DataFrame:
    """Count the late readings and affected lot-days for each candidate watermark delay.

    A day closes on the first arrival with an event time at or after the day's end plus the delay.
    """
    readings = filter_complete_lot_readings(features).withColumn(
        "day", clock.epoch_day(col("ts"))
    )
    delay_columns = {hours: f"wait_{hours}" for hours in delay_hours}
    # Safe to broadcast: one narrow row per calendar day, under 3.7 million with four-digit years.
    closing_times = broadcast(_compute_closing_times(readings, delay_columns))
    lot_days = (
        readings.join(closing_times, "day")
        .groupBy("lot_id", "day")
        .agg(
            count("*").alias("readings"),
            *(
                count_if(col("received_at") > col(c)).alias(c)
                for c in delay_columns.values()
            ),
        )
    )
    totals = [
        struct(
            lit(hours).alias("delay_hours"),
            zeroifnull(F.sum("readings")).alias("readings"),
            zeroifnull(F.sum(late_col)).alias("late_readings"),
            count_if(col(late_col) > 0).alias("late_lot_days"),
        )
        for hours, late_col in delay_columns.items()
    ]
    return lot_days.agg(array(*totals).alias("totals")).select(inline("totals"))


def _compute_closing_times(
    readings: DataFrame, delay_columns: dict[int, str]
) -> DataFrame:
    """Return the arrival time that closes each `day`, one column per delay (null if still open)."""
    received_at = col("received_at")
    days = readings.groupBy("day").agg(
        F.min(received_at).alias("first_arrival"),
        *(
            F.min(when(hour("ts") >= h % 24, received_at)).alias(name)
            for h, name in delay_columns.items()
        ),
    )
    # Sorting days in descending order turns "any later day" into a running minimum.
    desc_window = Window.orderBy(desc("day"))
    closing_times = []
    for hours, name in delay_columns.items():
        days_ahead = hours // 24 + 1
        cutoff_arrival = F.min(name).over(
            desc_window.rangeBetween(-days_ahead, -days_ahead)
        )
        later_days = desc_window.rangeBetween(
            Window.unboundedPreceding, -days_ahead - 1
        )
        closing_times.append(
            least(cutoff_arrival, F.min("first_arrival").over(later_days)).alias(name)
        )
    return days.select("day", *closing_times)
