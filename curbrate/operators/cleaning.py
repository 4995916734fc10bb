"""Filter and deduplicate readings to one plausible row per lot and timestamp.

Timestamps have one-second resolution, so a lot has at most 86,400 clean readings a day regardless
of input volume. Downstream operators rely on this bound when they partition by lot and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, least, lit, row_number

from curbrate.operators.features import filter_timestamped_lot_readings

# Deduplication order: the version of a reading that is greatest in these columns supersedes others.
VERSION_ORDER = ("received_at", "obs_id")

# Utilization thresholds: a lot is congested at or above the first and underused below the second.
CONGESTION_THRESHOLD = 0.9
UNDERUSE_THRESHOLD = 0.3


def utilization() -> Column:
    """Return a plausible reading's ratio of occupancy to capacity, capped at 1."""
    return least(col("occupancy") / col("capacity"), lit(1.0))


def filter_plausible_readings(features: DataFrame) -> DataFrame:
    """Keep readings with a lot, a timestamp, a non-negative occupancy and a positive capacity."""
    return filter_timestamped_lot_readings(
        features.filter((col("occupancy") >= 0) & (col("capacity") > 0))
    )


def clean_readings(features: DataFrame) -> DataFrame:
    """Return the last received plausible reading per lot and timestamp, with its `utilization`.

    Spark also applies the window group limit before the shuffle, so large numbers of duplicates
    are reduced map-side.
    """
    newest_first = Window.partitionBy("ts", "lot_id").orderBy(*map(desc, VERSION_ORDER))
    return (
        filter_plausible_readings(features)
        .withColumn("_place", row_number().over(newest_first))
        .filter(col("_place") == 1)
        .drop("_place")
        .withColumn("utilization", utilization())
    )
