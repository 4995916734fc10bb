"""Parking lot usage queries."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.operators import holds, runs, usage
from curbrate.plans import inputs
from curbrate.sources.outputs import replace_table
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's time-weighted daily utilization and time spent congested or underused."""
    return holds.compute_daily_utilization(inputs.load_clean_readings(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which a lot was nearly full, with their peaks."""
    return runs.congestion_episodes(inputs.load_clean_readings(spark, data_dir))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's typical demand by weekday and hour."""
    return usage.weekly_profile(inputs.load_clean_readings(spark, data_dir))


def special_day_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's occupancy uplift on special days over comparable hours on regular days."""
    return usage.compute_special_day_uplift(inputs.load_clean_readings(spark, data_dir))


def occupancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each lot's occupancy onto a common half-hour grid."""
    return holds.occupancy_grid(inputs.load_clean_readings(spark, data_dir))


def town_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's daily peak time and the number of free spaces at that time."""
    lots_df = read_table(spark, data_dir, "lots")
    return usage.compute_town_peak_load(occupancy_grid(spark, data_dir), lots_df)


def utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate utilization quantiles per town and hour of day."""
    lots_df = read_table(spark, data_dir, "lots")
    return usage.utilization_quantiles(inputs.features(spark, data_dir), lots_df)


def active_lots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of active lots from stored sketches."""
    sketches_df = usage.build_daily_lot_sketches(inputs.features(spark, data_dir))
    return usage.estimate_active_lots(
        replace_table(sketches_df, new_work_folder(spark, "lot-sketches"))
    )
