"""Data quality queries for invalid, duplicate and late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbrate.jobs.clean_table import CleanReadingTable
from curbrate.jobs.loading import screen_readings
from curbrate.operators import audit, clock_faults, outages, quality, runs
from curbrate.operators.features import MEASURES, extract_reading_features
from curbrate.plans import inputs
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that can't be priced per lot, with all their rejection reasons."""
    raw = read_table(spark, data_dir, "lot_readings")
    quarantine = screen_readings(raw, new_work_folder(spark, "screening")).quarantine
    lot_id = col("system_code_number").alias("lot_id")
    return quarantine.select("obs_id", lot_id, "batch_no", "reasons")


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and vehicle labels missing from the encodings, and how widespread each is."""
    return quality.find_unmapped_labels(inputs.features(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into one valid reading per lot and timestamp, applying any corrections."""
    table = CleanReadingTable(spark, new_work_folder(spark, "clean-readings"))
    raw = read_table(spark, data_dir, "lot_readings")
    # Backfill the history in one step, then merge the latest batch into the stored rows.
    table.catch_up(raw.filter(col("batch_no") < raw.agg(F.max("batch_no")).first()[0]))
    table.catch_up(raw)
    return table.read().select(
        "lot_id", "ts", "obs_id", *MEASURES, "utilization", "versions"
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a lot's sensor was stuck, so its prices were based on stale occupancy."""
    return runs.stuck_sensors(inputs.load_clean_readings(spark, data_dir))


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers relative to their lot's typical occupancy for the hour."""
    return quality.occupancy_anomalies(inputs.load_clean_readings(spark, data_dir))


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's periods of constant capacity."""
    return runs.capacity_history(inputs.load_clean_readings(spark, data_dir))


def lot_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that are unregistered, have no readings or differ from the registered capacity."""
    lots = read_table(spark, data_dir, "lots")
    return quality.reconcile_lot_register(inputs.features(spark, data_dir), lots)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be excluded from the daily price at each lateness threshold."""
    return quality.lateness_tradeoff(inputs.features(spark, data_dir))


def flush_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publishing latency saved and lines lost per day by flushing during an outage."""
    return outages.evaluate_flush_tradeoff(read_table(spark, data_dir, "timed_lines"))


def clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report future-dated readings per batch, and the valid readings they cause to be late."""
    return clock_faults.measure_clock_skew_impact(
        extract_reading_features(read_table(spark, data_dir, "lot_readings"))
    )


def published_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stream's published daily prices with prices from all lines, including late ones."""
    return audit.audit_published_prices(read_table(spark, data_dir, "feature_lines"))
