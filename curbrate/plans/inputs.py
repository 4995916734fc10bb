"""Derived tables used as inputs by most queries."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.operators.cleaning import clean_readings
from curbrate.operators.demand import compute_lot_prices
from curbrate.operators.features import (
    extract_reading_features,
    filter_timestamped_lot_readings,
)
from curbrate.operators.running_price import STEP_COLUMNS, compute_running_prices
from curbrate.operators.skew import find_heavy_keys
from curbrate.sources.tables import read_table


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings and extract their features."""
    return extract_reading_features(read_table(spark, data_dir, "lot_readings"))


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings, deduplicated by lot and timestamp."""
    return clean_readings(features(spark, data_dir))


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand metrics and demand price per lot and day."""
    return compute_lot_prices(features(spark, data_dir))


def load_timestamped_running_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running price of every reading with a lot ID and a timestamp.

    Null timestamps sort last within a lot, so filtering them out first does not affect any price.
    """
    readings = features(spark, data_dir)
    steps = filter_timestamped_lot_readings(readings).select(*STEP_COLUMNS)
    return compute_running_prices(steps, heavy_lots=find_heavy_keys(readings, "lot_id"))
