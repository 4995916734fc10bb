"""Reporting queries for running prices and demand prices."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.jobs.backfill import write_price_feed
from curbrate.operators import price_history, price_reports
from curbrate.plans import inputs
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all running prices and pooled daily prices into one table with a common schema."""
    raw = read_table(spark, data_dir, "lot_readings")
    return write_price_feed(raw, new_work_folder(spark, "price-feed"))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lot's daily price time series for charting, including the previous price."""
    series = price_history.build_price_series(inputs.daily_prices(spark, data_dir))
    return series.select(
        "lot_id", "t", "seq", "price", "previous_price", "gap_days", "week_mean"
    )


def smoothed_price(
    spark: SparkSession, data_dir: str, limit: float = 0.02
) -> DataFrame:
    """Smooth each lot's daily prices by capping the change between consecutive prices."""
    return price_history.smooth_prices(inputs.daily_prices(spark, data_dir), limit)


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its lot's latest daily price as of the reading's timestamp."""
    readings = price_history.join_effective_prices(inputs.features(spark, data_dir))
    return readings.select("obs_id", "lot_id", "ts", "price_t", "price")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's daily open, high, low and close running prices with its demand price."""
    return price_reports.compare_models(
        inputs.load_timestamped_running_prices(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of both models' prices across all lots."""
    return price_reports.compute_price_quantiles(
        inputs.load_timestamped_running_prices(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )


def top_priced_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced lots per town and day."""
    lots = read_table(spark, data_dir, "lots")
    return price_reports.top_priced_lots(inputs.daily_prices(spark, data_dir), lots)


def revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest revenue per lot at the base price and under both models, with observed occupancy."""
    return price_reports.backtest_revenue(
        inputs.load_clean_readings(spark, data_dir),
        inputs.load_timestamped_running_prices(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )
