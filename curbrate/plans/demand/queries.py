"""Demand price queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbrate.functions.pricing import Figures, PriceFormula, swing_price
from curbrate.jobs.daily_price_table import DailyPriceTable
from curbrate.operators import demand
from curbrate.plans import inputs
from curbrate.sources.settings import filter_finite_settings
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def demand_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily demand price from complete readings pooled across all lots."""
    return demand.compute_pooled_prices(inputs.features(spark, data_dir))


def demand_price_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand price per lot and day."""
    return demand.compute_lot_prices(inputs.features(spark, data_dir))


def demand_price_intraday(
    spark: SparkSession, data_dir: str, size: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Compute each lot's demand price in intraday windows to track demand through the day."""
    return demand.compute_lot_prices(inputs.features(spark, data_dir), size=size)


def demand_price_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's demand price at every reading time over a trailing 24-hour window."""
    return demand.with_price(
        demand.aggregate_trailing_metrics(inputs.features(spark, data_dir))
    )


def demand_price_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's daily tariff per vehicle type."""
    return demand.compute_vehicle_tariffs(inputs.features(spark, data_dir))


def demand_price_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily demand price at district, town and network level."""
    lots = read_table(spark, data_dir, "lots")
    prices = demand.with_price(
        demand.aggregate_area_metrics(inputs.features(spark, data_dir), lots)
    )
    return prices.select("area_level", "town", "district", "t", "queue_count", "price")


def demand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each lot's daily price into its five demand terms."""
    return demand.explain_prices(inputs.daily_prices(spark, data_dir))


def demand_price_custom(
    spark: SparkSession, data_dir: str, formula: PriceFormula = swing_price
) -> DataFrame:
    """Compute each lot's daily price with a custom `formula`, alongside the standard price."""
    return inputs.daily_prices(spark, data_dir).select(
        "lot_id",
        "t",
        col("price").alias("standard_price"),
        formula(Figures.columns()).alias("custom_price"),
    )


def demand_price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lot's daily prices under every parameter set."""
    settings = filter_finite_settings(read_table(spark, data_dir, "price_settings"))
    return demand.evaluate_demand_scenarios(
        inputs.daily_prices(spark, data_dir), settings
    )


def demand_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily lot prices for the days affected by each batch and return the final table."""
    table = DailyPriceTable(spark, new_work_folder(spark, "daily-prices"))
    table.catch_up(read_table(spark, data_dir, "lot_readings"))
    history_cols = ["first_price", "first_batch", "last_batch", "versions"]
    return table.read().select("lot_id", "t", "queue_count", "price", *history_cols)
