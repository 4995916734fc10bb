"""Comparison reports and revenue backtests for the two pricing models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    min_by,
    row_number,
)

from curbrate.functions import clock
from curbrate.operators.holds import with_hold_intervals
from curbrate.operators.price_history import with_effective_price
from curbrate.operators.usage import get_lot_towns, aggregate_quantiles
from curbrate.rules import DemandRule

# Round prices before ranking so that floating-point summation order cannot break ties.
PRICE_DECIMALS = 9


def build_price_feed(running_prices: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Union both models as `model`, `lot_id`, `t` and `price`. Pooled prices have a null lot."""
    lot_id = col("lot_id") if "lot_id" in daily_prices.columns else lit(None)
    linear = running_prices.select(lit("linear"), "lot_id", "ts", "price")
    demand = daily_prices.select(lit("demand"), lot_id, "t", "price")
    return linear.union(demand).toDF("model", "lot_id", "t", "price")


def compare_models(running_prices: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Return the running price's open, high, low and close per lot-day, with the demand price."""
    ohlc = running_prices.groupBy("lot_id", clock.day_end(col("ts")).alias("t")).agg(
        count("*").alias("readings"),
        min_by("price", "seq").alias("linear_open"),
        F.max("price").alias("linear_high"),
        F.min("price").alias("linear_low"),
        max_by("price", "seq").alias("linear_close"),
    )
    demand = daily_prices.select("lot_id", "t", col("price").alias("demand_price"))
    return ohlc.join(demand, ["lot_id", "t"], "left")


def compute_price_quantiles(
    running_prices: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Compute daily price quantiles across all lots for each model."""
    return aggregate_quantiles(
        build_price_feed(
            running_prices.withColumn("ts", clock.day_end(col("ts"))), daily_prices
        ),
        keys=["model", "t"],
        value="price",
        count="price_count",
        quantiles={"p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9},
    )


def top_priced_lots(
    daily_prices: DataFrame, lots: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` highest-priced lots per town and day, with the town-wide mean price.

    The mean is aggregated separately: computing it in the ranking window would prevent Spark from
    applying the per-town limit before the shuffle.
    """
    prices = daily_prices.join(get_lot_towns(lots), "lot_id")
    rank_window = Window.partitionBy("t", "town").orderBy(
        desc(F.round("price", PRICE_DECIMALS)), "lot_id"
    )
    town_means = prices.groupBy("t", "town").agg(avg("price").alias("town_mean"))
    return (
        prices.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(town_means, ["t", "town"])
        .select("town", "t", "place", "lot_id", "price", "town_mean")
    )


def backtest_revenue(
    readings: DataFrame,
    running_prices: DataFrame,
    daily_prices: DataFrame,
    base_price: float = DemandRule.base_price,
) -> DataFrame:
    """Compute each lot's revenue from clean readings at the base price and under both models.

    Parked vehicles are billed hourly over each reading's hold interval, at the price in effect at
    the time of the reading.
    """
    quotes = running_prices.groupBy("ts", "lot_id").agg(
        max_by("price", "seq").alias("quote")
    )
    vehicle_hours = (
        (col("held_to") - col("held_from"))
        / clock.HOUR
        * least("occupancy", "capacity")
    )
    daily_totals = (
        with_hold_intervals(readings.join(quotes, ["ts", "lot_id"]))
        .groupBy(
            "lot_id", col("ts").cast("date").cast("timestamp_ntz").alias("day_start")
        )
        .agg(
            F.sum(vehicle_hours).alias("hours"),
            F.sum(vehicle_hours * col("quote")).alias("linear"),
        )
    )
    return (
        with_effective_price(daily_totals, "day_start", daily_prices, base_price)
        .groupBy("lot_id")
        .agg(
            F.sum("hours").alias("vehicle_hours"),
            (F.sum("hours") * base_price).alias("flat_revenue"),
            F.sum("linear").alias("linear_revenue"),
            F.sum(col("hours") * col("price")).alias("demand_revenue"),
        )
    )
