"""Price history: time series, smoothing, and as-of lookups of the effective price.

Daily prices have one row per lot and day, so there is little skew, and the size of a per-lot window
is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    inline,
    isnull,
    lag,
    last,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from curbrate.functions import clock, pricing
from curbrate.functions.pricing import Figures
from curbrate.operators.features import has_measures, filter_timestamped_lot_readings
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.rules import DemandRule


def build_price_series(
    prices: DataFrame, keys: Sequence[str] = ("lot_id",)
) -> DataFrame:
    """Add charting columns: sequence number, previous price, gap in days and 7-day rolling mean."""
    window = Window.partitionBy(*keys).orderBy("day")
    metrics = {
        "seq": row_number().over(window).cast("bigint"),
        "previous_price": lag("price").over(window),
        "gap_days": col("day") - lag("day").over(window),
        "week_mean": avg("price").over(window.rangeBetween(-6, 0)),
    }
    return (
        prices.withColumn("day", clock.epoch_day(col("t")))
        .withColumns(metrics)
        .drop("day")
    )


def smooth_prices(
    prices: DataFrame, limit: float = 0.02, start_price: float = DemandRule.base_price
) -> DataFrame:
    """Move each lot's price toward its daily `target_price` by at most the fraction `limit` per row."""
    validate_change_limit(limit)
    targets = prices.select("lot_id", "t", col("price").alias("target_price"))
    return apply_change_limit(targets, ["lot_id"], limit, lit(float(start_price)))


def validate_change_limit(limit: float) -> None:
    """Raise `ValueError` if the `limit` for `apply_change_limit` is negative."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")


def apply_change_limit(
    targets: DataFrame, keys: Sequence[str], limit: float, start: Column
) -> DataFrame:
    """Add a rate-limited `price` that tracks the daily `target_price` within each `keys` group.

    The price begins at `start`, evaluated on the group's first row, and changes by at most the
    fraction `limit` per row.
    """

    def append_next_price(acc: Column, target: Column) -> Column:
        previous = element_at(acc, -1)
        next_price = least(
            greatest(target, previous * (1 - limit)), previous * (1 + limit)
        )
        return concat(acc, array(next_price))

    price_series = aggregate("days.target_price", array("start"), append_next_price)
    day_struct = struct(
        "t", *(name for name in targets.columns if name not in ("t", *keys))
    )
    return (
        targets.groupBy(*keys)
        .agg(
            sort_array(collect_list(day_struct)).alias("days"),
            min_by(start, "t").alias("start"),
        )
        .withColumn("price", F.slice(price_series, 2, size("days")))
        .select(*keys, inline(arrays_zip("days", "price")))
        .select(*keys, "days.*", "price")
    )


def with_effective_price(
    df: DataFrame,
    time_col: str,
    prices: DataFrame,
    base_price: float = DemandRule.base_price,
) -> DataFrame:
    """Add the lot's latest daily `price` as of `time_col` (inclusive), with unbounded lookback.

    Intended for rows at regular intervals, such as days or half hours. Use `join_effective_prices`
    for raw readings, where the row count per lot is unbounded.
    """
    price_updates = prices.select(
        "lot_id", col("t").alias(time_col), col("price").alias("_stamped")
    )
    running_window = (
        Window.partitionBy("lot_id")
        .orderBy(time_col, asc_nulls_last("_stamped"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_price = last("_stamped", ignorenulls=True).over(running_window)
    return (
        df.unionByName(price_updates, allowMissingColumns=True)
        .withColumn("price", coalesce(latest_price, lit(float(base_price))))
        .filter(isnull("_stamped"))
        .drop("_stamped")
    )


def join_effective_prices(
    features: DataFrame, rule: DemandRule = DemandRule()
) -> DataFrame:
    """Join the effective daily `price` and its `price_t` to each reading with a lot and timestamp.

    The price changes only at midnight, so it is looked up once per lot-day and joined back; the
    readings themselves are never sorted.
    """
    readings = filter_timestamped_lot_readings(features).withColumn(
        "t", clock.day_end(col("ts"))
    )
    price = pricing.demand_price(Figures.columns(), rule)
    price_update = when(col("queue_count") > 0, struct("t", price.alias("price")))
    prior_days = (
        Window.partitionBy("lot_id")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_prices = (
        readings.groupBy("lot_id", "t")
        .agg(*Figures.of_reading().only_if(has_measures()).pooled().named())
        .withColumn("latest", last(price_update, ignorenulls=True).over(prior_days))
        .select(
            "lot_id",
            "t",
            col("latest.t").alias("price_t"),
            coalesce("latest.price", lit(float(rule.base_price))).alias("price"),
        )
    )
    heavy_keys = find_heavy_keys(features, "lot_id")
    # Exact duplicates differ only by source partition ID, which is stable across task retries.
    salt_columns = ["ts", spark_partition_id()]
    priced = spread_join(
        readings,
        effective_prices,
        ["lot_id", "t"],
        heavy=heavy_keys,
        spread_by=salt_columns,
    )
    return priced.drop("t")
