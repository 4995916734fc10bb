"""Demand model: compute one price per time window from eight aggregate metrics of its readings.

The metrics are associative and commutative, so Spark partially aggregates them before the shuffle
and a skewed lot or day costs no more than any other.
"""

from collections.abc import Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from curbrate.functions import clock, pricing
from curbrate.functions.parsing import VEHICLE_WEIGHTS
from curbrate.functions.pricing import Figures, PriceFormula
from curbrate.operators.features import (
    filter_complete_lot_readings,
    filter_complete_readings,
)
from curbrate.rules import DemandRule
from curbrate.session import get_shuffle_partitions

ONE_DAY = timedelta(days=1)

# Tolerance for treating a price as equal to the floor or ceiling.
_BOUND_TOLERANCE = 1e-9
# Blocks are hash-partitioned, so several per partition are needed to balance the load.
_BLOCKS_PER_PARTITION = 8


def aggregate_window_metrics(
    readings: DataFrame, keys: Sequence[str] = (), size: timedelta = ONE_DAY
) -> DataFrame:
    """Aggregate complete readings into metrics per key and tumbling window, with window end `t`.

    Windows are start-inclusive and end-exclusive; see `clock.window_end`.
    """
    window_end = clock.window_end(col("ts"), size)
    return readings.groupBy(*keys, window_end.alias("t")).agg(
        *Figures.of_reading().pooled().named()
    )


def with_price(
    metrics: DataFrame, formula: PriceFormula = pricing.demand_price
) -> DataFrame:
    """Add a `price` column by applying `formula` to each row of metrics."""
    return metrics.withColumn("price", formula(Figures.columns()))


def compute_pooled_prices(
    features: DataFrame,
    formula: PriceFormula = pricing.demand_price,
    size: timedelta = ONE_DAY,
) -> DataFrame:
    """Compute the metrics and price per window, aggregated across all lots."""
    return with_price(
        aggregate_window_metrics(filter_complete_readings(features), [], size), formula
    )


def compute_lot_prices(
    features: DataFrame,
    formula: PriceFormula = pricing.demand_price,
    size: timedelta = ONE_DAY,
) -> DataFrame:
    """Compute the metrics and price per lot and window."""
    return with_price(
        aggregate_window_metrics(
            filter_complete_lot_readings(features), ["lot_id"], size
        ),
        formula,
    )


def explain_prices(metrics: DataFrame, rule: DemandRule = DemandRule()) -> DataFrame:
    """Replace the metrics with the demand terms, their sum, and the raw and clamped prices."""
    clamped_price = pricing.clamp(
        col("raw_price"), rule.floor_price, rule.ceiling_price
    )
    return (
        metrics.drop("price")
        .withColumns(pricing.demand_terms(Figures.columns(), rule))
        .withColumn("demand", pricing.demand_score(Figures.columns(), rule))
        .withColumn("raw_price", pricing.unbounded_price(col("demand"), rule))
        .withColumn("price", clamped_price)
        .drop(*Figures._fields)
    )


def compute_vehicle_tariffs(
    features: DataFrame, formula: PriceFormula = pricing.demand_price
) -> DataFrame:
    """Compute each lot's daily price per vehicle type, assuming all vehicles were of that type."""
    vehicle_types = [
        struct(
            lit(name).alias("vehicle_type"),
            lit(weight).alias("weight"),
            count_if(col("vehicle_weight") == weight).alias("readings"),
        )
        for name, weight in VEHICLE_WEIGHTS.items()
    ]
    metrics = Figures.columns()._replace(vweight_sum=col("weight") * col("queue_count"))
    return (
        filter_complete_lot_readings(features)
        .groupBy("lot_id", clock.day_end(col("ts")).alias("t"))
        .agg(
            *Figures.of_reading().pooled().named(), array(*vehicle_types).alias("types")
        )
        .select("*", inline("types"))
        .select(
            "lot_id", "t", "vehicle_type", "readings", formula(metrics).alias("price")
        )
    )


def aggregate_area_metrics(features: DataFrame, lots: DataFrame) -> DataFrame:
    """Roll up daily metrics by district, town and the whole network (`area_level`).

    Readings from unknown lots are grouped under a null town and district.
    """
    area_level = (
        when(grouping("town") == 1, "network")
        .when(grouping("district") == 1, "town")
        .otherwise("district")
    )
    return (
        aggregate_window_metrics(filter_complete_readings(features), ["lot_id"])
        .join(lots.select("lot_id", "town", "district"), "lot_id", "left")
        .groupingSets(
            [["t", "town", "district"], ["t", "town"], ["t"]], "t", "town", "district"
        )
        .agg(area_level.alias("area_level"), *Figures.columns().pooled().named())
    )


def aggregate_trailing_metrics(features: DataFrame) -> DataFrame:
    """Compute trailing 24-hour metrics for each lot and reading timestamp `ts`.

    The window is split into today up to the current second and yesterday after that second. Both
    are running aggregates over second of day, one ascending and one descending, so the cost is
    linear and no window partition exceeds two days of seconds. A sliding frame would rescan a full
    day for every row.
    """
    timestamp_metrics = (
        filter_complete_lot_readings(features)
        .groupBy("lot_id", "ts")
        .agg(*Figures.of_reading().pooled().named())
        .withColumn("days_ago", explode(lit([0, 1])))
        .withColumn("day", clock.epoch_day(col("ts")) + col("days_ago"))
        .withColumn("second", pmod(clock.epoch_seconds(col("ts")), lit(clock.DAY)))
    )
    is_today = col("days_ago") == 0
    # Yesterday's row sorts first within the same second, which excludes it from the trailing window.
    sort_key = col("second") * 2 - col("days_ago")
    running_window = Window.partitionBy("day", "lot_id").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_running_metrics(condition: Column, order: Column) -> Figures:
        aggregates = Figures.columns().only_if(condition).pooled()
        return Figures(
            *(column.over(running_window.orderBy(order)) for column in aggregates)
        )

    partial_metrics = timestamp_metrics.withColumn("slot", sort_key).select(
        "lot_id",
        "ts",
        "days_ago",
        *compute_running_metrics(is_today, asc("slot")).named("today_"),
        *compute_running_metrics(~is_today, desc("slot")).named("yesterday_"),
    )
    metrics = Figures.columns("today_").merged(Figures.columns("yesterday_"))
    return partial_metrics.filter(is_today).select("lot_id", "ts", *metrics.named())


def evaluate_demand_scenarios(metrics: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Summarize daily prices and count days at the floor or ceiling, per `setting_id` and lot.

    `scenarios` has columns named after `DemandRule` fields. Lots are hashed into blocks and the
    scenarios are replicated to every block, so the join scales to any number of scenarios.
    """
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(metrics.sparkSession)
    rule_columns = [
        field.name for field in fields(DemandRule) if field.name in scenarios.columns
    ]
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
    rule = DemandRule(**{name: col(name) for name in rule_columns})
    price = col("price")
    distance_to_bound = least(
        F.abs(price - rule.floor_price), F.abs(price - rule.ceiling_price)
    )
    return (
        metrics.withColumn("block", pmod(F.hash("lot_id"), lit(num_blocks)))
        .join(
            scenarios.select("setting_id", *rule_columns, block_ids).hint("merge"),
            "block",
        )
        .withColumn("price", pricing.demand_price(Figures.columns(), rule))
        .groupBy("block", "setting_id", "lot_id")
        .agg(
            count("*").alias("priced_days"),
            avg(price).alias("mean_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            count_if(distance_to_bound <= _BOUND_TOLERANCE).alias("bound_days"),
        )
        .drop("block")
    )
