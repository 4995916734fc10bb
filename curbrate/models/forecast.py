"""Forecast each lot's hourly utilization from its own calendar effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    hour,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from curbrate.functions import clock
from curbrate.functions.pricing import clamp
from curbrate.models.training import (
    HOLDOUT_DAYS,
    MILLION,
    get_holdout_start,
    to_millionths,
)
from curbrate.operators.skew import rows_per_task
from curbrate.workspace import materialize

# Additive effects on top of a lot's mean, from coarse to fine. Each is the mean residual after
# the previous effects, shrunk toward zero by a pseudo-count of one hour.
_EFFECTS = (("hour",), ("weekend",), ("special",), ("weekend", "hour"))


def utilization_forecast(
    readings: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast hourly utilization per lot for the holdout period from earlier clean readings.

    `actual` is the observed value and `baseline` is the lot's training mean, used as a benchmark.
    For holdout hours, the model uses only the lot, the time and the special-day flag.
    """
    hourly_df = readings.groupBy(
        clock.hour_start(col("ts")).alias("hour_start"), "lot_id"
    ).agg(
        count("*").alias("readings"),
        avg("utilization").alias("actual"),
        (F.sum(to_millionths(col("utilization"))) / count("*") / MILLION).alias(
            "level"
        ),
        bool_or(col("is_special_day").eqNullSafe(1)).alias("special"),
    )
    hourly_df = materialize(hourly_df, "hourly-utilization")
    is_train = col("hour_start") < get_holdout_start(
        hourly_df, "hour_start", holdout_days
    )

    def train_sum(value: Column, *keys: str) -> Column:
        return F.sum(when(is_train, value)).over(Window.partitionBy("lot_id", *keys))

    # Each effect re-sorts every partition, so use enough partitions to keep the sorts small.
    spark = hourly_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        hourly_df.count() // rows_per_task(spark) + 1,
    )
    df = hourly_df.repartition(num_partitions, "lot_id").withColumns(
        {
            "hour": hour("hour_start"),
            "weekend": clock.is_weekend(col("hour_start")),
            "baseline": train_sum(col("actual") * col("readings"))
            / train_sum(col("readings")),
            "forecast": lit(0.0),
        }
    )
    for keys in ((), *_EFFECTS):
        residual_sum = (
            train_sum(to_millionths(col("level") - col("forecast")), *keys) / MILLION
        )
        effect = residual_sum / (train_sum(lit(1), *keys) + (1 if keys else 0))
        df = df.withColumn("forecast", col("forecast") + zeroifnull(effect))
    forecast = clamp(col("forecast"), 0.0, 1.0).alias("forecast")
    return df.filter(~is_train & isnotnull("baseline")).select(
        "lot_id", "hour_start", "actual", "baseline", forecast
    )
