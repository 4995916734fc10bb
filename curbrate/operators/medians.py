"""Exact medians from value counts, so a task holds a group's distinct values, not all its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_median(
    counts: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the median `value` of each group, weighting rows by `count`."""
    group_window = Window.partitionBy(*keys)
    total_count = F.sum("count").over(group_window)
    cumulative_count = F.sum("count").over(group_window.orderBy(value))
    lower_median = F.min(when(col("_beyond_half") >= 0, value)).over(group_window)
    upper_median = F.min(when(col("_beyond_half") > 0, value)).over(group_window)
    ranked = counts.withColumn("_beyond_half", 2 * cumulative_count - total_count)
    return ranked.withColumn(name, lower_median / 2 + upper_median / 2).drop(
        "_beyond_half"
    )
