"""Projection helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, without re-evaluating `value` in downstream filters.

    Predicate pushdown would inline the expression into the filter and evaluate it twice. A
    generator blocks that, while filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, explode(array(value)))
