"""Data skew utilities: heavy key detection and salted joins."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from curbrate.session import get_shuffle_partitions

# Session config for the row count above which a key is considered heavy (skewed).
HEAVY_KEY_ROWS_CONF = "spark.curbrate.heavyKeyRows"
_DEFAULT_HEAVY_KEY_ROWS = 100_000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8

# Maps each heavy key value to its row count.
HeavyKeys = Mapping[object, int]


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured number of rows that a single task can safely process."""
    return int(spark.conf.get(HEAVY_KEY_ROWS_CONF, str(_DEFAULT_HEAVY_KEY_ROWS)))


def find_heavy_keys(
    df: DataFrame, key: str, size: Column | int = 1, pairwise: bool = False
) -> HeavyKeys:
    """Find the values of `key` with too many rows (or row pairs, if `pairwise`) for one task.

    Scans the key column, weighting each row by `size`, and returns the heaviest values, at most
    as many as there are shuffle partitions. Values beyond that cap have no more rows than an
    average partition, so they need no splitting.
    """
    spark = df.sparkSession
    threshold = rows_per_task(spark)
    key_sizes = df.groupBy(key).agg(F.sum(lit(size)).alias("size"))
    heavy_keys = key_sizes.filter(
        col("size") > (math.isqrt(threshold) if pairwise else threshold)
    )
    return dict(heavy_keys.orderBy(desc("size")).take(get_shuffle_partitions(spark)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is small; otherwise let Spark pick the join strategy."""
    return broadcast(df) if row_count <= rows_per_task(df.sparkSession) else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the input.

    Spark estimates table size from compressed files and ignores the rows added by `explode`.
    Without the hint, it could collect tables on the driver that far exceed the broadcast threshold.
    """
    return df.hint("merge")


def isin_null_safe(key: str, values: Collection) -> Column:
    """Like `isin`, but treat null as a regular value and never return null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | isnull(key) if None in values else in_values & isnotnull(key)


def spread_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    heavy: HeavyKeys,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Run a salted inner or left join that spreads the `heavy` values of `on[0]` across tasks.

    Rows with a heavy key are salted with a hash of `spread_by`, and the matching `lookup` rows are
    replicated for each salt. All heavy keys share a fixed salt budget in proportion to their size.
    """
    if not heavy:
        return df.join(lookup, list(on), how)
    num_salts = _salt_count(
        on[0], heavy, get_shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION
    )
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salted_shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    heavy: HeavyKeys,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Run `spread_join` without broadcasting, for two tables that both grow with the input."""
    return spread_join(
        df, hint_shuffle_join(lookup), on, how, heavy=heavy, spread_by=spread_by
    )


def _salt_count(key: str, heavy: HeavyKeys, salt_budget: int) -> Column:
    """Return each row's salt count. Counts are powers of two, so few set lookups are needed."""
    rows_per_salt = sum(heavy.values()) / salt_budget
    values_by_salt_count = defaultdict(list)
    for value, size in heavy.items():
        values_by_salt_count[2 ** int(size / rows_per_salt).bit_length()].append(value)
    cases = [
        when(isin_null_safe(key, values), num_salts)
        for num_salts, values in values_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))
