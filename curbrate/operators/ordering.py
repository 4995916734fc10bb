"""Distributed sorting and row indexing for tables too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from curbrate.operators.skew import rows_per_task
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize

# Input that barely exceeds the per-task row limit still benefits from several partitions.
_PARTS_PER_FULL_TASK = 8
# Spark pads part numbers to five digits, so beyond this the part files wouldn't sort by name.
_MAX_PARTS = 100_000
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def time_order(tie_breakers: Sequence[str] = ("obs_id",)) -> list[Column]:
    """Return the sort order for readings: timestamp, then tie breakers, with nulls last."""
    return [asc_nulls_last(name) for name in ("ts", *tie_breakers)]


def sort_within_lots(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Co-locate each lot's rows in one partition, contiguous and sorted by `order`.

    Partitioning by a hash of the lot is deliberate. After a join on `lot_id`, Spark would skip a
    repartition by that column, and might then switch to a broadcast join and leave each lot spread
    across partitions. Sorting by the hash also avoids comparing the long prefixes of lot IDs.
    """
    lot_hash = xxhash64("lot_id")
    return df.repartition(lot_hash).sortWithinPartitions(lot_hash, "lot_id", *order)


def range_sort(
    df: DataFrame, order: Sequence[Column], size: int | None = None
) -> DataFrame:
    """Sort `df` into balanced range partitions. Pass the row count as `size` if known.

    Unlike `orderBy`, this also splits rows with equal sort keys, by source partition. The partition
    count is explicit because Spark would otherwise coalesce partitions by compressed size, which
    is tiny for heavily duplicated data.
    """
    spark = df.sparkSession
    size = df.count() if size is None else size
    num_partitions = _PARTS_PER_FULL_TASK * size // rows_per_task(spark) + 1
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(
            min(num_partitions, get_shuffle_partitions(spark), _MAX_PARTS),
            *order,
            "_source",
        )
        .drop("_source")
        .sortWithinPartitions(*order)
    )


def with_row_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Prepend `row_index`, a consecutive zero-based index following `order`.

    Each sorted partition is indexed locally, then offset by the row count of preceding partitions.
    """
    position_columns = {
        "block": spark_partition_id(),
        "position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    blocks = materialize(
        range_sort(df, order).withColumns(position_columns), "sorted-rows"
    )
    sizes = dict(blocks.groupBy("block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    index = lit(list(offsets))[col("block")] + col("position")
    return blocks.select(index.alias("row_index"), *df.columns)


def take_first_rows(df: DataFrame, order: Sequence[Column], num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows by `order` with a `row_index`, avoiding a full sort."""
    top_rows = (
        df.orderBy(*order).limit(num_rows).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.select(
        monotonically_increasing_id().alias("row_index"), *df.columns
    )
