"""Join keys and join helpers that handle nulls, duplicate rows and skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from curbrate.operators.skew import rows_per_task, spread_join
from curbrate.session import get_shuffle_partitions

# Number of 64-bit words in the `bitmap_prefilter` bitmap, which bounds the broadcast size.
_FILTER_WORDS = 2**18
# This many keys set about 40% of the bits. Beyond that, too few rows are pruned to justify a scan.
_TELLING_KEYS = 32 * _FILTER_WORDS


def group_key(*columns: str) -> Column:
    """Build a null-safe composite string key from `columns`."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def document_key(*content_cols: str) -> Column:
    """Build a key from the id and a content hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text", *content_cols).alias("content"))


def join_decisions(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Left join `docs` to `decisions`, matching `key` against `doc_key`.

    Each document is nested in a `row` struct to avoid column name collisions with `decisions`.
    """
    keyed_df = docs.select(struct("*").alias("row"), key.alias("doc_key"))
    return sparse_left_join(keyed_df, decisions, "doc_key", "doc_key.content")


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, key_hash: str
) -> DataFrame:
    """Left join wide `rows` to `lookup`, scanning them twice but shuffling only possible matches.

    `key_hash` is a 64-bit hash determined by `key` and present in both tables. If `lookup` is too
    large for the `bitmap_prefilter` bitmap, falls back to a regular join with the same result.
    """
    if lookup.count() > _TELLING_KEYS:
        return rows.join(lookup, key, "left")
    bitmap, is_set = _build_bitmap(lookup, key_hash)
    # The lookup may contain large arrays, so its compressed size can understate the broadcast size.
    joined_df = rows.join(bitmap, is_set, "left_semi").join(
        lookup.hint("merge"), key, "left"
    )
    return joined_df.unionByName(
        rows.join(bitmap, is_set, "left_anti"), allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized `lookup` whose `count` column estimates the rows per `key`.

    Keys with too many rows for one task are salted with a hash of the `spread_by` column.
    """
    spark = rows.sparkSession
    hot_keys_df = lookup.select(key, count).filter(col(count) > rows_per_task(spark))
    hot_key_counts = dict(
        hot_keys_df.orderBy(desc(count)).take(get_shuffle_partitions(spark))
    )
    return spread_join(
        rows, lookup, [key], how, heavy=hot_key_counts, spread_by=[spread_by]
    )


def bitmap_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key`, a 64-bit hash, may be in `keys_df`, without shuffling them.

    The bitmap has a fixed size, so more keys only raise the false positive rate.
    """
    return rows.join(*_build_bitmap(keys_df, key), "left_semi")


def _build_bitmap(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the nonzero bitmap words for `keys_df` and a join condition testing a key's bit."""
    word_index = pmod(shiftright(key, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return broadcast(bitmap), is_set
