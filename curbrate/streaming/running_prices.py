"""Running prices over a stream of raw readings, with per-lot state in Spark's state store.

A stateful operator sends all rows for a key to one task, and a single lot may produce a third of
all readings. To avoid that skew, the stateful task never receives individual readings. Each
micro-batch is split into blocks by lot and minute, and then:

1. Parallel tasks compose each block's price steps into one map from entry price to exit price.
2. The lot's stateful task applies the maps to its stored price, emitting each block's entry price.
3. Parallel tasks price each block's readings, starting from that entry price.

Spark calls Python once per state key, and that overhead exceeds all other work for a typical lot.
The jobs therefore key the state by group of lots and shuffle each group's maps together.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, nullif, pmod, xxhash64

from curbrate.files import Location
from curbrate.functions import clock
from curbrate.functions.pricing import PriceFormula, demand_price
from curbrate.operators.demand import with_price
from curbrate.operators.features import (
    filter_complete_readings,
    extract_reading_features,
    filter_timestamped_lot_readings,
)
from curbrate.rules import LinearRule
from curbrate.session import get_shuffle_partitions
from curbrate.streaming.price_blocks import (
    ENTRIES_SCHEMA,
    SERIALIZED_ENTRIES_SCHEMA,
    GROUP_STATE_SCHEMA,
    SERIALIZED_MAPS_SCHEMA,
    MAPS_SCHEMA,
    PRICES_SCHEMA,
    STATE_SCHEMA,
    BoundedWalk,
    without_copies,
)
from curbrate.streaming.runtime import StreamJob, append_to_table
from curbrate.streaming.windows import aggregate_closed_windows

# Blocks are hashed into buckets (the `lane` column), which a task loads one at a time. Buckets are
# hash-partitioned, so each partition needs several to balance the load.
_LANES_PER_PARTITION = 4
# A task loads the maps of one lot group at a time, and maps use more memory than readings.
_GROUPS_PER_PARTITION = 8
# Replaces a null id, so that it sorts last among readings in the same second.
_NULL_ID_SENTINEL = 2**63 - 1


def stream_running_prices(
    features_df: DataFrame,
    rule: LinearRule = LinearRule(),
    block_duration: timedelta = timedelta(minutes=1),
    groups: int | None = None,
) -> DataFrame:
    """Stream `lot_id`, `t`, `obs_id` and `price` for each reading newer than its lot's latest.

    Readings are ordered by time and id, so late and duplicate readings don't change the price.
    `block_duration` controls how finely a skewed lot is split, and `groups` is the number of state
    keys that lots are hashed into. Neither affects prices, but `groups` must not change across
    restarts. If it is None, state is keyed by lot.
    """
    num_buckets = (
        get_shuffle_partitions(features_df.sparkSession) * _LANES_PER_PARTITION
    )
    event_seconds = clock.epoch_seconds(col("ts"))
    block_index = floor(event_seconds / clock.to_whole_seconds(block_duration))
    steps_df = filter_timestamped_lot_readings(features_df).select(
        block_index.alias("block"),
        pmod(xxhash64("lot_id", block_index), lit(num_buckets)).alias("lane"),
        "lot_id",
        event_seconds.alias("second"),
        coalesce("obs_id", lit(_NULL_ID_SENTINEL)).alias("obs_id"),
        ((col("ratio") - rule.target_ratio) * rule.step_size).alias("step"),
    )
    steps_df = steps_df.mapInArrow(without_copies, steps_df.schema.toNullable())

    walk = BoundedWalk(
        float(rule.start_price), float(rule.floor_price), float(rule.ceiling_price)
    )
    prices_df = (
        _price_by_lot(steps_df, walk)
        if groups is None
        else _price_by_group(steps_df, walk, groups)
    )
    t = clock.from_epoch_seconds(col("second")).alias("t")
    return prices_df.select(
        "lot_id", t, nullif("obs_id", lit(_NULL_ID_SENTINEL)).alias("obs_id"), "price"
    )


def _price_by_lot(steps_df: DataFrame, walk: BoundedWalk) -> DataFrame:
    by_bucket = steps_df.groupBy("lane")
    maps_by_lot = by_bucket.applyInArrow(
        lambda bucket: walk.compose(bucket), MAPS_SCHEMA
    ).groupBy("lot_id")
    entries_df = maps_by_lot.applyInPandasWithState(
        walk.enter, ENTRIES_SCHEMA, STATE_SCHEMA, "append", "NoTimeout"
    )
    cogrouped = by_bucket.cogroup(entries_df.groupBy("lane"))
    return cogrouped.applyInArrow(
        lambda bucket, entries: walk.price(bucket, entries), PRICES_SCHEMA
    )


def _price_by_group(steps_df: DataFrame, walk: BoundedWalk, groups: int) -> DataFrame:
    by_bucket = steps_df.withColumn(
        "group", pmod(xxhash64("lot_id"), lit(groups))
    ).groupBy("lane")
    maps_df = by_bucket.applyInArrow(
        lambda bucket: walk.compose_for_groups(bucket), SERIALIZED_MAPS_SCHEMA
    )
    entries_df = maps_df.groupBy("group").applyInPandasWithState(
        walk.enter_group,
        SERIALIZED_ENTRIES_SCHEMA,
        GROUP_STATE_SCHEMA,
        "append",
        "NoTimeout",
    )
    cogrouped = by_bucket.cogroup(entries_df.groupBy("lane"))
    return cogrouped.applyInArrow(
        lambda bucket, entries: walk.price_from_groups(bucket, entries), PRICES_SCHEMA
    )


def publish_running_prices(
    raw: DataFrame, folder: str, rule: LinearRule = LinearRule()
) -> StreamJob:
    """Append a price for every new reading to `<folder>/prices`. Published prices never change."""
    groups = _resolve_lot_group_count(raw.sparkSession, folder)
    prices_df = stream_running_prices(
        extract_reading_features(raw), rule, groups=groups
    )
    return append_to_table(prices_df, folder, "prices")


def publish_price_feed(
    raw: DataFrame,
    folder: str,
    rule: LinearRule = LinearRule(),
    formula: PriceFormula = demand_price,
) -> StreamJob:
    """Append the running prices and each closed day's pooled demand price to `<folder>/prices`.

    They are two stateful branches of one query, so each micro-batch commits them atomically. Only
    the daily branch has a watermark.
    """
    features_df = extract_reading_features(raw)
    groups = _resolve_lot_group_count(raw.sparkSession, folder)
    running_df = stream_running_prices(features_df, rule, groups=groups)
    running_df = running_df.select(lit("linear").alias("model"), "*")
    windows_df = with_price(
        aggregate_closed_windows(filter_complete_readings(features_df)), formula
    )
    daily_df = windows_df.select(lit("demand").alias("model"), "t", "price")
    return append_to_table(
        running_df.unionByName(daily_df, allowMissingColumns=True), folder, "prices"
    )


def _resolve_lot_group_count(spark: SparkSession, folder: str) -> int | None:
    """Return `groups` for the job in `folder`, fixed at first start like its partition count.

    A checkpoint created without the `lot_groups` file stays keyed by lot, so return None for it.
    """
    checkpoints = Location(spark, f"{folder}/checkpoints")
    group_count_file = checkpoints / "lot_groups"
    if not group_count_file.exists():
        if (checkpoints / "prices").exists():
            return None
        group_count_file.write_text(
            str(_GROUPS_PER_PARTITION * get_shuffle_partitions(spark))
        )
    return int(group_count_file.read_text())
