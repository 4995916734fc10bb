"""A persisted table of clean readings, updated incrementally as deliveries arrive."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from curbrate.functions.clock import epoch_seconds
from curbrate.operators.cleaning import (
    VERSION_ORDER,
    filter_plausible_readings,
    utilization,
)
from curbrate.operators.features import MEASURES, extract_reading_features
from curbrate.operators.skew import find_heavy_keys, isin_null_safe, rows_per_task
from curbrate.session import get_shuffle_partitions
from curbrate.sources.batch_tables import KeyedTable
from curbrate.sources.deliveries import Backlog
from curbrate.sources.views import register_keyed_table_view
from curbrate.workspace import materialize, short_lived_work

_KEY = ["ts", "lot_id", "reading_date"]
_VERSION = [*VERSION_ORDER, *MEASURES]
_SCHEMA = """
    lot_id string, ts timestamp_ntz, received_at timestamp_ntz, obs_id bigint, occupancy bigint,
    capacity bigint, queue_length bigint, traffic bigint, is_special_day bigint,
    vehicle_weight double, versions bigint, superseded_id bigint, reading_date date"""
# Dates are split into buckets that are hashed to shuffle partitions. Balancing the load takes
# several buckets per partition, but each bucket may produce its own file.
_BUCKETS_PER_PARTITION = 8


class CleanReadingTable:
    """The latest received plausible reading per lot and timestamp, with a count of `versions`.

    Superseded versions are retained under their `superseded_id`, so no version is counted twice,
    even if it is merged repeatedly or arrives in multiple deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, _KEY, split_by="reading_date")

    def read(self) -> DataFrame:
        current = (
            self.table.read().filter(isnull("superseded_id")).drop("superseded_id")
        )
        return current.withColumn("utilization", utilization())

    def publish_as(self, name: str) -> None:
        """Register the current versions as the view `name` in the Spark catalog."""
        register_keyed_table_view(self.table, name, "superseded_id IS NULL")

    def catch_up(self, raw: DataFrame) -> None:
        """Merge, in one batch, the deliveries in `raw` that are new or have gained rows.

        Deliveries may arrive out of order: stored and new rows are ranked together for each lot
        and timestamp.
        """
        backlog = Backlog.of(raw, self.table, repeatable=True)
        if not backlog.sizes:
            return
        readings = filter_plausible_readings(extract_reading_features(backlog.rows))
        versions = readings.withColumn("reading_date", col("ts").cast("date"))
        with short_lived_work(raw.sparkSession):
            versions = materialize(versions.select(*_KEY, *_VERSION), "new-versions")
            self._merge(versions, backlog.receipt(max(backlog.sizes)))

    def _merge(self, versions: DataFrame, commit_metadata: dict) -> None:
        """Upsert a small batch by key lookup. For a large one, sort once and rewrite its dates."""
        table, spark = self.table, versions.sparkSession
        date_counts = table.part_sizes(versions)
        if sum(date_counts.values()) <= rows_per_task(spark):
            stored = table.matching(versions).select(versions.columns)
            table.write(
                table.next_batch(),
                _mark_latest_versions(versions.union(stored)),
                **commit_metadata,
            )
            return
        num_buckets = math.ceil(
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark) / len(date_counts)
        )
        bucketed = (
            _pre_deduplicate(versions)
            .union(table.read(date_counts).select(versions.columns))
            .withColumn("lane", pmod(xxhash64("ts", "lot_id"), lit(num_buckets)))
            .repartition("reading_date", "lane")
        )
        table.replace_parts(
            table.next_batch(),
            _mark_latest_versions(bucketed, "lane"),
            date_counts,
            **commit_metadata,
        )


def _pre_deduplicate(versions: DataFrame) -> DataFrame:
    """Deduplicate skewed keys map-side, so a single task doesn't have to sort all duplicates."""
    with_seconds = versions.withColumn("second", epoch_seconds(col("ts")))
    if not (heavy_keys := find_heavy_keys(with_seconds, "second")):
        return versions
    is_heavy_key = isin_null_safe("second", heavy_keys)
    return (
        with_seconds.filter(~is_heavy_key)
        .union(with_seconds.filter(is_heavy_key).distinct())
        .drop("second")
    )


def _mark_latest_versions(versions: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate versions, set the `versions` count on the latest and mark the rest superseded."""
    # Partitioning by date first avoids a second sort when writing the date partitions.
    key_window = Window.partitionBy("reading_date", *partition_cols, "lot_id", "ts")
    latest_first = key_window.orderBy(*map(desc, _VERSION))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version = struct(*_VERSION)
    is_latest = row_number().over(latest_first) == 1
    is_superseded = col("obs_id") != first("obs_id").over(full_window)
    return (
        versions.withColumn(
            "is_copy", lag(version).over(latest_first).eqNullSafe(version)
        )
        .filter(~col("is_copy"))
        .select(
            *_KEY,
            *_VERSION,
            when(is_latest, count("*").over(full_window)).alias("versions"),
            when(is_superseded, col("obs_id")).alias("superseded_id"),
        )
        .filter(isnotnull("versions") | isnotnull("superseded_id"))
    )
