"""Parquet tables with idempotent batch writes.

Each batch is stored in a `batch=<n>` folder and committed by writing a `_done` marker there.
Rewriting a committed batch changes nothing. Partial output from an interrupted attempt is moved to
a hidden name before the retry. Each table supports a single writer.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from curbrate.files import Location
from curbrate.operators.skew import broadcast_if_small, rows_per_task
from curbrate.session import session_settings, get_shuffle_partitions
from curbrate.sources.outputs import rebalance_for_write
from curbrate.workspace import materialize

_KEY_BUCKETS = 16
# A batch usually touches only a few partitions, so one writer each would limit parallelism.
_WRITERS_PER_PARTITION = 4
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class BatchTable:
    """An append-only table of numbered batches, readable at `path` by any Parquet reader.

    If `split_by` is set, each batch is partitioned by that column, which must not contain nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.split_by = split_by

    def latest_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number, optionally limited to those below `before`."""
        if before is not None and self._note(before - 1).exists():
            return before - 1
        candidates = (
            number
            for number in self._numbers()[::-1]
            if before is None or number < before
        )
        return next(
            (number for number in candidates if self._note(number).exists()), None
        )

    def next_batch(self) -> int:
        """Return the number following the latest committed batch, or 0 if there is none."""
        latest = self.latest_batch()
        return 0 if latest is None else latest + 1

    def note(self, before: int | None = None) -> dict:
        """Return the commit metadata of `latest_batch(before)`."""
        latest = self.latest_batch(before)
        return {} if latest is None else json.loads(self._note(latest).read_text())

    def write(self, number: int, rows: DataFrame, **metadata) -> None:
        """Write `rows` as batch `number`, storing `metadata` as JSON in the commit marker."""
        self._store(
            number, rebalance_for_write(rows.to(self.schema), self.split_by), metadata
        )

    def read(self) -> DataFrame:
        """Read all rows up to and including the latest committed batch."""
        latest = self.latest_batch()
        stored_df = self._read_folders([] if latest is None else [self.path])
        return stored_df.filter(col("batch") <= latest).drop("batch")

    def scan(self, number: int | None) -> DataFrame:
        """Read a single batch, or return an empty DataFrame if `number` is None."""
        return self._read_folders(
            [] if number is None else [self._folder(number)]
        ).drop("batch")

    def _store(self, number: int, rows: DataFrame, metadata: dict) -> None:
        if not self._note(number).exists():
            Location(self.spark, self._folder(number)).set_aside()
            rows.write.parquet(self._folder(number), partitionBy=self.split_by)
            self._note(number).write_text(json.dumps(metadata))
        elif number < (latest := self.latest_batch()):
            raise ValueError(
                f"batch {number} comes too late: {self.path} is already at {latest}"
            )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        # Cap listing parallelism, or Spark would launch one task per small folder.
        with session_settings(
            self.spark,
            {_LISTING_PARALLELISM_CONF: str(get_shuffle_partitions(self.spark))},
        ):
            return reader.parquet(*folders).select(*schema.names)

    def _numbers(self) -> list[int]:
        return sorted(map(int, Location(self.spark, self.path).values("batch")))

    def _folder(self, number: int) -> str:
        return f"{self.path}/batch={number}"

    def _note(self, number: int) -> Location:
        return Location(self.spark, f"{self._folder(number)}/_done")


class KeyedTable(BatchTable):
    """An upsert table in which each batch replaces all existing rows with matching keys.

    The table is partitioned by a date derived from the key, or otherwise by a hash of the key.
    A batch rewrites the partitions it touches (copy-on-write), and its commit metadata maps each
    partition to the batch that holds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        split_by: str | None = None,
    ):
        storage_schema = schema if split_by else f"{schema}, bucket bigint"
        super().__init__(spark, path, storage_schema, split_by or "bucket")
        self.key = list(key)

    def parts(self, before: int | None = None) -> dict[str, int]:
        """Map each partition value (as a string) to its batch, optionally `before` a given one."""
        return self.note(before).get("parts", {})

    def read(
        self, parts: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all partitions or only `parts`, optionally as they were `before` a given batch."""
        manifest = self.parts(before)
        partitions = manifest if parts is None else manifest.keys() & parts
        folders = [
            f"{self._folder(manifest[partition])}/{self.split_by}={partition}"
            for partition in sorted(partitions)
        ]
        return self._read_folders(folders).drop("batch", "bucket")

    def matching(self, changes_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `changes_df`.

        Unaffected partitions are pruned. Small change sets are broadcast to avoid a shuffle.
        """
        row_counts = self.part_sizes(changes_df) if self.parts() else {}
        keys_df = broadcast_if_small(
            changes_df.select(self.key), sum(row_counts.values())
        )
        return self.read(row_counts).join(keys_df, self.key, "left_semi")

    def write(self, number: int, rows: DataFrame, **metadata) -> DataFrame:
        """Upsert `rows` as batch `number`, at the same cost as `matching`, and return them."""
        rows = materialize(self._with_part(rows).to(self.schema), "changed-rows")
        keys_df = rows.select(self.key)
        row_counts = self.part_sizes(rows)
        can_broadcast = sum(row_counts.values()) <= rows_per_task(self.spark)
        # Joining against materialized keys lets Spark split a skewed key's rows across tasks.
        keys_df = (
            broadcast(keys_df)
            if can_broadcast
            else materialize(keys_df.distinct(), "changed-keys")
        )
        unchanged_df = self._with_part(
            self.read(row_counts, number).join(keys_df, self.key, "left_anti")
        )
        metadata["parts"] = self.parts(number) | dict.fromkeys(row_counts, number)
        self._store(
            number,
            rebalance_for_write(rows, self.split_by).unionByName(unchanged_df),
            metadata,
        )
        return rows

    def restate(
        self,
        number: int,
        rows: DataFrame,
        others: Callable[[list[str]], DataFrame],
        **metadata,
    ) -> DataFrame:
        """Upsert like `write`, for callers that can identify unchanged rows without a key join.

        `others` takes the partitions that `rows` touch and returns their unchanged rows, so `rows`
        are written only once.
        """
        if self._note(number).exists():
            return self.write(number, rows, **metadata)
        folder = Location(self.spark, self._folder(number))
        folder.set_aside()
        salt = pmod(F.hash(*self.key), lit(_WRITERS_PER_PARTITION))
        salted_df = self._with_part(rows).to(self.schema).withColumn("_writer", salt)
        salted_df = salted_df.hint("rebalance", self.split_by, "_writer").drop(
            "_writer"
        )
        salted_df.write.parquet(folder.path, partitionBy=self.split_by)
        # A DataFrame lists its files on creation, so this one won't include those appended below.
        written_df = self.scan(number)
        partitions = list(folder.values(self.split_by))
        unchanged_df = self._with_part(others(partitions)).to(self.schema)
        unchanged_df.write.parquet(folder.path, "append", self.split_by)
        metadata["parts"] = self.parts(number) | dict.fromkeys(partitions, number)
        self._note(number).write_text(json.dumps(metadata))
        return written_df

    def replace_parts(
        self, number: int, rows: DataFrame, parts: Iterable[str], **metadata
    ) -> None:
        """Overwrite the partitions in `parts` with `rows` as batch `number`, without rebalancing.

        Every row must belong to one of `parts`, and each of them must receive at least one row.
        """
        metadata["parts"] = self.parts(number) | dict.fromkeys(parts, number)
        self._store(number, self._with_part(rows).to(self.schema), metadata)

    def part_sizes(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` per target partition."""
        partition_col = col(self.split_by).cast("string")
        return dict(self._with_part(rows).groupBy(partition_col).count().collect())

    def superseded(self) -> list[str]:
        """List the batch folders that no reader or rerun needs, so the owner can expire them."""
        latest = self.latest_batch()
        previous = self.latest_batch(before=latest)
        referenced_batches = {
            *self.parts().values(),
            *self.parts(before=latest).values(),
        }
        older_batches = (
            [] if previous is None else [n for n in self._numbers() if n < previous]
        )
        return [
            self._folder(number)
            for number in older_batches
            if number not in referenced_batches
        ]

    def _with_part(self, rows: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(*self.key), lit(_KEY_BUCKETS))
        return rows.withColumn("bucket", bucket) if self.split_by == "bucket" else rows
