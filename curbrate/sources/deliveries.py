"""Split a stored table into its original deliveries and track which of them are pending."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbrate.files import Location
from curbrate.session import session_settings
from curbrate.sources.batch_tables import BatchTable
from curbrate.workspace import temporary_folder

# Small row groups allow parallel reads of a delivery written by a single task.
_ROW_GROUP_BYTES = 4 * 2**20
# Each task keeps one file open per delivery, up to this limit, to avoid sorting its input.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class ChangedDeliveryError(RuntimeError):
    """A delivery's row count changed after it was applied, e.g. because it was still arriving."""


@dataclass(frozen=True)
class Backlog:
    """Pending `rows`, with row counts per pending (`sizes`) and already `applied` delivery."""

    rows: DataFrame
    sizes: dict[int, int]
    applied: dict[int, int]

    @classmethod
    def of(
        cls, raw_df: DataFrame, table: BatchTable, repeatable: bool = False
    ) -> "Backlog":
        """Find pending deliveries by comparing row counts per `batch_no` with `table`'s metadata.

        A delivery that was skipped or whose row count changed is treated as pending if applying it
        is idempotent (`repeatable`), and raises an error otherwise.
        """
        applied_counts = dict(table.note().get("deliveries", ()))
        source_counts = raw_df.groupBy("batch_no").count().collect()
        pending_counts = {
            batch_no: count
            for batch_no, count in source_counts
            if applied_counts.get(batch_no) != count
        }
        first_pending = min(pending_counts, default=None)
        if first_pending in applied_counts and not repeatable:
            raise ChangedDeliveryError(
                f"delivery {first_pending} has {pending_counts[first_pending]} rows, but {table.path} took it with "
                f"{applied_counts[first_pending]}; send the difference as a new delivery"
            )
        if (
            pending_counts
            and first_pending < max(applied_counts, default=first_pending)
            and not repeatable
        ):
            raise ValueError(
                f"delivery {first_pending} comes too late: {table.path} is at {max(applied_counts)}"
            )
        return cls(
            raw_df.filter(col("batch_no").isin(list(pending_counts))),
            pending_counts,
            applied_counts,
        )

    def receipt(self, last_batch_no: int) -> dict:
        """Build the commit metadata that marks deliveries through `last_batch_no` as applied."""
        applied_counts = self.applied | {
            batch_no: count
            for batch_no, count in self.sizes.items()
            if batch_no <= last_batch_no
        }
        return {"deliveries": sorted(map(list, applied_counts.items()))}


def stage_deliveries(
    df: DataFrame,
    delivery_col: Column,
    folder: Location,
    file_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> dict[int, Location]:
    """Write `df` to a new `folder` in one pass, partitioned by delivery.

    Return the partition folders in delivery order. If set, `max_rows_per_file` caps each file.
    """
    writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    with session_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).save(
            folder.path, file_format
        )
    delivery_numbers = [
        int(name.split("=")[1])
        for name in folder.names()
        if name.startswith("delivery=")
    ]
    return {
        number: folder / f"delivery={number}" for number in sorted(delivery_numbers)
    }


def iter_deliveries(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each `batch_no` and its rows in ascending order, scanning `df` only once.

    The DataFrames are backed by temporary files and are valid only until iteration ends.
    """
    reader = df.sparkSession.read.schema(df.schema)
    with temporary_folder(df.sparkSession) as folder:
        for batch_no, delivery_folder in stage_deliveries(
            df, col("batch_no"), folder / "staged"
        ).items():
            yield batch_no, reader.parquet(delivery_folder.path)
