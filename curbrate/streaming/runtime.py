"""Start, drain and stop streaming jobs.

A job writes its tables to `<folder>/<name>` and its checkpoints to `<folder>/checkpoints`. When
restarted on the same folder, it resumes from its checkpoint. A job with a watermark reports dropped
late data to `<folder>/progress`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbrate.files import Location
from curbrate.session import session_settings
from curbrate.streaming.progress import QueryMonitor
from curbrate.workspace import cached, short_lived_work

_REQUIRED_SETTINGS = {
    # Otherwise late rows are filtered by the previous micro-batch's watermark, and a window would
    # accept one more delivery after it has closed.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Merge sessions before the shuffle, so that a skewed lot doesn't overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# State grows with the number of lots, so keep it off-heap unless the cluster configures otherwise.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, the default checkpoint file manager spawns a process for every rename.
_LOCAL_DEFAULT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# A stateful query overrides these, but its `foreachBatch` jobs run better with the original values.
_STATE_FIXED_SETTING_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.shuffle.partitions",
)

# Pooled windows shuffle a few partial sums per day and task, and only keep the open day in state.
# More partitions would only add files to every checkpoint.
FEW_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


@dataclass
class StreamJob:
    """A job's running queries and result reader. Exiting the context manager stops the queries."""

    queries: Sequence[StreamingQuery]
    monitors: Sequence[QueryMonitor]
    read: Callable[[], DataFrame]

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        for query in self.queries:
            query.stop()
        for monitor in self.monitors:
            monitor.close()

    def drain(self) -> None:
        """Block until all available input is processed. Raise if a query failed or was stopped."""
        for query in self.queries:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    f"{query.name} was stopped, and may have left input unread"
                )

    def finish(self) -> DataFrame:
        """Process all available input, stop the queries and return the result."""
        with self:
            self.drain()
        return self.read()

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Combine both jobs into one that returns this job's result."""
        monitors = [*self.monitors, *other.monitors]
        return StreamJob([*self.queries, *other.queries], monitors, self.read)


def append_to_table(
    stream_df: DataFrame,
    folder: str,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Append `stream_df` to the Parquet table `<folder>/<name>` with exactly-once semantics."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    query, monitor = _start_query(spark, writer, folder, name, settings)
    return StreamJob(
        [query], [monitor], lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
    on_idle: Callable[[], object] | None = None,
) -> StreamJob:
    """Call `batch_handler` with the DataFrame and batch id of every non-empty micro-batch.

    After a failure the same batch is retried; a `BatchTable` ignores the duplicate write.
    """
    spark = stream_df.sparkSession
    batch_settings = {key: spark.conf.get(key) for key in _STATE_FIXED_SETTING_KEYS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), short_lived_work(spark):
            # count() evaluates the whole batch once, which upstream stateful operators rely on.
            if batch_df.count():
                with session_settings(batch_df.sparkSession, batch_settings):
                    batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query, monitor = _start_query(spark, writer, folder, "batches", settings, on_idle)
    return StreamJob([query], [monitor], read_result)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    query_settings: Mapping[str, str] | None,
    on_idle: Callable[[], object] | None = None,
) -> tuple[StreamingQuery, QueryMonitor]:
    checkpoint = f"{folder}/checkpoints/{name}"
    defaults = _DEFAULT_SETTINGS | (
        _LOCAL_DEFAULT_SETTINGS if Location(spark, checkpoint).is_local() else {}
    )
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
    monitor = QueryMonitor(spark, checkpoint, folder, on_idle)
    spark.streams.addListener(monitor)
    try:
        # A query copies the session's settings when it starts.
        with session_settings(
            spark, {**settings, **(query_settings or {}), **_REQUIRED_SETTINGS}
        ):
            return writer.start(), monitor
    except Exception:
        monitor.close()
        raise
