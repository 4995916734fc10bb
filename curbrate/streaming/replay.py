"""Replay historical data through a streaming job, for backfills and backtests."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    transform,
)

from curbrate.files import Location
from curbrate.functions.clock import DAY, epoch_seconds
from curbrate.operators.features import parse_raw_timestamp
from curbrate.operators.skew import rows_per_task
from curbrate.session import session_settings, get_shuffle_partitions
from curbrate.sources.deliveries import stage_deliveries
from curbrate.sources.inbox import Inbox
from curbrate.streaming.backlog import process_backlog
from curbrate.streaming.runtime import StreamJob
from curbrate.workspace import temporary_folder, new_work_folder

# Starts a streaming job: takes an input stream and an output folder, returns the running queries.
JobStarter = Callable[[DataFrame, str], StreamJob]

_MIN_SPANS = 3
# Readings aggregate to far fewer state rows, so one partition can handle several tasks' input.
_TASKS_PER_PARTITION = 8
# Sessionization holds a task's input in memory twice, hashed and sorted. That is many times its
# size in Parquet, so a default 128 MB split would need gigabytes.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


def replay(
    table: DataFrame, start: JobStarter, max_files: int | None = None
) -> DataFrame:
    """Stream `table` through a job, one micro-batch per `batch_no`, and return the job's result.

    If `max_files` is set, a large delivery is split across several micro-batches.
    """
    return _replay(table, col("batch_no"), "parquet", start, max_files)


def replay_in_time_order(raw_df: DataFrame, start: JobStarter) -> DataFrame:
    """Like `replay`, but split the raw readings into consecutive time spans so none arrives late.

    The number of spans grows with the table to keep the state per span bounded. A larger span gets
    more read tasks rather than larger ones, and more state partitions.
    """
    spark = raw_df.sparkSession
    event_seconds = epoch_seconds(parse_raw_timestamp())
    rows_per_partition = _TASKS_PER_PARTITION * rows_per_task(spark)
    rows_per_span = rows_per_partition * get_shuffle_partitions(spark)
    num_spans = max(_MIN_SPANS, raw_df.count() // rows_per_span)
    seconds_df = raw_df.select(event_seconds.alias("second"))
    quantiles = seconds_df.approxQuantile(
        "second", [n / num_spans for n in range(1, num_spans)], 0.15 / num_spans
    )
    # Round down to midnight: mid-day splits free no state, and this caps boundaries at one per day.
    boundaries = lit(sorted({q // DAY * DAY for q in quantiles})).cast("array<double>")
    prior_boundaries = transform(
        array(event_seconds), lambda ts: F.filter(boundaries, lambda b: b <= ts)
    )
    span_index = size(prior_boundaries[0])
    # There is one state partition per file, so cap each file at a partition's row limit.
    return _replay(
        raw_df,
        span_index,
        "parquet",
        start,
        file_rows=rows_per_partition,
        read_settings=_SMALL_SPLIT_SETTINGS,
    )


def replay_as_csv(lines: DataFrame, start: JobStarter) -> DataFrame:
    """Like `replay`, but rebuild the source CSV files from the stored feed lines."""
    # Line breaks and BOMs can't be written within a line. The placeholder keeps the line invalid.
    sanitized_text = regexp_replace(
        coalesce("line_text", lit("")), r"[\r\n\x{FEFF}]", "?"
    )
    # The text format allows one data column; `delivery` is only used to name the folders.
    text_df = lines.select(
        sanitized_text.alias("line_text"), col("batch_no").alias("delivery")
    )
    return _replay(text_df, col("delivery"), "text", start)


def _replay(
    rows: DataFrame,
    delivery_col: Column,
    file_format: str,
    start: JobStarter,
    max_files: int | None = None,
    file_rows: int | None = None,
    read_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    output_path = new_work_folder(spark, "replay")
    with temporary_folder(spark) as folder:
        staged = stage_deliveries(
            rows, delivery_col, folder / "inbox", file_format, file_rows
        )
        inbox = Inbox(spark, f"{folder.path}/inbox", f"{folder.path}/archive")
        stream_df = (
            inbox.lines()
            if file_format == "text"
            else inbox.table(rows.schema, max_files)
        )
        num_partitions = _choose_state_partition_count(spark, staged.values())

        def start_job(is_last: bool) -> StreamJob:
            # A live job runs a no-data micro-batch after each delivery to emit closed windows.
            # In a replay the next delivery emits them too, so only the last delivery needs one.
            settings = {
                "spark.sql.streaming.noDataMicroBatches.enabled": str(is_last).lower(),
                "spark.sql.shuffle.partitions": str(num_partitions),
            }
            with session_settings(spark, settings):
                return start(stream_df, output_path)

        # The file source reads this session's config in every micro-batch, not the query's copy.
        with session_settings(spark, read_settings or {}):
            if len(staged) > 1:
                process_backlog(inbox, partial(start_job, is_last=False), leave=1)
            # Drain once more so the job detects that there is no new input.
            start_last_job = partial(start_job, is_last=True)
            return process_backlog(
                inbox, start_last_job, await_more=lambda job: job.drain()
            ).read()


def _choose_state_partition_count(
    spark: SparkSession, deliveries: Iterable[Location]
) -> int:
    """Cap state partitions at the usable parallelism, as each writes files in every micro-batch."""
    max_file_count = max((len(delivery.names()) for delivery in deliveries), default=0)
    return min(
        get_shuffle_partitions(spark),
        max(max_file_count, spark.sparkContext.defaultParallelism),
    )
