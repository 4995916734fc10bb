"""Streaming jobs that deduplicate raw readings, sessionize long queues and alert on inactivity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct

from curbrate.operators.features import (
    MEASURES,
    extract_reading_features,
    filter_timestamped_lot_readings,
)
from curbrate.sources.batch_tables import BatchTable
from curbrate.streaming.runtime import StreamJob, append_to_table, for_each_batch
from curbrate.streaming.windows import aggregate_closed_sessions, with_watermark


def keep_first_arrivals(
    raw: DataFrame, folder: str, memory: timedelta = timedelta(days=7)
) -> StreamJob:
    """Deduplicate by lot and timestamp, appending each first arrival to `<folder>/readings`.

    A reading is accepted and kept in state only while it is less than `memory` behind the latest
    event time. `dropDuplicates` would keep an arbitrary duplicate within a micro-batch; this keeps
    the first by `batch_no`, `received_at` and `obs_id`.
    """
    arrival = struct("batch_no", "received_at", "obs_id", *MEASURES)
    # `current_timestamp` is fixed per micro-batch, so a key is new if it has only one `seen_at`.
    is_new = F.min("seen_at") == F.max("seen_at")
    deduplicated_df = (
        with_watermark(
            filter_timestamped_lot_readings(extract_reading_features(raw)), memory
        )
        .withColumn("seen_at", current_timestamp())
        .groupBy("clock", "lot_id", "ts")
        .agg(F.min(arrival).alias("first"), is_new.alias("is_new"))
        .filter("is_new")
        .select("lot_id", "ts", "first.*", col("ts").cast("date").alias("reading_date"))
    )
    table = BatchTable(
        raw.sparkSession, f"{folder}/readings", deduplicated_df.schema, "reading_date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df)

    return for_each_batch(deduplicated_df, folder, write_batch, table.read, "update")


def report_queue_sessions(
    raw: DataFrame,
    folder: str,
    min_queue: int = 5,
    max_gap: timedelta = timedelta(minutes=90),
) -> StreamJob:
    """Append closed sessions of readings with `queue_length >= min_queue` to `<folder>/sessions`."""
    long_queues_df = filter_timestamped_lot_readings(
        extract_reading_features(raw)
    ).filter(col("queue_length") >= min_queue)
    sessions_df = aggregate_closed_sessions(
        long_queues_df,
        max_gap,
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("readings"),
        F.max("queue_length").alias("peak_queue"),
    )
    return append_to_table(sessions_df, folder, "sessions")


def alert_on_silence(
    raw: DataFrame, folder: str, max_silence: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Append one alert to `<folder>/alerts` whenever a lot has no readings for over `max_silence`.

    Readings from other lots advance the watermark, so the alert fires even if the lot never resumes.
    """
    readings_df = filter_timestamped_lot_readings(extract_reading_features(raw))
    sessions_df = aggregate_closed_sessions(
        readings_df, max_silence, F.max("ts").alias("last_ts")
    )
    alerts_df = sessions_df.withColumn("alert_ts", col("last_ts") + max_silence)
    return append_to_table(alerts_df, folder, "alerts")
