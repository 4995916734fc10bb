"""Event-time window and session aggregations on streams of typed readings.

The watermark follows the maximum `ts` of earlier micro-batches. A window is emitted once, when the
watermark passes its end; its state is then evicted and late rows for it are dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_interval, window

from curbrate.functions import clock
from curbrate.functions.clock import to_interval_string
from curbrate.functions.pricing import Figures
from curbrate.operators.demand import ONE_DAY
from curbrate.streaming.progress import observe_reading_count


def with_watermark(readings_df: DataFrame, wait: timedelta) -> DataFrame:
    """Add the event-time column `clock`, with a watermark delay of `wait`."""
    event_time_df = observe_reading_count(readings_df).withColumn(
        "clock", clock.to_event_time(col("ts"))
    )
    return event_time_df.withWatermark("clock", to_interval_string(wait))


def aggregate_closed_windows(
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    size: timedelta = ONE_DAY,
    slide: timedelta | None = None,
    wait: timedelta = timedelta(0),
) -> DataFrame:
    """Streaming version of `aggregate_window_metrics`. A window closes `wait` after its end `t`.

    If `slide` is set, overlapping windows start at that interval, aligned to the Unix epoch.
    """
    df = with_watermark(readings_df, wait)
    metrics = Figures.of_reading().pooled().named()
    if slide is None and clock.is_truncated_at_midnight(size):
        # Time windows have a fixed length, but a session with a dynamic gap can end at any `t`.
        remaining_seconds = clock.epoch_seconds(col("t")) - clock.epoch_seconds(
            col("ts")
        )
        session_window = F.session_window(
            "clock", make_interval(secs=remaining_seconds)
        )
        df = df.withColumn("t", clock.window_end(col("ts"), size))
        return (
            df.groupBy(*keys, "t", session_window).agg(*metrics).drop("session_window")
        )
    return (
        df.groupBy(
            *keys,
            window("clock", to_interval_string(size), to_interval_string(slide or size))
        )
        .agg(*metrics)
        .withColumn("window", clock.from_event_time(col("window.end")))
        .withColumnRenamed("window", "t")
    )


def aggregate_closed_sessions(
    readings_df: DataFrame, max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate each lot's sessions, in which consecutive readings are at most `max_gap` apart.

    A session closes once the stream's maximum event time passes its last reading plus the gap.
    """
    # A one-second watermark delay keeps the session open for a reading at exactly `max_gap`.
    return (
        with_watermark(readings_df, timedelta(seconds=1))
        .groupBy("lot_id", F.session_window("clock", to_interval_string(max_gap)))
        .agg(*aggregates)
        .drop("session_window")
    )
