"""Queries that replay a stored table through a streaming job and return the job's output."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, substring_index

from curbrate.functions.parsing import feed_time
from curbrate.operators.features import MEASURES
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.proximity import Proximity
from curbrate.sources.inbox import MAX_FILES
from curbrate.sources.tables import read_table
from curbrate.streaming import feed, idle_flush, lot_prices, monitoring, running_prices
from curbrate.streaming.clock_guard import guard_clock
from curbrate.streaming.day_book import publish_with_ledger
from curbrate.streaming.progress import read_drop_reports
from curbrate.streaming.replay import replay, replay_as_csv, replay_in_time_order
from curbrate.streaming.runtime import StreamJob
from curbrate.streaming.tariffs import publish_tariffs


def _read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_lines")


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lot_readings")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed table with an event time and a day key."""
    ingested_df = replay(
        _read_feature_lines(spark, data_dir), feed.ingest_feed, MAX_FILES
    )
    return ingested_df.select("line_id", "t", "day_key", *MEASURES)


def stream_demand_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final pooled demand price per closed day of the CSV feed, ignoring late lines."""
    return replay_as_csv(
        _read_feature_lines(spark, data_dir), feed.publish_pooled_prices
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines that arrived too late to be included in their day's price."""
    late_df = replay(_read_feature_lines(spark, data_dir), feed.capture_late_lines)
    return late_df.select("line_id", "batch_no", "ts", "t", "stream_time")


def stream_backlog_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a feed backlog one delivery at a time and report line outcomes per delivery."""
    ledger_df = replay_as_csv(_read_feature_lines(spark, data_dir), publish_with_ledger)
    batch_no = substring_index("delivery", "=", -1).cast("int")
    return ledger_df.select(batch_no.alias("batch_no"), "*").drop(
        "delivery", "open_day"
    )


def stream_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled daily prices, flushing the open day once the feed is idle."""
    lines_df = _read_feature_lines(spark, data_dir)
    event_time = feed_time(substring_index("line_text", ",", 1))
    max_event_time = lines_df.agg(F.max(event_time)).first()[0] or datetime.min
    # The stored feed has no arrival times, so simulate a clock that starts at the latest event and
    # advances one day per watchdog check. The idle period after the last delivery crosses midnight.
    clock = (
        max_event_time + min(timedelta(days), datetime.max - max_event_time)
        for days in count()
    )
    job = partial(
        idle_flush.publish_despite_outages, now=clock.__next__, check_every=timedelta(1)
    )
    return replay_as_csv(lines_df, job).select("t", "last_ts", "queue_count", "price")


def stream_linear_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running price for each in-order reading, ignoring late readings and duplicates."""
    prices_df = replay(
        _read_raw_readings(spark, data_dir), running_prices.publish_running_prices
    )
    return prices_df.select("obs_id", "lot_id", col("t").alias("ts"), "price")


def stream_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both price models on one stream of raw readings and return their combined output."""
    prices_df = replay(
        _read_raw_readings(spark, data_dir), running_prices.publish_price_feed
    )
    return prices_df.select("model", "lot_id", "t", "price")


def stream_demand_price_by_lot(
    spark: SparkSession, data_dir: str, wait: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each lot's final daily price, with `wait` as the allowed lateness for lagging lots."""
    prices_df = replay(
        _read_raw_readings(spark, data_dir),
        partial(lot_prices.publish_lot_prices, wait=wait),
    )
    return prices_df.select("lot_id", "t", "queue_count", "price")


def stream_guarded_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lot prices with no allowed lateness, keeping clock skew from closing days."""
    start_job = partial(lot_prices.publish_lot_prices, wait=timedelta(0))
    prices_df = replay(
        _read_raw_readings(spark, data_dir), partial(guard_clock, start=start_job)
    )
    return prices_df.select("lot_id", "t", "queue_count", "price")


def stream_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery, how many lot-days had late readings dropped from the daily prices."""

    def start_job(raw_df: DataFrame, folder: str) -> StreamJob:
        job = lot_prices.publish_lot_prices(raw_df, folder)
        return replace(job, read=partial(read_drop_reports, spark, folder))

    seq = row_number().over(Window.orderBy("micro_batch")).cast("bigint").alias("seq")
    dropped = col("dropped_groups").alias("dropped_lot_days")
    return replay(_read_raw_readings(spark, data_dir), start_job).select(
        seq, "readings", "watermark", dropped
    )


def stream_sliding_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's price over a 24-hour window that slides every six hours."""
    job = partial(
        lot_prices.publish_lot_prices, wait=timedelta(0), slide=timedelta(hours=6)
    )
    prices_df = replay_in_time_order(_read_raw_readings(spark, data_dir), job)
    return prices_df.select("lot_id", "t", "queue_count", "price")


def stream_competitor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's daily price, adjusted toward its neighbours' prices when the day closes."""
    neighbourhoods = Neighbourhoods.of(read_table(spark, data_dir, "lots"))
    job = partial(lot_prices.publish_competitor_prices, neighbourhoods=neighbourhoods)
    return replay_in_time_order(_read_raw_readings(spark, data_dir), job).drop(
        "competitor_mean"
    )


def stream_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lot prices, adjusted at day close toward proximity-weighted neighbour prices."""
    proximity = Proximity.of(read_table(spark, data_dir, "lots"))
    job = partial(lot_prices.publish_weighted_prices, proximity=proximity)
    return replay_in_time_order(_read_raw_readings(spark, data_dir), job)


def readings_to_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into smoothed, competition-adjusted daily tariffs per lot and vehicle."""
    neighbourhoods = Neighbourhoods.of(read_table(spark, data_dir, "lots"))
    return replay(
        _read_raw_readings(spark, data_dir),
        partial(publish_tariffs, neighbourhoods=neighbourhoods),
    )


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's latest state and the provisional price for its current day."""
    return replay(
        _read_raw_readings(spark, data_dir), lot_prices.keep_live_board, MAX_FILES
    ).select(
        "lot_id",
        "last_ts",
        "occupancy",
        "capacity",
        "queue_length",
        "t",
        "queue_count",
        "price",
    )


def stream_dedupe(
    spark: SparkSession, data_dir: str, memory: timedelta = timedelta(days=7)
) -> DataFrame:
    """Deduplicate readings by lot and timestamp, keeping the first to arrive."""
    deduplicated_df = replay(
        _read_raw_readings(spark, data_dir),
        partial(monitoring.keep_first_arrivals, memory=memory),
    )
    return deduplicated_df.select(
        "lot_id", "ts", "obs_id", "batch_no", "occupancy", "capacity"
    )


def stream_queue_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's long-queue sessions, emitted once they have ended."""
    return replay_in_time_order(
        _read_raw_readings(spark, data_dir), monitoring.report_queue_sessions
    )


def stream_silent_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each gap of more than a day in a lot's readings."""
    return replay_in_time_order(
        _read_raw_readings(spark, data_dir), monitoring.alert_on_silence
    )
