"""Publish daily prices on time even when the feed is idle.

A day normally closes when a line from a later day arrives, so an outage delays its price until the
feed resumes. Here a heartbeat, which has a timestamp but no measurements, can also close the day.
It never advances the watermark past the end of the latest day with data, so days within the outage
stay open for their backlog. Every line is aggregated into a day, recorded as late or quarantined.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbrate.files import Location
from curbrate.functions.pricing import PriceFormula, demand_price
from curbrate.operators.features import conform_lines
from curbrate.streaming.day_book import DailyPriceStore
from curbrate.streaming.runtime import StreamJob, for_each_batch

_IDLE_EVENT_INTERVAL_KEY = "spark.sql.streaming.noDataProgressEventInterval"


@dataclass
class IdleWatchdog:
    """Emits a heartbeat when the feed position hasn't advanced within the `patience` timeout."""

    heartbeats: Location
    feed_position: Callable[[], object]
    open_day: Callable[[], date | None]
    patience: timedelta
    now: Callable[[], datetime]
    _position: object = None
    _moved_at: datetime | None = None
    _one_at_a_time: Lock = field(default_factory=Lock)

    def check(self) -> bool:
        """Emit a heartbeat for the end of the open day if due, and return whether one was due."""
        with self._one_at_a_time:
            return self._check()

    def _check(self) -> bool:
        now = self.now()
        position = self.feed_position()
        day = self.open_day()
        if self._moved_at is None or position != self._position:
            self._position, self._moved_at = position, now
            return False
        if now - self._moved_at < self.patience or day is None or day >= now.date():
            return False
        midnight = (day + timedelta(days=1)).isoformat()
        if not (self.heartbeats / midnight).exists():
            (self.heartbeats / midnight).write_text(midnight)
        return True


@dataclass
class WatchedJob(StreamJob):
    """A job whose `drain` also runs the watchdog check and waits for any resulting flush."""

    watchdog: IdleWatchdog
    read_late: Callable[[], DataFrame]

    def drain(self) -> None:
        super().drain()
        if self.watchdog.check():
            super().drain()


def publish_despite_outages(
    lines: DataFrame,
    folder: str,
    patience: timedelta = timedelta(minutes=30),
    now: Callable[[], datetime] = datetime.now,
    formula: PriceFormula = demand_price,
    check_every: timedelta = timedelta(minutes=1),
) -> WatchedJob:
    """Append each day's final price to `<folder>/prices`, even if the feed is idle at midnight.

    As in `publish_pooled_prices`, a day closes when a line from a later day arrives. It also closes
    once it has ended in wall-clock time and no line has arrived for `patience`. A lagging feed that
    still delivers is not idle. `last_ts` is the latest event time included in the day, and lines
    that arrive after their day has closed go to `<folder>/late`.

    The job runs unattended: while it is idle, Spark's idle events trigger the watchdog at
    `check_every` intervals. `now` must return a naive datetime in the lots' local time.
    """
    spark = lines.sparkSession
    parsed_df = conform_lines(lines)
    store = DailyPriceStore(parsed_df, folder, formula)
    heartbeat_dir = Location(spark, f"{folder}/heartbeats").make_folder()
    heartbeat_ts = col("value").cast("timestamp_ntz").alias("ts")
    heartbeats_df = spark.readStream.text(heartbeat_dir.path).select(heartbeat_ts)
    combined_df = parsed_df.unionByName(heartbeats_df, allowMissingColumns=True)

    watchdog = IdleWatchdog(
        heartbeat_dir, lambda: store.entries, store.open_day, patience, now
    )
    idle_settings = {
        _IDLE_EVENT_INTERVAL_KEY: f"{check_every // timedelta(milliseconds=1)}ms"
    }
    job = for_each_batch(
        combined_df,
        folder,
        store.enter,
        store.prices.read,
        settings=idle_settings,
        on_idle=watchdog.check,
    )
    return WatchedJob(job.queries, job.monitors, job.read, watchdog, store.late.read)
