"""Streaming query monitoring: watermark drop metrics and idle callbacks."""

import json
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_seconds, when
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from curbrate.files import Location
from curbrate.functions import clock

_OBSERVATION_NAME = "at_watermark"
_REPORT_SCHEMA = "micro_batch long, readings long, watermark string, dropped_groups long, state_bytes long"
# Spark drops listener events when its queue is full, so the termination event may never arrive.
_LAST_EVENT_TIMEOUT_SECONDS = 60


def observe_reading_count(readings_df: DataFrame) -> DataFrame:
    """Add an observed metric counting the readings that reach the watermark in each micro-batch."""
    return readings_df.observe(_OBSERVATION_NAME, count("*").alias("readings"))


def read_drop_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late-data reports of the job in `folder`, one row per `micro_batch` with `readings`.

    `watermark` is the timezone-naive watermark applied to the batch, initially null. Spark
    aggregates readings before dropping late data, so `dropped_groups` counts each late lot window,
    session, bundle of readings or duplicated reading once. `state_bytes` is the state store's
    memory usage after the batch.
    """
    path = Location(spark, f"{folder}/progress").make_folder().path
    watermark_ts = col("watermark").try_cast("timestamp")
    watermark = when(
        unix_seconds(watermark_ts) > 0, clock.from_event_time(watermark_ts)
    )
    return (
        spark.read.schema(_REPORT_SCHEMA).json(path).withColumn("watermark", watermark)
    )


class QueryMonitor(StreamingQueryListener):
    """Monitors the query `name` until it terminates and writes drop reports to `<folder>/progress`.

    Spark invokes the listener, so the job needs no polling. While the query is idle, `on_idle` is
    called every `spark.sql.streaming.noDataProgressEventInterval`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        on_idle: Callable[[], object] | None,
    ):
        self._session = spark
        self._name = name
        self._on_idle = on_idle
        self._reports = Location(spark, f"{folder}/progress")
        self._run, self._has_ended = None, Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self._name and self._run is None:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self._run:
            self._report(event.progress)

    def onQueryIdle(self, event) -> None:
        if event.runId == self._run and self._on_idle:
            self._on_idle()

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._has_ended.set()

    def close(self) -> None:
        """Wait for the stopped query's pending events, then remove the listener."""
        if self._run is not None:
            self._has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        self._session.streams.removeListener(self)

    def _report(self, progress: StreamingQueryProgress) -> None:
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        if metrics and metrics["readings"]:
            state_operators = progress.stateOperators
            report = {
                "micro_batch": progress.batchId,
                "readings": metrics["readings"],
                "watermark": progress.eventTime.get("watermark"),
                "dropped_groups": sum(
                    op.numRowsDroppedByWatermark for op in state_operators
                ),
                "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
            }
            (self._reports / f"{progress.batchId}.json").write_text(json.dumps(report))
