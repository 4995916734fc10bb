"""Publish a full feature export after every delivery and log the row counts of each release."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, lit

from curbrate.operators.features import FEATURES, extract_reading_features
from curbrate.sources.batch_tables import BatchTable
from curbrate.sources.deliveries import Backlog, ChangedDeliveryError
from curbrate.sources.feature_csv import read_feature_csv, write_feature_files
from curbrate.sources.releases import Releases
from curbrate.workspace import materialize, short_lived_work

_LOG_SCHEMA = (
    "batch_no int, reading_date date, readings bigint, complete_readings bigint"
)


class ExportReleases:
    """Maintains the cumulative export at `<folder>/export/current` and its log at `<folder>/log`.

    If `retain` is above 0, only that many of the releases published by this instance are kept.
    """

    def __init__(self, spark: SparkSession, folder: str, retain: int = 0):
        self.releases = Releases(spark, f"{folder}/export")
        self.log = BatchTable(spark, f"{folder}/log", _LOG_SCHEMA)
        self.retain = retain

    def read(self) -> DataFrame:
        """Return the log with `added_readings` per date and a `retained` flag per release."""
        date_window = Window.partitionBy("reading_date").orderBy("batch_no")
        return self.log.read().withColumns(
            {
                "added_readings": col("readings")
                - lag("readings", 1, 0).over(date_window),
                "retained": col("batch_no").isin(self.releases.stored()),
            }
        )

    def catch_up(self, raw: DataFrame) -> None:
        """Publish a release for each new delivery in `raw`, which must include all earlier ones."""
        spark = raw.sparkSession
        backlog = Backlog.of(raw, self.log)
        if not backlog.sizes:
            return
        with short_lived_work(spark):
            features = materialize(
                extract_reading_features(raw).select("batch_no", *FEATURES), "features"
            )
            if features.count() != sum((backlog.applied | backlog.sizes).values()):
                raise ChangedDeliveryError(
                    "the readings lack a delivery that has been released"
                )
            for batch_no in sorted(backlog.sizes):
                snapshot = features.filter(col("batch_no") <= batch_no)
                self.releases.publish(partial(write_feature_files, snapshot), batch_no)
                # Write the log last, from the `current` path, so an interrupted run is safe to retry.
                daily_counts = _daily_counts(
                    read_feature_csv(spark, self.releases.current)
                )
                log_entry = daily_counts.withColumn("batch_no", lit(batch_no))
                self.log.write(batch_no, log_entry, **backlog.receipt(batch_no))
                if self.retain:
                    self.releases.expire(self.retain)


def _daily_counts(export: DataFrame) -> DataFrame:
    is_complete = reduce(operator.and_, map(isnotnull, export.columns))
    return export.groupBy(col("Timestamp").cast("date").alias("reading_date")).agg(
        count("*").alias("readings"), count_if(is_complete).alias("complete_readings")
    )
