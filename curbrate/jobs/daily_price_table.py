"""A persisted table of daily prices per lot, restated when late readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, zeroifnull

from curbrate.functions.pricing import Figures, PriceFormula, demand_price
from curbrate.operators.demand import aggregate_window_metrics, with_price
from curbrate.operators.features import (
    FEATURES,
    filter_complete_lot_readings,
    extract_reading_features,
)
from curbrate.sources.batch_tables import KeyedTable
from curbrate.sources.deliveries import Backlog, iter_deliveries
from curbrate.sources.views import register_keyed_table_view
from curbrate.workspace import short_lived_work

_KEY = ["lot_id", "t"]
_SCHEMA = f"""
    lot_id string, t timestamp_ntz, {Figures.schema()}, price double, first_price double,
    first_batch int, last_batch int, versions bigint, reading_date date"""


class DailyPriceTable:
    """Metrics, current price, `first_price` and delivery lineage for each lot and day.

    A restatement merges the delivery's metrics into the stored ones, so no reading is read twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, formula: PriceFormula = demand_price
    ):
        self.table = KeyedTable(spark, path, _SCHEMA, _KEY, split_by="reading_date")
        self.formula = formula

    def read(self) -> DataFrame:
        return self.table.read()

    def publish_as(self, name: str) -> None:
        """Register the current table snapshot as the view `name` in the Spark catalog."""
        register_keyed_table_view(self.table, name)

    def catch_up(self, raw: DataFrame) -> None:
        """Apply the unprocessed deliveries in `raw`, in `batch_no` order."""
        backlog = Backlog.of(raw, self.table)
        features = extract_reading_features(backlog.rows)
        readings = filter_complete_lot_readings(features).select(
            "batch_no", "lot_id", *FEATURES
        )
        metrics = aggregate_window_metrics(readings, ["batch_no", "lot_id"])
        metrics = metrics.withColumn("reading_date", date_sub(col("t").cast("date"), 1))
        for batch_no, delivery in iter_deliveries(metrics):
            with short_lived_work(raw.sparkSession):
                self.table.write(
                    batch_no, self._restated(delivery), **backlog.receipt(batch_no)
                )

    def _restated(self, delivery: DataFrame) -> DataFrame:
        stored = self.table.matching(delivery).select(
            *_KEY,
            *Figures.columns().named("stored_"),
            "first_price",
            "first_batch",
            "versions",
        )
        metrics = Figures.columns().merged(Figures.columns("stored_"))
        merged = delivery.join(stored, _KEY, "left").withColumns(metrics._asdict())
        return with_price(merged, self.formula).withColumns(
            {
                "first_price": coalesce("first_price", "price"),
                "first_batch": coalesce("first_batch", "batch_no"),
                "last_batch": col("batch_no"),
                "versions": zeroifnull("versions") + 1,
            }
        )
