"""Running price tables, updated incrementally per delivery and restated for late-arriving data."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from curbrate.operators.features import (
    extract_reading_features,
    filter_timestamped_lot_readings,
)
from curbrate.operators.running_price import (
    STEP_COLUMNS,
    get_latest_prices,
    compute_running_prices,
)
from curbrate.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    rows_per_task,
    hint_shuffle_join,
    spread_join,
)
from curbrate.rules import LinearRule
from curbrate.sources.batch_tables import KeyedTable
from curbrate.sources.deliveries import Backlog, ChangedDeliveryError, iter_deliveries
from curbrate.sources.views import register_keyed_table_view
from curbrate.workspace import materialize, short_lived_work

_LOT_DAY_KEY = ["lot_id", "reading_date"]
_PRICES_SCHEMA = """
    lot_id string, seq bigint, ts timestamp_ntz, obs_id bigint, ratio double, price double,
    reading_date date"""
_OPENING_STATE_SCHEMA = (
    "lot_id string, seq_before bigint, price_before double, reading_date date"
)
_STATE_SCHEMA = """
    lot_id string, seq bigint, ts timestamp_ntz, obs_id bigint, price double,
    late_deliveries bigint"""
# Sentinel that sorts after every date string.
_NEVER = "never"


@dataclass(frozen=True)
class _Reopening:
    """The stored rows that delivery `number` reprices: those of `lots` from their `first_day` on.

    Many lots restate recent days, but few restate older ones. Older partitions therefore use a
    broadcast join, and only partitions from `crowded_from` on are shuffled.
    """

    number: int
    lots: DataFrame
    heavy: HeavyKeys
    earliest: str
    crowded_from: str

    @classmethod
    def of(cls, batch_no: int, lots: DataFrame, heavy_keys: HeavyKeys) -> "_Reopening":
        """Build from each lot's earliest new timestamp (`first_new`) and last stored one (`ts`)."""
        first_day = col("first_new").cast("date")
        lots = lots.filter(first_day <= col("ts").cast("date"))
        lots = lots.select("lot_id", first_day.alias("first_day"))
        counts = dict(
            sorted(lots.groupBy(col("first_day").cast("string")).count().collect())
        )
        broadcast_limit = rows_per_task(lots.sparkSession)
        shuffle_days = (
            day
            for day, count in zip(counts, accumulate(counts.values()))
            if count > broadcast_limit
        )
        return cls(
            batch_no,
            lots,
            heavy_keys,
            min(counts, default=_NEVER),
            next(shuffle_days, _NEVER),
        )

    def reopened(self, table: KeyedTable) -> DataFrame:
        """Return the rows of `table` that must be restated."""
        days = [day for day in table.parts(self.number) if day >= self.earliest]
        return self._with_first_day(table, days).filter("reading_date >= first_day")

    def kept(self, table: KeyedTable, days: Collection[str]) -> DataFrame:
        """Return the unaffected rows in the `days` partitions of `table`."""
        stored = self._with_first_day(table, days)
        return stored.filter("first_day IS NULL OR reading_date < first_day")

    def _with_first_day(self, table: KeyedTable, days: Collection[str]) -> DataFrame:
        older_rows = table.read(
            [day for day in days if day < self.crowded_from], self.number
        )
        broadcast_lots = self.lots.filter(
            col("first_day").cast("string") < self.crowded_from
        )
        older_rows = older_rows.join(broadcast(broadcast_lots), "lot_id", "left")
        if self.crowded_from == _NEVER:
            return older_rows
        recent_rows = table.read(
            [day for day in days if day >= self.crowded_from], self.number
        )
        shuffle_lots = self.lots.hint("shuffle_hash")
        salt_columns = recent_rows.columns
        return older_rows.unionByName(
            spread_join(
                recent_rows,
                shuffle_lots,
                ["lot_id"],
                "left",
                heavy=self.heavy,
                spread_by=salt_columns,
            )
        )


class RunningPriceTables:
    """A running price per reading in `<folder>/prices`, and each lot's latest in `<folder>/state`.

    A delivery reprices each lot from the earliest day for which it contains a reading.
    `<folder>/openings` stores each lot's state at the start of each day, so earlier days are
    neither reread nor rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: LinearRule = LinearRule()
    ):
        self.prices = KeyedTable(
            spark, f"{folder}/prices", _PRICES_SCHEMA, _LOT_DAY_KEY, "reading_date"
        )
        self.openings = KeyedTable(
            spark,
            f"{folder}/openings",
            _OPENING_STATE_SCHEMA,
            _LOT_DAY_KEY,
            "reading_date",
        )
        self.state = KeyedTable(spark, f"{folder}/state", _STATE_SCHEMA, ["lot_id"])
        self.rule = rule

    def read(self) -> DataFrame:
        """Return `readings`, `last_ts`, `price`, `late_deliveries` and `mean_price` per lot."""
        state = self.state.read().withColumnsRenamed(
            {"seq": "readings", "ts": "last_ts"}
        )
        mean_prices = (
            self.prices.read().groupBy("lot_id").agg(avg("price").alias("mean_price"))
        )
        return state.join(mean_prices, "lot_id").drop("obs_id")

    def publish_as(self, name: str) -> None:
        """Register the views `<name>_prices` and `<name>_state` on the current table snapshots."""
        register_keyed_table_view(self.prices, f"{name}_prices")
        register_keyed_table_view(self.state, f"{name}_state")

    def catch_up(self, raw: DataFrame) -> None:
        """Apply the pending deliveries in `raw` in `batch_no` order."""
        backlog = Backlog.of(raw, self.state)
        steps = filter_timestamped_lot_readings(
            extract_reading_features(backlog.rows)
        ).select("batch_no", *STEP_COLUMNS)
        for batch_no, delivery in iter_deliveries(steps):
            with short_lived_work(raw.sparkSession):
                self._apply(
                    batch_no, delivery.drop("batch_no"), backlog.receipt(batch_no)
                )

    def _apply(self, batch_no: int, delivery: DataFrame, receipt: dict) -> None:
        started, committed = (
            table.note().get("deliveries") for table in (self.prices, self.state)
        )
        if started not in (committed, receipt["deliveries"]):
            raise ChangedDeliveryError(
                f"finish the interrupted delivery {started[-1][0]} first"
            )
        delivery_stats = delivery.groupBy("lot_id").agg(
            F.min("ts").alias("first_new"), F.count("*").alias("new_readings")
        )
        delivery_stats = materialize(delivery_stats, "arrivals")
        previous_state = hint_shuffle_join(self.state.matching(delivery_stats))
        lots = materialize(
            delivery_stats.join(previous_state, "lot_id", "left"), "lots"
        )
        heavy_keys = find_heavy_keys(
            lots, "lot_id", size=col("new_readings") + zeroifnull("seq")
        )
        restatement = _Reopening.of(batch_no, lots, heavy_keys)
        resume_points = materialize(
            self._starts(lots, restatement.reopened(self.openings)), "starts"
        )

        steps = delivery.unionByName(
            restatement.reopened(self.prices).select(*STEP_COLUMNS)
        )
        prices = compute_running_prices(
            steps, self.rule, resume_after=resume_points, heavy_lots=heavy_keys
        )
        dated_prices = prices.withColumn("reading_date", col("ts").cast("date"))
        stored_prices = self.prices.restate(
            batch_no, dated_prices, partial(restatement.kept, self.prices), **receipt
        )

        # Retries are safe: state is written last, and other tables are read at their pre-batch version.
        closing_prices = get_latest_prices(
            stored_prices, (F.min("seq") - 1).alias("seq_before"), keys=_LOT_DAY_KEY
        )
        lot_window = Window.partitionBy("lot_id").orderBy("reading_date")
        start_prices = hint_shuffle_join(
            resume_points.select("lot_id", col("price").alias("start"))
        )
        lot_days = closing_prices.join(start_prices, "lot_id").withColumns(
            {
                "price_before": coalesce(lag("price").over(lot_window), "start"),
                "is_last": lead("reading_date").over(lot_window).isNull(),
            }
        )
        lot_days = materialize(lot_days.drop("start"), "lot-days")
        self.openings.restate(
            batch_no, lot_days, partial(restatement.kept, self.openings)
        )

        is_late = col("first_new") < col("ts")
        late_count = zeroifnull(col("late_deliveries") + is_late.cast("int")).alias(
            "late_deliveries"
        )
        state = lot_days.filter("is_last").join(
            hint_shuffle_join(lots.select("lot_id", late_count)), "lot_id"
        )
        self.state.write(batch_no, state, **receipt)

    def _starts(self, lots: DataFrame, affected_openings: DataFrame) -> DataFrame:
        """Return where each lot resumes: before its first restated day, else after its last reading."""
        opening = F.min(struct("seq_before", "price_before")).alias("opening")
        start_price = lit(float(self.rule.start_price))
        first_openings = hint_shuffle_join(
            affected_openings.groupBy("lot_id").agg(opening)
        )
        return lots.join(first_openings, "lot_id", "left").select(
            "lot_id",
            lit(None).cast("timestamp_ntz").alias("ts"),
            lit(None).cast("bigint").alias("obs_id"),
            coalesce("opening.seq_before", "seq", lit(0)).alias("seq"),
            coalesce("opening.price_before", "price", start_price).alias("price"),
        )
