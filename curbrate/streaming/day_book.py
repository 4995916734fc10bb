"""Pooled daily prices with a reconciliation ledger that covers every feed line.

Spark only reports a count of the rows dropped by a watermark, taken after aggregation. This module
applies the same lateness rule explicitly, so each line is quarantined, recorded as late, included
in a published price or held in the open day. The ledger reconciles these counts with the input.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from curbrate.functions.clock import day_end
from curbrate.functions.pricing import Figures, PriceFormula, demand_price
from curbrate.operators.demand import with_price
from curbrate.operators.features import (
    conform_lines,
    filter_conforming,
    filter_nonconforming,
)
from curbrate.sources.batch_tables import BatchTable
from curbrate.streaming.runtime import StreamJob, for_each_batch
from curbrate.workspace import cached

_DAY_SCHEMA = f"t timestamp_ntz, {Figures.schema()}, last_ts timestamp_ntz"
_OUTCOME_COLUMNS = ("rejected_lines", "late_lines", "counted_lines")
_LEDGER_SCHEMA = f"""
    delivery string, all_lines bigint, rejected_lines bigint, late_lines bigint,
    counted_lines bigint, stream_time timestamp_ntz, published_days bigint, published_lines bigint,
    mean_price double, open_lines bigint, open_day struct<{_DAY_SCHEMA}>"""


class DailyPriceStore:
    """Writes `conform_lines` output to `quarantine`, `late`, `prices` and `ledger` in `folder`.

    The ledger has one row per micro-batch. Its latest row holds the full state: the `stream_time`
    watermark that closes days, and the aggregates of the single `open_day`.
    """

    def __init__(
        self, parsed_df: DataFrame, folder: str, formula: PriceFormula = demand_price
    ):
        spark = parsed_df.sparkSession
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", filter_nonconforming(parsed_df).schema
        )
        self.late = BatchTable(
            spark, f"{folder}/late", filter_conforming(parsed_df).schema
        )
        self.prices = BatchTable(
            spark, f"{folder}/prices", f"{_DAY_SCHEMA}, price double"
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self.entries = 0
        self._formula = formula
        self._times = self.ledger.note()

    def open_day(self) -> date | None:
        """Return the day that has lines but no published price yet, if any."""
        latest_ts, stream_time = (
            self._times.get(name) for name in ("newest_line", "stream_time")
        )
        return (
            date.fromisoformat(latest_ts[:10])
            if latest_ts and latest_ts[:10] == stream_time[:10]
            else None
        )

    def enter(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Heartbeat rows, which have only a `ts`, just advance the watermark.

        The ledger is written last, so an interrupted batch is safe to retry.
        """
        prev_watermarks = self.ledger.note(before=batch_id)
        prev_batch_id = self.ledger.latest_batch(before=batch_id)
        is_late = _is_valid_line() & _is_closed(day_end(col("ts")), prev_watermarks)
        self.quarantine.write(
            batch_id, filter_nonconforming(batch_df).hint("rebalance")
        )
        self.late.write(
            batch_id, filter_conforming(batch_df).filter(is_late).hint("rebalance")
        )

        with cached(
            _aggregate_by_day(batch_df, is_late, self.ledger.scan(prev_batch_id))
        ) as daily_df:
            watermarks = _advance_watermarks(prev_watermarks, daily_df)
            is_counted = col("queue_count") > 0
            is_closed = _is_closed(col("t"), watermarks)
            is_published = is_counted & is_closed
            is_open = is_counted & ~is_closed
            prices_df = with_price(daily_df.filter(is_published), self._formula)
            self.prices.write(batch_id, prices_df)

            open_day = struct("t", *Figures._fields, "last_ts")
            ledger_df = daily_df.agg(
                F.max("delivery").alias("delivery"),
                *(F.sum(name).alias(name) for name in _OUTCOME_COLUMNS),
                F.sum(sum(map(col, _OUTCOME_COLUMNS))).alias("all_lines"),
                _timestamp_literal(watermarks, "stream_time").alias("stream_time"),
                count_if(is_published).alias("published_days"),
                _count_lines_if(is_published).alias("published_lines"),
                _count_lines_if(is_open).alias("open_lines"),
                F.max(when(is_open, open_day)).alias("open_day"),
            )
            mean_price = self.prices.scan(batch_id).agg(avg("price")).scalar()
            self.ledger.write(
                batch_id, ledger_df.withColumn("mean_price", mean_price), **watermarks
            )
        self.entries, self._times = self.entries + 1, watermarks


def publish_with_ledger(
    lines: DataFrame, folder: str, formula: PriceFormula = demand_price
) -> StreamJob:
    """Append each closed day to `<folder>/prices` and each delivery's metrics to the `ledger`.

    The prices match those of `publish_pooled_prices`. The job's result is the ledger.
    """
    parsed_df = conform_lines(lines)
    store = DailyPriceStore(parsed_df, folder, formula)
    return for_each_batch(parsed_df, folder, store.enter, store.ledger.read)


def _timestamp_literal(watermarks: dict, name: str) -> Column:
    return lit(watermarks.get(name)).cast("timestamp_ntz")


def _is_closed(window_end: Column, watermarks: dict) -> Column:
    return coalesce(
        window_end <= _timestamp_literal(watermarks, "stream_time"), lit(False)
    )


def _is_valid_line() -> Column:
    return isnotnull("occupancy")


def _count_lines_if(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("queue_count"))))


def _aggregate_by_day(
    batch_df: DataFrame, is_late: Column, prev_ledger_df: DataFrame
) -> DataFrame:
    """Return the batch's outcome counts and the running aggregates of counted lines, per day.

    Lines without a timestamp are grouped under a null day. There is only one row per day, so the
    result is coalesced to a single partition.
    """
    is_counted = _is_valid_line() & ~is_late
    input_df = (
        batch_df
        if "delivery" in batch_df.columns
        else batch_df.withColumn("delivery", lit(None))
    )
    incoming_df = input_df.select(
        day_end(col("ts")).alias("t"),
        *Figures.of_reading().only_if(is_counted).named(),
        when(is_counted, col("ts")).alias("last_ts"),
        *(
            flag.alias(name)
            for name, flag in zip(
                _OUTCOME_COLUMNS, (isnotnull("reason"), is_late, is_counted)
            )
        ),
        col("delivery").cast("string"),
        "ts",
    )
    return (
        incoming_df.unionByName(
            prev_ledger_df.select("open_day.*"), allowMissingColumns=True
        )
        .groupBy("t")
        .agg(
            *Figures.columns().pooled().named(),
            *(count_if(name).alias(name) for name in _OUTCOME_COLUMNS),
            *(F.max(name).alias(name) for name in ("last_ts", "ts", "delivery")),
        )
        .coalesce(1)
    )


def _advance_watermarks(watermarks: dict, daily_df: DataFrame) -> dict:
    """Return the maximum event times so far over all rows and over counted lines, as strings."""
    source_cols = {"stream_time": "ts", "newest_line": "last_ts"}
    max_exprs = (
        greatest(F.max(ts), _timestamp_literal(watermarks, name)).cast("string")
        for name, ts in source_cols.items()
    )
    return dict(zip(source_cols, daily_df.agg(*max_exprs).first()))
