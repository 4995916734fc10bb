"""Jobs that publish demand prices per lot from a stream of raw readings."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from curbrate.functions.clock import day_end
from curbrate.functions.pricing import Figures, PriceFormula, demand_price
from curbrate.operators.competition import competitor_prices
from curbrate.operators.demand import ONE_DAY, with_price
from curbrate.operators.features import (
    FEATURES,
    filter_complete_lot_readings,
    extract_reading_features,
)
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.proximity import Proximity, weighted_competitor_prices
from curbrate.rules import CompetitionRule, DemandRule
from curbrate.sources.batch_tables import BatchTable, KeyedTable
from curbrate.streaming.runtime import StreamJob, append_to_table, for_each_batch
from curbrate.streaming.windows import aggregate_closed_windows

_ADJUSTED_PRICES_SCHEMA = """
    lot_id string, t timestamp_ntz, own_price double, competitors bigint, competitor_mean double,
    price double"""
_WEIGHTED_PRICES_SCHEMA = (
    "lot_id string, t timestamp_ntz, own_price double, pressure double, price double"
)
_BOARD_SCHEMA = f"""
    lot_id string, last_ts timestamp_ntz, obs_id bigint, occupancy bigint, capacity bigint,
    queue_length bigint, t timestamp_ntz, {Figures.schema()}, price double"""


def publish_lot_prices(
    raw: DataFrame,
    folder: str,
    wait: timedelta = timedelta(hours=24),
    size: timedelta = ONE_DAY,
    slide: timedelta | None = None,
    formula: PriceFormula = demand_price,
) -> StreamJob:
    """Append final prices per lot and window to `<folder>/prices`, with watermark delay `wait`."""
    readings_df = filter_complete_lot_readings(extract_reading_features(raw))
    aggregates_df = aggregate_closed_windows(readings_df, ["lot_id"], size, slide, wait)
    return append_to_table(with_price(aggregates_df, formula), folder, "prices")


def publish_competitor_prices(
    raw: DataFrame,
    folder: str,
    neighbourhoods: Neighbourhoods,
    pull: float = CompetitionRule.pull,
    wait: timedelta = timedelta(0),
    tariff: DemandRule = DemandRule(),
) -> StreamJob:
    """Append each closed day's `competitor_prices` to `<folder>/prices`.

    A day closes for all lots in the same micro-batch, so that batch holds every neighbour's price.
    """
    adjust_prices = partial(
        competitor_prices, neighbourhoods=neighbourhoods, pull=pull, bounds=tariff
    )
    return _publish_adjusted_prices(
        raw, folder, adjust_prices, _ADJUSTED_PRICES_SCHEMA, wait, tariff
    )


def publish_weighted_prices(
    raw: DataFrame,
    folder: str,
    proximity: Proximity,
    pull: float = CompetitionRule.pull,
    wait: timedelta = timedelta(0),
    tariff: DemandRule = DemandRule(),
) -> StreamJob:
    """Like `publish_competitor_prices`, but give closer neighbours more weight."""
    adjust_prices = partial(
        weighted_competitor_prices, proximity=proximity, pull=pull, bounds=tariff
    )
    return _publish_adjusted_prices(
        raw, folder, adjust_prices, _WEIGHTED_PRICES_SCHEMA, wait, tariff
    )


def _publish_adjusted_prices(
    raw: DataFrame,
    folder: str,
    adjust_prices: Callable[[DataFrame], DataFrame],
    schema: str,
    wait: timedelta,
    tariff: DemandRule,
) -> StreamJob:
    table = BatchTable(raw.sparkSession, f"{folder}/prices", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, adjust_prices(batch_df))

    readings_df = filter_complete_lot_readings(extract_reading_features(raw))
    aggregates_df = aggregate_closed_windows(readings_df, ["lot_id"], wait=wait)
    own_prices_df = with_price(aggregates_df, partial(demand_price, rule=tariff))
    return for_each_batch(
        own_prices_df.drop(*Figures._fields), folder, write_batch, table.read
    )


def keep_live_board(
    raw: DataFrame, folder: str, formula: PriceFormula = demand_price
) -> StreamJob:
    """Upsert each lot's latest reading and provisional daily price into `<folder>/board`.

    The board table is the job's only state. A reading from the lot's current day is merged into the
    stored aggregates, one from a later day replaces them, and one from an earlier day is ignored.
    """
    board = KeyedTable(raw.sparkSession, f"{folder}/board", _BOARD_SCHEMA, ["lot_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = board.matching(batch_df.select("lot_id").distinct())
        board.write(
            batch_id,
            with_price(_get_updated_board_rows(existing_df, batch_df), formula),
        )

    readings_df = filter_complete_lot_readings(extract_reading_features(raw)).select(
        "lot_id", "obs_id", *FEATURES
    )
    return for_each_batch(readings_df, folder, upsert_batch, board.read)


def _get_updated_board_rows(board_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return updated board rows, without prices, for lots with new readings on their latest day."""
    reading_cols = ["obs_id", "occupancy", "capacity", "queue_length"]
    incoming_df = readings_df.select(
        "lot_id",
        col("ts").alias("last_ts"),
        *reading_cols,
        day_end(col("ts")).alias("t"),
        *Figures.of_reading().named(),
        lit(True).alias("is_new"),
    )
    return (
        incoming_df.unionByName(board_df, allowMissingColumns=True)
        .groupBy("t", "lot_id")
        .agg(
            F.max(struct("last_ts", *reading_cols)).alias("latest"),
            *Figures.columns().pooled().named(),
            bool_or("is_new").alias("is_new"),
        )
        .withColumn(
            "is_current", col("t") == F.max("t").over(Window.partitionBy("lot_id"))
        )
        .filter("is_current AND is_new")
        .select("lot_id", "latest.*", "t", *Figures._fields)
    )
