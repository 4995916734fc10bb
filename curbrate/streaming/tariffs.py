"""End-to-end streaming pricing pipeline, from raw readings to tariffs per lot and vehicle type."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    window,
    xxhash64,
)

from curbrate.functions.clock import epoch_seconds
from curbrate.functions.parsing import VEHICLE_WEIGHTS
from curbrate.functions.pricing import demand_price
from curbrate.operators.cleaning import VERSION_ORDER
from curbrate.operators.competition import (
    competitor_adjusted_price,
    with_neighbour_mean,
)
from curbrate.operators.demand import compute_vehicle_tariffs
from curbrate.operators.features import (
    MEASURES,
    filter_complete_lot_readings,
    extract_reading_features,
)
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.price_history import validate_change_limit, apply_change_limit
from curbrate.operators.skew import hint_shuffle_join
from curbrate.rules import CompetitionRule, DemandRule
from curbrate.session import get_shuffle_partitions
from curbrate.sources.batch_tables import BatchTable, KeyedTable
from curbrate.streaming.runtime import StreamJob, for_each_batch
from curbrate.streaming.windows import with_watermark
from curbrate.workspace import materialize

_KEY_COLUMNS = ["lot_id", "vehicle_type"]
_TARIFFS_SCHEMA = """
    lot_id string, t timestamp_ntz, vehicle_type string, readings bigint, own_price double,
    competitors bigint, target_price double, price double"""
_CURRENT_PRICES_SCHEMA = "lot_id string, vehicle_type string, last_price double"
# A delivery rewrites every bundle (state row) it adds to, so each covers only a short interval.
_BUNDLE_SECONDS = 900
# Bundles are hash-partitioned, so each partition needs several to balance the load.
_BUNDLES_PER_PARTITION = 2


def publish_tariffs(
    raw: DataFrame,
    folder: str,
    neighbourhoods: Neighbourhoods,
    pull: float = CompetitionRule.pull,
    wait: timedelta = timedelta(hours=24),
    limit: float = 0.02,
    tariff: DemandRule = DemandRule(),
) -> StreamJob:
    """Append prices per lot and vehicle type to `<folder>/tariffs`, `wait` after each day ends.

    Until then, a resent reading replaces its earlier version. `own_price` is based on the day's
    demand, `target_price` adjusts it towards the neighbours' prices with weight `pull`, and `price`
    moves towards the target by at most the fraction `limit` per day. `<folder>/in_force` stores the
    latest published prices.

    A day closes for all lots in the same micro-batch, so that batch holds every neighbour's price.
    """
    validate_change_limit(limit)
    spark = raw.sparkSession
    tariffs_table = BatchTable(spark, f"{folder}/tariffs", _TARIFFS_SCHEMA)
    current_prices_table = KeyedTable(
        spark, f"{folder}/in_force", _CURRENT_PRICES_SCHEMA, _KEY_COLUMNS
    )

    def publish_batch(versions_df: DataFrame, batch_id: int) -> None:
        own_prices_df = materialize(
            _compute_own_prices(_get_latest_versions(versions_df), tariff), "own-prices"
        )
        last_prices_df = current_prices_table.matching(
            _explode_by_vehicle_type(own_prices_df.select("lot_id").distinct())
        )
        targets_df = (
            with_neighbour_mean(own_prices_df, "own_price", neighbourhoods, "t")
            .transform(_explode_by_vehicle_type, "own_price", "competitor_mean")
            .withColumn("target_price", competitor_adjusted_price(pull, tariff))
            .drop("competitor_mean")
            .join(hint_shuffle_join(last_prices_df), _KEY_COLUMNS, "left")
        )
        start_price = coalesce("last_price", lit(float(tariff.base_price)))
        tariffs_table.write(
            batch_id, apply_change_limit(targets_df, _KEY_COLUMNS, limit, start_price)
        )
        # Upsert current prices last, from the stored tariffs, so a failure between writes is safe.
        latest_price = max_by("price", "t").alias("last_price")
        current_prices_table.write(
            batch_id,
            tariffs_table.scan(batch_id).groupBy(*_KEY_COLUMNS).agg(latest_price),
        )

    return for_each_batch(
        _buffer_until_day_closes(raw, wait), folder, publish_batch, tariffs_table.read
    )


def _buffer_until_day_closes(raw: DataFrame, wait: timedelta) -> DataFrame:
    """Buffer all versions of the readings in the state store until their daily window closes.

    A state row costs far more than a reading stored in it, so readings are grouped into bundles.
    Hashing by id spreads out a skewed lot and lets duplicates be removed before the shuffle.
    """
    num_buckets = _BUNDLES_PER_PARTITION * get_shuffle_partitions(raw.sparkSession)
    interval_index = floor(epoch_seconds(col("ts")) / _BUNDLE_SECONDS)
    bundle_id = interval_index * num_buckets + pmod(
        xxhash64("lot_id", "obs_id"), lit(num_buckets)
    )
    return (
        with_watermark(
            filter_complete_lot_readings(extract_reading_features(raw)), wait
        )
        .groupBy(bundle_id.alias("bundle"), window("clock", "1 day"))
        .agg(
            collect_set(struct("lot_id", "ts", *VERSION_ORDER, *MEASURES)).alias(
                "versions"
            )
        )
        .select(inline("versions"))
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the most recently received version for each lot and timestamp."""
    # Leading with a hash lets the sort skip comparing the long prefixes of lot codes.
    window_spec = Window.partitionBy(xxhash64("lot_id", "ts"), "lot_id", "ts")
    row_number = F.row_number().over(
        window_spec.orderBy(*map(desc, (*VERSION_ORDER, *MEASURES)))
    )
    return (
        versions_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("lot_id", "ts", *MEASURES)
    )


def _compute_own_prices(readings_df: DataFrame, tariff: DemandRule) -> DataFrame:
    """Return the `readings` count and an `own_price` struct by vehicle type, per lot and day."""
    price_cols = [
        F.max(when(col("vehicle_type") == vehicle_type, col("price"))).alias(
            vehicle_type
        )
        for vehicle_type in VEHICLE_WEIGHTS
    ]
    return (
        compute_vehicle_tariffs(readings_df, partial(demand_price, rule=tariff))
        .groupBy("lot_id", "t")
        .agg(
            F.sum("readings").alias("readings"), struct(*price_cols).alias("own_price")
        )
    )


def _explode_by_vehicle_type(rows: DataFrame, *structs: str) -> DataFrame:
    """Explode `rows` by `vehicle_type`, replacing each of `structs` with that type's field."""
    vehicle_structs = [
        struct(
            lit(vehicle_type).alias("vehicle_type"),
            *(col(s)[vehicle_type].alias(s) for s in structs),
        )
        for vehicle_type in VEHICLE_WEIGHTS
    ]
    return rows.select(*rows.drop(*structs).columns, inline(array(*vehicle_structs)))
