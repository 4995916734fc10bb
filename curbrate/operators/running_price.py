"""The linear model: a per-lot price that is updated by each reading and clamped at every step.

Because the clamped value carries forward, this is not a running sum. Normal-sized lots take one
shuffle and one pass. A heavy lot, too large for one task, is split into blocks that are priced in
parallel, each starting from the final price of the previous block.

A lot is *monotonic* if none of its steps is null or negative, which reduces its price to a capped
running sum. If all normal-sized lots are monotonic, as in clean readings, a window function prices
them faster and without Python. If only some are, separating them costs more than it saves.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from curbrate.functions.pricing import clamp, is_finite
from curbrate.operators.folds import walk_prices
from curbrate.operators.ordering import range_sort, sort_within_lots, time_order
from curbrate.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    isin_null_safe,
    rows_per_task,
)
from curbrate.rules import LinearRule
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize

# Input columns required to compute the running price.
STEP_COLUMNS = ("lot_id", "ts", "obs_id", "ratio")

# Absolute tolerance for treating a price as equal to the ceiling.
_CEILING_TOLERANCE = 1e-6
# Suffixes of the columns that represent a price within a block; see `_price_in_blocks`.
_CLAMP_MAP_SUFFIXES = ("", "_shift", "_low", "_high")


def seed_prices(readings: DataFrame, rule: LinearRule = LinearRule()) -> DataFrame:
    """Return each distinct lot in `readings`, including null, with its initial `price`."""
    return (
        readings.select("lot_id")
        .distinct()
        .withColumn("price", lit(float(rule.start_price)))
    )


def compute_running_prices(
    readings: DataFrame,
    rule: LinearRule | Mapping[str, LinearRule] = LinearRule(),
    tie_breakers: Sequence[str] = ("obs_id",),
    resume_after: DataFrame | None = None,
    heavy_lots: HeavyKeys | None = None,
) -> DataFrame:
    """Add `seq`, the reading's 1-based position within its lot, and the `price` after the reading.

    Null lot IDs form one group, null timestamps sort last, and a null ratio sets the floor price.

    Args:
        readings: Must contain `lot_id`, `ts`, `ratio` and the tie breakers; other columns are kept.
        rule: A single rule, or a mapping of price column names to rules that share one sort.
        tie_breakers: Columns that order readings with the same lot and timestamp.
        resume_after: Previous state from `get_latest_prices`. Lots resume from their last priced
            reading. If that reading has a timestamp, readings at or before it are dropped.
        heavy_lots: Precomputed `find_heavy_keys` result, if the caller can get it more cheaply.
    """
    rules = rule if isinstance(rule, Mapping) else {"price": rule}
    order = time_order(tie_breakers)
    is_monotonic = reduce(operator.and_, map(_is_monotonic, rules.values()))
    heavy_keys, all_monotonic = (
        _profile_lots(readings, is_monotonic)
        if heavy_lots is None
        else (heavy_lots, False)
    )
    is_heavy = isin_null_safe("lot_id", heavy_keys)

    readings = readings.drop("seq", *rules)
    normal_df = readings.filter(~is_heavy)
    heavy_df = readings.filter(is_heavy)
    if resume_after is not None:
        normal_df = _resume_after_last_reading(normal_df, resume_after, tie_breakers)
        # Safe to broadcast: one row per heavy lot, bounded by the shuffle partition count.
        heavy_df = _resume_after_last_reading(
            heavy_df, broadcast(resume_after.filter(is_heavy)), tie_breakers
        )

    if all_monotonic:
        prices = _with_capped_sums(_with_initial_values(normal_df, rules), order, rules)
    else:
        prices = _apply_price_steps(
            _with_initial_values(sort_within_lots(normal_df, order), rules), rules
        )
    if not heavy_keys:
        return prices
    blocks = range_sort(
        heavy_df, [col("lot_id"), *order], size=sum(heavy_keys.values())
    )
    return prices.unionByName(_price_in_blocks(blocks, rules))


def get_latest_prices(
    prices: DataFrame, *extra_aggs: Column, keys: Sequence[str] = ("lot_id",)
) -> DataFrame:
    """Return the latest `compute_running_prices` row per lot or finer `keys`, plus `extra_aggs`."""
    latest_values = [
        max_by(name, "seq").alias(name) for name in ("ts", "obs_id", "seq", "price")
    ]
    return prices.groupBy(*keys).agg(*latest_values, *extra_aggs)


def evaluate_running_price_scenarios(
    readings: DataFrame, chunks: Iterable[Mapping[int, LinearRule]]
) -> DataFrame:
    """Summarize the mean price, final price and ceiling hits per `setting_id` and lot.

    All rules in a chunk are evaluated in one pass over the readings.
    """
    heavy_keys = find_heavy_keys(readings, "lot_id")
    results = [
        _evaluate_scenario_chunk(readings, rules, heavy_keys) for rules in chunks
    ]
    if not results:
        return _evaluate_scenario_chunk(readings.limit(0), {0: LinearRule()}, {})
    if len(results) > 1:
        results = [materialize(result, "scenarios") for result in results]
    return reduce(DataFrame.union, results)


def _evaluate_scenario_chunk(
    readings: DataFrame, rules: Mapping[int, LinearRule], heavy_keys: HeavyKeys
) -> DataFrame:
    price_columns = {
        setting_id: f"price_{index}" for index, setting_id in enumerate(rules)
    }
    summaries = []
    for setting_id, rule in rules.items():
        price = col(price_columns[setting_id])
        at_ceiling = F.abs(price - rule.ceiling_price) <= _CEILING_TOLERANCE
        summaries.append(
            struct(
                lit(setting_id).cast("bigint").alias("setting_id"),
                col("lot_id"),
                count("*").alias("readings"),
                avg(price).alias("mean_price"),
                max_by(price, "seq").alias("final_price"),
                count_if(at_ceiling).alias("ceiling_readings"),
                F.min(when(at_ceiling, col("seq"))).alias("first_ceiling_seq"),
            )
        )
    named_rules = {
        price_columns[setting_id]: rule for setting_id, rule in rules.items()
    }
    return (
        compute_running_prices(readings, named_rules, heavy_lots=heavy_keys)
        .groupBy("lot_id")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def _price_step(rule: LinearRule) -> Column:
    return (col("ratio") - rule.target_ratio) * rule.step_size


def _is_monotonic(rule: LinearRule) -> Column:
    is_floor_inactive = rule.floor_price <= min(rule.start_price, rule.ceiling_price)
    return (
        (_price_step(rule) >= 0) & is_finite(_price_step(rule)) & lit(is_floor_inactive)
    ).eqNullSafe(True)


def _profile_lots(readings: DataFrame, is_monotonic: Column) -> tuple[HeavyKeys, bool]:
    """Return the heavy lots and whether all other lots are known to be monotonic, in one pass."""
    max_rows = rows_per_task(readings.sparkSession)
    max_keys = get_shuffle_partitions(readings.sparkSession)
    flagged_lots = (
        readings.groupBy("lot_id")
        .agg(count("*").alias("size"), bool_and(is_monotonic).alias("is_steady"))
        .filter((col("size") > max_rows) | ~col("is_steady"))
        .orderBy(desc("size"))
        .take(max_keys + 1)
    )
    heavy_keys = {
        lot.lot_id: lot.size for lot in flagged_lots[:max_keys] if lot.size > max_rows
    }
    return heavy_keys, len(heavy_keys) == len(flagged_lots)


def _with_capped_sums(
    readings: DataFrame, order: Sequence[Column], rules: Mapping[str, LinearRule]
) -> DataFrame:
    lot_window = Window.partitionBy(xxhash64("lot_id"), "lot_id").orderBy(*order)
    running_window = lot_window.rowsBetween(Window.unboundedPreceding, 0)
    prices = {
        name: least(
            col(name) + F.sum(_price_step(rule)).over(running_window),
            lit(rule.ceiling_price),
        )
        for name, rule in rules.items()
    }
    seq = col("seq") + row_number().over(running_window)
    return readings.withColumns({"seq": seq, **prices})


def _resume_after_last_reading(
    readings: DataFrame, latest_prices: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    sort_key = struct("ts", *tie_breakers)
    resume_state = latest_prices.select(
        "lot_id", sort_key.alias("reached"), "seq", "price"
    )
    joined = readings.join(resume_state, "lot_id", "left")
    return joined.filter(isnull("reached") | (sort_key > col("reached"))).drop(
        "reached"
    )


def _with_initial_values(df: DataFrame, rules: Mapping[str, LinearRule]) -> DataFrame:
    """Initialize `seq` and the price columns for lots with no previous state."""
    defaults = {"seq": lit(0).cast("bigint")}
    defaults |= {name: lit(float(rule.start_price)) for name, rule in rules.items()}
    resumed = {
        name: coalesce(name, defaults[name]) for name in df.columns if name in defaults
    }
    return df.withColumns(defaults | resumed)


def _apply_price_steps(df: DataFrame, rules: Mapping[str, LinearRule]) -> DataFrame:
    rule_dicts = {name: asdict(rule) for name, rule in rules.items()}
    return df.mapInArrow(partial(walk_prices, rules=rule_dicts), df.schema)


def _price_in_blocks(
    sorted_df: DataFrame, rules: Mapping[str, LinearRule]
) -> DataFrame:
    """Price lots that span several consecutive partitions (blocks) of `sorted_df`.

    Any sequence of clamped steps composes to `x -> clamp(x + shift, low, high)`, where `shift` is
    their sum and `low` and `high` are the results of starting from negative and positive infinity.
    Each block computes these per row independently. Substituting the lot's price `x` at the start
    of the block then gives the final prices.
    """
    clamp_rules = {}
    for name, rule in rules.items():
        clamp_rules[f"{name}_shift"] = replace(
            rule, start_price=0.0, floor_price=-math.inf, ceiling_price=math.inf
        )
        clamp_rules[f"{name}_low"] = replace(rule, start_price=-math.inf)
        clamp_rules[f"{name}_high"] = replace(rule, start_price=math.inf)
    blocks = _with_initial_values(
        sorted_df.withColumn("block", spark_partition_id()), {**rules, **clamp_rules}
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    blocks = materialize(_apply_price_steps(blocks, clamp_rules), "price-blocks")

    def apply_clamp_map(name: str) -> Column:
        start_price, shift, low, high = (
            col(name + suffix) for suffix in _CLAMP_MAP_SUFFIXES
        )
        return clamp(start_price + shift, low, high)

    prices = {name: apply_clamp_map(name) for name in rules}
    start_states = broadcast(_compute_block_start_states(blocks, list(rules)))
    return (
        blocks.drop(*rules)
        .join(start_states, expr("lot_id <=> entered_lot AND block = entered_block"))
        .withColumns({"seq": col("seq") + col("rows_before"), **prices})
        .drop("block", "entered_lot", "entered_block", "rows_before", *clamp_rules)
    )


def _compute_block_start_states(
    blocks: DataFrame, price_columns: Sequence[str]
) -> DataFrame:
    """Compute the starting prices and row offset (`rows_before`) for each lot and block.

    The numbers of blocks and heavy lots are each bounded by the shuffle partition count, so the
    result has at most twice that many rows.
    """
    end_maps = [
        array(*(max_by(name + suffix, "seq") for suffix in _CLAMP_MAP_SUFFIXES))
        for name in price_columns
    ]
    summaries = blocks.groupBy("lot_id", "block").agg(count("*"), *end_maps)
    start_states, state_by_lot = [], {}
    for lot_id, block, row_count, *clamp_maps in sorted(
        summaries.collect(), key=lambda row: row.block
    ):
        rows_before, *prices = state_by_lot.get(lot_id) or (
            0,
            *(start for start, *_ in clamp_maps),
        )
        start_states.append((lot_id, block, rows_before, *prices))
        end_prices = [
            min(high, max(low, p + shift))
            for p, (_, shift, low, high) in zip(prices, clamp_maps)
        ]
        state_by_lot[lot_id] = (rows_before + row_count, *end_prices)

    schema = pa.schema(
        {
            "entered_lot": pa.string(),
            "entered_block": pa.int32(),
            "rows_before": pa.int64(),
        }
        | dict.fromkeys(price_columns, pa.float64())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, state)) for state in start_states], schema
    )
    return blocks.sparkSession.createDataFrame(table)
