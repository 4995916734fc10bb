"""Competitor-aware pricing based on nearby lots.

Each operator aggregates per cell, joins the aggregates to the sites whose radius contains that
cell, and then removes each lot's own contribution. This avoids a pairwise join in dense areas.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from curbrate.functions import clock
from curbrate.functions.pricing import clamp, is_finite
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.price_history import with_effective_price
from curbrate.operators.price_reports import PRICE_DECIMALS
from curbrate.operators.skew import hint_shuffle_join
from curbrate.rules import CompetitionRule, DemandRule
from curbrate.workspace import materialize


def select_own_prices(daily: DataFrame) -> DataFrame:
    """Select `lot_id`, `t` and `own_price`, the daily price before competitor adjustment."""
    # The joins would infer this filter on only some branches. Applying it to all of them keeps
    # their plans identical, so Spark scans the underlying readings once.
    return daily.filter(isnotnull("t")).select(
        "lot_id", "t", col("price").alias("own_price")
    )


def aggregate_totals(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Return the non-null count (`lots`) and sum (`total`) of `value_col`, grouped by `keys`."""
    total = _apply_fieldwise(df.schema[value_col].dataType, F.sum, value_col)
    return df.groupBy(*keys).agg(count(value_col).alias("lots"), total.alias("total"))


def with_neighbour_mean(
    df: DataFrame, value_col: str, neighbourhoods: Neighbourhoods, *keys: str
) -> DataFrame:
    """Add `competitors` and `competitor_mean`: the count and mean of neighbours' non-null values.

    Only rows with the same `keys` are compared. Metrics that are always null together can be
    passed as one struct `value_col` to share the joins. The mean is then also a struct.
    """
    data_type = df.schema[value_col].dataType
    located = neighbourhoods.locate(df)
    values = located.select("lot_id", "site", value_col, *keys)
    neighbourhood_totals = (
        neighbourhoods.share(
            aggregate_totals(neighbourhoods.by_cell(values), value_col, "cell", *keys)
        )
        .groupBy("site", *keys)
        .agg(
            F.sum("lots").alias("lots"),
            _apply_fieldwise(data_type, F.sum, "total").alias("total"),
        )
    )
    competitor_count = zeroifnull(col("lots") - isnotnull(value_col).cast("int"))

    def leave_one_out_mean(total: Column, own_value: Column) -> Column:
        return try_divide(total - zeroifnull(own_value), competitor_count)

    mean = _apply_fieldwise(data_type, leave_one_out_mean, "total", value_col)
    return neighbourhoods.attach(located, neighbourhood_totals, *keys).select(
        *df.columns,
        competitor_count.alias("competitors"),
        mean.alias("competitor_mean")
    )


def _apply_fieldwise(
    data_type: DataType, func: Callable[..., Column], *cols: str
) -> Column:
    """Apply `func` to the named columns, field by field if `data_type` is a struct."""
    if not isinstance(data_type, StructType):
        return func(*map(col, cols))
    return struct(
        *(
            func(*(col(c)[field] for c in cols)).alias(field)
            for field in data_type.names
        )
    )


def competitor_prices(
    daily: DataFrame,
    neighbourhoods: Neighbourhoods,
    pull: float = CompetitionRule.pull,
    bounds: DemandRule = DemandRule(),
) -> DataFrame:
    """Blend each lot's daily price with its neighbours' mean price, which gets weight `pull`."""
    prices = with_neighbour_mean(
        select_own_prices(daily), "own_price", neighbourhoods, "t"
    )
    return prices.withColumn("price", competitor_adjusted_price(pull, bounds))


def competitor_adjusted_price(pull: float, bounds: DemandRule) -> Column:
    """Move `own_price` toward `competitor_mean` by the fraction `pull`, if it has `competitors`."""
    blended = col("own_price") * (1 - pull) + col("competitor_mean") * pull
    price = when(
        col("competitors") > 0, clamp(blended, bounds.floor_price, bounds.ceiling_price)
    )
    return coalesce(price, "own_price")


def filter_valid_rates(posted_rates: DataFrame) -> DataFrame:
    """Keep posted rates with a lot, a timestamp and a finite, positive rate."""
    rate = col("hourly_rate")
    is_complete = isnotnull("lot_id") & isnotnull("observed_at")
    return posted_rates.filter(is_complete & (rate > 0) & is_finite(rate))


def latest_rate_observation() -> Column:
    """Aggregate to the latest rate observation as a struct, breaking ties by highest `rate_id`."""
    return F.max(struct("observed_at", "rate_id", "hourly_rate"))


def get_rates_at_midnight(posted_rates: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return each lot's latest `rate` as of each midnight `t`, if under `max_age_days` old."""
    # An observation at exactly midnight applies to that midnight.
    first_midnight = clock.epoch_day(col("observed_at") - timedelta(microseconds=1)) + 1
    day = col("day")
    next_observed_day = lead(day).over(Window.partitionBy("lot_id").orderBy(day))
    return (
        filter_valid_rates(posted_rates)
        .groupBy(first_midnight.alias("day"), "lot_id")
        .agg(latest_rate_observation()["hourly_rate"].alias("rate"))
        .withColumn("until", least(next_observed_day, day + max_age_days) - 1)
        .withColumn("day", explode(sequence(day, col("until"))))
        .select(
            "lot_id", date_from_unix_date(day).cast("timestamp_ntz").alias("t"), "rate"
        )
    )


def compute_competitor_rate_gaps(
    daily: DataFrame, rates: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compare each daily price with the minimum and median of the neighbours' rates.

    `rates` is the output of `get_rates_at_midnight`. Removing a lot's own rate from a sorted list
    shifts the others by at most one position, so the two lowest and three middle rates in a site's
    neighbourhood are sufficient for every lot at that site.
    """
    ranked = _rank_neighbour_rates(neighbourhoods.locate(rates), neighbourhoods)
    own_rate = col("rate")
    rate_count = col("seen")
    competitor_count = col("rivals")

    def competitor_rate_at(array_col: str, index: Column) -> Column:
        value = get(array_col, index.cast("int"))
        next_value = get(array_col, index.cast("int") + 1)
        return when(
            competitor_count > 0, when(own_rate <= value, next_value).otherwise(value)
        )

    lower_median = competitor_rate_at(
        "middle", floor((competitor_count + 1) / 2) - floor(rate_count / 2)
    )
    upper_median = competitor_rate_at(
        "middle", floor(competitor_count / 2) + 1 - floor(rate_count / 2)
    )
    prices = daily.select("lot_id", "t", "price").join(
        hint_shuffle_join(rates), ["lot_id", "t"], "left"
    )
    return (
        neighbourhoods.attach(neighbourhoods.locate(prices), ranked, "t")
        .withColumn("rivals", zeroifnull(rate_count - own_rate.isNotNull().cast("int")))
        .select(
            "lot_id",
            "t",
            "price",
            "rivals",
            competitor_rate_at("lowest", lit(0)).alias("lowest_rate"),
            (lower_median / 2 + upper_median / 2).alias("median_rate"),
        )
        .withColumn("price_ratio", try_divide("price", "median_rate"))
    )


def _rank_neighbour_rates(
    rates: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return the neighbourhood's rate count (`seen`) and order statistics per site and `t`.

    `lowest` holds the two lowest rates. `middle` holds three, from the 1-based rank `seen // 2`.
    """
    cell_counts = neighbourhoods.by_cell(rates).groupBy("cell", "t", "rate").count()
    if neighbourhoods.members is None:
        neighbourhood_counts = neighbourhoods.share(cell_counts)
    else:
        neighbourhood_counts = _compress_rate_counts(cell_counts, neighbourhoods)
    rate_window = Window.partitionBy("t", "site").orderBy("rate")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    def rates_at(*ranks: Column | int) -> Column:
        return array(
            *(F.min(when(col("place") >= rank, col("rate"))) for rank in ranks)
        )

    mid = floor(col("seen") / 2)
    return (
        neighbourhood_counts.withColumns(
            {
                "place": F.sum("count").over(rate_window.rowsBetween(start, 0)),
                "seen": F.sum("count").over(rate_window.rowsBetween(start, end)),
            }
        )
        .groupBy("t", "site", "seen")
        .agg(
            rates_at(1, 2).alias("lowest"),
            rates_at(mid, mid + 1, mid + 2).alias("middle"),
        )
    )


def _compress_rate_counts(
    counts: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return neighbourhood rate counts, exact only at the ranks `_rank_neighbour_rates` needs.

    A cell's `n` distinct rates are split into buckets of size `sqrt(n)`, with the lowest two each
    in their own bucket. The bucket bounds narrow the middle ranks to a range of rates, and only
    buckets that overlap it are expanded. Other buckets assign their count to their highest rate.
    """
    cell_window = Window.partitionBy("cell", "t")
    rank = row_number().over(cell_window.orderBy("rate"))
    bucket_id = when(rank <= 2, -rank).otherwise(
        ceil(rank / sqrt(count("*").over(cell_window)))
    )
    counts = materialize(counts.withColumn("run", bucket_id), "rate-runs")
    buckets = counts.groupBy("cell", "t", "run").agg(
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
        F.sum("count").alias("count"),
    )

    site_window = Window.partitionBy("t", "site")
    low = col("low")
    high = col("high")
    rate_count = F.sum("count").over(site_window)

    def bound_if_rank_reached(bound: Column, target_rank: Column) -> Column:
        return when(
            F.sum("count").over(site_window.orderBy(bound)) >= target_rank, bound
        )

    median_bounds = {
        "floor": bound_if_rank_reached(low, floor(rate_count / 2)),
        "ceiling": bound_if_rank_reached(
            high, least(floor(rate_count / 2) + 2, rate_count)
        ),
    }
    overlaps_range = (high >= F.min("floor").over(site_window)) & (
        low <= F.min("ceiling").over(site_window)
    )
    flagged = (
        neighbourhoods.share(buckets)
        .withColumns(median_bounds)
        .withColumn("is_open", overlaps_range)
    )
    bucket_id = when(col("is_open") & (low < high), col("run")).alias("run")
    flagged = materialize(
        flagged.select("site", "t", "cell", bucket_id, "high", "count"), "judged-runs"
    )
    collapsed = flagged.filter(isnull("run")).select(
        "site", "t", high.alias("rate"), "count"
    )
    expanded = neighbourhoods.open(flagged.drop("count"), counts, "t", "run")
    return collapsed.unionByName(expanded.select(collapsed.columns))


def reroute_suggestions(
    grid: DataFrame, daily: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Find each full lot's cheapest neighbour with free spaces at the same `mark`.

    `grid` is the output of `occupancy_grid`. Ties are broken by most free spaces, then by
    lowest lot ID.
    """
    free_spaces = col("capacity") - col("occupancy")
    availability = materialize(
        grid.select("lot_id", "mark", free_spaces.alias("free_spaces")), "free-spaces"
    )
    full_lots = neighbourhoods.locate(
        availability.filter(col("free_spaces") <= 0).drop("free_spaces")
    )

    # Few lots are full at any time, so look up prices only for their neighbours.
    searches = (
        full_lots.select("site", "mark")
        .distinct()
        .join(hint_shuffle_join(neighbourhoods.cover), "site")
    )
    search_cells = searches.select("cell", "mark").distinct()
    available_lots = neighbourhoods.in_cells(
        availability.filter(col("free_spaces") > 0), search_cells, "mark"
    )
    candidate = struct(
        F.round("price", PRICE_DECIMALS),
        -col("free_spaces"),
        col("lot_id").alias("target_id"),
        col("price").alias("target_price"),
        "free_spaces",
    )
    best_per_cell = (
        with_effective_price(available_lots, "mark", daily)
        .groupBy("mark", "cell")
        .agg(F.min(candidate).alias("offer"))
    )
    best_per_site = (
        neighbourhoods.open(searches, best_per_cell, "mark")
        .groupBy("mark", "site")
        .agg(F.min("offer").alias("offer"))
    )
    return neighbourhoods.attach(full_lots, best_per_site, "mark").select(
        "lot_id", "mark", "offer.target_id", "offer.target_price", "offer.free_spaces"
    )
