"""Equilibrium prices of lots that repeatedly adjust to their neighbours' prices."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)

from curbrate.functions.clock import epoch_day
from curbrate.operators.competition import select_own_prices, aggregate_totals
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.skew import (
    find_heavy_keys,
    hint_shuffle_join,
    salted_shuffle_join,
)
from curbrate.rules import CompetitionRule
from curbrate.workspace import materialize

# Materialize after this many iterations to limit the size of the query plan.
_ITERATIONS_PER_PLAN = 6
# Days converge independently but share the same links, so each week is packed into one array.
_DAYS_PER_WEEK = 7


def solve_equilibrium_prices(
    daily_df: DataFrame,
    neighbourhoods: Neighbourhoods,
    pull: float = CompetitionRule.pull,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each lot's price, adjusted by `pull` toward its neighbours' *equilibrium* prices.

    Runs a fixed-point iteration on the mean price per site. Each iteration shrinks the error by
    the factor `pull`, so the iteration count is derived from `tolerance`. A lot's price is then
    its site's equilibrium mean plus a fixed fraction of the difference between its own price and
    the site's mean own price.
    """
    if not 0 < pull < 1:
        raise ValueError(f"pull must lie between 0 and 1, got {pull}")
    own_prices = materialize(
        neighbourhoods.locate(select_own_prices(daily_df)), "own-prices"
    )
    own_prices, neighbourhoods = _assign_numeric_ids(own_prices, neighbourhoods)
    site_totals = aggregate_totals(own_prices, "own_price", "site", "t")
    cell_totals = aggregate_totals(
        neighbourhoods.by_cell(own_prices), "own_price", "cell", "t"
    )
    links = materialize(
        _build_weekly_links(site_totals, neighbourhoods.share(cell_totals)),
        "price-links",
    )
    average_by_cell = _make_cell_averager(site_totals, cell_totals, neighbourhoods)
    price_range = (
        own_prices.agg(F.max("own_price") - F.min("own_price")).first()[0] or 0.0
    )
    num_iterations = math.ceil(math.log(tolerance / max(price_range, tolerance), pull))

    def compute_next_mean(day: int) -> Column:
        weighted_price = col("weights")[day] * col("means")[day]
        return F.sum(col("own_means")[day] * (1 - pull) + weighted_price * pull)

    sites = links.filter("site = cell").select(
        "site", "week", "competitors", "own_means"
    )
    site_means = sites.select("site", "week", col("own_means").alias("means"))
    next_means = _build_weekday_array(compute_next_mean).alias("means")
    for iteration in range(1, num_iterations + 1):
        neighbour_means = neighbourhoods.open(
            links, average_by_cell(site_means), "week"
        )
        site_means = neighbour_means.groupBy("site", "week").agg(next_means)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            site_means = materialize(site_means, "settled-prices")

    own_price = col("own_price")
    competitors = get("competitors", "weekday")
    site_mean = get("means", "weekday")
    own_mean = get("own_means", "weekday")
    equilibrium_price = site_mean + (own_price - own_mean) * (
        1 - pull
    ) * competitors / (competitors + pull)
    price = when(competitors > 0, equilibrium_price).otherwise(own_price)
    site_stats = sites.join(hint_shuffle_join(site_means), ["site", "week"])
    joined_df = neighbourhoods.attach(_with_week(own_prices), site_stats, "week")
    return joined_df.select("lot_id", "t", "own_price", price.alias("price"))


def _assign_numeric_ids(
    own_prices: DataFrame, neighbourhoods: Neighbourhoods
) -> tuple[DataFrame, Neighbourhoods]:
    """Replace site and cell keys with numeric IDs in the located prices and their neighbourhoods.

    Every iteration shuffles one row per link, so string keys would make up much of the shuffle
    volume. A cell with one priced site reuses that site's ID, avoiding an extra row and link.
    """
    numeric_id = monotonically_increasing_id()
    site_ids = materialize(
        own_prices.select("site").distinct().withColumn("number", numeric_id),
        "site-numbers",
    )

    def encode_key(rows: DataFrame, key: str, id_lookup: DataFrame) -> DataFrame:
        heavy_keys = (
            neighbourhoods.heavy_sites
            if key == "site"
            else neighbourhoods.well_linked_cells
        )
        joined_df = salted_shuffle_join(
            rows, id_lookup, [key], heavy=heavy_keys, spread_by=rows.columns
        )
        return joined_df.drop(key).withColumnRenamed("number", key)

    cell_ids = site_ids.withColumnRenamed("site", "cell")
    members = None
    if neighbourhoods.members is not None:
        members = encode_key(neighbourhoods.members, "site", site_ids)
        single_site_id = when(count("*") == 1, F.min("site")).alias("number")
        cell_ids = members.groupBy("cell").agg(single_site_id)
        cell_ids = cell_ids.withColumn("number", coalesce("number", -1 - numeric_id))
        cell_ids = materialize(cell_ids, "cell-numbers")
        members = materialize(
            encode_key(members, "cell", cell_ids).distinct(), "numbered-members"
        )
    cover = materialize(
        encode_key(
            encode_key(neighbourhoods.cover, "site", site_ids), "cell", cell_ids
        ),
        "links",
    )
    own_prices = materialize(
        encode_key(own_prices, "site", site_ids), "numbered-prices"
    )
    return own_prices, replace(
        neighbourhoods,
        cover=cover,
        members=members,
        heavy_sites=neighbourhoods.heavy_sites and find_heavy_keys(own_prices, "site"),
        well_linked_cells=neighbourhoods.well_linked_cells
        and find_heavy_keys(cover, "cell", pairwise=True),
    )


def _with_week(rows: DataFrame) -> DataFrame:
    day = epoch_day(col("t"))
    return rows.withColumns(
        {"week": floor(day / _DAYS_PER_WEEK), "weekday": pmod(day, lit(_DAYS_PER_WEEK))}
    )


def _build_weekday_array(value_for_day: Callable[[int], Column]) -> Column:
    return array(*map(value_for_day, range(_DAYS_PER_WEEK)))


def _sum_by_weekday(value: Column) -> Column:
    return _build_weekday_array(
        lambda day: zeroifnull(F.sum(when(col("weekday") == day, value)))
    )


def _build_weekly_links(
    site_totals: DataFrame, neighbour_totals: DataFrame
) -> DataFrame:
    """Compute each `cell`'s daily `weights` in the mean competitor price, per `site` and `week`.

    A site's self-link subtracts one lot so that a lot is not its own competitor. It also holds the
    site's `competitors` and `own_means`. Days with no price or no competitors are zero-filled.
    """
    site_window = Window.partitionBy("t", "site")
    own_mean = col("own_mean")
    self_links = site_totals.withColumns(
        {"cell": col("site"), "lots": lit(-1), "own_mean": col("total") / col("lots")}
    )
    return (
        neighbour_totals.unionByName(self_links, allowMissingColumns=True)
        .withColumns(
            {
                "all": F.sum("lots").over(site_window),
                "priced": count(own_mean).over(site_window),
            }
        )
        .filter((col("priced") > 0) & (col("all") > 0))
        .transform(_with_week)
        .groupBy("week", "site", "cell")
        .agg(
            _sum_by_weekday(col("lots") / col("all")).alias("weights"),
            _sum_by_weekday(when(own_mean.isNotNull(), col("all"))).alias(
                "competitors"
            ),
            _sum_by_weekday(own_mean).alias("own_means"),
        )
    )


def _make_cell_averager(
    site_totals: DataFrame, cell_totals: DataFrame, neighbourhoods: Neighbourhoods
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that averages weekly site `means` per `cell`; each site also counts as a cell."""
    if neighbourhoods.members is None:
        return neighbourhoods.by_cell
    cell_sizes = cell_totals.select("cell", "t", col("lots").alias("all"))
    member_totals = site_totals.join(
        hint_shuffle_join(neighbourhoods.members.filter("site != cell")), "site"
    )
    cell_members = neighbourhoods.open(member_totals, cell_sizes, "t")
    site_cells = site_totals.withColumns({"cell": col("site"), "all": col("lots")})
    shares = _sum_by_weekday(col("lots") / col("all")).alias("shares")
    site_weights = (
        _with_week(cell_members.unionByName(site_cells))
        .groupBy("week", "site", "cell")
        .agg(shares)
    )
    site_weights = hint_shuffle_join(materialize(site_weights, "cell-parts"))
    cell_means = _build_weekday_array(
        lambda day: F.sum(col("shares")[day] * col("means")[day])
    ).alias("means")
    return (
        lambda site_means: site_means.join(site_weights, ["site", "week"])
        .groupBy("cell", "week")
        .agg(cell_means)
    )
