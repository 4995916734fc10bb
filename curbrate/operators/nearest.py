"""K-nearest-neighbour search over lots, with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from curbrate.functions import geo
from curbrate.operators.neighbours import (
    locate_lots,
    explode_nearby_cubes,
    with_own_cube,
)
from curbrate.operators.ordering import range_sort
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.workspace import materialize

# Cube side lengths for the search grids, from 6 cm to over twice the maximum distance on Earth.
_CUBE_SIDES_M = [4.0**power for power in range(-2, 14)]
# Distances are ranked at millimetre precision, so the search radius needs a margin to include ties.
_DISTANCE_DECIMALS = 3
_TIE_MARGIN_M = 0.002


def nearest_lots(lots: DataFrame, k: int = 3) -> DataFrame:
    """Return each located lot's `k` nearest neighbours, ranked by `place`; lowest lot ID wins ties.

    Each site gets a search radius guaranteed to contain enough lots, and uses a grid of matching
    resolution. A single exact join therefore handles both dense and sparse areas.
    """
    located_lots = locate_lots(lots)
    queries = materialize(
        _compute_search_radii(located_lots.drop("lot_id").distinct(), k), "searches"
    )
    # Lots at the same site tie on distance, so only the first `k` by ID can be nearest neighbours.
    # Keep one extra in case the query lot is among them.
    targets = _top_n_per_site(located_lots, k + 1, "lot_id")

    sort_columns = ["rounded", "neighbour_id"]
    candidates = (
        _top_n_per_site(_join_within_radius(queries, targets), k + 1, *sort_columns)
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct(*sort_columns, "distance_m"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["neighbour_id"] != col("lot_id")
    )
    heavy_sites = find_heavy_keys(located_lots, "site")
    return (
        spread_join(
            located_lots, candidates, ["site"], heavy=heavy_sites, spread_by=["lot_id"]
        )
        .select("lot_id", posexplode(F.slice(neighbours, 1, k)).alias("index", "other"))
        .withColumn("place", col("index") + 1)
        .select("lot_id", "place", "other.neighbour_id", "other.distance_m")
    )


def _top_n_per_site(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("site").orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _compute_search_radii(sites: DataFrame, k: int) -> DataFrame:
    """Compute each site's cube `side` and a radius `reach` covering `k` other sites, if they exist.

    Any `k` sites give an upper bound on the radius, and adjacent sites in Z-order usually give a
    tight one. The curve is range-partitioned by site count, so each partition has enough sites.
    """
    z_order_window = Window.partitionBy("stretch").orderBy("z_order", "site")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    adjacent_points = array(
        *(lead("point", offset).over(z_order_window) for offset in offsets)
    )

    def compute_distance(other_point: Column) -> Column:
        return coalesce(
            geo.great_circle_m(col("point"), other_point), lit(geo.ANTIPODE_M)
        )

    distances = sort_array(transform("adjacent", compute_distance))
    cube_side = coalesce(
        *(when(col("reach") * 2 <= cube_side, cube_side) for cube_side in _CUBE_SIDES_M)
    )
    return (
        range_sort(sites, [col("z_order"), col("site")])
        .withColumn("stretch", spark_partition_id())
        .withColumn("adjacent", adjacent_points)
        .withColumn("reach", distances[k - 1] + _TIE_MARGIN_M)
        .select("site", "point", "reach", cube_side.alias("side"))
    )


def _join_within_radius(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each query site to the target lots within its search radius."""
    cube_side = col("side")
    search_radius = col("reach")
    distinct_sides = [
        row.side for row in queries.select(cube_side).distinct().collect()
    ]
    replicated_targets = targets.select(
        col("lot_id").alias("neighbour_id"), "point"
    ).withColumn("side", explode(lit(distinct_sides).cast("array<double>")))
    cubes = with_own_cube(replicated_targets, cube_side)
    probes = explode_nearby_cubes(queries, cube_side, search_radius)
    # Coarse cubes contain whole towns and skew the join, even though few remote sites probe them.
    heavy_cubes = find_heavy_keys(cubes, "cube")
    return (
        spread_join(
            cubes, probes, ["cube"], heavy=heavy_cubes, spread_by=["neighbour_id"]
        )
        .withColumn("distance_m", geo.great_circle_m(col("point"), col("other_point")))
        .filter(col("distance_m") <= search_radius)
        .withColumn("rounded", F.round("distance_m", _DISTANCE_DECIMALS))
        .select("site", "neighbour_id", "distance_m", "rounded")
    )
