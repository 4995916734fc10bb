"""Group lots into markets: the connected components of the neighbour graph."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, floor, lit

from curbrate.functions import geo
from curbrate.operators.components import connected_components
from curbrate.operators.neighbours import find_pairs_within_radius, locate_lots
from curbrate.operators.skew import HeavyKeys, find_heavy_keys, spread_join
from curbrate.rules import CompetitionRule
from curbrate.workspace import materialize

_CELLS_PER_RADIUS = 8
# Dense cells are subdivided by this factor per iteration, down to the precision of distances.
_REFINEMENT_FACTOR = 4
_MIN_CELL_SIDE_M = 0.001


def find_competition_markets(
    lots: DataFrame, radius_m: float = CompetitionRule.radius_m
) -> DataFrame:
    """Return each lot's `market_id` (the smallest lot ID in its market) and `market_size`.

    All lots in a small grid cell are neighbours, so each cell is reduced to one representative
    point, which keeps the edge count low even in dense areas. Representatives can miss edges close
    to the radius, so individual lots are compared, but only where an edge would merge two components.
    """
    cell_side = radius_m / _CELLS_PER_RADIUS
    located_lots = locate_lots(lots).select(
        "lot_id", "point", _cell_key(cell_side).alias("node")
    )
    heavy_cells = find_heavy_keys(located_lots, "node", pairwise=True)

    cells = located_lots.groupBy("node").agg(
        F.min("point").alias("point"),
        F.min("lot_id").alias("least"),
        count("*").alias("lots"),
    )
    search_radius = radius_m + 2 * cell_side * math.sqrt(3)
    cell_pairs = materialize(
        find_pairs_within_radius(cells, "node", "other", search_radius), "cell-pairs"
    )
    is_edge = col("distance_m") <= radius_m
    cells = cells.join(connected_components(cell_pairs.filter(is_edge)), "node", "left")
    cells = materialize(
        cells.withColumn("group", coalesce("component", "node")), "cells"
    )

    groups = cells.select("node", "group")
    group_edges = _find_cross_group_edges(
        cell_pairs.filter(~is_edge), groups, located_lots, heavy_cells, radius_m
    )
    markets = _assign_group_markets(cells, materialize(group_edges, "bridges"))

    heavy_groups = find_heavy_keys(groups, "group")
    cell_markets = spread_join(
        groups, markets, ["group"], heavy=heavy_groups, spread_by=["node"]
    )
    lot_markets = spread_join(
        located_lots, cell_markets, ["node"], heavy=heavy_cells, spread_by=["lot_id"]
    )
    return lots.join(lot_markets, "lot_id", "left").select(
        "lot_id",
        coalesce("least", "lot_id").alias("market_id"),
        coalesce("lots", lit(1)).alias("market_size"),
    )


def _cell_key(cell_side: float) -> Column:
    return concat_ws(",", *(floor(col("point")[axis] / cell_side) for axis in geo.AXES))


def _assign_group_markets(cells: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Return the market's smallest lot ID (`least`) and lot count (`lots`) for each cell `group`."""
    aggregates = F.min("least").alias("least"), F.sum("lots").alias("lots")
    groups = cells.groupBy("group").agg(*aggregates)
    if group_edges.isEmpty():
        return groups
    labelled = groups.join(
        connected_components(group_edges).toDF("group", "market"), "group", "left"
    )
    labelled = labelled.withColumn("market", coalesce("market", "group"))
    return labelled.select("group", "market").join(
        labelled.groupBy("market").agg(*aggregates), "market"
    )


def _find_cross_group_edges(
    cell_pairs: DataFrame,
    groups: DataFrame,
    located_lots: DataFrame,
    heavy_cells: HeavyKeys,
    radius_m: float,
) -> DataFrame:
    """Find edges between different groups by comparing the lots in `cell_pairs`.

    Dense cells are subdivided first. Most subcell pairs are then either connected through their
    representatives or out of range, so only the few unresolved pairs go to the next iteration.
    """
    edge_keys = ["group", "other_group"]
    cell_side = radius_m / _CELLS_PER_RADIUS
    edge_dfs = []
    candidates = (
        cell_pairs.join(groups, "node")
        .join(groups.toDF("other", "other_group"), "other")
        .filter("group != other_group")
    )
    points = located_lots.select("node", "point").distinct()
    distance = geo.great_circle_m(col("point"), col("other_point"))
    while heavy_cells and cell_side > _MIN_CELL_SIDE_M:
        cell_side /= _REFINEMENT_FACTOR
        candidate_cells = candidates.select("node").distinct()
        points = spread_join(
            points, candidate_cells, ["node"], heavy=heavy_cells, spread_by=["point"]
        )
        points = materialize(
            points.withColumn("part", _cell_key(cell_side)), "facing-points"
        )
        subcells = points.groupBy("node", "part").agg(F.min("point").alias("point"))
        subcell_pairs = candidates.join(subcells, "node").join(
            subcells.toDF("other", "to", "other_point"), "other"
        )
        subcell_pairs = materialize(
            subcell_pairs.filter(distance <= radius_m + 2 * cell_side * math.sqrt(3)),
            "parts",
        )
        edge_dfs.append(
            subcell_pairs.filter(distance <= radius_m).select(edge_keys).distinct()
        )
        unresolved = subcell_pairs.join(edge_dfs[-1], edge_keys, "left_anti")
        candidates = unresolved.select("part", "to", *edge_keys).toDF(
            "node", "other", *edge_keys
        )
        points = points.select(col("part").alias("node"), "point")
        heavy_cells = find_heavy_keys(points, "node", pairwise=True)

    source_points = spread_join(
        points, candidates, ["node"], heavy=heavy_cells, spread_by=["point"]
    )
    target_points = points.toDF("other", "other_point")
    point_pairs = spread_join(
        source_points, target_points, ["other"], heavy=heavy_cells, spread_by=["point"]
    )
    edges = reduce(
        DataFrame.union,
        edge_dfs,
        point_pairs.filter(distance <= radius_m).select(edge_keys),
    )
    return edges.toDF("node", "other")
