"""An octree index for aggregating over dense search radii without enumerating their sites.

Each cube of the search grid is recursively halved along every axis. A cell fully contained in the
search circle represents all its sites, and only cells that cross the boundary are expanded. A
circle of `n` sites is thus covered, exactly and without overlap, by a small multiple of `sqrt(n)`
cells. Leaf cells are single sites and use the site ID as their cell ID.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from curbrate.functions.geo import AXES, chord_m
from curbrate.operators.skew import find_heavy_keys, salted_shuffle_join
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize

# Twenty subdivisions reduce a kilometre to a millimetre. A cell at the last level that still
# crosses the boundary is expanded into individual sites.
_MAX_SUBDIVISIONS = 20
# Tree levels traversed per join. A larger stride needs fewer shuffles but tests more unneeded cells.
_STRIDE = 3


def build_cell_paths(sites: DataFrame, side_m: float) -> DataFrame:
    """Return the `cells` each `site` shares with others, largest first, in cubes of side `side_m`.

    Nested cells that contain the same sites are collapsed into one.
    """
    cell_side = side_m / F.pow(2, "level")
    cell_id = concat_ws(
        " ", "level", *(floor(col("point")[axis] / cell_side) for axis in AXES)
    )
    levels = explode(sequence(lit(0), lit(_MAX_SUBDIVISIONS)))
    site_cells = sites.withColumn("level", levels).select("site", cell_id.alias("cell"))
    cell_sizes = materialize(
        site_cells.groupBy("cell").count().filter("count > 1"), "cell-sizes"
    )
    heavy_keys = find_heavy_keys(cell_sizes, "cell", size=col("count"))

    def is_smaller_than_parent(cell: Column, index: Column) -> Column:
        return (index == 0) | (cell["count"] < get("nested", index - 1)["count"])

    return (
        salted_shuffle_join(
            site_cells, cell_sizes, ["cell"], heavy=heavy_keys, spread_by=["site"]
        )
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct("count", "cell")), asc=False).alias("nested")
        )
        .select(
            "site", F.filter("nested", is_smaller_than_parent)["cell"].alias("cells")
        )
    )


def find_covering_cells(
    searches: DataFrame, paths: DataFrame, radius_m: float
) -> DataFrame:
    """Return, for each `site`, the cells that exactly cover the sites within `radius_m` of it.

    Args:
        searches: Each `site` and its `point`, with one row per `cube` that its circle intersects.
        paths: One materialized row per site with its `point`, its own `cube`, and its `cells`
            ordered from the largest down to the site itself.
    """
    boxes = materialize(_compute_bounding_boxes(paths), "cell-boxes")
    chord = chord_m(radius_m)
    point = col("point")

    def axis_offsets(box: str) -> list[tuple[Column, Column]]:
        low = col(f"{box}.low")
        high = col(f"{box}.high")
        return [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]

    def intersects(box: str) -> Column:
        return (
            sum(greatest(*offsets, lit(0.0)) ** 2 for offsets in axis_offsets(box))
            <= chord**2
        )

    def contains(box: str) -> Column:
        return sum(least(*offsets) ** 2 for offsets in axis_offsets(box)) <= chord**2

    is_maximal = isnull("parent_box") | ~contains("parent_box")
    should_expand = (col("depth") % _STRIDE == _STRIDE - 1) & intersects("box")
    is_needed = when(contains("box"), is_maximal).otherwise(should_expand)
    # Keep the point only for searches that need to descend further.
    frontier_point = when(~contains("box"), point).alias("point")

    frontier = searches.select(
        "site", "point", col("cube").cast("string").alias("start")
    )
    # Searches fan out as they descend, so their input size underestimates the parallelism needed.
    frontier = frontier.repartition(get_shuffle_partitions(paths.sparkSession), "site")
    covers = []
    for min_depth in range(0, boxes.agg(F.max("depth")).first()[0] + 1, _STRIDE):
        candidates = boxes.filter(
            col("depth").between(min_depth, min_depth + _STRIDE - 1)
        )
        heavy_keys = find_heavy_keys(frontier, "start")
        matches = salted_shuffle_join(
            frontier, candidates, ["start"], heavy=heavy_keys, spread_by=["site"]
        )
        matches = materialize(
            matches.filter(is_needed).select("site", "cell", frontier_point),
            "cells-met",
        )
        covers.append(matches.filter(point.isNull()).drop("point"))
        frontier = matches.filter(point.isNotNull()).withColumnRenamed("cell", "start")
    return reduce(DataFrame.union, covers)


def _compute_bounding_boxes(paths: DataFrame) -> DataFrame:
    """Return each `cell` with its `depth`, its sites' bounding `box` and its `parent_box`, if any.

    `start` is the join key: the ancestor cell or cube from which a single join reaches the cell.
    """
    depth = col("depth")
    start = coalesce(
        get("cells", depth - depth % _STRIDE - 1), col("cube").cast("string")
    )
    sibling_window = Window.partitionBy("start", "parent")

    def build_box(
        low: Callable[[str], Column], high: Callable[[str], Column]
    ) -> Column:
        corners = [
            struct(*(bound(axis).alias(axis) for axis in AXES)) for bound in (low, high)
        ]
        return struct(corners[0].alias("low"), corners[1].alias("high"))

    cell_box = build_box(
        lambda axis: F.min(f"point.{axis}"), lambda axis: F.max(f"point.{axis}")
    )
    parent_box = build_box(
        lambda axis: F.min(f"box.low.{axis}").over(sibling_window),
        lambda axis: F.max(f"box.high.{axis}").over(sibling_window),
    )
    return (
        paths.select("*", posexplode("cells").alias("depth", "cell"))
        .groupBy(
            "depth",
            start.alias("start"),
            get("cells", depth - 1).alias("parent"),
            "cell",
        )
        .agg(cell_box.alias("box"))
        .withColumn("parent_box", when(isnotnull("parent"), parent_box))
        .drop("parent")
    )
