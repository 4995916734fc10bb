"""Find neighbouring lots with spatial joins, implemented as equi-joins on the cubes of a 3D grid."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    xxhash64,
)

from curbrate.functions import geo
from curbrate.operators.cells import build_cell_paths, find_covering_cells
from curbrate.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    rows_per_task,
    hint_shuffle_join,
    salted_shuffle_join,
)
from curbrate.rules import CompetitionRule
from curbrate.workspace import materialize

# Up to this many sites per cube, grouping them into cells barely reduces the number of pairs.
_SMALL_SITE_COUNT = 64


def locate_lots(lots: DataFrame) -> DataFrame:
    """Return lots with valid coordinates, with their `site` (position key), `point` and `z_order`."""
    latitude = col("latitude")
    longitude = col("longitude")
    return lots.filter(geo.has_valid_coordinates(latitude, longitude)).select(
        "lot_id",
        concat_ws(",", latitude, longitude).alias("site"),
        geo.to_cartesian(latitude, longitude).alias("point"),
        geo.z_order(latitude, longitude).alias("z_order"),
    )


def find_nearby_lots(
    lots: DataFrame, radius_m: float = CompetitionRule.radius_m
) -> DataFrame:
    """Return every ordered pair of distinct lots at most `radius_m` apart, with its `distance_m`."""
    pairs = find_pairs_within_radius(
        locate_lots(lots), "lot_id", "neighbour_id", radius_m
    )
    return pairs.filter(col("lot_id") != col("neighbour_id"))


@dataclass(frozen=True)
class Neighbourhoods:
    """Spatial index for aggregating over neighbours without enumerating every pair of lots.

    Lot registers often give many lots the same coordinates, such as the town centre when the
    address is unknown. These lots form one *site*, as do positions in a dense area that have
    identical neighbours. Values are aggregated per cell (see `by_cell`), and `share` joins them to
    each site through `cover`, the few cells covering its search radius, including its own lots.
    `members` maps each site to the cells that contain it. If there are no dense areas, `members`
    is None and every site is its own cell.
    """

    lot_sites: DataFrame
    cover: DataFrame
    members: DataFrame | None
    heavy_sites: HeavyKeys
    well_linked_cells: HeavyKeys

    @classmethod
    def of(
        cls,
        lots: DataFrame,
        radius_m: float = CompetitionRule.radius_m,
        merge_twins: bool = True,
    ) -> "Neighbourhoods":
        """Build the index for `lots` once, for reuse across any number of days and values.

        If `merge_twins` is False, positions with identical neighbours remain separate sites.
        """
        located_lots = locate_lots(lots)
        cube_side = lit(2.0 * radius_m)
        sites = located_lots.select("site", "point").distinct()
        lot_sites = located_lots.select("lot_id", "site")
        heavy_sites = find_heavy_keys(lot_sites, "site")
        site_cubes = with_own_cube(sites, cube_side).withColumnRenamed(
            "other_point", "point"
        )
        density_threshold = min(
            _SMALL_SITE_COUNT, math.isqrt(rows_per_task(lots.sparkSession))
        )
        dense_cubes = (
            site_cubes.groupBy("cube").count().filter(col("count") > density_threshold)
        )
        if dense_cubes.isEmpty():
            pairs = find_pairs_within_radius(
                sites, "site", "cell", radius_m, crowded={}
            ).drop("distance_m")
            return cls(
                lot_sites, materialize(pairs, "site-pairs"), None, heavy_sites, {}
            )

        heavy_cubes = find_heavy_keys(dense_cubes, "cube", size=col("count"))
        dense_sites = salted_shuffle_join(
            site_cubes, dense_cubes, ["cube"], heavy=heavy_cubes, spread_by=["site"]
        )
        full_path = array_append(coalesce("cells", array()), col("site"))
        paths = site_cubes.join(
            hint_shuffle_join(build_cell_paths(dense_sites, 2.0 * radius_m)),
            "site",
            "left",
        )
        paths = materialize(paths.withColumn("cells", full_path), "cell-paths")
        probes = explode_nearby_cubes(
            paths.select("site", "point"), cube_side, lit(radius_m)
        )
        cover = find_covering_cells(probes, paths, radius_m)
        if not merge_twins:
            members = paths.select("site", explode("cells").alias("cell"))
            return cls(
                lot_sites,
                cover,
                members,
                heavy_sites,
                find_heavy_keys(cover, "cell", pairwise=True),
            )

        cover_hashes, cover, members = _deduplicate_covers(cover, paths)
        lot_hashes = salted_shuffle_join(
            lot_sites, cover_hashes, ["site"], heavy=heavy_sites, spread_by=["lot_id"]
        )
        lot_sites = materialize(
            lot_hashes.select("lot_id", col("twin").alias("site")), "sites"
        )
        heavy_sites = find_heavy_keys(lot_sites, "site")
        return cls(
            lot_sites,
            cover,
            members,
            heavy_sites,
            find_heavy_keys(cover, "cell", pairwise=True),
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each lot's `site`. A lot without coordinates gets a unique site with no neighbours."""
        fallback_site = concat(lit("lot "), "lot_id")
        # Each `lot_sites` partition fits in a task, so a hash join avoids sorting `df` or broadcasting.
        return df.join(
            self.lot_sites.hint("shuffle_hash"), "lot_id", "left"
        ).withColumn("site", coalesce("site", fallback_site))

    def by_cell(self, df: DataFrame) -> DataFrame:
        """Replace `site` with `cell`, repeating each row for every cell that contains its site."""
        if self.members is None:
            return df.withColumnRenamed("site", "cell")
        heavy_sites = self.heavy_sites
        salt_columns = df.columns
        joined = salted_shuffle_join(
            df, self.members, ["site"], heavy=heavy_sites, spread_by=salt_columns
        )
        return joined.drop("site")

    def in_cells(self, df: DataFrame, target_cells: DataFrame, *keys: str) -> DataFrame:
        """Apply `locate` and `by_cell` in one shuffle of `df`, matching `target_cells` and `keys`."""
        lot_cells = materialize(
            self.by_cell(self.locate(df.select("lot_id").distinct())), "lot-cells"
        )
        heavy_cells = find_heavy_keys(lot_cells, "cell", pairwise=True)
        matched_lots = salted_shuffle_join(
            lot_cells, target_cells, ["cell"], heavy=heavy_cells, spread_by=["lot_id"]
        )
        return df.join(hint_shuffle_join(matched_lots), ["lot_id", *keys])

    def share(self, cell_values: DataFrame) -> DataFrame:
        """Replicate each cell's rows to every `site` whose cover includes that cell."""
        return self.open(self.cover, cell_values)

    def open(self, links: DataFrame, cell_values: DataFrame, *keys: str) -> DataFrame:
        """Join site-to-cell `links` with `cell_values` on `cell` and `keys`."""
        heavy_cells = self.well_linked_cells
        return salted_shuffle_join(
            links, cell_values, ["cell", *keys], heavy=heavy_cells, spread_by=["site"]
        )

    def attach(self, df: DataFrame, site_values: DataFrame, *keys: str) -> DataFrame:
        """Left join `df` with `site_values`, which has one row per `site` and `keys`."""
        join_keys = ["site", *keys]
        return salted_shuffle_join(
            df,
            site_values,
            join_keys,
            "left",
            heavy=self.heavy_sites,
            spread_by=["lot_id"],
        )


def with_own_cube(df: DataFrame, cube_side: Column) -> DataFrame:
    """Add the `cube` containing each row's `point`, and rename `point` to `other_point`."""
    indices = [floor(col("point")[axis] / cube_side) for axis in geo.AXES]
    cubes = df.withColumn("cube", xxhash64(cube_side, *indices))
    return cubes.withColumnRenamed("point", "other_point")


def explode_nearby_cubes(df: DataFrame, cube_side: Column, radius: Column) -> DataFrame:
    """Explode to one row per `cube` within `radius`: at most eight if `cube_side` is twice that."""
    for axis in geo.AXES:
        centre = col("point")[axis]
        indices = sequence(
            floor((centre - radius) / cube_side), floor((centre + radius) / cube_side)
        )
        df = df.withColumn(axis, explode(indices))
    return df.withColumn("cube", xxhash64(cube_side, *geo.AXES)).drop(*geo.AXES)


def find_pairs_within_radius(
    points: DataFrame,
    key: str,
    other_key: str,
    radius_m: float,
    crowded: HeavyKeys | None = None,
) -> DataFrame:
    """Return ordered pairs of `points` within `radius_m`, including self-pairs, with `distance_m`."""
    cube_side = lit(2.0 * radius_m)
    probes = explode_nearby_cubes(points.select(key, "point"), cube_side, lit(radius_m))
    targets = with_own_cube(
        points.select(col(key).alias(other_key), "point"), cube_side
    )
    crowded = _find_skewed_cubes(points, radius_m) if crowded is None else crowded
    distance = geo.great_circle_m(col("point"), col("other_point"))
    return (
        salted_shuffle_join(probes, targets, ["cube"], heavy=crowded, spread_by=[key])
        .select(key, other_key, distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def _find_skewed_cubes(points: DataFrame, radius_m: float) -> HeavyKeys:
    return find_heavy_keys(
        with_own_cube(points, lit(2.0 * radius_m)), "cube", pairwise=True
    )


def _deduplicate_covers(
    cover: DataFrame, paths: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each site's 128-bit cover hash (`twin`), and `cover` and `members` keyed by that hash.

    Proximity is symmetric, so a search radius that contains one site also contains every site with
    the same cover. One representative per hash is therefore enough.
    """
    hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), "cell"))) for seed in (0, 1))
    cover_hashes = materialize(
        cover.groupBy("site").agg(concat_ws(":", *hash_parts).alias("twin")), "twins"
    )
    representatives = hint_shuffle_join(
        cover_hashes.groupBy("twin").agg(F.min("site").alias("site"))
    )
    members = paths.join(representatives, "site").select(
        "twin", explode("cells").alias("cell")
    )
    covers = cover.join(representatives, "site").select("twin", "cell")

    def semi_join_cells(df: DataFrame, other_df: DataFrame, label: str) -> DataFrame:
        cells = other_df.select("cell").distinct()
        heavy_cells = find_heavy_keys(df, "cell")
        matched = salted_shuffle_join(
            df, cells, ["cell"], heavy=heavy_cells, spread_by=["twin"]
        )
        return materialize(matched.select(col("twin").alias("site"), "cell"), label)

    return (
        cover_hashes,
        semi_join_cells(covers, members, "circle-covers"),
        semi_join_cells(members, covers, "cell-members"),
    )
