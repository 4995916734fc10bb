"""Distance-weighted competition, which keeps prices continuous at the radius boundary.

A lot at straight-line distance `d` has weight `1 - (d / r)**2`: 1 at zero distance and 0 at the
radius `r`. The weight is quadratic in position, so a cell's weighted sum can be computed exactly
from five moments. This avoids a pairwise join of lots in dense areas.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from curbrate.functions.geo import AXES, chord_m
from curbrate.functions.pricing import clamp
from curbrate.operators.competition import select_own_prices
from curbrate.operators.neighbours import Neighbourhoods, locate_lots
from curbrate.operators.skew import hint_shuffle_join
from curbrate.rules import CompetitionRule, DemandRule
from curbrate.workspace import materialize


@dataclass(frozen=True)
class Proximity:
    """`Neighbourhoods` in which each site is a single location, with coordinates in `point`."""

    neighbourhoods: Neighbourhoods
    radius_m: float

    @classmethod
    def of(
        cls, lots: DataFrame, radius_m: float = CompetitionRule.radius_m
    ) -> "Proximity":
        """Precompute the geometry of `lots` for reuse across days and values."""
        index = Neighbourhoods.of(lots, radius_m, merge_twins=False)
        lot_sites = locate_lots(lots).select("lot_id", "site", "point")
        cover = index.cover.join(
            hint_shuffle_join(lot_sites.select("site", "point").distinct()), "site"
        )
        cover = materialize(cover, "placed-covers")
        return cls(replace(index, lot_sites=lot_sites, cover=cover), radius_m)

    def with_sums(
        self, df: DataFrame, values: Mapping[str, Column], *keys: str
    ) -> DataFrame:
        """Add the distance-weighted sum of each of `values` over nearby lots with the same `keys`.

        `df` must have one row per `lot_id` and `keys`. A lot's own value has weight 1, and is the
        only contribution for a lot without coordinates. Null values are treated as 0.
        """
        index = self.neighbourhoods
        own_values = {name: zeroifnull(v) for name, v in values.items()}
        located = index.locate(df).withColumns(
            {n: v.cast("double") for n, v in own_values.items()}
        )
        points = located.filter(isnotnull("point")).select(
            "lot_id", "site", "point", self._corner().alias("corner"), *keys, *values
        )
        moments = (
            index.by_cell(points)
            .groupBy("cell", "corner", *keys)
            .agg(*(self._moments(col(name)).alias(name) for name in values))
        )
        sums = struct(*(F.sum(self._weighed(col(name))).alias(name) for name in values))
        site_sums = (
            index.share(moments).groupBy("site", *keys).agg(sums.alias("around"))
        )
        return index.attach(located, site_sums, *keys).select(
            *df.columns, *(coalesce(col("around")[n], col(n)).alias(n) for n in values)
        )

    def _corner(self) -> Column:
        """Return the corner of a point's grid cube. Earth-centred moments would lose precision."""
        side = 2.0 * self.radius_m
        return struct(*((floor(col("point")[a] / side) * side).alias(a) for a in AXES))

    def _offset(self) -> dict[str, Column]:
        """Return the vector from `corner` to `point`, in units of the radius."""
        chord_length = chord_m(self.radius_m)
        return {
            axis: (col("point")[axis] - col("corner")[axis]) / chord_length
            for axis in AXES
        }

    def _moments(self, value: Column) -> Column:
        offset = self._offset()
        return struct(
            F.sum(value).alias("total"),
            *(F.sum(value * offset[axis]).alias(axis) for axis in AXES),
            F.sum(value * _squared_norm(offset)).alias("square"),
        )

    def _weighed(self, moments: Column) -> Column:
        offset = self._offset()
        dot_product = sum(offset[axis] * moments[axis] for axis in AXES)
        return (
            (1 - _squared_norm(offset)) * moments["total"]
            + 2 * dot_product
            - moments["square"]
        )


def _squared_norm(vector: Mapping[str, Column]) -> Column:
    return sum(vector[axis] * vector[axis] for axis in AXES)


def weighted_competitor_prices(
    daily: DataFrame,
    proximity: Proximity,
    pull: float = CompetitionRule.pull,
    bounds: DemandRule = DemandRule(),
) -> DataFrame:
    """Move each lot's daily price toward the weighted mean of its neighbours' prices.

    `pressure` is the neighbours' total weight. At 1 or above, the price moves by the fraction
    `pull` of the gap. Below 1 the adjustment scales down proportionally, so a single competitor at
    the radius has no effect.
    """
    own_price = col("own_price")
    sums = proximity.with_sums(
        select_own_prices(daily), {"weight": lit(1), "total": own_price}, "t"
    )
    pressure = greatest(col("weight") - 1, lit(0.0))
    gap = (col("total") - col("weight") * own_price) / greatest(pressure, lit(1.0))
    price = clamp(own_price + pull * gap, bounds.floor_price, bounds.ceiling_price)
    return sums.select(
        "lot_id", "t", own_price, pressure.alias("pressure"), price.alias("price")
    )


def compute_catchment_loads(daily: DataFrame, proximity: Proximity) -> DataFrame:
    """Compute the daily peak utilization of each lot and of its catchment area.

    A full lot with empty neighbours calls for rerouting; one with full neighbours calls for a
    higher price. `catchment_utilization` is weighted peak occupancy over weighted capacity,
    including the lot itself, and `space_share` is the lot's fraction of that capacity. Days without
    positive capacity are excluded, and peaks are clamped between 0 and capacity.
    """
    capacity, peak = col("cap"), col("peak")
    daily_peaks = daily.filter(isnotnull("t") & (capacity > 0)).select(
        "lot_id",
        "t",
        capacity,
        greatest(lit(0), least("occ_max", capacity)).alias("peak"),
    )
    return proximity.with_sums(
        daily_peaks, {"spaces": capacity, "vehicles": peak}, "t"
    ).select(
        "lot_id",
        "t",
        (peak / capacity).alias("peak_utilization"),
        try_divide("vehicles", "spaces").alias("catchment_utilization"),
        try_divide(capacity, col("spaces")).alias("space_share"),
    )
