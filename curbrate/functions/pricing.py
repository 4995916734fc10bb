"""Price formulas and the eight per-window metrics used by the demand model."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from curbrate.rules import DemandRule


class Figures(NamedTuple):
    """Aggregate window metrics for the demand model. `queue_count` is the number of readings."""

    occ_max: Column
    occ_min: Column
    cap: Column
    queue_sum: Column
    queue_count: Column
    traffic_sum: Column
    special_max: Column
    vweight_sum: Column

    @classmethod
    def schema(cls) -> str:
        """Return the DDL schema string for tables that store these metrics."""
        return ", ".join(
            f"{n} {'double' if n == 'vweight_sum' else 'bigint'}" for n in cls._fields
        )

    @classmethod
    def columns(cls, prefix: str = "") -> "Figures":
        """Reference the metric columns by field name, with an optional prefix."""
        return cls(*(col(prefix + name) for name in cls._fields))

    @classmethod
    def of_reading(cls) -> "Figures":
        """Return the metrics of a window containing only the current row's reading."""
        return cls(
            occ_max=col("occupancy"),
            occ_min=col("occupancy"),
            cap=col("capacity"),
            queue_sum=col("queue_length"),
            queue_count=col("queue_length").isNotNull().cast("bigint"),
            traffic_sum=col("traffic"),
            special_max=col("is_special_day"),
            vweight_sum=col("vehicle_weight"),
        )

    def only_if(self, condition: Column) -> "Figures":
        """Set the metrics to null unless `condition` is true, so that `pooled` ignores them."""
        return Figures(*(when(condition, column) for column in self))

    def pooled(self) -> "Figures":
        """Return aggregates that combine metrics across rows. The results can be re-aggregated.

        A queue or traffic sum that overflows 64 bits becomes null instead of failing the job.
        """
        return Figures(
            occ_max=F.max(self.occ_max),
            occ_min=F.min(self.occ_min),
            cap=F.max(self.cap),
            queue_sum=try_sum(self.queue_sum),
            queue_count=F.sum(self.queue_count),
            traffic_sum=try_sum(self.traffic_sum),
            special_max=F.max(self.special_max),
            vweight_sum=F.sum(self.vweight_sum),
        )

    def merged(self, other: "Figures") -> "Figures":
        """Merge with the metrics of another window, which are all null if that window is empty."""
        return Figures(
            occ_max=greatest(self.occ_max, other.occ_max),
            occ_min=least(self.occ_min, other.occ_min),
            cap=greatest(self.cap, other.cap),
            queue_sum=try_add(self.queue_sum, zeroifnull(other.queue_sum)),
            queue_count=self.queue_count + zeroifnull(other.queue_count),
            traffic_sum=try_add(self.traffic_sum, zeroifnull(other.traffic_sum)),
            special_max=greatest(self.special_max, other.special_max),
            vweight_sum=self.vweight_sum + zeroifnull(other.vweight_sum),
        )

    def named(self, prefix: str = "") -> list[Column]:
        """Return the metrics aliased to their column names, for `select` or `agg`."""
        return [column.alias(prefix + name) for name, column in self._asdict().items()]


# Maps a window's metrics to its price, using built-in expressions or a UDF.
PriceFormula = Callable[[Figures], Column]


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def clamp(value: Column, floor: Column | float, ceiling: Column | float) -> Column:
    """Clamp `value` to the bounds. Returns `floor` for null or NaN, or if it exceeds `ceiling`."""
    value_or_floor = coalesce(nanvl(value, lit(floor)), lit(floor))
    return greatest(lit(floor), least(value_or_floor, lit(ceiling)))


def occupancy_ratio(occupancy: Column, capacity: Column) -> Column:
    """Divide occupancy by capacity, treating capacity 0 as 1. May be negative or above 1."""
    return occupancy / when(capacity == 0, 1).otherwise(capacity)


def demand_terms(
    figures: Figures, rule: DemandRule = DemandRule()
) -> dict[str, Column]:
    """Return the five terms that sum to a window's demand score.

    Occupancy uses the midpoint of its min and max, not the mean. An empty window defaults to zero
    queue, zero traffic and the vehicle weight of a car.
    """

    def mean(total: Column, default: float) -> Column:
        return when(figures.queue_count == 0, default).otherwise(
            total / figures.queue_count
        )

    midrange = (figures.occ_max.cast("double") + figures.occ_min) / 2
    return {
        "occupancy_term": occupancy_ratio(midrange, figures.cap)
        * rule.occupancy_weight,
        "queue_term": mean(figures.queue_sum, 0.0) * rule.queue_weight,
        "traffic_term": mean(figures.traffic_sum, 0.0) * rule.traffic_weight,
        "special_term": figures.special_max.cast("double") * rule.special_weight,
        "vehicle_term": mean(figures.vweight_sum, 1.0),
    }


def demand_score(figures: Figures, rule: DemandRule = DemandRule()) -> Column:
    """Compute a window's demand score."""
    return reduce(operator.add, demand_terms(figures, rule).values())


def unbounded_price(demand: Column, rule: DemandRule = DemandRule()) -> Column:
    """Compute the price for `demand` before clamping."""
    return (demand / rule.demand_scale * rule.sensitivity + 1) * rule.base_price


def demand_price(figures: Figures, rule: DemandRule = DemandRule()) -> Column:
    """Compute a window's price, clamped between half and twice the base price."""
    price = unbounded_price(demand_score(figures, rule), rule)
    return clamp(price, rule.floor_price, rule.ceiling_price)


def swing_price(figures: Figures, rule: DemandRule = DemandRule()) -> Column:
    """Compute an alternative price with surcharges for the occupancy range and special days."""
    range_ratio = occupancy_ratio(
        figures.occ_max.cast("double") - figures.occ_min, figures.cap
    )
    price = range_ratio + rule.base_price + figures.special_max
    return clamp(price, rule.floor_price, rule.ceiling_price)
