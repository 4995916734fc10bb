"""Parameters of the price models. The defaults define the standard tariff."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LinearRule:
    """Running price parameters: each reading adds `step_size * (ratio - target_ratio)`."""

    step_size: float = 2.0
    start_price: float = 10.0
    floor_price: float = 5.0
    ceiling_price: float = 50.0
    target_ratio: float = 0.0


@dataclass(frozen=True)
class DemandRule:
    """Demand price parameters: `base_price * (1 + sensitivity * demand / demand_scale)`.

    Demand is a weighted sum of a window's metrics. The traffic weight is negative, so heavier
    traffic lowers the price.
    """

    occupancy_weight: float = 1.0
    queue_weight: float = 0.5
    traffic_weight: float = -0.3
    special_weight: float = 2.0
    sensitivity: float = 0.1
    base_price: float = 10.0
    demand_scale: float = 10.0

    @property
    def floor_price(self) -> float:
        return self.base_price / 2

    @property
    def ceiling_price(self) -> float:
        return self.base_price * 2


@dataclass(frozen=True)
class CompetitionRule:
    """Moves a price by the fraction `pull` toward the mean of competitors within `radius_m`."""

    radius_m: float = 500.0
    pull: float = 0.25

    def __post_init__(self) -> None:
        if not self.radius_m > 0:
            raise ValueError(f"radius_m must be positive, got {self.radius_m}")
        if not 0 <= self.pull < 1:
            raise ValueError(f"pull must be at least 0 and below 1, got {self.pull}")
