"""Tests for neighbour aggregates against brute-force results, with hundreds of neighbours per lot."""

import numpy as np
import pytest

from curbrate.functions.geo import EARTH_RADIUS_M
from curbrate.operators.competition import (
    competitor_prices,
    reroute_suggestions,
    compute_competitor_rate_gaps,
)
from curbrate.operators.equilibrium import solve_equilibrium_prices
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.proximity import Proximity, weighted_competitor_prices
from tests.builders import make_df, march, collect_sorted_rows
from tests.measuring import count_shuffled_rows


class Town:
    """Random lots in a 2 km square spanning the antimeridian, some with identical coordinates."""

    def __init__(self, spark, size: int):
        self.spark = spark
        self.random = np.random.default_rng(size)
        lat, lon = self.random.uniform(-1000, 1000, (2, size)) / EARTH_RADIUS_M
        lat, lon = lat + np.radians(60), 2 * lon % (2 * np.pi) - np.pi
        lat[:20], lon[:20] = lat[0], lon[0]
        self.names = [f"{index:04}" for index in range(size)]
        locations = list(zip(self.names, np.degrees(lat), np.degrees(lon)))
        self.lots = make_df(
            spark, "lot_id string, latitude double, longitude double", locations
        )

        hav_lat, hav_lon = (
            np.sin(np.subtract.outer(a, a) / 2) ** 2 for a in (lat, lon)
        )
        haversine = hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon
        self.is_near = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)) <= 500
        np.fill_diagonal(self.is_near, False)
        self.weights = self.is_near * (
            1 - haversine / np.sin(250 / EARTH_RADIUS_M) ** 2
        )
        self.building_rows = count_shuffled_rows(spark, self._build)

    def _build(self) -> None:
        self.neighbourhoods = Neighbourhoods.of(self.lots)

    def values(self, fraction: float) -> np.ndarray:
        """Return random prices for about `fraction` of the lots and NaN for the rest."""
        draws, prices = self.random.uniform(
            [[0], [5]], [[1], [20]], (2, len(self.names))
        )
        return np.where(draws < fraction, prices, np.nan)

    def table(self, column: str, *daily_values: np.ndarray):
        rows = [
            (lot_id, march(day), value)
            for day, values in enumerate(daily_values, 1)
            for lot_id, value in zip(self.names, values)
            if not np.isnan(value)
        ]
        return make_df(
            self.spark, f"lot_id string, t timestamp_ntz, {column} double", rows
        )

    def links_among(self, values: np.ndarray) -> np.ndarray:
        return self.is_near[np.ix_(~np.isnan(values), ~np.isnan(values))]


def collect_as_array(df, *columns: str) -> np.ndarray:
    """Collect the given columns into an array sorted by day and lot, with nulls as NaN."""
    return np.array(
        [row[2:] for row in collect_sorted_rows(df, "t", "lot_id", *columns)], float
    ).T


@pytest.fixture(scope="module")
def town(spark) -> Town:
    return Town(spark, 4000)


@pytest.fixture(scope="module")
def half_town(spark) -> Town:
    return Town(spark, 2000)


def test_competitor_means_match_brute_force(town):
    daily_prices = [town.values(1), town.values(0.3)]
    prices_df = competitor_prices(
        town.table("price", *daily_prices), town.neighbourhoods
    )
    counts = np.concatenate(
        [town.links_among(prices).sum(axis=1) for prices in daily_prices]
    )
    sums = np.concatenate(
        [
            town.links_among(prices) @ prices[~np.isnan(prices)]
            for prices in daily_prices
        ]
    )
    actual = collect_as_array(prices_df, "competitors", "competitor_mean")
    np.testing.assert_allclose(actual, [counts, sums / counts], 1e-12)


def test_cover_and_shuffle_rows_scale_subquadratically(town, half_town):
    cover_rows, half_cover_rows = (
        t.neighbourhoods.cover.count() for t in (town, half_town)
    )
    assert town.is_near.sum() > 3.8 * half_town.is_near.sum()
    assert cover_rows < 3 * half_cover_rows and cover_rows < town.is_near.sum() / 7
    assert town.building_rows < 3 * half_town.building_rows


def test_weighted_prices_match_brute_force_without_materializing_pairs(town):
    proximity = Proximity.of(town.lots)
    daily_prices = [town.values(1), town.values(0.003)]
    expected = []
    for prices in daily_prices:
        is_priced = ~np.isnan(prices)
        weights = town.weights[np.ix_(is_priced, is_priced)]
        own_prices = prices[is_priced]
        pressure = weights.sum(axis=1)
        gap = (weights @ own_prices - pressure * own_prices) / np.maximum(pressure, 1)
        expected.append([pressure, own_prices + 0.25 * gap])
    prices_df = weighted_competitor_prices(
        town.table("price", *daily_prices), proximity
    )
    actual = collect_as_array(prices_df, "pressure", "price")
    np.testing.assert_allclose(actual, np.hstack(expected), rtol=1e-10, atol=1e-10)
    assert proximity.neighbourhoods.cover.count() < town.is_near.sum() / 7


def test_competitor_weight_decays_to_zero_at_radius(spark):
    distances_m = {"own": 0, "twin": 0, "half": 250, "edge": 499.999, "far": 501}
    locations = [
        (lot_id, float(np.degrees(m / EARTH_RADIUS_M)), 0.0)
        for lot_id, m in distances_m.items()
    ]
    lots_df = make_df(
        spark, "lot_id string, latitude double, longitude double", locations
    )
    competitors = enumerate(["twin", "half", "edge", "far", "unlisted"], 1)
    rows = [
        row
        for day, lot_id in competitors
        for row in [("own", march(day), 10.0), (lot_id, march(day), 18.0)]
    ]
    daily_df = make_df(spark, "lot_id string, t timestamp_ntz, price double", rows)
    prices_df = weighted_competitor_prices(daily_df, Proximity.of(lots_df))
    actual = collect_as_array(
        prices_df.filter("lot_id IN ('own', 'unlisted')"), "pressure", "price"
    )
    expected = [[1, 0.75, 0, 0, 0, 0], [12, 11.5, 10, 10, 10, 18]]
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_lowest_and_median_rates_match_brute_force(half_town):
    town = half_town
    daily_rates = [town.values(0.9), np.round(town.values(0.5) / 5), town.values(0.003)]
    daily_df = town.table("price", *[town.values(1)] * len(daily_rates))
    gaps_df = compute_competitor_rate_gaps(
        daily_df, town.table("rate", *daily_rates), town.neighbourhoods
    )
    neighbour_rates = [
        rates[is_near & ~np.isnan(rates)]
        for rates in daily_rates
        for is_near in town.is_near
    ]
    empty_stats = (0, np.nan, np.nan)
    expected = [
        (len(r), r.min(), np.median(r)) if len(r) else empty_stats
        for r in neighbour_rates
    ]
    np.testing.assert_allclose(
        collect_as_array(gaps_df, "rivals", "lowest_rate", "median_rate").T, expected
    )


def test_equilibrium_prices_satisfy_pairwise_equations(half_town):
    prices = half_town.values(0.6)
    daily_df = half_town.table("price", prices)
    adjacency = half_town.links_among(prices)
    (equilibrium,) = collect_as_array(
        solve_equilibrium_prices(daily_df, half_town.neighbourhoods), "price"
    )
    expected = 0.75 * prices[
        ~np.isnan(prices)
    ] + 0.25 * adjacency @ equilibrium / adjacency.sum(axis=1)
    np.testing.assert_allclose(equilibrium, expected, atol=1e-9, rtol=0)


def test_full_lots_reroute_to_cheapest_available_neighbour(spark, half_town):
    town = half_town
    prices = town.values(1)
    has_room = ~np.isnan(town.values(0.7))
    rows = [
        (lot_id, march(1), 9 if available else 10, 10)
        for lot_id, available in zip(town.names, has_room)
    ]
    grid_df = make_df(
        spark, "lot_id string, mark timestamp_ntz, occupancy int, capacity int", rows
    )
    cheapest_indices = np.where(town.is_near & has_room, prices, np.inf).argmin(axis=1)
    suggestions_df = reroute_suggestions(
        grid_df, town.table("price", prices), town.neighbourhoods
    )
    assert collect_sorted_rows(suggestions_df, "lot_id", "target_id") == [
        (town.names[index], town.names[cheapest_indices[index]])
        for index in np.flatnonzero(~has_room)
    ]
