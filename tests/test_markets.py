"""Test market detection and nearest-lot search on layouts too costly for an all-pairs search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbrate.functions.geo import EARTH_RADIUS_M
from curbrate.operators import nearest as nearest_search
from curbrate.operators.competition import with_neighbour_mean
from curbrate.operators.markets import find_competition_markets
from curbrate.operators.nearest import nearest_lots
from curbrate.operators.neighbours import Neighbourhoods, locate_lots
from curbrate.session import session_settings
from tests.builders import make_df, collect_sorted_rows

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def make_lots_df(spark, offsets: dict[str, tuple[float, float]]):
    """Build a lots DataFrame from (north, east) offsets in metres from latitude/longitude (0, 0)."""
    rows = [
        (lot, *(m * DEGREES_PER_METRE for m in offset))
        for lot, offset in offsets.items()
    ]
    return make_df(spark, "lot_id string, latitude double, longitude double", rows)


@pytest.mark.usefixtures("as_if_large")
def test_markets_connect_cells_linked_only_by_boundary_lots(spark):
    east = {
        "a1": 5,
        "a2": 55,
        "b1": 554,
        "b2": 560,
        "c1": 1061,
        "d1": 9005,
        "d2": 9050,
        "e1": 9549,
    }
    markets = find_competition_markets(
        make_lots_df(spark, {lot: (1, m) for lot, m in east.items()})
    )
    assert collect_sorted_rows(markets, "market_id", "market_size") == (
        [("a1", 4)] * 4 + [("c1", 1)] + [("d1", 3)] * 3
    )


def test_dense_cluster_and_long_chain_form_one_market(spark):
    cluster = np.random.default_rng(1).uniform(-150, 150, (40_000, 2))
    offsets = {f"centre {index:05}": offset for index, offset in enumerate(cluster)}
    offsets |= {f"road {index}": (0, 499 * index) for index in range(1, 201)}
    markets = find_competition_markets(
        make_lots_df(spark, offsets | {"beyond": (0, 499 * 200 + 501)})
    )
    assert collect_sorted_rows(markets.groupBy("market_id", "market_size").count()) == [
        ("beyond", 1, 1),
        ("centre 00000", 40_200, 40_200),
    ]


def test_dense_clusters_merge_only_when_a_pair_is_within_radius(spark):
    square = np.random.default_rng(5).uniform(0, 40, (5000, 2))
    square[:2] = (20, 0), (20, 40)
    origins = {"a": 10, "b": 10 + 40 + 499.99, "c": 10 + 80 + 499.99 + 500.01}
    offsets = {
        f"{name} {index:04}": (north, origin + east)
        for name, origin in origins.items()
        for index, (north, east) in enumerate(square)
    }
    markets = find_competition_markets(make_lots_df(spark, offsets))
    assert collect_sorted_rows(markets.groupBy("market_id").count()) == [
        ("a 0000", 10_000),
        ("c 0000", 5000),
    ]


def test_nearest_lots_match_brute_force_for_dense_cluster_and_outlier(spark):
    points = np.r_[
        [(0, 30_000)], np.random.default_rng(2).uniform(-150, 150, (10_000, 2))
    ]
    nearest = nearest_lots(
        make_lots_df(spark, {f"{i:05}": point for i, point in enumerate(points)})
    )
    actual = collect_sorted_rows(
        nearest.filter(col("lot_id") < "00100"), "lot_id", "place", "distance_m"
    )
    expected = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:4] for point in points[:100]
    ]
    assert [distance for *_, distance in actual] == pytest.approx(
        np.ravel(expected), abs=0.002
    )


def test_search_radii_stay_small_with_sparse_partitions(spark):
    points = np.random.default_rng(3).uniform(0, 2000, (200, 2))
    sites = locate_lots(
        make_lots_df(spark, {str(index): point for index, point in enumerate(points)})
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "100",
    }
    with session_settings(spark, settings):
        assert (
            nearest_search._compute_search_radii(sites, 3)
            .agg(F.max("reach"))
            .first()[0]
            < 3000
        )


def test_dense_cluster_neighbours_are_exact_without_materializing_all_pairs(spark):
    rng = np.random.default_rng(4)
    outliers = [(0, 500), (490, 30), (-350, -380), (0, 900), (0, 5000)]
    points = np.r_[outliers, rng.uniform(-35, 35, (20_000, 2))]
    values = rng.uniform(5, 20, len(points))
    lot_ids = [f"{index:05}" for index in range(len(points))]
    neighbourhoods = Neighbourhoods.of(make_lots_df(spark, dict(zip(lot_ids, points))))
    assert neighbourhoods.cover.count() < 1000

    df = make_df(spark, "lot_id string, value double", list(zip(lot_ids, values)))
    actual = collect_sorted_rows(
        with_neighbour_mean(df, "value", neighbourhoods).filter("lot_id < '00300'")
    )
    assert len(actual) == 300
    for index, (*_, competitor_count, mean) in enumerate(actual):
        is_neighbour = np.linalg.norm(points - points[index], axis=1) <= 500
        is_neighbour[index] = False
        assert competitor_count == is_neighbour.sum()
        assert mean == (
            pytest.approx(values[is_neighbour].mean()) if competitor_count else None
        )
