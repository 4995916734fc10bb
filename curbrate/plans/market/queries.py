"""Queries on lot proximity and competition."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.operators import competition, equilibrium, markets, nearest, neighbours
from curbrate.operators.holds import occupancy_grid
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.proximity import (
    Proximity,
    compute_catchment_loads,
    weighted_competitor_prices,
)
from curbrate.plans import inputs
from curbrate.sources.tables import read_table


def _load_neighbourhoods(spark: SparkSession, data_dir: str) -> Neighbourhoods:
    return Neighbourhoods.of(read_table(spark, data_dir, "lots"))


def nearby_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each lot's competitors: the other lots within 500 metres."""
    return neighbours.find_nearby_lots(read_table(spark, data_dir, "lots"))


def nearest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each lot's three nearest neighbours, with no distance limit."""
    return nearest.nearest_lots(read_table(spark, data_dir, "lots"))


def competition_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets: connected components of neighbouring lots whose prices can interact."""
    return markets.find_competition_markets(read_table(spark, data_dir, "lots"))


def competitor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each lot's daily price a quarter of the way toward its neighbours' mean price."""
    return competition.competitor_prices(
        inputs.daily_prices(spark, data_dir), _load_neighbourhoods(spark, data_dir)
    )


def competitor_price_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each lot's daily price toward its neighbours' prices, weighted by proximity."""
    proximity = Proximity.of(read_table(spark, data_dir, "lots"))
    return weighted_competitor_prices(inputs.daily_prices(spark, data_dir), proximity)


def catchment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's daily peak with its catchment area's, and report its share of capacity."""
    proximity = Proximity.of(read_table(spark, data_dir, "lots"))
    return compute_catchment_loads(inputs.daily_prices(spark, data_dir), proximity)


def competitor_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the daily equilibrium prices when all lots repeatedly react to their neighbours."""
    return equilibrium.solve_equilibrium_prices(
        inputs.daily_prices(spark, data_dir), _load_neighbourhoods(spark, data_dir)
    )


def rival_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's daily price with the latest observed rates of nearby lots."""
    rates = competition.get_rates_at_midnight(
        read_table(spark, data_dir, "posted_rates")
    )
    return competition.compute_competitor_rate_gaps(
        inputs.daily_prices(spark, data_dir),
        rates,
        _load_neighbourhoods(spark, data_dir),
    )


def reroute_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the cheapest nearby lot with free spaces whenever a lot is full."""
    grid = occupancy_grid(inputs.load_clean_readings(spark, data_dir))
    return competition.reroute_suggestions(
        grid,
        inputs.daily_prices(spark, data_dir),
        _load_neighbourhoods(spark, data_dir),
    )
