"""Backfill prices for the full history of readings."""

from pyspark.sql import DataFrame

from curbrate.functions.pricing import PriceFormula, demand_price
from curbrate.operators.demand import compute_pooled_prices
from curbrate.operators.features import extract_reading_features
from curbrate.operators.price_reports import build_price_feed
from curbrate.operators.running_price import STEP_COLUMNS, compute_running_prices
from curbrate.rules import LinearRule
from curbrate.sources.outputs import replace_table


def write_price_feed(
    raw: DataFrame,
    path: str,
    rule: LinearRule = LinearRule(),
    formula: PriceFormula = demand_price,
) -> DataFrame:
    """Overwrite the table at `path` with all running prices and pooled daily prices."""
    features = extract_reading_features(raw)
    running_prices = compute_running_prices(features.select(*STEP_COLUMNS), rule)
    return replace_table(
        build_price_feed(running_prices, compute_pooled_prices(features, formula)), path
    )
