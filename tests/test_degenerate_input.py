"""Tests for empty input tables and invalid parameters."""

import pytest

from curbrate.operators.price_history import smooth_prices
from curbrate.plans.catalog import QUERIES
from curbrate.rules import CompetitionRule
from tests.builders import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


# These queries inspect the data before building a plan, so empty tables take separate code paths.
@pytest.mark.parametrize(
    "name",
    [
        "csv_priced_table",
        "csv_upload_report",
        "time_index",
        "linear_price_scenarios",
        "linear_price_incremental",
        "demand_price_scenarios",
        "clean_readings",
        "nearest_lots",
        "competitor_equilibrium",
        "competitor_price_weighted",
        "export_releases",
        "readings_to_tariffs",
        "stream_backlog_ledger",
        "stream_drop_report",
        "stream_price_feed",
        "stream_silent_lots",
        "traffic_imputation",
        "lot_segments",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == []


def test_fixed_row_reports_return_all_rows_on_empty_input(spark, empty_dir):
    weights_df = QUERIES["fit_demand_weights"](spark, empty_dir)
    assert collect_sorted_rows(weights_df, "weight", "readings") == [(None, 0)] * 5
    lateness_df = QUERIES["lateness_tradeoff"](spark, empty_dir)
    assert collect_sorted_rows(lateness_df) == [
        (hours, 0, 0, 0) for hours in (0, 1, 6, 24, 72, 168)
    ]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="limit"):
        smooth_prices(spark.range(1), limit=-0.1)
    with pytest.raises(ValueError, match="pull"):
        CompetitionRule(pull=1)
