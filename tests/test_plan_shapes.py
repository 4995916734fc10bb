"""Test the physical plan properties that keep queries fast on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.ordering import range_sort
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.plans.catalog import QUERIES
from curbrate.session import session_settings
from tests.builders import make_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function that returns a query's physical plan with AQE and auto-broadcast off."""

    def explain(name: str) -> str:
        capsys.readouterr()
        QUERIES[name](spark, sample_dir).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("earliest_readings", 0),
        ("demand_price", 1),
        ("demand_price_by_lot", 1),
        ("demand_price_by_vehicle", 1),
        ("demand_price_trailing", 2),
        ("demand_price_scenarios", 3),
        ("smoothed_price", 2),
        ("weekly_profile", 3),
        ("linear_price", 1),
        ("linear_price_scenarios", 2),
        ("occupancy_grid", 2),
        ("stuck_sensors", 3),
        ("calibrate_linear_step", 5),
        ("top_priced_lots", 5),
        ("competitor_price", 8),
    ],
)
def test_readings_are_scanned_and_parsed_once(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (
        plan.count("lot_readings.parquet") == plan.count("RLIKE(last_updated_date") == 1
    )
    assert plan.count("- Exchange") == shuffles
    assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("occupancy_grid")
    assert "GreaterThan(capacity,0)" in re.search(r"PushedFilters: \[.*?]", plan)[0]
    assert "vehicle_type" not in plan


@pytest.mark.parametrize("name", ["stuck_sensors", "top_priced_lots", "nearest_lots"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["smoothed_price", "weekly_profile", "occupancy_anomalies"]
)
def test_plan_avoids_python_udfs_and_percentile_aggregates(plan_of, name):
    assert not re.search(r"Arrow|Pandas|Python|percentile|median\(", plan_of(name))


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def copies(spark):
    return spark.range(0, 2400, numPartitions=24).select(
        lit("hub").alias("lot_id"), "id"
    )


@pytest.mark.usefixtures("as_if_large")
def test_range_sort_distributes_ties_across_partitions(copies):
    assert largest_partition_share(range_sort(copies, [col("lot_id")])) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_spread_join_distributes_skewed_key_and_preserves_rows(spark, copies):
    skewed_df = copies.withColumn("lot_id", when(col("id") > 9, col("lot_id")))
    towns = make_df(
        spark, "lot_id string, town string", [("hub", "North"), ("other", "South")]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        heavy_keys = find_heavy_keys(skewed_df, "lot_id")
        joined = spread_join(
            skewed_df, towns, ["lot_id"], "left", heavy=heavy_keys, spread_by=["id"]
        )
        assert largest_partition_share(joined) < 0.1
        assert dict(joined.groupBy("town").count().collect()) == {
            "North": 2390,
            None: 10,
        }


def test_colocated_lots_do_not_generate_pairs(spark):
    position = [lit(10.0).alias("latitude"), lit(20.0).alias("longitude")]
    lots = spark.range(200_000).select(F.hex("id").alias("lot_id"), *position)
    neighbourhoods = Neighbourhoods.of(lots)
    assert neighbourhoods.cover.count() == len(neighbourhoods.heavy_sites) == 1
