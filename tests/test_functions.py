"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, isnull, struct

from curbrate.functions import clock, geo, parsing, pricing
from curbrate.operators.features import conform_lines
from curbrate.session import session_settings
from tests.builders import make_df, march


def evaluate(spark, schema: str, rows: list, expression) -> list:
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_reading_time_parsing_is_day_first_and_strict(spark):
    cases = {
        ("04-03-2024", "08:00:00"): march(4, "08:00"),
        ("4-3-2024", "8:0:5"): march(4, "08:00:05"),
        ("29-02-2024", "23:59:59"): datetime(2024, 2, 29, 23, 59, 59),
        ("10-03-2024", "02:30:00"): march(10, "02:30"),
        ("29-02-2023", "08:00:00"): None,
        ("03-25-2024", "08:00:00"): None,
        ("04-03-24", "08:00:00"): None,
        ("04-03-0000", "08:00:00"): None,
        (" 4-03-2024", "08:00:00"): None,
        ("٤-03-2024", "08:00:00"): None,
        ("04-03-2024", "24:00:00"): None,
        ("04-03-2024", "08:00:60"): None,
        ("04-03-2024", "08:00"): None,
        ("04-03-2024", "08:00:00\n"): None,
        (None, "08:00:00"): None,
        ("04-03-2024", None): None,
    }
    parsed_ts = parsing.parse_reading_time(col("d"), col("t"))
    assert evaluate(spark, "d string, t string", list(cases), parsed_ts) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "read, cases",
    [
        (
            parsing.traffic_level,
            {"low": 1, "average": 2, "high": 3, "High": None, None: None},
        ),
        (
            parsing.vehicle_weight,
            {"cycle": 0.3, "bike": 0.5, "car": 1, "truck": 1.5, "bus": None},
        ),
        (
            parsing.whole_number,
            {"3.0": 3, "-07": -7, "9" * 18: 10**18 - 1, "1" * 19: None},
        ),
        (
            parsing.whole_number,
            {"3.5": None, "3.00": None, "+3": None, " 3": None, "": None},
        ),
        (
            parsing.decimal_number,
            {"1": 1, "-0.25": -0.25, ".5": None, "1e3": None, "nan": None},
        ),
        (
            parsing.feed_time,
            {"2024-03-04 08:00:00": march(4, "08:00"), "2024-3-4 8:00:00": None},
        ),
    ],
)
def test_string_parsers(spark, read, cases):
    rows = [(text,) for text in cases]
    assert evaluate(spark, "text string", rows, read(col("text"))) == list(
        cases.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    ts = col("ts")
    results = struct(
        clock.epoch_seconds(ts),
        clock.from_event_time(clock.to_event_time(ts)),
        clock.hour_start(ts),
        clock.day_end(ts),
        clock.day_key(ts),
    )
    dst_gap_ts = march(10, "02:30")
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark, "ts timestamp_ntz", [(dst_gap_ts,), (pre_epoch_ts,)], results
        ) == [
            (
                1710037800,
                dst_gap_ts,
                march(10, "02:00"),
                march(11),
                "2024-03-10T00:00:00",
            ),
            (
                -1,
                pre_epoch_ts,
                datetime(1969, 12, 31, 23),
                datetime(1970, 1, 1),
                "1969-12-31T00:00:00",
            ),
        ]


@pytest.mark.parametrize("span", [timedelta(milliseconds=500), timedelta(seconds=-1)])
def test_rejects_fractional_or_negative_durations(span):
    with pytest.raises(ValueError):
        clock.to_whole_seconds(span)


def test_clamp_maps_null_and_nan_to_lower_bound(spark):
    values = [(None,), (math.nan,), (-math.inf,), (7.0,), (math.inf,)]
    assert evaluate(spark, "x double", values, pricing.clamp(col("x"), 5, 50)) == [
        5,
        5,
        5,
        7,
        50,
    ]


def test_occupancy_ratio_replaces_only_zero_capacity_with_one(spark):
    ratio = pricing.occupancy_ratio(col("o"), col("c"))
    rows = [(3, 0), (3, -1), (3, 2), (3, None), (None, 2)]
    assert evaluate(spark, "o bigint, c bigint", rows, ratio) == [
        3,
        -3,
        1.5,
        None,
        None,
    ]


def test_demand_price_handles_extreme_inputs(spark):
    max_long = 2**63 - 1
    rows = [
        (0,) * 8,
        (0, 0, 0, 0, 1, 200, 0, 0),
        (max_long, max_long, 1, 0, 1, 1, max_long, 1),
    ]
    price = pricing.demand_price(pricing.Figures.columns())
    assert evaluate(spark, pricing.Figures.schema(), rows, price) == pytest.approx(
        [10.1, 5, 20]
    )


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    metres_per_degree = geo.ANTIPODE_M / 180
    cases = {
        (10, 20, 10, 20): 0,
        (0, 179.5, 0, -179.5): metres_per_degree,
        (89, 0, 89, 180): 2 * metres_per_degree,
    }
    cases[30, 40, -30, -140] = geo.ANTIPODE_M
    points = [geo.to_cartesian(col(lat), col(lon)) for lat, lon in ("ab", "cd")]
    schema = "a double, b double, c double, d double"
    distances = evaluate(spark, schema, list(cases), geo.great_circle_m(*points))
    assert distances == pytest.approx(list(cases.values()), abs=1e-6)


def test_fast_feed_check_never_accepts_lines_rejected_by_parser(spark):
    dates = [
        f"{y:04}-{m:02}-{d:02}"
        for y in (0, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    timestamps = [f"{date} 08:00:00" for date in dates]
    timestamps += [
        f"2024-03-04 {time}" for time in ("24:00:00", "23:60:00", "23:59:60", "8:00:00")
    ]
    lines = [f"{ts},1,-2,3.0,1,0,0.25" for ts in timestamps]
    lines += [
        f"{march(4)},1,2,3,1,{suffix}"
        for suffix in ("0.5,1", "0,1.", "0,1\n", "0,1,", "0")
    ]
    validated_df = conform_lines(
        make_df(spark, "line_text string", [(line,) for line in lines])
    )
    mismatched_df = validated_df.filter(
        parsing.passes_fast_feed_check(col("line_text")) != isnull("reason")
    )
    assert [row.ts for row in mismatched_df.collect()] == [datetime(2024, 2, 29, 8)]
