"""Parse raw readings and feed lines into typed features. All functions also support streaming."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    size,
    split,
    struct,
    when,
)

from curbrate.functions import parsing
from curbrate.functions.pricing import occupancy_ratio
from curbrate.operators.projection import computed_once

# Parsers for the demand model's seven features, in feed field order.
_FEED_FIELD_PARSERS = {
    "ts": parsing.feed_time,
    "occupancy": parsing.whole_number,
    "capacity": parsing.whole_number,
    "queue_length": parsing.whole_number,
    "traffic": parsing.whole_number,
    "is_special_day": parsing.whole_number,
    "vehicle_weight": parsing.decimal_number,
}
FEATURES = tuple(_FEED_FIELD_PARSERS)
MEASURES = FEATURES[1:]


def parse_raw_timestamp() -> Column:
    """Parse a raw reading's date and time columns into a timestamp."""
    return parsing.parse_reading_time(
        col("last_updated_date"), col("last_updated_time")
    )


def extract_reading_features(raw_readings: DataFrame) -> DataFrame:
    """Add `lot_id`, `ts`, `traffic`, `vehicle_weight` and `ratio`; unparseable values are null."""
    return raw_readings.withColumns(
        {
            "lot_id": col("system_code_number"),
            "ts": parse_raw_timestamp(),
            "traffic": parsing.traffic_level(col("traffic_condition_nearby")),
            "vehicle_weight": parsing.vehicle_weight(col("vehicle_type")),
            "ratio": occupancy_ratio(col("occupancy"), col("capacity")),
        }
    )


def has_measures() -> Column:
    """Return a predicate that is true when every feature other than the timestamp is non-null."""
    return reduce(operator.and_, map(isnotnull, MEASURES))


def _filter_timestamped(features: DataFrame) -> DataFrame:
    return computed_once(features, "ts", col("ts")).filter(isnotnull("ts"))


def filter_timestamped_lot_readings(features: DataFrame) -> DataFrame:
    """Keep readings with a non-null lot ID and timestamp."""
    return _filter_timestamped(features.filter(isnotnull("lot_id")))


def filter_complete_readings(features: DataFrame) -> DataFrame:
    """Keep readings with all seven features. Nulls would bias the demand model's means."""
    return _filter_timestamped(features.filter(has_measures()))


def filter_complete_lot_readings(features: DataFrame) -> DataFrame:
    """Keep readings with a lot ID and all seven features."""
    return filter_timestamped_lot_readings(features.filter(has_measures()))


def conform_lines(lines: DataFrame) -> DataFrame:
    """Parse each feed `line_text` into the seven required features.

    Rejected lines get null features and a `reason`: `field_count` or the first unparseable field.
    """
    fields, values = col("fields"), col("values")
    parsed = [
        parser(get(fields, position)).alias(name)
        for position, (name, parser) in enumerate(_FEED_FIELD_PARSERS.items())
    ]
    reason = coalesce(
        when(values.isNull(), "field_count"),
        *(when(values[name].isNull(), name) for name in FEATURES),
    )
    return (
        lines.withColumn("fields", split("line_text", ","))
        .transform(
            computed_once, "values", when(size(fields) == len(parsed), struct(parsed))
        )
        .withColumn("reason", reason)
        .withColumns(
            {name: when(col("reason").isNull(), values[name]) for name in FEATURES}
        )
        .drop("fields", "values")
    )


def filter_conforming(parsed_lines: DataFrame) -> DataFrame:
    """Keep the valid rows from `conform_lines`, with their features but without the raw text."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason", "line_text")


def filter_nonconforming(parsed_lines: DataFrame) -> DataFrame:
    """Keep the rejected rows from `conform_lines`, with their raw text and `reason`."""
    return parsed_lines.filter(col("reason").isNotNull()).drop(*FEATURES)


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines and return the valid ones; see `filter_conforming`."""
    return filter_conforming(conform_lines(lines))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid feed lines with a `reason`. Lines that pass the fast check skip parsing."""
    text = col("line_text")
    candidates = lines.filter(text.isNull() | ~parsing.passes_fast_feed_check(text))
    return filter_nonconforming(conform_lines(candidates))
