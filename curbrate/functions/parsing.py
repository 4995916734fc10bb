"""Strict parsers for text fields. Invalid input returns null rather than raising or coercing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, substring_index, when

# Numeric encodings of the sensor labels, used by the demand model.
TRAFFIC_LEVELS = {"low": 1, "average": 2, "high": 3}
VEHICLE_WEIGHTS = {"cycle": 0.3, "bike": 0.5, "car": 1.0, "truck": 1.5}

_YEAR = r"(?!0000)\d{4}"
_INTEGER = r"-?\d{1,18}"

# Ordered from narrowest to widest. A column takes the widest type of any of its fields.
FIELD_TYPES = ("empty", "bigint", "double", "string")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _encode(label: Column, codes: Mapping[str, float]) -> Column:
    return coalesce(*(when(label == name, code) for name, code in codes.items()))


def traffic_level(label: Column) -> Column:
    """Map a traffic label to its level by exact match."""
    return _encode(label, TRAFFIC_LEVELS).cast("bigint")


def vehicle_weight(label: Column) -> Column:
    """Map a vehicle label to its weight by exact match."""
    return _encode(label, VEHICLE_WEIGHTS)


def parse_reading_time(date: Column, time: Column) -> Column:
    """Parse a day-first date (`4-3-2024`) and 24-hour time (`8:00:00`), zero-padded or not."""
    day = substring_index(date, "-", 1)
    month = substring_index(substring_index(date, "-", 2), "-", -1)
    year = substring_index(date, "-", -1)
    timestamp_text = concat_ws(" ", concat_ws("-", year, month, day), time)
    is_valid_format = _full_match(date, rf"\d\d?-\d\d?-{_YEAR}") & _full_match(
        time, r"\d\d?:\d\d?:\d\d?"
    )
    return when(is_valid_format, timestamp_text.try_cast("timestamp_ntz"))


def feed_time(text: Column) -> Column:
    """Read a time shaped exactly like `2024-03-04 08:00:00`."""
    return when(
        _full_match(text, rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d"),
        text.try_cast("timestamp_ntz"),
    )


def whole_number(text: Column) -> Column:
    """Parse an integer. Accepts `3.0`, which is how data frames export integers with nulls."""
    digits = substring_index(text, ".", 1)
    return when(_full_match(text, rf"{_INTEGER}(?:\.0)?"), digits.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a number with an optional fractional part, rejecting exponents, `nan` and `inf`."""
    return when(_full_match(text, rf"{_INTEGER}(?:\.\d+)?"), text.try_cast("double"))


def passes_fast_feed_check(text: Column) -> Column:
    """Validate a feed line on the fast path. Matches exactly the valid lines not dated 29 Feb."""
    date = rf"{_YEAR}-(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    time = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return _full_match(
        text, rf"{date} {time}(?:,{_INTEGER}(?:\.0)?){{5}},{_INTEGER}(?:\.\d+)?"
    )


def infer_field_type(text: Column) -> Column:
    """Return the index in `FIELD_TYPES` of the narrowest type that can represent `text`."""
    return (
        when(text.isNull() | (text == ""), FIELD_TYPES.index("empty"))
        .when(_full_match(text, _INTEGER), FIELD_TYPES.index("bigint"))
        .when(_full_match(text, r"-?\d+(?:\.\d+)?"), FIELD_TYPES.index("double"))
        .otherwise(FIELD_TYPES.index("string"))
    )
