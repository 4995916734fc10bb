"""Shared training utilities for holdout splits and deterministic sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, rint

from curbrate.functions.clock import epoch_day

HOLDOUT_DAYS = 7
MILLION = 1_000_000


def get_holdout_start(
    df: DataFrame, timestamp_col: str, days: int = HOLDOUT_DAYS
) -> Column:
    """Return the start (midnight) of the last `days` calendar days in `df` as a constant column."""
    last_day = df.agg(epoch_day(F.max(timestamp_col))).first()[0]
    return date_from_unix_date(lit(last_day) - (days - 1)).cast("timestamp_ntz")


def to_millionths(value: Column) -> Column:
    """Convert `value` to integer millionths so that sums are order-independent, unlike doubles."""
    return rint(value * MILLION).cast("bigint")
