"""Jobs that load input into typed tables and quarantine invalid rows. Reruns overwrite the tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbrate.operators import csv_records
from curbrate.operators.features import (
    FEATURES,
    conform_lines,
    filter_conforming,
    filter_nonconforming,
    extract_reading_features,
)
from curbrate.operators.quality import with_rejection_reasons
from curbrate.operators.running_price import compute_running_prices
from curbrate.rules import LinearRule
from curbrate.sources.feature_csv import read_feature_csv, write_feature_csv
from curbrate.sources.outputs import replace_table
from curbrate.workspace import cached

FEATURE_TABLE_COLUMNS = ("obs_id", "lot_id", *FEATURES, "ratio")
PRICED_TABLE_COLUMNS = ("file_id", "record_no", "lot_id", *FEATURES, "price")


class Screened(NamedTuple):
    """The output tables `<folder>/accepted` and `<folder>/quarantine`."""

    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def write(
        cls, accepted: DataFrame, quarantine: DataFrame, folder: str
    ) -> "Screened":
        return cls(
            replace_table(accepted, f"{folder}/accepted"),
            replace_table(quarantine, f"{folder}/quarantine"),
        )


def load_csv_records(records: DataFrame, folder: str) -> Screened:
    """Load CSV records as raw readings and quarantine the malformed ones."""
    with cached(csv_records.validate_records(records)) as validated:
        readings = csv_records.parse_readings(validated)
        return Screened.write(
            readings, csv_records.find_malformed_records(validated), folder
        )


def price_csv_records(
    records: DataFrame,
    folder: str,
    rule: LinearRule = LinearRule(),
    max_columns: int = csv_records.MAX_COLUMNS,
) -> Screened:
    """Load CSV records with all source columns typed, adding the features and the running price."""
    with cached(csv_records.validate_records(records)) as validated:
        readings = csv_records.parse_readings_with_all_columns(validated, max_columns)
        source_columns = readings.columns[readings.columns.index("record_no") + 1 :]
        steps = extract_reading_features(readings).select(
            *PRICED_TABLE_COLUMNS[:-1], "ratio", *source_columns
        )
        # CSV files have no id to break ties between readings in the same second.
        priced = compute_running_prices(
            steps, rule, ["occupancy", "capacity", "file_id", "record_no"]
        )
        accepted = priced.select(*PRICED_TABLE_COLUMNS, *source_columns)
        return Screened.write(
            accepted, csv_records.find_malformed_records(validated), folder
        )


def load_feed_lines(lines: DataFrame, folder: str) -> Screened:
    """Load valid feed lines as features; quarantine the rest with their text and rejection reason."""
    with cached(conform_lines(lines)) as validated:
        return Screened.write(
            filter_conforming(validated), filter_nonconforming(validated), folder
        )


def screen_readings(raw: DataFrame, folder: str) -> Screened:
    """Accept raw readings that can be priced per lot and quarantine the rest with their `reasons`.

    Raises `RuntimeError` if input and output row counts differ, e.g. when the input changes mid-run.
    """
    validated = with_rejection_reasons(extract_reading_features(raw)).select(
        *raw.columns, "reasons"
    )
    is_valid = col("reasons") == ""
    tables = Screened.write(
        validated.filter(is_valid).drop("reasons"), validated.filter(~is_valid), folder
    )
    input_count, accepted_count, rejected_count = (df.count() for df in (raw, *tables))
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{input_count} readings gave {accepted_count} accepted and {rejected_count} faulty ones"
        )
    return tables


def write_feature_table(raw: DataFrame, path: str) -> DataFrame:
    """Write the features of all raw readings, partitioned by the nullable `reading_date`."""
    reading_date = col("ts").cast("date").alias("reading_date")
    features = extract_reading_features(raw).select(
        *FEATURE_TABLE_COLUMNS, reading_date
    )
    return replace_table(features, path, split_by="reading_date")


def export_features(raw: DataFrame, path: str) -> DataFrame:
    """Export the seven features of all raw readings as time-ordered CSV, and read them back."""
    return read_feature_csv(
        raw.sparkSession, write_feature_csv(extract_reading_features(raw), path)
    )
