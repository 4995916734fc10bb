"""Queries for input ingestion, type conversion and ordering."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.jobs import end_to_end, loading
from curbrate.jobs.export_releases import ExportReleases
from curbrate.operators.csv_records import (
    infer_column_types,
    extract_extra_fields,
    validate_records,
    summarize_type_drift,
)
from curbrate.operators.features import FEATURES
from curbrate.operators.ordering import take_first_rows, time_order, with_row_index
from curbrate.operators.uploads import build_upload_report
from curbrate.plans import inputs
from curbrate.sources.csv_files import parse_upload_records
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def _read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_upload_records(read_table(spark, data_dir, "reading_files"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV uploads into one typed table of raw readings, matching columns by header."""
    return loading.load_csv_records(
        _read_upload_records(spark, data_dir), new_work_folder(spark, "csv")
    ).accepted


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's types across the uploads and count the files with each type."""
    return summarize_type_drift(
        infer_column_types(validate_records(_read_upload_records(spark, data_dir)))
    )


def csv_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's row counts, header mismatches and the file it duplicates, if any."""
    return build_upload_report(_read_upload_records(spark, data_dir))


def csv_priced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded record with its features, running price and typed extra fields."""
    tables = loading.price_csv_records(
        _read_upload_records(spark, data_dir), new_work_folder(spark, "priced-csv")
    )
    return extract_extra_fields(tables.accepted, *loading.PRICED_TABLE_COLUMNS)


def csv_to_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: uploads, features, running prices, export, stream and daily prices."""
    series = end_to_end.csv_to_daily_prices(
        _read_upload_records(spark, data_dir), new_work_folder(spark, "run")
    )
    return series.select("seq", "t", "queue_count", "price")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw readings with timestamps, encoded labels and occupancy ratios, by date."""
    raw = read_table(spark, data_dir, "lot_readings")
    return loading.write_feature_table(raw, new_work_folder(spark, "features")).drop(
        "reading_date"
    )


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven features of every reading as time-ordered CSV and read them back."""
    raw = read_table(spark, data_dir, "lot_readings")
    return loading.export_features(raw, new_work_folder(spark, "export"))


def export_releases(spark: SparkSession, data_dir: str, retain: int = 3) -> DataFrame:
    """Republish the export after each batch and summarize each release's contents by date."""
    job = ExportReleases(spark, new_work_folder(spark, "releases"), retain)
    job.catch_up(read_table(spark, data_dir, "lot_readings"))
    return job.read()


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line with its seven typed fields or its rejection reason."""
    lines = read_table(spark, data_dir, "feature_lines")
    accepted, quarantine = loading.load_feed_lines(
        lines, new_work_folder(spark, "feed")
    )
    validated = accepted.unionByName(quarantine, allowMissingColumns=True)
    return validated.select("line_id", "reason", *FEATURES)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a zero-based row index in timestamp order."""
    readings = inputs.features(spark, data_dir).select("obs_id", "lot_id", "ts")
    return with_row_index(readings, time_order())


def earliest_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the earliest `count` readings with their features."""
    readings = inputs.features(spark, data_dir).select("obs_id", "lot_id", *FEATURES)
    return take_first_rows(readings, time_order(), count)
