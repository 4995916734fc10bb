"""Read and write the seven-column feature CSV format consumed by the streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from curbrate.operators.ordering import range_sort
from curbrate.sources.outputs import resolve_input_folder
from curbrate.sources.releases import Releases

# (CSV header, feature column, data type) for each column.
_LAYOUT = (
    ("Timestamp", "ts", "string"),
    ("Occupancy", "occupancy", "bigint"),
    ("Capacity", "capacity", "bigint"),
    ("QueueLength", "queue_length", "bigint"),
    ("Traffic", "traffic", "bigint"),
    ("IsSpecialDay", "is_special_day", "bigint"),
    ("VehicleWeight", "vehicle_weight", "double"),
)
_HEADER_LINE = ",".join(header for header, _, _ in _LAYOUT)


def write_feature_csv(features: DataFrame, path: str) -> str:
    """Replace the export at `path` and return its data folder, `<path>/current`."""
    releases = Releases(features.sparkSession, path)
    releases.publish(partial(write_feature_files, features))
    return releases.current


def write_feature_files(features: DataFrame, folder: str) -> None:
    """Write CSVs to a new `folder`, sorted by timestamp (nulls last) across files in name order."""
    projected_df = features.select(*(feature for _, feature, _ in _LAYOUT))
    export_df = range_sort(projected_df, [asc_nulls_last("ts")]).select(
        *(
            col(feature).cast(data_type).alias(header)
            for header, feature, data_type in _LAYOUT
        )
    )
    export_df.write.csv(folder, header=True)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with its declared schema, failing on a header mismatch or malformed row."""
    schema = ", ".join(f"{header} {data_type}" for header, _, data_type in _LAYOUT)
    input_path = resolve_input_folder(spark, path)
    return spark.read.csv(
        input_path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export or other feature CSV files as raw `line_text` rows, skipping headers."""
    lines_df = spark.read.text(resolve_input_folder(spark, path)).toDF("line_text")
    return lines_df.filter(col("line_text") != _HEADER_LINE)
