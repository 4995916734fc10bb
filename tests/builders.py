"""Builders for small input tables. All readings, lots and rates in the tests are synthetic."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbrate.operators.cleaning import clean_readings
from curbrate.operators.features import extract_reading_features
from curbrate.operators.skew import HEAVY_KEY_ROWS_CONF
from curbrate.sources.outputs import get_current_folder
from curbrate.sources.tables import SCHEMAS

# Settings that force small tables through the large-data code paths: split lots, salted joins, no
# broadcasts, multiple partitions and many Arrow batches.
LARGE_DATA_SETTINGS = {
    HEAVY_KEY_ROWS_CONF: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def march(day: int, time: str = "00:00") -> datetime:
    """Return a datetime in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02} {time}")


def make_reading(
    lot_id: str | None, ts: datetime | None, occupancy: int | None = 50, **columns
) -> dict:
    """Build a valid raw reading with an auto-incrementing id. `columns` overrides the defaults."""
    return {
        "obs_id": next(_ids),
        "system_code_number": lot_id,
        "last_updated_date": ts and f"{ts.day:02}-{ts.month:02}-{ts.year:04}",
        "last_updated_time": ts and ts.time().isoformat(),
        "occupancy": occupancy,
        "capacity": 100,
        "queue_length": 0,
        "traffic_condition_nearby": "low",
        "is_special_day": 0,
        "vehicle_type": "car",
        "received_at": ts or march(1),
        "batch_no": 1,
    } | columns


def feed_line(ts: datetime, occupancy: int = 50) -> str:
    """Build a valid CSV line for the feature feed."""
    return f"{ts},{occupancy},100,0,1,0,1.0"


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Like `make_arrow_table`, but return a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_features_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return extract_reading_features(make_df(spark, "lot_readings", readings))


def make_clean_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return clean_readings(make_features_df(spark, readings))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder`; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_current_table(spark: SparkSession, path: str | Path) -> DataFrame:
    """Read the current version of the output at `path`, as a downstream consumer would."""
    return spark.read.parquet(get_current_folder(spark, str(path)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of `df` (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
