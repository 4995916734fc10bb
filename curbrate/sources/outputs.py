"""Versioned outputs that are fully replaced on each run.

Each run writes a new `run-<n>` folder and commits it with a marker in `_done`. Readers see the
complete previous output until the new one is committed, a failed run has no effect, and no files
are ever deleted. Each output supports a single writer.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbrate.files import Location
from curbrate.sources.releases import Releases

_RUN_PATTERN = re.compile(r"run-([0-9]+)")


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the data folder of the latest committed run at `path`."""
    if latest_run := _get_latest_run_number(Location(spark, path) / "_done"):
        return f"{path}/run-{latest_run}"
    raise FileNotFoundError(f"no run has finished an output at {path}")


def has_finished_run(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a committed run."""
    return _get_latest_run_number(Location(spark, path) / "_done") > 0


def get_current_schema(spark: SparkSession, path: str) -> StructType:
    """Return the table's schema from its commit marker, falling back to its Parquet files."""
    folder = get_current_folder(spark, path)
    schema_json = (
        Location(spark, path) / "_done" / folder.rpartition("/")[2]
    ).read_text()
    return (
        StructType.fromJson(json.loads(schema_json))
        if schema_json
        else spark.read.parquet(folder).schema
    )


def resolve_input_folder(spark: SparkSession, path: str) -> str:
    """Return the current run or release if `path` is another job's output, otherwise `path`."""
    location = Location(spark, path)
    releases = Releases(spark, path)
    if not location.is_folder():
        return path
    if releases.current_number() is not None:
        return releases.current
    return get_current_folder(spark, path) if has_finished_run(spark, path) else path


@contextmanager
def replacement(spark: SparkSession, path: str, note: str = "") -> Iterator[str]:
    """Yield a new run folder's path and commit it as the output at `path` if the block succeeds.

    `note` is written to the commit marker. Raises `FileExistsError` if `path` contains anything
    other than runs, such as another application's table.
    """
    output = Location(spark, path)
    if unexpected_names := [
        name
        for name in output.names()
        if name != "_done" and not _RUN_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which no earlier run wrote"
        )
    name = f"run-{max(_get_latest_run_number(output), _get_latest_run_number(output / '_done')) + 1}"
    yield (output / name).path
    (output / "_done" / name).write_text(note)


def replace_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Replace the Parquet table at `path` with `df` and return the written table."""
    with replacement(df.sparkSession, path, df.schema.json()) as folder:
        rebalance_for_write(df, split_by).write.parquet(folder, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def rebalance_for_write(df: DataFrame, split_by: str | None) -> DataFrame:
    """Rebalance `df` by `split_by`, if given, so each partition is written as a few large files.

    Spark splits skewed partitions across multiple tasks.
    """
    return df.hint("rebalance", split_by) if split_by else df


def _get_latest_run_number(folder: Location) -> int:
    return max(
        (
            int(match[1])
            for match in map(_RUN_PATTERN.fullmatch, folder.names())
            if match
        ),
        default=0,
    )
