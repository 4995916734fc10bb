"""Catalog views that give stable names to outputs whose underlying files change.

Replacing a view is atomic and moves no files. SQL clients that share the catalog therefore see
either the complete old snapshot or the complete new one, even on an object store, without depending
on this library.
"""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from curbrate.files import Location
from curbrate.sources.batch_tables import KeyedTable
from curbrate.sources.outputs import (
    get_current_folder,
    get_current_schema,
    has_finished_run,
)

_VIEW_COMMENT_PREFIX = "The current rows of the curbrate output at "


def register_output_views(spark: SparkSession, path: str, name: str) -> list[str]:
    """Register view `name` over the current run of the table at `path` and return the view names.

    Tables in subdirectories get names such as `<name>_accepted` and `<name>_quarantine`. Tables
    partitioned by a string column are rejected, because partition type inference would read a value
    like `007` as the number 7.
    """
    outputs = dict(_iter_outputs(spark, Location(spark, path), name))
    for view, output in outputs.items():
        folder = Location(spark, get_current_folder(spark, output.path))
        schema = get_current_schema(spark, output.path)
        entries = {
            entry.partition("=")[0] for entry in folder.names() if entry[0] not in "._"
        }
        if any(
            field.name in entries and field.dataType == StringType() for field in schema
        ):
            raise ValueError(
                f"{output.path} is split by a text, which a view can't restore"
            )
        # An empty partitioned table has no data files.
        _create_or_replace_view(
            spark, view, output, schema, _parquet_source(folder) if entries else None
        )
    return list(outputs)


def register_keyed_table_view(
    table: KeyedTable, name: str, condition: str = "true"
) -> None:
    """Register view `name` over the current rows of `table` that match the SQL `condition`.

    The view filters on partition columns, so superseded partitions are pruned rather than scanned.
    """
    folder = Location(table.spark, table.path)
    partitions = table.parts()
    active_keys = ", ".join(
        _quote_literal(f"{batch_id}/{part}")
        for part, batch_id in sorted(partitions.items())
    )
    partition_filter = (
        f"concat(batch, '/', {_quote_identifier(table.split_by)}) IN ({active_keys})"
    )
    source = (
        f"{_parquet_source(folder)} WHERE {partition_filter} AND ({condition})"
        if partitions
        else None
    )
    _create_or_replace_view(
        table.spark, name, folder, table.read(parts=()).schema, source
    )


def _iter_outputs(
    spark: SparkSession, folder: Location, name: str
) -> Iterator[tuple[str, Location]]:
    if not folder.is_folder():
        return
    if has_finished_run(spark, folder.path):
        yield name, folder
        return
    for entry in sorted(folder.names()):
        if re.fullmatch("[a-z][a-z_]*", entry):
            yield from _iter_outputs(spark, folder / entry, f"{name}_{entry}")


def _create_or_replace_view(
    spark: SparkSession,
    name: str,
    output: Location,
    schema: StructType,
    source: str | None,
) -> None:
    """Create or replace a view, empty if `source` is None. Raise if another object uses `name`."""
    comment = _VIEW_COMMENT_PREFIX + output.uri()
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != comment
    ):
        raise ValueError(
            f"{name} is taken by something other than a view of {output.path}"
        )
    # Cast to the declared types to override Spark's partition column type inference.
    dtypes = {
        _quote_identifier(field.name): field.dataType.simpleString() for field in schema
    }
    columns = (
        f"CAST({c if source else 'NULL'} AS {dtype}) AS {c}"
        for c, dtype in dtypes.items()
    )
    source_clause = f"FROM {source}" if source else "WHERE false"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_literal(name)}) COMMENT {_quote_literal(comment)} "
        f"AS SELECT {', '.join(columns)} {source_clause}"
    )


def _parquet_source(folder: Location) -> str:
    return f"parquet.{_quote_identifier(folder.qualified())}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
