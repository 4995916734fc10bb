"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbrate.plans.definitions import get_sql_definition
from curbrate.sources.tables import SCHEMAS


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, atol, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    float_cols = [
        name for name in table.column_names if pa.types.is_floating(table[name].type)
    ]
    sort_keys = table.drop_columns(float_cols)
    for name in float_cols:
        # Quantize so nearly equal floats sort alike; the offset keeps bin edges off round values.
        sort_keys = sort_keys.append_column(
            name, pc.floor(pc.add(pc.multiply(table[name], 1e5), 0.123))
        )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
