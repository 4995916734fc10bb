"""Tests for catalog views that make outputs readable by a stable name without the library."""

from datetime import date
from uuid import uuid4

import pytest

from curbrate.cli import main
from curbrate.sources.batch_tables import KeyedTable
from curbrate.sources.outputs import replace_table
from curbrate.sources.views import register_keyed_table_view, register_output_views
from tests.builders import (
    make_df,
    march,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

PAIRS_SCHEMA = "key bigint, value string"


@pytest.fixture
def name() -> str:
    return f"view_{uuid4().hex}"


@pytest.mark.parametrize("split_by", [None, "key"])
def test_view_exposes_only_latest_run_to_other_sessions(
    spark, tmp_path, name, split_by
):
    path = str(tmp_path / "it's `here`")
    reader_session = spark.newSession()
    for rows in (
        [(1, "old")],
        [],
        [(None, "odd")],
        [(3, "007")],
        [(None, "new"), (5, None)],
    ):
        replace_table(make_df(spark, PAIRS_SCHEMA, rows), path, split_by)
        assert register_output_views(spark, path, name) == [name]
        assert collect_sorted_rows(reader_session.table(name)) == rows


def test_rejects_view_that_would_alter_string_partition_values(spark, tmp_path, name):
    replace_table(
        make_df(spark, PAIRS_SCHEMA, [(1, "007")]), str(tmp_path), split_by="value"
    )
    with pytest.raises(ValueError, match="split by a text"):
        register_output_views(spark, str(tmp_path), name)


def test_rejects_name_used_by_unrelated_view(spark, tmp_path, name):
    spark.sql(f"CREATE VIEW {name} AS SELECT 7 AS theirs")
    replace_table(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="taken"):
        register_output_views(spark, str(tmp_path), name)
    assert collect_sorted_rows(spark.table(name)) == [(7,)]


def test_keyed_table_view_updates_only_when_reregistered(spark, tmp_path, name):
    table = KeyedTable(spark, str(tmp_path / "table"), PAIRS_SCHEMA, ["key"])
    view_rows = []
    register_keyed_table_view(table, name)
    for batch_id, rows in enumerate(
        [[(1, "old"), (2, "kept")], [(1, "new"), (3, None)]]
    ):
        table.write(batch_id, make_df(spark, PAIRS_SCHEMA, rows))
        assert collect_sorted_rows(spark.table(name)) == view_rows
        register_keyed_table_view(table, name)
        view_rows = collect_sorted_rows(spark.table(name))
    assert view_rows == [(1, "new"), (2, "kept"), (3, None)]


def test_job_registers_one_view_per_output_table(spark, tmp_path, name):
    write_tables(
        tmp_path, lot_readings=[make_reading("A", march(1)), make_reading("B", None)]
    )
    path_args = [f"--input={tmp_path}/lot_readings.parquet", f"--output={tmp_path}/out"]
    main(["run", "screen", *path_args, f"--view={name}"])
    assert collect_sorted_rows(
        spark.table(f"{name}_accepted"), "system_code_number"
    ) == [("A",)]
    assert collect_sorted_rows(
        spark.table(f"{name}_quarantine"), "system_code_number"
    ) == [("B",)]


@pytest.mark.parametrize(
    "job, suffix, column, expected",
    [
        ("clean-readings", "", "occupancy", [100]),
        ("daily-prices", "", "queue_count", [2]),
        ("running-prices", "_prices", "price", [11, 13]),
    ],
)
def test_view_has_no_duplicates_after_partition_is_rewritten(
    spark, tmp_path, name, job, suffix, column, expected
):
    readings = [
        make_reading("A", march(1)),
        make_reading("A", march(1), 100, batch_no=2),
    ]
    write_tables(tmp_path, lot_readings=readings)
    path_args = [f"--input={tmp_path}/lot_readings.parquet", f"--output={tmp_path}/out"]
    main(["update", job, *path_args, f"--view={name}"])
    actual = collect_sorted_rows(spark.table(name + suffix), column, "reading_date")
    assert actual == [(value, date(2024, 3, 1)) for value in expected]
