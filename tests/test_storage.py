"""Tests for output table storage and working directories."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from curbrate.files import Location
from curbrate.session import session_settings
from curbrate.sources.batch_tables import BatchTable, KeyedTable
from curbrate.sources.outputs import get_current_folder, replace_table
from curbrate.workspace import (
    materialize,
    scaffolding,
    get_shared_folder,
    temporary_folder,
)
from tests.builders import read_current_table, make_df, collect_sorted_rows
from tests.measuring import corrupt_files

PAIRS_SCHEMA = "id bigint, value string"


def test_batch_writes_are_idempotent_and_ordered(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(2, make_df(spark, PAIRS_SCHEMA, []))
    table.write(3, make_df(spark, PAIRS_SCHEMA, [(1, "first")]), source="north")
    table.write(3, make_df(spark, PAIRS_SCHEMA, [(1, "again")]), source="south")
    with pytest.raises(ValueError, match="too late"):
        table.write(2, make_df(spark, PAIRS_SCHEMA, [(1, "older")]))
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    assert table.note() == {"source": "north"}


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA)
    with pytest.raises(PySparkException):
        table.write(1, spark.range(1).withColumn("value", raise_error(lit("lost"))))
    uncommitted_path = f"{tmp_path}/batch=1"
    make_df(spark, PAIRS_SCHEMA, [(1, "left over")]).write.mode("append").parquet(
        uncommitted_path
    )
    assert collect_sorted_rows(table.read()) == []
    table.write(1, make_df(spark, PAIRS_SCHEMA, [(1, "whole")]))
    assert collect_sorted_rows(table.read()) == [(1, "whole")]

    table.write(2, make_df(spark, PAIRS_SCHEMA, [(2, "next")]))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, "whole", 1),
        (2, "next", 2),
    ]
    (orphaned_file,) = tmp_path.glob("_unfinished-*/part-*")
    assert pq.read_table(orphaned_file)["value"].to_pylist() == ["left over"]


def test_upserts_replace_rows_without_duplicating_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["id"])
    expected = {}
    for batch_id, updates in enumerate(
        [dict.fromkeys(range(40), "a"), {2: None, 50: "c"}, {}]
    ):
        previous_rows = sorted(expected.items())
        table.write(batch_id, make_df(spark, PAIRS_SCHEMA, list(updates.items())))
        expected |= updates
        stored_df = spark.read.parquet(*table.read().inputFiles())
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(stored_df)
            == sorted(expected.items())
        )
        assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows


def test_matching_and_upserts_read_only_affected_partitions(spark, tmp_path):
    def make_day_df(day: int):
        return spark.range(day, day + 1).withColumn("day", lit(date(2024, 3, day)))

    table = KeyedTable(spark, str(tmp_path), "id bigint, day date", ["id"], "day")
    table.write(0, make_day_df(1).union(make_day_df(2)))
    corrupt_files(tmp_path, "batch=0/day=2024-03-01/part-*")
    for batch_id in range(1, 4):
        table.write(batch_id, make_day_df(2))
        assert collect_sorted_rows(table.matching(make_day_df(2))) == [
            (2, date(2024, 3, 2))
        ]
    assert table.parts() == {"2024-03-01": 0, "2024-03-02": 3}
    assert table.superseded() == [f"{tmp_path}/batch=1"]


def test_running_job_appends_and_reads_metadata_without_listing_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "names")
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA)
    table.write(776, make_df(spark, PAIRS_SCHEMA, []), source="north")
    assert table.note(before=777) == {"source": "north"}


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "prices, 50% {é}"
    names = ["a,b", "c d", "{e}"]
    assert Location(spark, str(folder)).names() == []
    folder.mkdir()
    assert Location(spark, str(folder)).names() == []
    for name in names:
        (folder / name).touch()
    for path_variant in (f"{folder}/", f"file://{folder}", os.path.relpath(folder)):
        assert sorted(Location(spark, path_variant).names()) == names


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("split_by", [None, "value"])
def test_rejects_table_written_by_another_application(spark, tmp_path, split_by):
    foreign_path = str(tmp_path / "theirs")
    make_df(spark, PAIRS_SCHEMA, [(1, "old")]).write.parquet(
        foreign_path, partitionBy=split_by
    )
    with pytest.raises(FileExistsError):
        replace_table(
            make_df(spark, PAIRS_SCHEMA, [(2, "new")]), foreign_path, split_by
        )
    with pytest.raises(FileNotFoundError):
        get_current_folder(spark, foreign_path)
    assert collect_sorted_rows(spark.read.parquet(foreign_path)) == [(1, "old")]


@pytest.mark.parametrize("split_by", [None, "value"])
def test_rerun_replaces_table_without_affecting_existing_readers(
    spark, tmp_path, split_by
):
    old_df = replace_table(
        make_df(spark, PAIRS_SCHEMA, [(1, "old")]), str(tmp_path), split_by
    )
    new_df = replace_table(
        make_df(spark, PAIRS_SCHEMA, [(2, "new")]), str(tmp_path), split_by
    )
    assert (
        collect_sorted_rows(new_df)
        == collect_sorted_rows(read_current_table(spark, tmp_path))
        == [(2, "new")]
    )
    assert collect_sorted_rows(old_df) == [(1, "old")]


def test_failed_rerun_preserves_previous_table_version(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(1).select(raise_error("lost").cast("long")), str(tmp_path)
        )
    assert collect_sorted_rows(read_current_table(spark, tmp_path)) == [(0,)]
    replace_table(spark.range(7, 8), str(tmp_path))
    assert collect_sorted_rows(read_current_table(spark, tmp_path)) == [(7,)]


def test_intermediate_files_are_written_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "numbers")
            with temporary_folder(spark) as folder:
                assert tmp_path in Path(folder.path).parents and folder.exists()
    assert not folder.exists()
    assert (
        all(str(tmp_path) in path for path in materialized_df.inputFiles())
        and materialized_df.count() == 3
    )


def test_scaffolding_deletes_intermediate_files_and_keeps_result(spark):
    with scaffolding(spark, "doubled") as persist_result:
        intermediate_df = materialize(spark.range(3), "numbers")
        result_df = persist_result(intermediate_df.select((col("id") * 2).alias("id")))
    assert not any(
        Location(spark, path).exists() for path in intermediate_df.inputFiles()
    )
    assert collect_sorted_rows(result_df) == [(0,), (2,), (4,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
