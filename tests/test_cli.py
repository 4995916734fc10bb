"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from curbrate.cli import main
from curbrate.jobs.daily_price_table import DailyPriceTable
from tests.builders import (
    make_arrow_table,
    read_current_table,
    feed_line,
    march,
    make_reading,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path, lot_readings=[make_reading("A", march(1))])


@pytest.mark.parametrize("command", ["query", "run", "update", "stream"])
def test_help_describes_choices(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert "price" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_query(data_dir, capsys):
    main(["query", "demand_price", "--input", data_dir])
    assert "2024-03-02 00:00:00" in capsys.readouterr().out


def test_run(spark, data_dir):
    output = f"{data_dir}/features"
    main(
        [
            "run",
            "features",
            "--input",
            f"{data_dir}/lot_readings.parquet",
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(
        read_current_table(spark, output), "lot_id", "ratio"
    ) == [("A", 0.5)]


def test_run_with_tariff_overrides(spark, data_dir):
    paths = [
        "--input",
        f"{data_dir}/lot_readings.parquet",
        "--output",
        f"{data_dir}/feed",
    ]
    main(
        ["run", "price-feed", *paths, "--set", "step_size=4", "--set", "base_price=100"]
    )
    assert collect_sorted_rows(read_current_table(spark, paths[-1]), "price") == [
        (12,),
        (pytest.approx(101.2),),
    ]
    with pytest.raises(SystemExit, match="no parameter step_size"):
        main(["run", "features", *paths, "--set", "step_size=4"])


def test_job_reads_current_output_of_upstream_job(spark, data_dir):
    def run(job: str, source: str, target: str) -> None:
        main(
            [
                "run",
                job,
                f"--input={data_dir}/{source}",
                f"--output={data_dir}/{target}",
            ]
        )

    for _ in range(2):
        run("screen", "lot_readings.parquet", "screened")
        run("export", "screened/accepted", "export")
    run("load-feed", "export", "loaded")
    assert collect_sorted_rows(
        read_current_table(spark, f"{data_dir}/loaded/accepted"), "ts"
    ) == [(march(1),)]


def test_skip_repeats_ignores_duplicate_uploads(spark, tmp_path):
    (uploads := tmp_path / "uploads").mkdir()
    (uploads / "first.csv").write_text("Occupancy,Capacity\n1,9\n")
    (uploads / "again.csv").write_text("Capacity,Occupancy\n9,1\n")
    options = [f"--input={uploads}", f"--output={tmp_path}/out", "--skip-repeats"]
    main(["run", "load-csv", *options])
    assert collect_sorted_rows(
        read_current_table(spark, f"{tmp_path}/out/accepted"), "occupancy"
    ) == [(1,)]
    with pytest.raises(SystemExit, match="no uploaded files"):
        main(["run", "features", *options])


def test_update(spark, data_dir):
    input_path = f"{data_dir}/lot_readings.parquet"
    output = f"{data_dir}/prices"
    main(["update", "daily-prices", "--input", input_path, "--output", output])
    assert collect_sorted_rows(
        DailyPriceTable(spark, output).read(), "lot_id", "t"
    ) == [("A", march(2))]


def test_stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "feed.csv").write_text(
        f"{feed_line(march(1))}\n{feed_line(march(2))}\n"
    )
    main(
        [
            "stream",
            "pooled-prices",
            "--input",
            f"{tmp_path}/inbox",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/prices"), "t") == [
        (march(2),)
    ]


def test_stream_with_archive_processes_backlog_one_file_at_a_time(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    for index, day in enumerate([2, 1]):
        (inbox / f"{index}.csv").write_text(feed_line(march(day)))
    paths = [
        f"--input={inbox}",
        f"--output={tmp_path}/out",
        f"--archive={tmp_path}/archive",
    ]
    main(["stream", "late-lines", *paths])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/late"), "ts") == [
        (march(1),)
    ]
    assert not any(inbox.iterdir())


@pytest.mark.parametrize(
    "job, expected",
    [("competitor-prices", [101.2, 101.2]), ("weighted-prices", [101.0046, 101.3954])],
)
def test_stream_with_tariff_radius_and_wait_overrides(spark, tmp_path, job, expected):
    readings = [make_reading("A", march(1), 30), make_reading("B", march(1), 70)]
    readings += [
        make_reading("A", march(2, "12:00")),
        make_reading("A", march(3, "05:00")),
    ]
    lots = [("A", None, None, 0, 0), ("B", None, None, 0.008, 0)]
    write_tables(tmp_path, lots=lots)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("lot_readings", readings), tmp_path / "inbox" / "readings"
    )
    paths = [
        f"--{name}={tmp_path}/{subdir}"
        for name, subdir in (("input", "inbox"), ("output", "out"))
    ]
    overrides = [
        "--set=base_price=100",
        "--set=radius_m=900",
        "--set=pull=0.5",
        "--set=wait_hours=6",
    ]
    main(["stream", job, *paths, f"--lots={tmp_path}/lots.parquet", *overrides])
    prices = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/prices"), "t", "price"
    )
    assert prices == [(march(2), pytest.approx(price)) for price in expected]
