"""Test that releases are published to a stable path and are readable without this library."""

import csv
from datetime import date
from pathlib import Path

import pytest

from curbrate.jobs.export_releases import ExportReleases
from curbrate.jobs.loading import export_features
from curbrate.sources.deliveries import ChangedDeliveryError
from curbrate.sources.releases import Releases
from tests.builders import make_df, march, make_reading, collect_sorted_rows
from tests.stopping import stops_before, expect_failure_before_marker


def make_writer(text: str):
    def write(output_dir: str) -> None:
        Path(output_dir).mkdir(parents=True)
        Path(output_dir, "part.csv").write_text(text)

    return write


def read_release_contents(root_dir: Path) -> dict[str, str]:
    return {
        path.parent.name: path.read_text() for path in root_dir.glob("[!_]*/part.csv")
    }


def test_current_path_exposes_only_latest_export(spark, tmp_path):
    for occupancy in (1, 2):
        raw_df = make_df(
            spark, "lot_readings", [make_reading("A", march(1), occupancy)]
        )
        export_features(raw_df, str(tmp_path))
    current_dir = tmp_path / "current"
    for recursive in (False, True):
        export_df = spark.read.csv(
            str(current_dir), header=True, recursiveFileLookup=recursive
        )
        assert collect_sorted_rows(export_df, "Occupancy") == [("2",)]
    readers = [
        csv.DictReader(path.read_text().splitlines())
        for path in current_dir.rglob("*.csv")
    ]
    assert [row["Occupancy"] for reader in readers for row in reader] == ["2"]


def test_failed_publish_keeps_previous_release_and_retry_is_idempotent(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    releases.publish(make_writer("first"), -1)
    with stops_before("write_text", ".release=4"):
        releases.publish(make_writer("half"), 4)
    assert read_release_contents(tmp_path)[
        "current"
    ] == "first" and releases.stored() == [-1]
    for text, release_no in (("second", 4), ("again", 4), ("older", 2)):
        releases.publish(make_writer(text), release_no)
    assert read_release_contents(tmp_path) == {
        "release=-1": "first",
        "current": "second",
    }


def test_next_run_completes_interrupted_release_swap(spark, tmp_path):
    Releases(spark, str(tmp_path)).publish(make_writer("first"))
    with stops_before("move_to", "release=2$"):
        Releases(spark, str(tmp_path)).publish(make_writer("second"))
    Releases(spark, str(tmp_path)).publish(make_writer("again"), 2)
    assert read_release_contents(tmp_path) == {
        "release=1": "first",
        "current": "second",
    }


def test_expiry_is_explicit_and_only_deletes_releases_from_current_run(spark, tmp_path):
    Releases(spark, str(tmp_path)).publish(make_writer("earlier run"))
    releases = Releases(spark, str(tmp_path))
    for text in "abc":
        releases.publish(make_writer(text))
    assert releases.stored() == [1, 2, 3, 4]
    assert releases.expire(retain=2) == [1]
    assert read_release_contents(tmp_path) == {
        "release=1": "earlier run",
        "release=3": "b",
        "current": "c",
    }


@pytest.mark.parametrize("name", ["current", "reports"])
def test_publish_rejects_directory_owned_by_another_application(spark, tmp_path, name):
    make_writer("theirs")(str(tmp_path / name))
    with pytest.raises(FileExistsError):
        Releases(spark, str(tmp_path)).publish(make_writer("ours"))
    assert read_release_contents(tmp_path) == {name: "theirs"}


def test_each_batch_is_published_and_logged_exactly_once_despite_failure(
    spark, tmp_path
):
    readings = [
        make_reading("A", march(1)),
        make_reading("A", march(1), None, batch_no=2),
    ]
    raw_df = make_df(
        spark, "lot_readings", [*readings, make_reading("A", None, batch_no=5)]
    )
    with expect_failure_before_marker("log", 2):
        ExportReleases(spark, str(tmp_path)).catch_up(raw_df)
    for _ in range(2):
        (job := ExportReleases(spark, str(tmp_path))).catch_up(raw_df)
    assert collect_sorted_rows(job.read()) == [
        (1, date(2024, 3, 1), 1, 1, 1, True),
        (2, date(2024, 3, 1), 2, 1, 1, True),
        (5, None, 1, 0, 1, True),
        (5, date(2024, 3, 1), 2, 1, 0, True),
    ]
    with pytest.raises(ChangedDeliveryError, match="lack a delivery"):
        job.catch_up(
            make_df(spark, "lot_readings", [make_reading("A", march(2), batch_no=6)])
        )
