"""Test that inbox deliveries are processed one at a time and then archived."""

import os
import time
from functools import partial
from pathlib import Path

import pytest

from curbrate.files import Location
from curbrate.sources.inbox import Inbox
from curbrate.streaming import feed
from curbrate.streaming.backlog import process_backlog
from curbrate.streaming.day_book import publish_with_ledger
from tests.builders import march, collect_sorted_rows
from tests.sites import lines
from tests.stopping import stops_before, expect_failure_before_marker

BACKLOG = [
    ["cut,off", ""],
    lines((4, "08:00"), (4, "09:00"), (5, "08:00")),
    ["cut,off", *lines((4, "10:00"), (5, "07:00"), (5, "07:00"))],
    lines((7, "08:00"), (6, "08:00"), (3, "08:00")),
]
PRICED_LINES = [(march(5), 2), (march(6), 3), (march(7), 1)]


@pytest.fixture
def inbox(site, tmp_path) -> Inbox:
    return Inbox(site.spark, str(site.inbox), str(tmp_path / "archive"))


def list_files(directory: Path) -> list[Path]:
    return sorted(path for path in directory.rglob("*") if path.is_file())


def test_backlog_matches_live_pricing_and_stages_one_delivery_at_a_time(
    site, inbox, tmp_path, monkeypatch
):
    staged_counts = []
    original_archive = inbox.archive

    def count_and_archive() -> None:
        staged_counts.append(len(list_files(tmp_path / "archive" / "being-processed")))
        original_archive()

    monkeypatch.setattr(inbox, "archive", count_and_archive)
    for delivery in BACKLOG:
        site.deliver(*delivery)
    job = process_backlog(
        inbox, partial(feed.publish_pooled_prices, inbox.lines(), site.folder)
    )
    assert collect_sorted_rows(job.read(), "t", "queue_count") == PRICED_LINES
    assert staged_counts == [1] * len(BACKLOG) and list_files(site.inbox) == []
    archived = [
        path.read_text().split("\n") for path in list_files(tmp_path / "archive")
    ]
    assert archived == BACKLOG


def test_ledger_counts_each_line_exactly_once_across_failures(site, inbox):
    def run():
        return process_backlog(
            inbox, partial(publish_with_ledger, inbox.lines(), site.folder)
        )

    for delivery in BACKLOG:
        site.deliver(*delivery, "")
    with expect_failure_before_marker("ledger", 1):
        run()
    with stops_before("move_to", "being-processed/"):
        run()
    ledger_df = run().read().orderBy("delivery").drop("delivery", "open_day")
    expected_price = pytest.approx(10.12)
    assert list(map(tuple, ledger_df.collect())) == [
        (2, 2, 0, 0, None, 0, 0, None, 0),
        (3, 0, 0, 3, march(5, "08:00"), 1, 2, expected_price, 1),
        (4, 1, 1, 2, march(5, "08:00"), 0, 0, None, 3),
        (3, 0, 1, 2, march(7, "08:00"), 2, 4, expected_price, 1),
    ]
    read_parquet = site.spark.read.parquet
    assert (
        collect_sorted_rows(read_parquet(f"{site.folder}/prices"), "t", "queue_count")
        == PRICED_LINES
    )
    late_rows = collect_sorted_rows(read_parquet(f"{site.folder}/late"), "ts")
    assert late_rows == [(march(3, "08:00"),), (march(4, "10:00"),)]


def test_reads_files_with_extreme_mtimes_and_reused_names(site, inbox):
    mtimes = [time.time() + 1e8, 1e9, time.time()]

    def deliver_next(_=None) -> bool:
        if not mtimes:
            return False
        (path := site.inbox / "latest" / "north" / "feed.csv").parent.mkdir(
            parents=True
        )
        path.write_text(*lines((len(mtimes), "08:00")))
        os.utime(path, (mtimes.pop(0),) * 2)
        return True

    (site.inbox / "_landing").write_text(*lines((9, "08:00")))
    job = process_backlog(
        inbox, partial(feed.ingest_feed, inbox.lines(), site.folder), 1, 0, deliver_next
    )
    assert collect_sorted_rows(job.read(), "t") == [
        (march(day, "08:00"),) for day in (1, 2, 3)
    ]
    assert os.listdir(site.inbox) == ["_landing"]


def test_delivery_is_not_archived_when_job_is_stopped_externally(site, inbox, tmp_path):
    def stop_and_deliver(job) -> bool:
        job.queries[0].stop()
        site.deliver(*lines((4, "08:00")))
        return True

    start_job = partial(feed.ingest_feed, inbox.lines(), site.folder)
    with pytest.raises(RuntimeError, match="was stopped"):
        process_backlog(inbox, start_job, await_more=stop_and_deliver)
    assert collect_sorted_rows(process_backlog(inbox, start_job).read(), "t") == [
        (march(4, "08:00"),)
    ]


def test_pending_deliveries_are_listed_in_natural_sort_order(site, inbox):
    names = [
        "2024-03-09",
        "2024-03-10",
        "2024-11-01",
        "no=-10",
        "no=-2",
        "no=9",
        "no=10",
    ]
    for name in names:
        (site.inbox / name).touch()
    assert inbox.waiting() == names


def test_rejects_overwriting_move_and_archive_inside_inbox(site):
    site.deliver("first")
    site.deliver("second")
    source, destination = (
        Location(site.spark, str(path)) for path in list_files(site.inbox)
    )
    with pytest.raises(OSError, match="could not move"):
        source.move_to(destination)
    with pytest.raises(ValueError, match="outside the inbox"):
        Inbox(site.spark, str(site.inbox), f"{site.inbox}/archive")
