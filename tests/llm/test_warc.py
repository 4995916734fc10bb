"""Test WARC archive round trips, and the capture index against a reference sort."""

import gzip
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1
from io import BytesIO
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from curbrate.llm.capture_index import build_capture_index, url_key
from curbrate.llm.loser_tree import merge_runs
from curbrate.llm.queries import archived_pages
from curbrate.llm.tables import read_table
from curbrate.llm.warc import read_archives, write_archives
from curbrate.llm.warc_records import decode_record, iter_gzip_members
from tests.builders import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def digest(html: str | None) -> str:
    return b32encode(sha1((html or "").encode()).digest()).decode()


@given(st.lists(st.lists(st.text("abé", max_size=2)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path
):
    # Synthetic payload that mimics a record terminator followed by a WARC header.
    forged_html = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    long_html = generate_text(Random(0), 100_000)
    pages = [
        (1, "http://a/\r\nWARC-Page-ID: 9", forged_html),
        (2, None, None),
        (3, "", ""),
    ]
    pages += [
        (4, "b", long_html),
        *((page_id, "c", "copy") for page_id in (None, *range(10, 70), 69)),
    ]
    pages_df = with_conflicting_columns(table(spark, "pages", pages))
    output_dir = str(tmp_path / "crawl 100% é")
    manifest_df = write_archives(pages_df, output_dir, archive_bytes=2000)
    assert manifest_df.count() > 6

    def make_expected_record(page_id, html):
        original_id = {"": 3, "copy": 69}.get(html or "", page_id)
        payload = (html or "").encode()
        is_duplicate = original_id != page_id
        type_fields = (
            ("revisit", original_id, None)
            if is_duplicate
            else ("response", None, payload)
        )
        return (page_id, len(payload), digest(html), *type_fields)

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    actual = collect_sorted_rows(read_archives(manifest_df), *columns)
    assert Counter(actual) == Counter(
        make_expected_record(page_id, html) for page_id, _, html in pages
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, "pages", []), output_dir)


def test_records_are_readable_by_offset_and_corruption_is_detected(spark, tmp_path):
    rows = [(n, "http://a/", "tiny", datetime(2024, 3, 10, 2, n)) for n in (1, 2)]
    pages_df = table(
        spark, "page_id long, url string, html string, seen timestamp_ntz", rows
    )
    manifest_df = write_archives(
        pages_df, str(tmp_path), col("seen"), min_revisit_bytes=5
    )
    *_, last_record = records = read_archives(manifest_df).orderBy("page_id").collect()
    assert [row.record_type for row in records] == ["response"] * 2
    assert last_record.date == "2024-03-10T02:02:00Z"

    archive_bytes = (tmp_path / last_record.path.rpartition("/")[2]).read_bytes()
    record_bytes = gzip.decompress(
        archive_bytes[last_record.offset : last_record.offset + last_record.length]
    )
    assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
        b"\r\n\r\ntiny\r\n\r\n"
    )
    # Simulate corruption with a modified payload and a truncated file.
    with pytest.raises(ValueError, match="digest"):
        decode_record(record_bytes.replace(b"tiny", b"tidy"))
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(BytesIO(archive_bytes[:-3])))


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "https://me@WWW.Example.com:443/A b?z=1&a=2#top": "com,example)/a%20b?a=2&z=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.net/?": "net,example)/",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_capture_index_is_globally_sorted_when_a_url_spans_partitions(spark):
    rng = Random(1)
    urls = ["http://hot.example/"] * 30 + [
        None,
        "http://é.example/",
        "http://a.example/x",
    ]
    dates = [None, *(f"2024-01-{day:02}T00:00:00Z" for day in range(1, 29))]
    rows = [(rng.choice(urls), rng.choice(dates), position) for position in range(3000)]
    rows += rows[:1] * 200
    captures_df = table(spark, "url string, date string, position long", rows)
    index_rows = (
        build_capture_index(captures_df, run_lines=400).orderBy("position").collect()
    )

    assert [row.position for row in index_rows] == list(range(len(rows)))
    assert Counter(tuple(row.capture) for row in index_rows) == Counter(rows)
    sort_keys = [(row.url_key, row.timestamp) for row in index_rows]
    assert sort_keys == sorted(sort_keys)
    group_sizes = Counter(key for key, _ in sort_keys).values()
    assert [row.capture_no for row in index_rows] == [
        n + 1 for size in group_sizes for n in range(size)
    ]


def test_empty_input(spark, tmp_path):
    manifest_df = write_archives(table(spark, "pages", []), str(tmp_path))
    assert build_capture_index(read_archives(manifest_df)).count() == 0


def test_archived_pages_query_matches_reference(spark, sample_dir, tmp_path):
    sample_df = read_table(spark, sample_dir, "pages")
    duplicates_df = sample_df.filter("page_id % 3 = 0").withColumn(
        "page_id", -1 - sample_df.page_id
    )
    sample_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    pages = collect_sorted_rows(sample_df.union(duplicates_df), "page_id", "html")
    response_ids = {html: page_id for page_id, html in pages}

    def make_expected_record(page_id: int, html: str) -> tuple:
        type_fields = (
            ("response", None)
            if response_ids[html] == page_id
            else ("revisit", response_ids[html])
        )
        return page_id, len(html.encode()), digest(html), *type_fields

    actual = collect_sorted_rows(archived_pages(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == [
        make_expected_record(*page) for page in pages
    ]
