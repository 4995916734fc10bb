"""Tests for per-file upload reports and deduplication. All test files are synthetic."""

import gzip

import pytest

from curbrate.operators.csv_records import HEADERS, parse_readings, validate_records
from curbrate.operators.uploads import build_upload_report, deduplicate_uploads
from curbrate.sources.csv_files import (
    WHOLE_FILE_BYTES,
    folder_records,
    parse_upload_records,
)
from tests.builders import make_df, collect_sorted_rows

FILES = {
    1: "Occupancy,Capacity\n1,9\n2,\n",
    2: '\ufeffCapacity,Note,Occupancy\r\n,"two\nlines",2.0\r\n"9",,1\r\nshort\r\n',
    3: "Occupancy,Capacity\n1,9\n,2\n",
    4: "Occupancy,Capacity\n1,9\n2,\n2,\n2,\n",
    5: "Occupancy,Capacity\n",
    6: 'Occupancy,Capacity,Occupancy\n1,"9,\n',
    7: "",
    8: None,
}


def make_uploads_df(spark, files: dict[int, str | None]):
    rows = [(file_id, f"{file_id}.csv", content) for file_id, content in files.items()]
    return make_df(spark, "file_id bigint, file_name string, content string", rows)


@pytest.mark.parametrize("whole_file_bytes", [30, WHOLE_FILE_BYTES])
def test_upload_is_duplicate_only_if_readings_and_their_counts_match(
    spark, whole_file_bytes
):
    report_df = build_upload_report(
        parse_upload_records(make_uploads_df(spark, FILES), whole_file_bytes)
    )
    assert collect_sorted_rows(
        report_df, "file_id", "readings", "quarantined", "unknown_headers", "copy_of"
    ) == [
        (1, 2, 0, 0, None),
        (2, 2, 1, 1, 1),
        (3, 2, 0, 0, None),
        (4, 4, 0, 0, None),
        (5, 0, 0, 0, None),
        (6, 0, 1, 0, None),
    ]
    missing_headers = ",".join(
        header for header in HEADERS if header not in ("Occupancy", "Capacity")
    )
    assert set(collect_sorted_rows(report_df, "missing_headers")) == {
        (missing_headers,)
    }


def test_deduplicates_compressed_copy_of_upload(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(FILES[1])
    (tmp_path / "again.csv.gz").write_bytes(gzip.compress(FILES[2].encode()))
    (tmp_path / "other.csv").write_text("Occupancy\n7\n")
    records_df = deduplicate_uploads(folder_records(spark, str(tmp_path)))
    assert collect_sorted_rows(
        parse_readings(validate_records(records_df)), "occupancy"
    ) == [(1,), (2,), (7,)]


def test_deduplicates_file_uploaded_hundreds_of_times(spark, as_if_large):
    files = dict.fromkeys(range(10, 400), FILES[1]) | {3: FILES[3]}
    deduplicated_df = deduplicate_uploads(
        parse_upload_records(make_uploads_df(spark, files))
    )
    assert collect_sorted_rows(deduplicated_df, "file_id") == [(3,), (10,)]
