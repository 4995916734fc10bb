"""Tests for CSV parsing against Python's csv module. All files, valid or not, are synthetic."""

import bz2
import csv
import gzip
import io
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from curbrate.jobs.loading import load_csv_records, price_csv_records
from curbrate.operators.csv_records import (
    parse_readings,
    infer_column_types,
    extract_extra_fields,
    validate_records,
    find_malformed_records,
    parse_readings_with_all_columns,
)
from curbrate.session import session_settings
from curbrate.sources.csv_files import folder_records, parse_upload_records
from curbrate.workspace import materialize
from tests.builders import read_current_table, make_df, collect_sorted_rows
from tests.comparing import assert_same_rows

TEXT_COLUMNS = {"SystemCodeNumber": "system_code_number", "VehicleType": "vehicle_type"}


@pytest.fixture
def files(tmp_path) -> Counter:
    """Write files of random text rich in CSV special characters and return the expected records."""
    rng, records = Random(3), Counter()
    for index in range(6):
        header = rng.sample([*TEXT_COLUMNS, "Remark"], 3)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = ["\n", "\r\n"][index % 2]
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        for _ in range(index * 25):
            tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"]
            row = {
                name: "".join(rng.choices(tokens, k=rng.randrange(6)))
                for name in header
            }
            writer.writerow(row)
            buffer.write(rng.choice(["", "", line_end]))
            records[tuple(row[name] or None for name in TEXT_COLUMNS)] += 1
        encoding = "utf-8-sig" if index % 3 == 0 else "utf-8"
        (tmp_path / f"{index}.csv").write_bytes(buffer.getvalue().encode(encoding))
    (tmp_path / "empty.csv").touch()
    return records


def load_uploads_df(spark, folder):
    paths = sorted(folder.iterdir())
    rows = [
        (file_id, path.name, path.read_bytes().decode())
        for file_id, path in enumerate(paths)
    ]
    return make_df(spark, "reading_files", rows)


def test_parses_whole_files(spark, tmp_path, files):
    readings_df = parse_readings(validate_records(folder_records(spark, str(tmp_path))))
    assert Counter(collect_sorted_rows(readings_df, *TEXT_COLUMNS.values())) == files


@pytest.mark.usefixtures("as_if_large")
def test_parses_files_split_inside_quoted_fields(spark, tmp_path, files):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = folder_records(spark, str(tmp_path), whole_file_bytes=0)
    split_df = materialize(validate_records(records_df), "split-files")
    whole_df = validate_records(folder_records(spark, str(tmp_path)))
    assert (
        Counter(collect_sorted_rows(parse_readings(split_df), *TEXT_COLUMNS.values()))
        == files
    )
    assert_same_rows(infer_column_types(split_df), infer_column_types(whole_df))
    assert_same_rows(
        parse_readings_with_all_columns(split_df),
        parse_readings_with_all_columns(whole_df),
    )


def test_large_uploads_are_split_into_blocks(spark, tmp_path, files):
    uploads_df = load_uploads_df(spark, tmp_path)
    split_df = parse_upload_records(uploads_df, whole_file_bytes=0)
    whole_df = parse_upload_records(uploads_df)
    assert split_df.count() > whole_df.count()
    split_df = validate_records(split_df)
    whole_df = validate_records(whole_df)
    assert (
        Counter(collect_sorted_rows(parse_readings(split_df), *TEXT_COLUMNS.values()))
        == files
    )
    assert_same_rows(infer_column_types(split_df), infer_column_types(whole_df))


def test_long_field_is_not_truncated(spark):
    label = 'say "full",\n' * 50_000
    content = 'VehicleType\n"' + label.replace('"', '""') + '"'
    records_df = parse_upload_records(
        make_df(spark, "reading_files", [(1, "long.csv", content)])
    )
    assert collect_sorted_rows(
        parse_readings(validate_records(records_df)), "vehicle_type"
    ) == [(label,)]


def test_malformed_files_validate_identically_whole_or_split(spark, tmp_path):
    rng = Random(5)
    tokens = ["a", "é", ",", '"', '"', ',"', '",', "\n", "\n", '"\n', "\r\n", "\r"]
    for index in range(60):
        text = "".join(rng.choices(tokens, k=3000 if index < 2 else 60))
        bom = "\N{BYTE ORDER MARK}" * (index % 3)
        (tmp_path / f"{index:02}.csv").write_bytes(f"{bom}x,y\n{text}".encode())

    def collect_validation_results(records_df) -> list[tuple]:
        file_name = substring_index("file_name", "/", -1)
        validated_df = validate_records(records_df).dropna(subset="record")
        sorted_df = validated_df.orderBy(file_name, "block", "position")
        return sorted_df.select(file_name, "header", "record", "reason").collect()

    expected = collect_validation_results(folder_records(spark, str(tmp_path)))
    assert {row.reason for row in expected} == {None, "quoting", "field_count"}
    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        split_df = folder_records(spark, str(tmp_path), whole_file_bytes=0)
    assert collect_validation_results(split_df) == expected
    assert (
        collect_validation_results(
            parse_upload_records(load_uploads_df(spark, tmp_path), whole_file_bytes=90)
        )
        == expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_malformed_record_is_quarantined_without_affecting_others(
    spark, tmp_path, whole_file_bytes
):
    content = 'Occupancy,VehicleType\n1,"car\n2,"bike"\n3,"a\nb"\n4,5" wheel\n5,cycle\r'
    (tmp_path / "broken.csv").write_bytes(content.encode())
    validated_df = validate_records(
        folder_records(spark, str(tmp_path / "broken.csv"), whole_file_bytes)
    )
    assert collect_sorted_rows(parse_readings(validated_df), "vehicle_type") == [
        ("a\nb",),
        ("bike",),
        ("cycle\r",),
    ]
    quarantined = collect_sorted_rows(
        find_malformed_records(validated_df), "record", "reason"
    )
    assert quarantined == [('1,"car', "quoting"), ('4,5" wheel', "quoting")]


def write_plain_and_compressed(folder, name: str, content: str) -> None:
    """Write `content` as uncompressed, gzip and bzip2 files."""
    for suffix, compress in {
        "csv": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
    }.items():
        (folder / f"{name}.{suffix}").write_bytes(compress(content.encode()))


def collect_rows_by_file(df, *columns: str) -> dict[str, list[tuple]]:
    """Collect the given columns by file name, preserving the row order within each file."""
    rows_by_file = {}
    for path, *values in (
        df.orderBy("block", "position").select("file_name", *columns).collect()
    ):
        rows_by_file.setdefault(path.rpartition("/")[2], []).append(tuple(values))
    return rows_by_file


@pytest.mark.parametrize("whole_file_bytes", [0, 60, 2**20])
def test_compression_does_not_change_records(spark, tmp_path, whole_file_bytes):
    endings = {
        "": "",
        "\n": "",
        "\r\n": "",
        "\r": "\r",
        "\r\r\n": "\r",
        ",": ",",
        "\r\n\r\n": "",
    }
    prefixes = ['x,y\n"a\r\n",1\n', '\N{BYTE ORDER MARK}x,y\r\n"a\r\n",1' + "\r\n" * 30]
    expected = {}
    for index, (prefix, ending) in enumerate((a, b) for a in prefixes for b in endings):
        write_plain_and_compressed(tmp_path, str(index), f"{prefix}bike,2{ending}")
        records = [(["x", "y"], '"a\r\n",1'), (["x", "y"], f"bike,2{endings[ending]}")]
        expected |= {f"{index}.{suffix}": records for suffix in ("csv", "gz", "bz2")}
    validated_df = validate_records(
        folder_records(spark, str(tmp_path), whole_file_bytes)
    )
    assert (
        collect_rows_by_file(validated_df.dropna(subset="record"), "header", "record")
        == expected
    )


def test_small_compressed_file_is_decompressed_in_blocks(spark, tmp_path):
    (tmp_path / "many.csv.gz").write_bytes(gzip.compress(b"x,y\n" + b"1,2\n" * 24_999))
    block_counts_df = folder_records(spark, str(tmp_path)).groupBy("block").count()
    assert collect_sorted_rows(block_counts_df, "count") == [
        (5_000,),
        (10_000,),
        (10_000,),
    ]


def test_oversize_record_is_quarantined_in_full_and_not_parsed(spark, tmp_path):
    over_limit = '"\n' + "car\r\n\n" * 50 + '"\n'
    at_limit = '"' + "bus\n" * 49 + 'ok"\n'
    write_plain_and_compressed(
        tmp_path, "body", f"VehicleType\nbike\n{over_limit}{at_limit}{'x' * 201}\ncycle"
    )
    write_plain_and_compressed(
        tmp_path, "head", f"VehicleType,{over_limit}VehicleType\ntruck\n"
    )
    records_df = folder_records(spark, str(tmp_path), max_record_bytes=200)
    validated_df = materialize(validate_records(records_df), "judged")
    valid_rows = [("bike",), (at_limit[1:-2],), ("cycle",)]
    assert collect_sorted_rows(parse_readings(validated_df), "vehicle_type") == sorted(
        valid_rows * 3
    )

    quarantine = collect_rows_by_file(
        find_malformed_records(validated_df), "reason", "record"
    )
    assert len(quarantine) == 6
    for name, rows in quarantine.items():
        oversize = "".join(text for reason, text in rows if reason == "oversize")
        other_records = [text for reason, text in rows if reason != "oversize"]
        if name.startswith("body"):
            assert (oversize, other_records) == (f"{over_limit}{'x' * 201}\n", [])
        else:
            assert (oversize, other_records) == (
                f"VehicleType,{over_limit}",
                ["VehicleType", "truck"],
            )


def test_rare_headers_share_one_column_without_data_loss(spark, tmp_path):
    contents = [
        "Occupancy,Floor,Fee\n1,2,2.5\n2,3,\n3,4,1",
        "Capacity,Gate,Level\n9,north,7",
    ]
    uploads = [
        (file_id, "upload.csv", content) for file_id, content in enumerate(contents)
    ]
    records_df = parse_upload_records(make_df(spark, "reading_files", uploads))
    wide_df = price_csv_records(records_df, f"{tmp_path}/wide").accepted
    narrow_df = price_csv_records(
        records_df, f"{tmp_path}/narrow", max_columns=2
    ).accepted
    assert narrow_df.columns[-3:] == ["csv_Floor", "csv_Occupancy", "rare_fields"]
    passthrough_cols = ("file_id", "record_no", "capacity", "price")
    assert_same_rows(
        extract_extra_fields(narrow_df, *passthrough_cols),
        extract_extra_fields(wide_df, *passthrough_cols),
    )


def test_priced_table_has_typed_column_per_header_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    for content in (
        "Earlier\n1\n",
        "Occupancy,Floor no.,floor no.,Unused\n3.0,2,top,\nshort\n",
    ):
        records_df = parse_upload_records(
            make_df(spark, "reading_files", [(7, "wide.csv", content)])
        )
        quarantine_df = price_csv_records(records_df, str(tmp_path)).quarantine
    accepted_df = read_current_table(spark, f"{tmp_path}/accepted")
    (row,) = accepted_df.collect()
    assert {
        field.metadata["header"]: (field.dataType.simpleString(), row[field.name])
        for field in accepted_df.schema
        if field.name.startswith("csv_")
    } == {
        "Occupancy": ("double", 3.0),
        "Floor no.": ("bigint", 2),
        "floor no.": ("string", "top"),
        "Unused": ("string", None),
    }
    assert collect_sorted_rows(quarantine_df, "record") == [("short",)]


def test_load_quarantines_malformed_records_and_is_idempotent(spark, tmp_path):
    content = "Capacity,Occupancy\n100,3.0\n100\n100,4,5\n100,many\n"
    records_df = parse_upload_records(
        make_df(spark, "reading_files", [(7, "counts.csv", content)])
    )
    for _ in range(2):
        accepted_df, quarantine_df = load_csv_records(records_df, str(tmp_path))
        assert collect_sorted_rows(accepted_df, "occupancy", "capacity") == [
            (None, 100),
            (3, 100),
        ]
        assert collect_sorted_rows(quarantine_df, "record", "field_count") == [
            ("100", 1),
            ("100,4,5", 3),
        ]
