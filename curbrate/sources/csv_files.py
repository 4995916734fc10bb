"""Readers for CSV files whose headers may differ from file to file.

Spark's CSV reader applies one column order to all files and can't split files with multiline
fields. These readers produce a table of *records* instead, with one row per small file or per
record of a large file. Its columns are `file_id`, `file_name`, `header` (the column names, with
duplicates set to null), `records` (the raw text of each record), `is_oversize`, and `block` and
`position`, which order the rows within a file. File size and compression affect only the read
strategy.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    floor,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from curbrate.functions import csv_text
from curbrate.operators.csv_lines import BLOCK_KEYS, assemble_records
from curbrate.operators.projection import computed_once
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.workspace import materialize

# Files above this size are split across multiple tasks.
WHOLE_FILE_BYTES = 32 * 2**20
# A row is limited to 2 GiB and must fit both the raw record and its fields. Quoting still sets the
# end of a longer record, but its lines stay separate and are flagged `is_oversize` for quarantine.
MAX_RECORD_BYTES = 512 * 2**20

# File extensions that Spark uses to select a decompression codec.
_CODEC_SUFFIXES = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "snappy",
    "zst",
    "zstd",
)
_LINES_PER_BLOCK = 10_000
# Range of the per-task row counter in `monotonically_increasing_id`.
_LINES_PER_TASK = 2**33


def parse_upload_records(
    uploads_df: DataFrame,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse records from the files in a `content` column. Only large files are shuffled."""
    is_small = octet_length("content") <= min(whole_file_bytes, max_record_bytes)
    content = csv_text.strip_byte_order_mark(col("content"))
    lines = (
        uploads_df.filter(~is_small)
        .withColumn("file_bytes", octet_length("content"))
        .select("*", posexplode(split(content, "\n")).alias("position", "line"))
        .drop("content")
        .withColumn("block", floor(col("position") / _LINES_PER_BLOCK))
    )
    return _parse_records(
        uploads_df.filter(is_small), lines.repartition(*BLOCK_KEYS), max_record_bytes
    )


def folder_records(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records from one file or all files in a folder; `file_id` is a hash of the file path.

    Compressed files are always read line by line, since their uncompressed size is unknown.
    """
    is_within_limit = col("_metadata.file_size") <= min(
        whole_file_bytes, max_record_bytes
    )
    is_small = is_within_limit & ~_is_compressed()
    id_cols = [_file_id(), col("_metadata.file_path").alias("file_name")]
    small_files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    large_file_lines_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).filter(~is_small)
    # Most codecs aren't splittable, so one task reads the file. Its blocks can then be distributed.
    block_in_split = floor(col("position") % _LINES_PER_TASK / _LINES_PER_BLOCK)
    block = col("block") * (_LINES_PER_TASK // _LINES_PER_BLOCK + 1) + block_in_split
    lines = large_file_lines_df.select(
        *id_cols,
        when(~_is_compressed(), col("_metadata.file_size")).alias("file_bytes"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    ).withColumn("block", block)
    files_df = small_files_df.select(*id_cols, col("value").alias("content"))
    return _parse_records(
        files_df, lines, max_record_bytes, partial(_with_uncompressed_sizes, path=path)
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")


def _is_compressed() -> Column:
    return lower(substring_index("_metadata.file_name", ".", -1)).isin(*_CODEC_SUFFIXES)


def _with_uncompressed_sizes(lines: DataFrame, path: str) -> DataFrame:
    """Populate `file_bytes` for compressed files if the last line of any of them ends in CR.

    A trailing CR is data unless followed by LF, but the line reader silently strips the LF. To tell
    the cases apart, a second pass measures the files by splitting on commas instead.
    """
    line_ending = struct("block", "position", col("line").endswith("\r").alias("in_cr"))
    file_endings_df = (
        lines.filter(isnull("file_bytes"))
        .groupBy("file_id")
        .agg(F.max(line_ending).alias("end"))
    )
    if file_endings_df.filter("end.in_cr").isEmpty():
        return lines
    chunks_df = lines.sparkSession.read.text(
        path, lineSep=",", recursiveFileLookup=True
    )
    uncompressed_bytes = (F.sum(octet_length("value") + 1) - 1).alias("inflated")
    sizes_df = materialize(
        chunks_df.filter(_is_compressed()).groupBy(_file_id()).agg(uncompressed_bytes),
        "sizes",
    )
    skewed_keys = find_heavy_keys(lines, "file_id")
    joined_df = spread_join(
        lines, sizes_df, ["file_id"], "left", heavy=skewed_keys, spread_by=["block"]
    )
    return joined_df.withColumn("file_bytes", coalesce("file_bytes", "inflated")).drop(
        "inflated"
    )


def _parse_records(
    small_files_df: DataFrame,
    large_file_lines_df: DataFrame,
    max_record_bytes: int,
    with_sizes: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    records_df = _records_from_content(small_files_df)
    if large_file_lines_df.isEmpty():
        return records_df
    lines = with_sizes(materialize(large_file_lines_df, "csv-lines"))
    return records_df.unionByName(_records_from_lines(lines, max_record_bytes))


def _records_from_content(files_df: DataFrame) -> DataFrame:
    lines = col("lines")
    start_offset = lit(0).cast("bigint")
    split_df = computed_once(files_df, "lines", csv_text.split_records(col("content")))
    return _with_header(split_df.filter(size(lines) > 0), get(lines, 0)).select(
        "file_id",
        "file_name",
        "header",
        F.slice(lines, 2, size(lines)).alias("records"),
        lit(False).alias("is_oversize"),
        start_offset.alias("block"),
        start_offset.alias("position"),
    )


def _with_header(files_df: DataFrame, first_record: Column) -> DataFrame:
    def null_if_duplicate(name: Column, index: Column) -> Column:
        return when(array_position("names", name) == index + 1, name)

    column_names = transform(csv_text.split_fields(first_record), csv_text.unquote)
    with_names_df = files_df.withColumn("names", column_names)
    return with_names_df.withColumn(
        "header", transform("names", null_if_duplicate)
    ).drop("names")


def _records_from_lines(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble lines into records and join each record to its file's header.

    An oversize header yields no column names, so none of the file's records will match it.
    """
    sort_key = struct("block", "position")
    records_df = assemble_records(lines, max_record_bytes).withColumn("place", sort_key)
    record_text = when(~col("is_oversize"), col("record")).alias("record")
    first_records_df = records_df.groupBy("file_id").agg(
        F.min(struct("place", record_text)).alias("first")
    )
    headers_df = _with_header(first_records_df, col("first.record")).select(
        "file_id",
        coalesce("header", array()).alias("header"),
        col("first.place").alias("header_place"),
    )
    # Materializing gives Spark size statistics, so it can broadcast the headers if they are small.
    headers_df = materialize(headers_df, "csv-headers")
    skewed_keys = find_heavy_keys(lines, "file_id")
    is_header = (col("place") == col("header_place")) & ~col("is_oversize")
    return (
        spread_join(
            records_df, headers_df, ["file_id"], heavy=skewed_keys, spread_by=["place"]
        )
        .withColumn("records", when(is_header, array()).otherwise(array("record")))
        .select(
            "file_id",
            "file_name",
            "header",
            "records",
            "is_oversize",
            "block",
            "position",
        )
    )
