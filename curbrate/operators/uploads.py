"""Per-file ingestion reports and duplicate detection for CSV uploads.

A duplicate upload raises the running price a second time. Senders often re-export a file with
different line endings, quoting or column order, so files are compared by readings, not by bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from curbrate.operators.csv_records import (
    HEADERS,
    parse_fields,
    is_accepted,
    validate_records,
)
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.workspace import materialize


def build_upload_report(records: DataFrame) -> DataFrame:
    """Return one summary row per file in `records` (see `sources.csv_files`), omitting empty files.

    `readings` and `quarantined` count the accepted and rejected rows. `missing_headers` lists the
    expected headers that are absent, and `unknown_headers` counts the unexpected ones. `copy_of`
    is the lowest `file_id` with the same multiset of readings, if that is a different file. A file
    without readings is never marked as a duplicate.
    """
    summaries = materialize(
        _summarize_files(validate_records(records)), "upload-summaries"
    )
    originals = summaries.groupBy("fingerprint").agg(F.min("file_id").alias("first"))
    heavy_keys = find_heavy_keys(summaries, "fingerprint")
    headers = array_compact("header")
    expected_headers = lit(list(HEADERS))
    is_duplicate = (col("readings") > 0) & (col("first") != col("file_id"))
    return spread_join(
        summaries, originals, ["fingerprint"], heavy=heavy_keys, spread_by=["file_id"]
    ).select(
        "file_id",
        "file_name",
        "readings",
        "quarantined",
        array_join(array_except(expected_headers, headers), ",").alias(
            "missing_headers"
        ),
        size(array_except(headers, expected_headers))
        .cast("bigint")
        .alias("unknown_headers"),
        when(is_duplicate, col("first")).alias("copy_of"),
    )


def deduplicate_uploads(records: DataFrame) -> DataFrame:
    """Drop the records of files that `build_upload_report` marks as duplicates."""
    duplicates = (
        build_upload_report(records)
        .filter(isnotnull("copy_of"))
        .select("file_id", "copy_of")
    )
    # Materialize the duplicates so Spark knows their size and can broadcast them if small enough.
    duplicates = materialize(duplicates, "repeated-uploads")
    heavy_keys = find_heavy_keys(records, "file_id")
    flagged = spread_join(
        records, duplicates, ["file_id"], "left", heavy=heavy_keys, spread_by=["block"]
    )
    return flagged.filter(isnull("copy_of")).select(records.columns)


def _summarize_files(validated: DataFrame) -> DataFrame:
    """Summarize each file in one pass. Hash sums are independent of row order and partitioning."""
    accepted = col("accepted")
    # JSON distinguishes readings that differ only in which field is null.
    reading_json = when(accepted, to_json(struct(*HEADERS.values())))

    def sum_hashes(seed: int) -> Column:
        return F.sum(
            when(accepted, xxhash64(lit(seed), "reading")).cast("decimal(28,0)")
        )

    passthrough_cols = (
        "file_name",
        "header",
        "reason",
        is_accepted().alias("accepted"),
    )
    return (
        parse_fields(validated, *passthrough_cols)
        .withColumn("reading", reading_json)
        .groupBy("file_id", "file_name", "header")
        .agg(
            count_if(accepted).alias("readings"),
            count("reason").alias("quarantined"),
            concat_ws(":", sum_hashes(0), sum_hashes(1)).alias("fingerprint"),
        )
    )
