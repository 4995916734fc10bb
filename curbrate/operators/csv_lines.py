"""Assemble CSV records from lines that are read in parallel blocks.

Implements the grammar of `functions.csv_text` without a sequential scan of the file. A multiline
record spans a *segment* (the `stretch` column): from one line with an odd number of quotes to the
next such line. A segment can be validated by checking each line independently. In a run of
consecutive valid segments, every other one is a record, since the line that closes one record
can't also open the next.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from curbrate.functions.csv_text import is_well_quoted
from curbrate.operators.projection import computed_once
from curbrate.workspace import materialize

BLOCK_KEYS = ["file_id", "block"]


def over_preceding_blocks(aggregate: Column) -> Column:
    """Evaluate `aggregate` over a file's preceding blocks, or 0. Expects one row per block."""
    window = Window.partitionBy("file_id").orderBy("block")
    return zeroifnull(aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1)))


def cumulative_in_block(aggregate: Column) -> Column:
    """Evaluate `aggregate` cumulatively within each block, ordered by `position`."""
    return aggregate.over(Window.partitionBy(*BLOCK_KEYS).orderBy("position"))


def assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble stored `lines` into records, each with its first line's `block` and `position`.

    `lines` must have `file_id`, `file_name`, `file_bytes` (the size of the text; may be null unless
    it ends in CR), `block`, `position` and the `line` without its line feed. Files without quoted
    line breaks pass through without a shuffle. A record larger than `max_record_bytes` is not
    assembled: it yields one row per line, including the line ending, flagged `is_oversize`.
    """
    segmented = _with_segment_ids(lines.withColumn("bytes", octet_length("line") + 1))
    multiline_records = materialize(_find_multiline_records(segmented), "torn-records")
    columns = ["file_id", "file_name", "is_oversize", "block", "position", "line"]

    def flag_oversize(df: DataFrame, bytes_with_newline: Column) -> DataFrame:
        return df.withColumn("is_oversize", bytes_with_newline - 1 > max_record_bytes)

    records = flag_oversize(segmented, col("bytes")).select(columns)
    if not multiline_records.isEmpty():
        flagged = segmented.join(
            multiline_records, [*BLOCK_KEYS, "stretch", "is_odd"], "left"
        )
        flagged = flag_oversize(flagged, coalesce("record_bytes", "bytes"))
        is_fragment = isnotnull("record") & ~col("is_oversize")
        assembled = (
            flagged.filter(is_fragment)
            .groupBy(*columns[:3], "record")
            .agg(sort_array(collect_list(struct(columns[3:]))).alias("parts"))
            .withColumns(
                {name: col("parts")[0][name] for name in ("block", "position")}
            )
            .withColumn("line", array_join("parts.line", ""))
        )
        records = (
            flagged.filter(~is_fragment)
            .select(columns)
            .union(assembled.select(columns))
        )
    without_newline = regexp_replace("line", r"\r?\n\z", "")
    text = when(col("is_oversize"), col("line")).otherwise(without_newline)
    return (
        computed_once(records, "record", text).filter(col("record") != "").drop("line")
    )


def _with_segment_ids(lines: DataFrame) -> DataFrame:
    """Restore line feeds and add `stretch`, the running count of lines with an odd quote count."""
    lines = lines.withColumn("is_odd", regexp_count("line", lit('"')) % 2 == 1)
    file_window = Window.partitionBy("file_id")
    # A missing final line feed is detectable only from the file size; allow for a 3-byte BOM.
    lacks_final_newline = (F.sum("bytes").over(file_window) - col("file_bytes")).isin(
        1, 1 - 3
    )
    is_last_block = col("block") == F.max("block").over(file_window)
    blocks = (
        lines.groupBy(*BLOCK_KEYS, "file_bytes")
        .agg(
            count_if("is_odd").alias("odd_lines"),
            F.sum("bytes").alias("bytes"),
            F.max("position").alias("last"),
        )
        .select(
            *BLOCK_KEYS,
            "odd_lines",
            over_preceding_blocks(F.sum("odd_lines")).alias("stretch"),
            when(lacks_final_newline & is_last_block, col("last")).alias("unfed"),
        )
    )
    newline = when(col("position") == col("unfed"), "").otherwise("\n")
    lines = lines.join(materialize(blocks, "csv-blocks"), BLOCK_KEYS)
    lines = lines.withColumn("line", concat("line", newline))
    segment_id = col("stretch") + cumulative_in_block(count_if("is_odd"))
    segmented = lines.filter("odd_lines > 0").withColumn("stretch", segment_id)
    return lines.filter("odd_lines = 0").union(segmented)


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `stretch` and `is_odd` join keys for the lines of each multiline `record`."""
    quote = lit('"')
    line = col("line")
    segment_id = col("stretch")

    def check_quoting(record_id: Column, *parts: Column) -> Column:
        return struct(
            record_id.alias("record"), is_well_quoted(concat(*parts)).alias("fits")
        )

    boundary_checks = array(
        check_quoting(segment_id, line, quote),
        check_quoting(segment_id - 1, quote, line),
    )
    continuation_checks = array(check_quoting(segment_id, quote, line, quote))
    is_valid = (bool_and("fits") & (count_if("is_odd") == 2)).alias("is_sound")
    segments = (
        lines.filter(segment_id > 0)
        .select(
            "*",
            inline(when(col("is_odd"), boundary_checks).otherwise(continuation_checks)),
        )
        .groupBy("file_id", "record")
        .agg(
            is_valid,
            F.sum("bytes").alias("record_bytes"),
            collect_set("block").alias("blocks"),
        )
        .withColumns({"block": array_min("blocks"), "position": col("record")})
    )
    segments = materialize(segments, "csv-stretches")

    last_invalid = F.max(when(~col("is_sound"), col("record")))
    prior_invalid = segments.groupBy(*BLOCK_KEYS).agg(last_invalid.alias("unsound"))
    prior_invalid = prior_invalid.withColumn(
        "unsound", over_preceding_blocks(F.max("unsound"))
    )
    position_in_run = col("record") - greatest(
        "unsound", cumulative_in_block(last_invalid)
    )
    line_keys = expr(
        "stack(3, record, true, record, false, record + 1, true) AS (stretch, is_odd)"
    )
    return (
        segments.join(prior_invalid, BLOCK_KEYS)
        .withColumn("place", position_in_run)
        .filter(col("place") % 2 == 1)
        .withColumn("block", explode("blocks"))
        .select(*BLOCK_KEYS, "record", "record_bytes", line_keys)
    )
