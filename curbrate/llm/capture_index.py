"""Build a web archive index, sorted by URL key and timestamp, with an external merge sort.

Each entry is a CDXJ line, `<url key> <timestamp> <json>`, so lexicographic order is index order.
Tasks sort their captures into runs and range-partition every run on the same splitters. One task
per range then does a k-way merge with a loser tree. Splitters are full lines, so a heavily
captured URL spans several ranges.

Runs are shuffled in small blocks, sorted by the last line of the preceding block, which is the
order the merge consumes them in. A task thus buffers one block per run, regardless of range size.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbrate.llm.batches import Batches
from curbrate.llm.loser_tree import merge_runs
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize, scaffolding

_BLOCKS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "after": pa.string(),
        "run": pa.string(),
        "start": pa.int64(),
        "is_last": pa.bool_(),
        "lines": pa.list_(pa.string()),
    }
)
_MERGED_SCHEMA = pa.schema(
    {"part": pa.int32(), "place": pa.int64(), "number": pa.int64(), "line": pa.string()}
)
_BLOCK_LINES = 64
_LINES_PER_BATCH = 10_000
_SAMPLES_PER_PART = 20
# Captures the host, port, path and query of a URL.
_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT form used by web archives: `com,example)/path?a=1&b=2`.

    Lowercases the URL, sorts its query parameters, and strips the scheme, user info, `www.`,
    default port and fragment.
    """
    normalized = lower(regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", "%20"))
    host, port, path, query = (
        regexp_extract(normalized, _URL, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def build_capture_index(captures_df: DataFrame, run_lines: int = 200_000) -> DataFrame:
    """Build a sorted index of captures with a `url` and an ISO `date`, as from `read_archives`.

    Returns `position` (global, 0-based), `url_key`, `timestamp` (14 digits), `capture_no` (per URL
    key, 1-based), the CDXJ `line`, and the input row, nested in the struct `capture` to avoid
    column name collisions. A task sorts at most `run_lines` captures at once.

    Null URLs are treated as empty and null dates sort first. Ties on URL key and timestamp are
    broken by the row's JSON text. Duplicate rows are preserved. Empty input gives empty output.
    """
    spark = captures_df.sparkSession
    digits = regexp_replace(coalesce(col("date").cast("string"), lit("")), r"\D", "")
    timestamp = rpad(digits, 14, "0")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(struct("*")))
    with scaffolding(spark, "capture-index") as persist_result:
        lines_df = materialize(captures_df.select(line.alias("line")), "index-lines")
        splitters = _sample_range_bounds(lines_df, get_shuffle_partitions(spark))
        build_blocks = partial(
            _build_sorted_run_blocks, splitters=splitters, run_lines=run_lines
        )
        merged_df = persist_result(
            lines_df.mapInArrow(build_blocks, from_arrow_schema(_BLOCKS_SCHEMA))
            .repartitionById(len(splitters) + 1, "part")
            .sortWithinPartitions("part", "after", "run", "start")
            .mapInArrow(_merge_parts, from_arrow_schema(_MERGED_SCHEMA))
        )
    fields = split("line", " ", 3)
    merged_df = merged_df.withColumn("url_key", fields[0])
    is_first_key_in_partition = col("number") == col("place") + 1
    capture_offset = when(is_first_key_in_partition, col("carried")).otherwise(0)
    return merged_df.join(broadcast(_part_offsets(merged_df)), "part").select(
        (col("before") + col("place")).alias("position"),
        "url_key",
        fields[1].alias("timestamp"),
        (col("number") + capture_offset).alias("capture_no"),
        "line",
        from_json(fields[2], captures_df.schema).alias("capture"),
    )


def _sample_range_bounds(lines_df: DataFrame, num_partitions: int) -> list[str]:
    sample = lines_df.orderBy(xxhash64("line")).take(num_partitions * _SAMPLES_PER_PART)
    return sorted(row.line for row in sample)[_SAMPLES_PER_PART::_SAMPLES_PER_PART]


def _build_sorted_run_blocks(
    batches: Batches, splitters: list[str], run_lines: int
) -> Iterator[pa.RecordBatch]:
    unsorted_lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    for run_index, run in enumerate(
        iter(lambda: sorted(islice(unsorted_lines, run_lines)), [])
    ):
        bounds = [0, *(bisect_left(run, splitter) for splitter in splitters), len(run)]
        blocks = [
            {
                "part": partition_id,
                "after": run[block_start - 1] if block_start > range_start else None,
                "run": f"{TaskContext.get().partitionId()}/{run_index}",
                "start": block_start,
                "is_last": block_start + _BLOCK_LINES >= range_end,
                "lines": run[block_start : min(block_start + _BLOCK_LINES, range_end)],
            }
            for partition_id, (range_start, range_end) in enumerate(pairwise(bounds))
            for block_start in range(range_start, range_end, _BLOCK_LINES)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)


def _merge_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each partition's runs, numbering lines within the partition and within each URL key."""
    blocks = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for partition_id, run_blocks in groupby(blocks, lambda block: block["part"]):
        by_url = groupby(
            merge_runs(_read_runs(run_blocks)), lambda line: line.partition(" ")[0]
        )
        numbered_lines = chain.from_iterable(enumerate(lines, 1) for _, lines in by_url)
        offset = 0
        while rows := list(islice(numbered_lines, _LINES_PER_BATCH)):
            capture_numbers, lines = zip(*rows)
            partition_ids = [partition_id] * len(rows)
            positions = range(offset, offset + len(rows))
            yield pa.record_batch(
                [partition_ids, positions, capture_numbers, lines], _MERGED_SCHEMA
            )
            offset += len(rows)


def _read_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Demultiplex a block stream into one line iterator per run.

    The stream must start with the first block of every run.
    """
    buffers: dict[str, deque] = defaultdict(deque)
    for block in blocks:
        buffers[block["run"]].append(block)
        if block["after"] is not None:
            break

    def iter_run_lines(buffer: deque) -> Iterator[str]:
        while True:
            while not buffer:
                next_block = next(blocks)
                buffers[next_block["run"]].append(next_block)
            current_block = buffer.popleft()
            yield from current_block["lines"]
            if current_block["is_last"]:
                return

    return [iter_run_lines(buffer) for buffer in buffers.values()]


def _part_offsets(merged_df: DataFrame) -> DataFrame:
    """Compute the offsets that convert per-partition numbering to global numbering.

    `before` counts the lines in earlier partitions, and `carried` counts those of them that share
    this partition's first URL key.
    """
    stats_df = merged_df.groupBy("part").agg(
        count("*"), F.min("url_key"), F.max("url_key"), max_by("number", "place")
    )
    offsets = []
    line_offset = 0
    prev_key = None
    prev_key_count = 0
    for partition_id, line_count, first_key, last_key, last_key_count in sorted(
        stats_df.collect()
    ):
        capture_offset = prev_key_count if first_key == prev_key else 0
        offsets.append(
            {"part": partition_id, "before": line_offset, "carried": capture_offset}
        )
        prev_key_count = last_key_count + (
            capture_offset if first_key == last_key else 0
        )
        line_offset = line_offset + line_count
        prev_key = last_key
    schema = pa.schema(
        {"part": pa.int32(), "before": pa.int64(), "carried": pa.int64()}
    )
    return merged_df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
