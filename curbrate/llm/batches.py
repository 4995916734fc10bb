"""Limit the memory use of Python tasks by bounding batch sizes and releasing unused memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from curbrate.session import session_settings

Batches = Iterable[pa.RecordBatch]

# Per-row overhead, so that rows with empty text also count toward the size limit.
_ROW_BYTES = 32


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python at a few megabytes instead of 10,000 rows."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
    )


def with_memory_release(func: Callable[..., Batches]) -> Callable[..., Batches]:
    """Release unused memory after `func`, since reused workers would keep their peak allocation."""

    def wrapper(*args) -> Iterator[pa.RecordBatch]:
        has_output = False
        for batch in func(*args):
            has_output = True
            yield batch
        if has_output:
            gc.collect()
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return wrapper


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by `len(keys)`."""
    run_starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], run_starts, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size exceeds `limit` by less than their last row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds) for bounds in pairwise(run_bounds(offsets // limit).tolist())
    )


def rebatch_by_group(
    batches: Batches, key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` into tables of about `target_rows`, never splitting a group."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            table = pa.Table.from_batches(buffer)
            if last_group_start := int(run_bounds(table[key].to_numpy())[-2]):
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
                row_count = row_count - last_group_start
    if row_count:
        yield pa.Table.from_batches(buffer)


def rebatch_by_text_size(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Yield tables with about `target_bytes` of whole texts. The `text` column must be non-null."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for row_slice in slices_by_size(sizes, target_bytes // 8 + 1):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts` and their boundary offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
