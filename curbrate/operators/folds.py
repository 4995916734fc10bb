"""Compute the running price recurrence with `mapInArrow`, as window functions cannot express it.

Spark handles partitioning and sorting. Arrow batches are processed one at a time, keeping only the
previous batch's last row as state, so memory use is independent of the number of rows per lot.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clamped_cumsum(
    steps: np.ndarray, reset_values: np.ndarray, floor: float, ceiling: float
):
    """Return the cumulative sum of `steps`, clamped to the bounds after every step.

    Where `reset_values` is not NaN, the sum resets to that value before adding the step. The first
    row must have a reset value. A NaN step sets the sum to the floor.

    Each row is a function `x -> clip(x + step, low, high)`, a form that is closed under
    composition. A Hillis-Steele prefix scan composes each row with the preceding 1, 2, 4, ... rows
    until its function is constant, replacing a per-row loop with a few vectorized operations.
    """
    ceiling = max(floor, ceiling)
    is_missing = np.isnan(steps)
    step = np.nan_to_num(steps)
    known_values = np.where(
        is_missing, floor, np.clip(reset_values + step, floor, ceiling)
    )
    low = np.fmax(known_values, floor)
    high = np.fmin(known_values, ceiling)
    stride = 1
    while stride < len(step) and (low != high).any():
        low[stride:], high[stride:], step[stride:] = (
            np.clip(low[:-stride] + step[stride:], low[stride:], high[stride:]),
            np.clip(high[:-stride] + step[stride:], low[stride:], high[stride:]),
            step[:-stride] + step[stride:],
        )
        stride *= 2
    return low


def walk_prices(
    batches: Iterable[pa.RecordBatch], rules: Mapping[str, Mapping[str, float]]
) -> Iterator[pa.RecordBatch]:
    """Compute `seq` and one running price column per rule over rows sorted by lot and time.

    On input, these columns hold the initial state, from before the lot's first row in the partition.
    """
    last_values = dict.fromkeys(["seq", *rules], 0)
    for batch, is_lot_start in _with_lot_starts(batches):
        is_segment_start = is_lot_start.copy()
        is_segment_start[0] = True
        initial = {
            name: np.where(
                is_lot_start, _column_to_numpy(batch, name), last_values[name]
            )
            for name in last_values
        }
        row_index = np.arange(batch.num_rows)
        start_index = np.maximum.accumulate(np.where(is_segment_start, row_index, 0))
        columns = {"seq": initial["seq"][start_index] + row_index - start_index + 1}
        ratio = _column_to_numpy(batch, "ratio")
        for name, rule in rules.items():
            columns[name] = clamped_cumsum(
                rule["step_size"] * (ratio - rule["target_ratio"]),
                np.where(is_segment_start, initial[name], np.nan),
                rule["floor_price"],
                rule["ceiling_price"],
            )
        last_values = {name: values[-1] for name, values in columns.items()}
        yield _replace_columns(batch, columns)


def _with_lot_starts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of rows whose `lot_id` differs from the previous row."""
    previous_lot_id = object()
    for batch in batches:
        if batch.num_rows:
            lot_ids = batch.column("lot_id")
            codes = lot_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            yield batch, np.r_[
                lot_ids[0].as_py() != previous_lot_id, codes[1:] != codes[:-1]
            ]
            previous_lot_id = lot_ids[-1].as_py()


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _replace_columns(
    batch: pa.RecordBatch, columns: Mapping[str, Iterable]
) -> pa.RecordBatch:
    arrays = [columns.get(name, batch.column(name)) for name in batch.schema.names]
    return pa.record_batch(arrays, schema=batch.schema)
