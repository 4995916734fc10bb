"""Executor-side functions for streaming running prices; see `running_prices` for the full job.

A *block* holds one lot's readings over a short time range. Readings are ordered by *position*,
`(second, obs_id)`. Any sequence of clamped price steps composes into a single *map*,
`x -> clamp(x + shift, low, high)`.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from curbrate.operators.folds import clamped_cumsum

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEYS = ["block", "lane", "lot_id"]
_POSITION_COLUMNS = ["second", "obs_id"]
# Spark converts each column separately for every lot, so map fields are packed as `_MAP_DTYPE`.
MAPS_SCHEMA = "lot_id string, map binary, tail binary"
STATE_SCHEMA = "second long, obs_id long, price double"
# A group's lot IDs and each lot's `STATE_SCHEMA` fields, packed as `_STATE_DTYPE`.
GROUP_STATE_SCHEMA = "lot_ids array<string>, standings binary"
ENTRIES_SCHEMA = "block long, lane long, lot_id string, after_second long, after_id long, entry double"
# Data exchanged between a lane and a lot group is shuffled as one row holding an Arrow batch.
SERIALIZED_MAPS_SCHEMA = "group long, parcel binary"
SERIALIZED_ENTRIES_SCHEMA = "lane long, parcel binary"
PRICES_SCHEMA = "lot_id string, second long, obs_id long, price double"

_ENTRY_COLUMNS = pd.Index([field.split()[0] for field in ENTRIES_SCHEMA.split(",")])
_MAPS_ARROW_SCHEMA = pa.schema(
    {"lot_id": pa.string(), "map": pa.binary(), "tail": pa.binary()}
)
_ENTRIES_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(_ENTRY_COLUMNS, pa.int64())
    | {"lot_id": pa.string(), "entry": pa.float64()}
)
_POSITION_DTYPE = np.dtype([("second", "<i8"), ("obs_id", "<i8")])
_MAP_DTYPE = np.dtype(
    [
        ("block", "<i8"),
        ("lane", "<i8"),
        ("first", _POSITION_DTYPE),
        ("last", _POSITION_DTYPE),
    ]
    + [(name, "<f8") for name in ("shift", "low", "high")]
)
_STEP_DTYPE = np.dtype([("position", _POSITION_DTYPE), ("step", "<f8")])
_STATE_DTYPE = np.dtype([("position", _POSITION_DTYPE), ("price", "<f8")])
# Blocks with at most this many readings use the whole block as their tail.
_SHORT_BLOCK_THRESHOLD = 16
_MIN_POSITION = (-(2**63), 0)


def without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle to limit skew, as duplicates land in one block."""
    for batch in batches:
        yield from _deduplicate_steps(pa.table(batch)).select(
            batch.schema.names
        ).to_batches()


@dataclass(frozen=True)
class BoundedWalk:
    """Computes a running price from `start`, clamped to `floor` and `ceiling`, in three stages."""

    start: float
    floor: float
    ceiling: float

    def compose(self, steps: pa.Table, *extra_cols: str) -> pa.Table:
        """Compose each block of a lane into a `MAPS_SCHEMA` row, keeping per-lot `extra_cols`."""
        steps, first_idx = _split_into_blocks(steps, *extra_cols)
        last_idx = np.append(first_idx[1:], len(steps)) - 1
        deltas = steps["step"].to_numpy()
        positions = np.rec.fromarrays(
            [steps[name].to_numpy() for name in _POSITION_COLUMNS], _POSITION_DTYPE
        )
        block, lane = (steps[name].to_numpy()[first_idx] for name in ("block", "lane"))
        shift = np.add.reduceat(np.nan_to_num(deltas), first_idx)
        low, high = (
            self._along(deltas, first_idx, entry_price)[last_idx]
            for entry_price in (-np.inf, np.inf)
        )
        maps = [
            block,
            lane,
            positions[first_idx],
            positions[last_idx],
            shift,
            low,
            high,
        ]

        tail_lengths = self._tail_lengths(deltas, first_idx, last_idx + 1)
        in_tail = np.arange(len(deltas)) > (last_idx - tail_lengths).repeat(
            last_idx + 1 - first_idx
        )
        return pa.table(
            {
                **{
                    name: steps[name].take(first_idx)
                    for name in ("lot_id", *extra_cols)
                },
                "map": _pack_records(
                    np.rec.fromarrays(maps, _MAP_DTYPE), np.ones_like(first_idx)
                ),
                "tail": _pack_records(
                    np.rec.fromarrays([positions, deltas], _STEP_DTYPE)[in_tail],
                    tail_lengths,
                ),
            }
        )

    def compose_for_groups(self, steps: pa.Table) -> pa.Table:
        """Like `compose`, but return one `SERIALIZED_MAPS_SCHEMA` row per lot `group`."""
        maps = self.compose(steps, "group")
        table = maps.select(_MAPS_ARROW_SCHEMA.names).cast(_MAPS_ARROW_SCHEMA)
        groups, payloads = _serialize_by_key(table, maps["group"].to_numpy())
        return pa.table({"group": groups, "parcel": payloads})

    def enter(
        self, key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Apply a lot's new maps to its state and yield block entry prices as `ENTRIES_SCHEMA`."""
        second, obs_id, price = (
            state.get if state.exists else (*_MIN_POSITION, self.start)
        )
        last_processed = (second, obs_id)
        maps = []
        entries = []
        for chunk in chunks:
            maps += zip(
                np.frombuffer(b"".join(chunk["map"]), _MAP_DTYPE).tolist(),
                chunk["tail"],
            )
        for (block, lane, first, last, shift, low, high), tail in sorted(maps):
            if last > last_processed:
                entries.append((block, lane, *key, *last_processed, price))
                if first > last_processed:
                    price = min(max(price + shift, low), high)
                else:
                    price = self._through_tail(tail, last_processed, price)
                last_processed = last
        if entries:
            state.update((*last_processed, price))
            yield pd.DataFrame(np.array(entries, object), columns=_ENTRY_COLUMNS)

    def enter_group(
        self, _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Like `enter`, but for a group of lots with `GROUP_STATE_SCHEMA` state.

        Reads `SERIALIZED_MAPS_SCHEMA` rows and yields `SERIALIZED_ENTRIES_SCHEMA` rows.
        """
        known_ids, packed_states = state.get if state.exists else ([], b"")
        table = _deserialize_batches(
            (payload for chunk in chunks for payload in chunk["parcel"]),
            _MAPS_ARROW_SCHEMA,
        )
        lot_ids = pa.concat_arrays(
            [pa.array(known_ids, pa.string()), *table["lot_id"].chunks]
        )
        encoded_ids = lot_ids.dictionary_encode()
        initial_states = np.array([(_MIN_POSITION, self.start)], _STATE_DTYPE)
        initial_states = initial_states.repeat(
            len(encoded_ids.dictionary) - len(known_ids)
        )
        lot_states = np.append(
            np.frombuffer(packed_states, _STATE_DTYPE), initial_states
        )

        lot_idx = encoded_ids.indices.to_numpy()[len(known_ids) :]
        maps = np.frombuffer(b"".join(table["map"].to_numpy()), _MAP_DTYPE)
        pending_idx = np.flatnonzero(
            _is_after(maps["last"], lot_states["position"][lot_idx])
        )
        if not len(pending_idx):
            return
        pending_idx = pending_idx[
            np.lexsort((maps["block"][pending_idx], lot_idx[pending_idx]))
        ]
        lot_idx = lot_idx[pending_idx]
        maps = maps[pending_idx]
        is_first = np.diff(lot_idx, prepend=-1) != 0
        is_last = np.diff(lot_idx, append=-1) != 0
        last_processed = np.roll(maps["last"], 1)
        last_processed[is_first] = lot_states["position"][lot_idx[is_first]]

        prices = lot_states["price"].tolist()
        entry_prices = []
        for partial_idx in np.flatnonzero(~_is_after(maps["first"], last_processed)):
            tail = table["tail"][pending_idx[partial_idx]].as_py()
            end_price = self._through_tail(
                tail, last_processed[partial_idx].item(), prices[lot_idx[partial_idx]]
            )
            (
                maps["shift"][partial_idx],
                maps["low"][partial_idx],
                maps["high"][partial_idx],
            ) = (0, end_price, end_price)
        for lot, (shift, low, high) in zip(
            lot_idx.tolist(), maps[["shift", "low", "high"]].tolist()
        ):
            entry_prices.append(prices[lot])
            prices[lot] = min(max(prices[lot] + shift, low), high)
        lot_states["price"] = prices
        lot_states["position"][lot_idx[is_last]] = maps["last"][is_last]
        state.update((encoded_ids.dictionary.to_pylist(), lot_states.tobytes()))

        columns = [maps["block"], maps["lane"], encoded_ids.dictionary.take(lot_idx)]
        columns += [*(last_processed[name] for name in _POSITION_COLUMNS), entry_prices]
        lanes, payloads = _serialize_by_key(
            pa.table(columns, schema=_ENTRIES_ARROW_SCHEMA), maps["lane"]
        )
        yield pd.DataFrame({"lane": lanes, "parcel": payloads})

    def price(self, steps: pa.Table, entries: pa.Table) -> pa.Table:
        """Return `PRICES_SCHEMA` rows for a lane's readings after their block's entry position."""
        joined = steps.join(entries, _BLOCK_KEYS, join_type="inner", use_threads=False)
        second = pc.field("second")
        after_second = pc.field("after_second")
        tie_break = (second == after_second) & (
            pc.field("obs_id") > pc.field("after_id")
        )
        joined, first_idx = _split_into_blocks(
            joined.filter((second > after_second) | tie_break), "entry"
        )
        prices = self._along(
            joined["step"].to_numpy(), first_idx, joined["entry"].to_numpy()[first_idx]
        )
        return joined.select(["lot_id", *_POSITION_COLUMNS]).append_column(
            "price", pa.array(prices)
        )

    def price_from_groups(
        self, steps: pa.Table, serialized_entries: pa.Table
    ) -> pa.Table:
        """Like `price`, but take the entries as `SERIALIZED_ENTRIES_SCHEMA` rows."""
        return self.price(
            steps,
            _deserialize_batches(
                serialized_entries["parcel"].to_pylist(), _ENTRIES_ARROW_SCHEMA
            ),
        )

    def _through_tail(self, tail: bytes, last_processed: tuple, price: float) -> float:
        steps = np.frombuffer(tail, _STEP_DTYPE).tolist()
        remaining_steps = np.array(
            [step for position, step in steps if position > last_processed]
        )
        return float(self._along(remaining_steps, 0, price)[-1])

    def _along(
        self, steps: np.ndarray, first_idx: np.ndarray | int, entry_prices
    ) -> np.ndarray:
        reset_values = np.full(len(steps), np.nan)
        reset_values[first_idx] = entry_prices
        return clamped_cumsum(steps, reset_values, self.floor, self.ceiling)

    def _tail_lengths(
        self, steps: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return how many trailing steps fix each block's final price from any in-bounds price.

        A partially processed block can't use its map, so these steps are replayed instead. The
        result stops depending on the starting price once the cumulative steps span the bounds or a
        step is missing. For half-full lots under the standard tariff this takes 46 steps. If it
        never happens, the tail is the whole block.
        """
        lengths = ends - starts
        for block_idx in np.flatnonzero(lengths > _SHORT_BLOCK_THRESHOLD):
            suffix_sums = steps[starts[block_idx] : ends[block_idx]][::-1].cumsum()
            spans = np.maximum.accumulate(suffix_sums) - np.minimum.accumulate(
                suffix_sums
            )
            lengths[block_idx] = min(
                np.count_nonzero(spans < self.ceiling - self.floor) + 1,
                len(suffix_sums),
            )
        return lengths


def _is_after(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    tie_break = (left["second"] == right["second"]) & (left["obs_id"] > right["obs_id"])
    return (left["second"] > right["second"]) | tie_break


def _serialize_by_key(
    table: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct `keys` and each key's rows as a serialized Arrow batch."""
    (batch,) = table.take(keys.argsort()).combine_chunks().to_batches()
    distinct_keys, counts = np.unique(keys, return_counts=True)
    spans = zip(counts.cumsum() - counts, counts)
    return distinct_keys, [
        batch.slice(*span).serialize().to_pybytes() for span in spans
    ]


def _deserialize_batches(payloads: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    batches = [
        pa.ipc.read_record_batch(pa.py_buffer(payload), schema) for payload in payloads
    ]
    return pa.Table.from_batches(batches, schema).combine_chunks()


def _pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `records`, of the given `lengths`, into an Arrow binary array."""
    offsets = pa.array(np.append(0, lengths.cumsum()) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _deduplicate_steps(steps: pa.Table, *extra_cols: str) -> pa.Table:
    grouped = steps.group_by(
        [*_BLOCK_KEYS, *_POSITION_COLUMNS, *extra_cols], use_threads=False
    )
    return grouped.aggregate([("step", "min")]).rename_columns({"step_min": "step"})


def _split_into_blocks(
    steps: pa.Table, *extra_cols: str
) -> tuple[pa.Table, np.ndarray]:
    """Return the deduplicated steps sorted by lot and position, and each block's start index."""
    sort_keys = [(name, "ascending") for name in ("lot_id", *_POSITION_COLUMNS)]
    steps = _deduplicate_steps(steps, *extra_cols).sort_by(sort_keys)
    lot_idx = steps["lot_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    boundaries = np.diff(lot_idx, prepend=-1) | np.diff(
        steps["block"].to_numpy(), prepend=0
    )
    return steps, np.flatnonzero(boundaries)
