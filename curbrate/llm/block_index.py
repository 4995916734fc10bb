"""A block index of integer vectors, with top-k search by block-max pruning within a single task.

A vector's dimensions are its *terms*. A block is a range of documents, listed by id. It stores a
forward index with their weights in term-major order, and the minimum and maximum weight of each
term. A query's positive weights times the maxima, plus its negative weights times the minima, give
an upper bound on every score in the block.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbrate.llm.batches import Batches, run_bounds, slices_by_size

BLOCKS_SCHEMA = pa.schema(
    {
        "width": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "lows": pa.list_(pa.int64()),
        "highs": pa.list_(pa.int64()),
        "weight_bytes": pa.int32(),
        "forward": pa.binary(),
    }
)
HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
# Limits on the index weights, blocks and queries that a task processes at a time.
SHARD_WEIGHTS = 2**22
_SHARD_BLOCKS = 2**11
_QUERIES_AT_ONCE = 2**10
_SCORES_PER_BATCH = 2**21
_LONG = np.iinfo(np.int64)


def cut_into_blocks(batches: Batches, block_size: int) -> Iterator[pa.RecordBatch]:
    """Split the `weights` into `BLOCKS_SCHEMA` blocks. `batches` must be sorted by `width` first."""
    for batch in batches:
        blocks = []
        for start, stop in pairwise(run_bounds(batch["width"].to_numpy()).tolist()):
            ids = batch["vec_id"][start:stop].to_numpy()
            width = batch["width"][start].as_py()
            weights = (
                batch["weights"][start:stop]
                .flatten()
                .to_numpy()
                .reshape(len(ids), width)
            )
            split_points = range(block_size, len(ids), block_size)
            blocks += map(
                _build_block,
                np.split(ids, split_points),
                np.split(weights, split_points),
            )
        yield pa.RecordBatch.from_pylist(blocks, BLOCKS_SCHEMA)


def search_tiles(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` hits per query in each `tile` as `HITS_SCHEMA` batches.

    A tile's blocks must be contiguous, with the query blocks first. Queries are kept in memory
    while the index is streamed one shard at a time.
    """
    for _, tile in groupby(
        _split_batches_by_key(_split_batches_by_key(batches, "tile"), "is_index"),
        lambda b: b["tile"][0],
    ):
        accumulators = []
        for is_index, blocks in groupby(
            tile, lambda batch: batch["is_index"][0].as_py()
        ):
            if is_index:
                for shard in _iter_shards(blocks):
                    for accumulator in accumulators:
                        accumulator.search(shard)
            else:
                accumulators += _build_accumulators(pa.Table.from_batches(blocks), k)
        yield from (accumulator.hits() for accumulator in accumulators)


class Shard:
    """A group of blocks with the same width, sorted by their first id."""

    def __init__(self, blocks: pa.Table):
        blocks = blocks.take(pc.sort_indices(pc.list_element(blocks["ids"], 0)))
        sizes = pc.list_value_length(blocks["ids"]).to_numpy()
        self.width = blocks["width"][0].as_py()
        packed = zip(
            blocks["forward"].to_pylist(), blocks["weight_bytes"].to_pylist(), sizes
        )
        self.forward = [
            np.frombuffer(forward, f"<i{weight_bytes}").reshape(self.width, size)
            for forward, weight_bytes, size in packed
        ]
        self.lows, self.highs = (
            pc.list_flatten(blocks[column])
            .to_numpy()
            .reshape(len(blocks), self.width)
            .T
            for column in ("lows", "highs")
        )
        self.is_filled = np.arange(sizes.max()) < sizes[:, None]
        self.ids = np.zeros(self.is_filled.shape, np.int64)
        self.ids[self.is_filled] = pc.list_flatten(blocks["ids"]).to_numpy()


class SearchHits(NamedTuple):
    """Scored documents as parallel arrays; `query` holds the row index of each hit's query."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class TopKAccumulator:
    """Tracks the top `k` documents for each row of `weights`, excluding the query's own id."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int):
        self._ids = ids
        self._weights = weights
        self._k = k
        self._best = SearchHits(*np.zeros((3, 0), np.int64))
        self._kth_score = np.full(len(ids), _LONG.min)
        self._kth_id = np.full(len(ids), _LONG.max)

    def hits(self) -> pa.RecordBatch:
        return pa.record_batch(
            [self._ids[self._best.query], *self._best[1:]], HITS_SCHEMA
        )

    def search(self, shard: Shard) -> None:
        """Score each query's blocks by descending upper bound until none can beat its k-th hit.

        Queries advance together in rounds of 1, 2, 4, ... blocks, so all queries that reach a block
        in the same round are scored by a single matrix product with its forward index.
        """
        weights = self._weights[:, : shard.width]
        max_sum = (
            weights.shape[1]
            * _max_abs_weight(weights)
            * _max_abs_weight(shard.lows, shard.highs)
        )
        weights, terms = weights.astype(_exact_type(max_sum)), slice(weights.shape[1])
        lows, highs = (
            extrema[terms].astype(weights.dtype)
            for extrema in (shard.lows, shard.highs)
        )
        upper_bounds = _clip_to_int64(
            np.maximum(weights, 0) @ highs + np.minimum(weights, 0) @ lows
        )

        all_queries = np.arange(len(weights))[:, None]
        pending_blocks = np.argsort(~upper_bounds, axis=1, kind="stable")
        round_size = 1
        max_round_size = max(
            _SCORES_PER_BATCH // (len(weights) * shard.ids.shape[1]), 1
        )
        while True:
            round_blocks = pending_blocks[:, :round_size]
            pending_blocks = pending_blocks[:, round_size:]
            should_score = self._beats_kth(
                all_queries,
                shard.ids[round_blocks, 0],
                upper_bounds[all_queries, round_blocks],
            )
            if not should_score.any():
                return
            by_block = np.argsort(round_blocks[should_score], kind="stable")
            query_idx = np.nonzero(should_score)[0][by_block]
            block_idx = round_blocks[should_score][by_block]
            scores = np.zeros((len(block_idx), shard.ids.shape[1]), weights.dtype)
            for start, stop in pairwise(run_bounds(block_idx).tolist()):
                forward = shard.forward[block_idx[start]][terms].astype(weights.dtype)
                scores[start:stop, : forward.shape[1]] = (
                    weights[query_idx[start:stop]] @ forward
                )

            scores = _clip_to_int64(scores)
            is_candidate = (
                scores >= self._kth_score[query_idx, None]
            ) & shard.is_filled[block_idx]
            pair_idx, doc_idx = np.nonzero(is_candidate)
            self._admit(
                SearchHits(
                    query_idx[pair_idx],
                    shard.ids[block_idx[pair_idx], doc_idx],
                    scores[pair_idx, doc_idx],
                )
            )
            round_size = min(2 * round_size, max_round_size)

    def _beats_kth(
        self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        wins_tie = (score == self._kth_score[query]) & (vec_id < self._kth_id[query])
        return (score > self._kth_score[query]) | wins_tie

    def _admit(self, candidates: SearchHits) -> None:
        qualifies = self._beats_kth(*candidates) & (
            candidates.vec_id != self._ids[candidates.query]
        )
        merged = SearchHits(
            *(
                np.concatenate([old, new[qualifies]])
                for old, new in zip(self._best, candidates)
            )
        )
        order = np.lexsort((merged.vec_id, ~merged.score, merged.query))
        query, vec_id, score = (column[order] for column in merged)
        rank = np.arange(len(query)) - query.searchsorted(query) + 1
        in_top_k = rank <= self._k
        is_kth = rank == self._k
        self._best = SearchHits(query[in_top_k], vec_id[in_top_k], score[in_top_k])
        self._kth_id[query[is_kth]], self._kth_score[query[is_kth]] = (
            vec_id[is_kth],
            score[is_kth],
        )


def _split_batches_by_key(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(run_bounds(np.asarray(batch[column])).tolist()):
            yield batch[start:stop]


def _group_by_width(blocks: pa.Table) -> Iterator[Shard]:
    return (
        Shard(blocks.filter(pc.field("width") == width))
        for width in blocks["width"].unique()
    )


def _build_accumulators(queries: pa.Table, k: int) -> Iterator[TopKAccumulator]:
    for query_shard in _group_by_width(queries):
        ids, weights = (
            query_shard.ids[query_shard.is_filled],
            np.hstack(query_shard.forward).T,
        )
        split_points = range(_QUERIES_AT_ONCE, len(ids), _QUERIES_AT_ONCE)
        yield from (
            TopKAccumulator(*chunk, k)
            for chunk in zip(
                np.split(ids, split_points), np.split(weights, split_points)
            )
        )


def _iter_shards(batches: Batches) -> Iterator[Shard]:
    buffer, weight_count, block_count = [], 0, 0
    for batch in batches:
        sizes = np.multiply(
            pc.list_value_length(batch["ids"]), batch["width"], dtype=np.int64
        )
        for row_slice in slices_by_size(
            sizes + SHARD_WEIGHTS // _SHARD_BLOCKS, SHARD_WEIGHTS // 8
        ):
            buffer.append(batch[row_slice])
            weight_count = weight_count + sizes[row_slice].sum()
            block_count = block_count + len(buffer[-1])
            if weight_count >= SHARD_WEIGHTS or block_count >= _SHARD_BLOCKS:
                yield from _group_by_width(pa.Table.from_batches(buffer))
                buffer, weight_count, block_count = [], 0, 0
    if buffer:
        yield from _group_by_width(pa.Table.from_batches(buffer))


def _build_block(ids: np.ndarray, weights: np.ndarray) -> dict:
    by_id = np.argsort(ids)
    ids, weights = ids[by_id], weights[by_id]
    weight_bytes = next(
        (n for n in (1, 2, 4) if _max_abs_weight(weights) < 2 ** (8 * n - 1)), 8
    )
    return {
        "width": weights.shape[1],
        "ids": ids,
        "lows": weights.min(axis=0),
        "highs": weights.max(axis=0),
        "weight_bytes": weight_bytes,
        "forward": weights.T.astype(f"<i{weight_bytes}").tobytes(),
    }


def _max_abs_weight(*weights: np.ndarray) -> int:
    return max(
        max(int(array.max(initial=1)), -int(array.min(initial=0))) for array in weights
    )


def _exact_type(max_sum: int) -> type:
    """Return the fastest dtype that represents all integers up to `max_sum` exactly."""
    return (
        np.float32 if max_sum <= 2**24 else np.float64 if max_sum <= 2**53 else object
    )


def _clip_to_int64(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, _LONG.min, _LONG.max) if sums.dtype == object else sums
    ).astype(np.int64)
