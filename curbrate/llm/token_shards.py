"""Binary training shards of tokenized documents, packed with best-fit decreasing.

A shard consists of two NumPy files. `<name>.ids.npy` is a memory-mappable matrix with one sequence
per row. `<name>.segments.npz` holds metadata for its segments, each of which is either a document
piece or the padding at the end of a row:

- `cu_seqlens`: each segment's start offset in the flattened matrix, followed by the matrix size.
- `position_ids`: a matrix of the same shape as the ids, restarting from 0 in every segment.
- `doc_id`, `has_id` and `piece`: one entry per segment. `piece` is -1 for padding.
"""

from collections.abc import Iterable, Iterator
from io import BytesIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curbrate.llm.batches import Batches, slices_by_size
from curbrate.llm.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    write_with_manifest,
)
from curbrate.llm.tokens import (
    BatchEncoder,
    encode_pieces,
    serialize_ids,
    select_texts,
    resolve_tokenizer_path,
)

MANIFEST_SCHEMA = "shard string, path string, sequences long, pieces long, tokens long"
SEGMENTS_SCHEMA = """doc_id long, piece int, start long, length long, ids binary, shard string, row long,
    offset long, first_position long, last_position long"""
_PADDING = -1
_TOKENS_PER_BATCH = 2**20

_EncodedBatch = tuple[pa.RecordBatch, np.ndarray]


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a best-fit lookup is a single
    root-to-leaf traversal whose cost is independent of the number of sequences (Ding et al., 2024).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return it with its remaining capacity."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        sequence = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces of 1 to `capacity` tokens and return their offsets in the flattened sequences."""
    tree, num_sequences = CapacityTree(capacity), 0
    offsets = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, remaining = tree.take_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence + 1)
        offsets[piece] = (sequence + 1) * capacity - remaining
        if remaining > length:
            tree.add(sequence, remaining - length)
    return offsets


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    sequence_length: int = 2048,
    end_id: int = 50256,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**24,
) -> DataFrame:
    """Write `docs` (`doc_id`, `text`) as shards in a new `output_dir` and return the manifest.

    Every document ends with `end_id`, which is also the padding token. Only documents longer than
    a sequence are split, into full sequences plus a remainder, and no tokens are dropped. Each task
    packs its own documents, about `shard_tokens` tokens at a time, to avoid shuffling tokens. Token
    ids are stored as uint16 if they all fit. The manifest follows `MANIFEST_SCHEMA`.

    Null or empty text encodes to just `end_id`. `doc_id` may be null, duplicate rows are kept,
    other columns are ignored, and empty input produces no shards.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_path = resolve_tokenizer_path(tokenizer_path)

    def write_partition(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_path, names_as_text=True)
        id_dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        encoded = encode_pieces(
            batches, encoder, sequence_length, end_id, short_piece_first=False
        )
        downcast = ((pieces, ids.astype(id_dtype)) for pieces, ids in encoded)
        for shard_idx, (pieces, ids) in enumerate(
            _rebatch_by_tokens(downcast, shard_tokens)
        ):
            shard = f"{TaskContext.get().partitionId():06d}-{shard_idx:04d}"
            path = f"{uri}/{shard}-{uuid4().hex}"
            matrix, segments = _pack_shard(pieces, ids, sequence_length, end_id)
            _save_shard(path, matrix, segments)
            counts = {
                "sequences": len(matrix),
                "pieces": len(pieces),
                "tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, **counts}])

    return write_with_manifest(
        select_texts(docs), output_dir, write_partition, MANIFEST_SCHEMA
    )


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read non-padding segments as `SEGMENTS_SCHEMA`, with `ids` as in `tokenize_documents`."""

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_segments(**entry)

    return repartition_by_file(manifest.select("shard", "path")).mapInArrow(
        read_partition, SEGMENTS_SCHEMA
    )


def _rebatch_by_tokens(
    batches: Iterable[_EncodedBatch], target_tokens: int
) -> Iterator[_EncodedBatch]:
    buffer: list[_EncodedBatch] = []

    def flush() -> _EncodedBatch:
        pieces, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_batches(pieces), np.concatenate(ids)

    for batch in batches:
        buffer.append(batch)
        if sum(len(ids) for _, ids in buffer) >= target_tokens:
            yield flush()
    if buffer:
        yield flush()


def _pack_shard(
    pieces: pa.RecordBatch, ids: np.ndarray, sequence_length: int, pad_id: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    lengths = pieces["length"].to_numpy()
    offsets = best_fit_decreasing(lengths, sequence_length)
    matrix = np.full(
        (offsets.max() // sequence_length + 1) * sequence_length, pad_id, ids.dtype
    )
    for offset, piece_ids in zip(
        offsets.tolist(), np.split(ids, np.cumsum(lengths)[:-1])
    ):
        matrix[offset : offset + len(piece_ids)] = piece_ids

    cu_seqlens = np.unique(np.concatenate([offsets, offsets + lengths, [len(matrix)]]))
    position_range = np.arange(
        sequence_length, dtype=np.min_scalar_type(sequence_length)
    )
    positions = np.concatenate(
        [position_range[:length] for length in np.diff(cu_seqlens).tolist()]
    )
    piece_idx = np.full(len(cu_seqlens) - 1, _PADDING)
    piece_idx[cu_seqlens.searchsorted(offsets)] = np.arange(len(offsets))
    segments = pieces.take(pa.array(piece_idx, mask=piece_idx == _PADDING))
    return matrix.reshape(-1, sequence_length), {
        "cu_seqlens": cu_seqlens,
        "position_ids": positions.reshape(-1, sequence_length),
        "doc_id": segments["doc_id"].fill_null(0).to_numpy(),
        "has_id": segments["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        "piece": segments["piece"].fill_null(_PADDING).to_numpy(),
    }


def _save_shard(path: str, matrix: np.ndarray, segments: dict[str, np.ndarray]) -> None:
    with create_file(f"{path}.ids.npy") as stream:
        np.save(stream, matrix)
    # Buffer the archive in memory: writing it requires seeks, which remote streams don't support.
    np.savez_compressed(archive := BytesIO(), **segments)
    with create_file(f"{path}.segments.npz") as stream:
        stream.write(archive.getbuffer())


def _load_numpy(uri: str):
    with open_file(uri) as stream:
        return np.load(BytesIO(stream.read()))


def _read_segments(shard: str, path: str) -> Iterator[pa.RecordBatch]:
    matrix = _load_numpy(f"{path}.ids.npy")
    segments = dict(_load_numpy(f"{path}.segments.npz"))
    sequence_length = matrix.shape[1]
    positions = segments["position_ids"].ravel()
    for chunk in slices_by_size(np.diff(segments["cu_seqlens"]), _TOKENS_PER_BATCH):
        starts = segments["cu_seqlens"][:-1][chunk]
        ends = segments["cu_seqlens"][1:][chunk]
        piece_numbers = segments["piece"][chunk]
        columns = {
            "doc_id": pa.array(
                segments["doc_id"][chunk], mask=~segments["has_id"][chunk]
            ),
            "piece": piece_numbers,
            "start": piece_numbers.astype(np.int64) * sequence_length,
            "length": ends - starts,
            "ids": serialize_ids(matrix.ravel()[starts[0] : ends[-1]], ends - starts),
            "shard": pa.repeat(shard, len(starts)),
            "row": starts // sequence_length,
            "offset": starts % sequence_length,
            "first_position": positions[starts].astype(np.int64),
            "last_position": positions[ends - 1].astype(np.int64),
        }
        yield pa.record_batch(columns).filter(piece_numbers != _PADDING)
