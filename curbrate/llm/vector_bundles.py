"""Executor-side operations on bundles: small near-duplicate clusters processed as a unit.

Every member of a bundle is linked to its leader and lies within `radius` of the centroid
(`centre`), which often determines all links between two bundles without pairwise comparison. Most
bundles are singletons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbrate.llm.batches import Batches, run_bounds, slices_by_size, rebatch_by_group
from curbrate.llm.lattice import LatticeHash

# `lane` is the LSH bucket key. Each entry in `visits` packs a 15-bit hash of a cell in that bucket
# with a low bit that is set if the bundle is indexed in the cell rather than only probing it.
BUCKETS_SCHEMA = (
    "lane long, visits array<short>, bundle long, low long, high long, slack int"
)
LINK_COUNTS_SCHEMA = "left long, right long, digests array<string>, gains array<long>"
_VECTORS_PER_BATCH = 4096
_PRODUCTS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Bundler:
    """Stages of the search for vector pairs with cosine similarity of at least `threshold`."""

    threshold: float
    hashing: LatticeHash

    @property
    def reach(self) -> float:
        """The Euclidean distance between unit vectors with cosine similarity `threshold`."""
        return math.sqrt(2 - 2 * self.threshold)

    def place(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Deduplicate each batch's vectors and add their `cell` in the first hash table."""
        for batch in batches:
            for rows in _group_by_width(_deduplicate_vectors(batch)):
                cells = self.hashing.cells(
                    _normalize_vectors(_to_scaled_matrix(rows["vector"])),
                    self.reach,
                    table=0,
                )
                yield rows.append_column("cell", pa.array(cells))

    def bundle(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Cluster the vectors in each `group` into bundles. Input must be sorted by `group`."""
        for groups in rebatch_by_group(batches, "group", _VECTORS_PER_BATCH):
            for rows in _group_by_width(pa.concat_batches(groups.to_batches())):
                vectors = _to_scaled_matrix(rows["vector"])
                copies = rows["copies"].to_numpy()
                leaders = np.arange(len(rows))
                link_counts = copies - 1
                for start, stop in pairwise(
                    run_bounds(rows["group"].to_numpy()).tolist()
                ):
                    if stop - start > 1:
                        local_leaders, adjacency = self._follow_leaders(
                            vectors[start:stop]
                        )
                        leaders[start:stop] = start + local_leaders
                        link_counts[start:stop] += adjacency @ copies[start:stop]
                order = np.argsort(leaders, kind="stable")
                members = rows.append_column("links", pa.array(link_counts)).take(order)
                yield _bundle_rows(
                    members,
                    _normalize_vectors(vectors[order]),
                    run_bounds(leaders[order]),
                )

    def lanes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the buckets that any bundle member is indexed in or probes, in all hash tables.

        Rows follow `BUCKETS_SCHEMA`. Each has a sketch of the bundle that is within Hamming
        distance `slack` of every member's sketch.
        """
        for batch in batches:
            for rows in _group_by_width(batch):
                sizes = pc.list_value_length(rows["members"]).to_numpy()
                for chunk in slices_by_size(sizes, _VECTORS_PER_BATCH):
                    yield self._lane_rows(rows[chunk], sizes[chunk])

    def near_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield candidate bundle pairs. Input must be sorted by `lane`.

        A pair qualifies if one bundle is indexed in a cell in the other's `visits`, and their
        centroids are no farther apart than `reach` plus both radii.
        """
        for buckets in rebatch_by_group(batches, "lane", _VECTORS_PER_BATCH):
            buckets = buckets.append_column(
                "width", pc.list_value_length(buckets["centre"])
            )
            for rows in _group_by_width(pa.concat_batches(buckets.to_batches())):
                candidates = self._near_rows(rows)
                while pairs := list(
                    islice(candidates, _PRODUCTS_PER_BATCH // _VECTORS_PER_BATCH)
                ):
                    left, right = np.sort(
                        rows["bundle"].to_numpy()[np.hstack(pairs)], axis=0
                    )
                    yield pa.record_batch({"left": left, "right": right})

    def compare(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Count each member's new links for every linked bundle pair, as `LINK_COUNTS_SCHEMA`."""
        for batch in batches:
            matches = []
            for left_id, right_id, *member_lists in zip(*batch.columns):
                left, right = (members.values for members in member_lists)
                is_similar = self._close(
                    _to_scaled_matrix(left.field("vector")),
                    _to_scaled_matrix(right.field("vector")),
                )
                if is_similar.any():
                    left_counts = is_similar @ right.field("copies").to_numpy()
                    right_counts = left.field("copies").to_numpy() @ is_similar
                    digests = (
                        left.field("digest").to_pylist()
                        + right.field("digest").to_pylist()
                    )
                    link_counts = np.concatenate([left_counts, right_counts])
                    matches.append(
                        (left_id.as_py(), right_id.as_py(), digests, link_counts)
                    )
            if matches:
                yield pa.record_batch(
                    dict(zip(("left", "right", "digests", "gains"), zip(*matches)))
                )

    def _near_rows(self, rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the row index pairs for `near_pairs` in small chunks, one cell at a time."""
        centroids = (
            rows["centre"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        sq_norms = (centroids**2).sum(axis=1)
        radii = rows["radius"].to_numpy()
        row_idx = rows["visits"].value_parent_indices().to_numpy()
        visits = rows["visits"].flatten().to_numpy()
        buckets = rows["lane"].to_numpy()
        cells = buckets.searchsorted(buckets)[row_idx] * 2**16 + (visits >> 1)
        order = np.argsort(cells)
        for visit_idx in np.split(order, run_bounds(cells[order])[1:-1]):
            indexed = row_idx[visit_idx[visits[visit_idx] & 1 == 1]]
            probes_per_batch = _PRODUCTS_PER_BATCH // (len(indexed) + 1) + 1
            for start in range(0, len(visit_idx), probes_per_batch):
                probes = row_idx[visit_idx[start : start + probes_per_batch]]
                sq_dists = (
                    sq_norms[probes, None]
                    + sq_norms[indexed]
                    - 2 * centroids[probes] @ centroids[indexed].T
                )
                is_near = (
                    sq_dists <= (self.reach + radii[probes, None] + radii[indexed]) ** 2
                )
                left_idx, right_idx = np.nonzero(is_near & (probes[:, None] != indexed))
                for offset in range(0, len(left_idx), _VECTORS_PER_BATCH):
                    chunk = slice(offset, offset + _VECTORS_PER_BATCH)
                    yield np.stack([probes[left_idx[chunk]], indexed[right_idx[chunk]]])

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        norm_products = np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
        return left @ right.T / norm_products >= self.threshold

    def _follow_leaders(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run leader clustering, assigning each vector to the first leader similar to it.

        Returns each vector's leader index and the adjacency matrix of links within bundles.
        """
        is_similar = np.triu(self._close(vectors, vectors), 1)
        leaders = np.arange(len(vectors))
        unassigned = np.ones(len(vectors), bool)
        for candidate in np.flatnonzero(is_similar.any(axis=1)):
            if unassigned[candidate]:
                leaders[is_similar[candidate] & unassigned] = candidate
                unassigned &= ~is_similar[candidate]
        return leaders, (is_similar | is_similar.T) & (leaders[:, None] == leaders)

    def _lane_rows(self, rows: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        unit_vectors = _normalize_vectors(
            _to_scaled_matrix(rows["members"].flatten().field("vector"))
        )
        bundle_idx = np.repeat(np.arange(len(rows)), sizes)
        starts = np.cumsum(sizes) - sizes
        sketches = self.hashing.sketches(unit_vectors)
        hamming_dists = np.bitwise_count(sketches ^ sketches[starts][bundle_idx]).sum(
            axis=1, dtype=np.int32
        )
        by_bucket = self._visits_by_lane(unit_vectors, bundle_idx)
        row_idx = by_bucket["owner"].to_numpy()
        low, high = sketches[starts].view(np.int64).T
        return pa.record_batch(
            {
                "lane": by_bucket["lane"].combine_chunks(),
                "visits": by_bucket["visit_max_list"].combine_chunks(),
                "bundle": rows["bundle"].take(row_idx),
                "low": low[row_idx],
                "high": high[row_idx],
                "slack": np.maximum.reduceat(hamming_dists, starts)[row_idx],
            }
        )

    def _visits_by_lane(
        self, unit_vectors: np.ndarray, bundle_idx: np.ndarray
    ) -> pa.Table:
        """Group visits by bundle and bucket, deduplicated by cell.

        A visit is flagged as indexed if any member of the bundle is indexed in that cell.
        """
        tables = (
            self.hashing.visits(unit_vectors, self.reach, i)
            for i in range(self.hashing.tables)
        )
        buckets, cells = (np.stack(keys, axis=1) for keys in zip(*tables))
        cells = (cells >> 49).astype(np.int16)
        is_indexed = np.arange(cells.shape[2]) < self.hashing.blocks
        visits = pa.table(
            {
                "owner": np.repeat(bundle_idx, cells[0].size),
                "lane": buckets.ravel(),
                "cell": cells.ravel(),
                "visit": (cells << 1 | is_indexed).ravel(),
            }
        )
        by_cell = visits.group_by(["owner", "lane", "cell"], use_threads=False)
        deduplicated = by_cell.aggregate([("visit", "max")])
        by_bucket = deduplicated.group_by(["owner", "lane"], use_threads=False)
        return by_bucket.aggregate([("visit_max", "list")])


def _bundle_rows(
    members: pa.RecordBatch, unit_vectors: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    dim = unit_vectors.shape[1]
    centroids = (np.add.reduceat(unit_vectors, starts) / sizes[:, None]).astype(
        np.float32
    )
    distances = np.linalg.norm(
        unit_vectors - np.repeat(centroids, sizes, axis=0), axis=1
    )
    fields = members.select(["digest", "label", "copies", "links", "vector"])
    return pa.record_batch(
        {
            "width": members["width"].take(starts),
            "centre": pa.ListArray.from_arrays(
                np.arange(len(bounds)) * dim, centroids.ravel()
            ),
            "radius": np.maximum.reduceat(distances, starts),
            "weight": np.add.reduceat(members["copies"].to_numpy(), starts),
            "members": pa.ListArray.from_arrays(bounds, fields.to_struct_array()),
        }
    )


def _deduplicate_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by `digest`, adding the minimum id as `label` and the row count as `copies`."""
    ids = pa.table(
        {"digest": batch["digest"], "id": batch["vec_id"], "row": np.arange(len(batch))}
    )
    by_digest = ids.group_by("digest", use_threads=False).aggregate(
        [("id", "min"), ("row", "min"), ("row", "count")]
    )
    deduplicated = batch.drop_columns("vec_id").take(
        by_digest["row_min"].combine_chunks()
    )
    labelled = deduplicated.append_column("label", by_digest["id_min"].combine_chunks())
    return labelled.append_column("copies", by_digest["row_count"].combine_chunks())


def _group_by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(pc.equal(batch["width"], width))
        for width in batch["width"].unique()
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row so that its squares stay in range.

    The scale factors are powers of two, so the scaling is exact.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
