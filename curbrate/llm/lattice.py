"""Locality-sensitive hashing of unit vectors into the cells of the E8 lattice."""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

SKETCH_BITS = 128
_TABLES_FACTOR_PER_BLOCK = 4


def _shortest_vectors() -> np.ndarray:
    axes = np.eye(8)
    integer_roots = [
        a * i + b * j
        for i, j in combinations(axes, 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


# The 240 offsets from a lattice point to the points in adjacent Voronoi cells.
NEIGHBOUR_OFFSETS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest points of E8, the union of D8 and D8 + 1/2 (Conway and Sloane, 1982)."""
    d8 = _nearest_d8(points)
    shifted_d8 = _nearest_d8(points - 0.5) + 0.5
    is_d8_nearer = ((points - d8) ** 2).sum(axis=1) <= ((points - shifted_d8) ** 2).sum(
        axis=1
    )
    return np.where(is_d8_nearer[:, None], d8, shifted_d8)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each point; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables that each randomly project a vector onto `blocks` copies of E8.

    A vector is indexed in its nearest cell. Candidates come from that cell and the `probes` cells
    with the closest boundaries. `spread` is the standard deviation, per lattice coordinate, of the
    difference between two vectors at the distance threshold.

    A *lane* is the set of cells that match in all blocks except a given one. A probe changes only
    one block, so it always stays in a lane that contains the vector's own cell.

    The defaults give 99% recall for pairs at the threshold, and nearly 100% for closer pairs.
    """

    tables: int = 12
    blocks: int = 2
    probes: int = 7
    spread: float = 0.224
    seed: int = 0

    @classmethod
    def finer(cls, extra_blocks: int) -> "LatticeHash":
        """Create a hash with finer cells and the default recall, for large datasets.

        Each extra block needs four times as many tables and makes a false collision across all of
        them about 200 times less likely. One extra block pays off from about ten million vectors.
        """
        num_tables = cls.tables * _TABLES_FACTOR_PER_BLOCK**extra_blocks
        return cls(tables=num_tables, blocks=cls.blocks + extra_blocks)

    def cells(self, unit_vectors: np.ndarray, reach: float, table: int) -> np.ndarray:
        """Return the key of the cell each vector is indexed in, for a search radius of `reach`."""
        _, nearest, hash_coeffs = self._decoded(unit_vectors, reach, table)
        return _block_keys(nearest, hash_coeffs).sum(axis=1)

    def visits(
        self, unit_vectors: np.ndarray, reach: float, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lane keys and cell keys to search per vector, as two matrices of equal shape.

        The first `blocks` columns are the vector's own cell in each of its lanes; probes follow.
        """
        points, nearest, hash_coeffs = self._decoded(unit_vectors, reach, table)
        block_keys = _block_keys(nearest, hash_coeffs)
        base_cells = block_keys.sum(axis=1, keepdims=True)
        lanes = base_cells - block_keys + table * self.blocks + np.arange(self.blocks)
        key_deltas = (hash_coeffs @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T).ravel()
        boundary_scores = ((nearest - points) @ NEIGHBOUR_OFFSETS.T).reshape(
            len(unit_vectors), -1
        )
        probe_indices = np.argpartition(boundary_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        probed_lanes = np.take_along_axis(
            lanes, probe_indices // len(NEIGHBOUR_OFFSETS), axis=1
        )
        cells = np.hstack(
            [
                base_cells.repeat(self.blocks, axis=1),
                base_cells + key_deltas[probe_indices],
            ]
        )
        return np.hstack([lanes, probed_lanes]), cells

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash over `SKETCH_BITS` random hyperplanes, as two uint64s."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1], self.tables])
        sign_bits = (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], SKETCH_BITS)) > 0
        )
        return np.packbits(sign_bits, axis=1).view(np.uint64)

    def _decoded(
        self, unit_vectors: np.ndarray, reach: float, table: int
    ) -> tuple[np.ndarray, ...]:
        """Return per-block projections, their nearest lattice points and the hash coefficients."""
        dim = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dim, table])
        padded_dim = max(dim, 8 * self.blocks)
        projection = np.linalg.qr(rng.standard_normal((padded_dim, 8 * self.blocks)))[
            0
        ][:dim]
        shift = rng.uniform(0, 2, 8 * self.blocks)
        points = (
            unit_vectors @ projection * (padded_dim**0.5 * self.spread / reach) + shift
        ).reshape(-1, 8)
        return (
            points,
            nearest_e8(points),
            rng.integers(-(2**63), 2**63, (self.blocks, 8)),
        )


def _block_keys(nearest: np.ndarray, hash_coeffs: np.ndarray) -> np.ndarray:
    """Hash each block's doubled coordinates linearly, so a neighbour's key takes one addition."""
    return (
        (2 * nearest).astype(np.int64).reshape(-1, *hash_coeffs.shape) * hash_coeffs
    ).sum(axis=2)
