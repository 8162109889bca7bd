"""Locality-sensitive hashing with the E8 lattice (Jégou, Amsaleg, Schmid and Gros, 2008).

E8 is the best known lattice quantizer in eight dimensions, so it separates nearby points less often than a grid.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest vectors of E8, which are the offsets to neighbouring cells.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each eight-dimensional point on the last axis (Conway and Sloane, 1982)."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that maps each unit vector to several cells, so that similar vectors are likely to share one.

    Attributes:
        tables: Number of hash tables with independent random projections. More tables increase recall.
        blocks: Number of E8 lattices per table, with eight projections each. More blocks reduce cell occupancy,
            which larger corpora need, but require more tables.
        probes: Number of nearest neighbouring cells to probe per table, in addition to the vector's own cell.
        width: Cell width, in standard deviations of a projection.
        seed: Random seed for the projections.
    """

    tables: int = 8
    blocks: int = 2
    probes: int = 2
    width: float = 2.3
    seed: int = 0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of each row's own and probed cells in all tables. Rows must be unit vectors."""
        projections, shifts, multipliers, table_salts, root_offsets = (
            _generate_hash_parameters(self, vectors.shape[1])
        )
        points = (vectors @ projections).reshape(
            len(vectors), self.tables, self.blocks, 8
        ) / self.width + shifts
        nearest = nearest_points(points)
        # A cell ID is linear in its lattice point, so moving along a root adds a constant offset.
        base_cells = ((2 * nearest).astype(np.int64) * multipliers).sum(axis=(2, 3))[
            ..., None
        ] + table_salts
        probe_scores = ((nearest - points).reshape(-1, 8) @ ROOTS.T).reshape(
            len(vectors), self.tables, -1
        )
        cells = [base_cells]
        for _ in range(self.probes):
            root_index = probe_scores.argmin(axis=2, keepdims=True)
            np.put_along_axis(probe_scores, root_index, np.inf, axis=2)
            cells.append(
                base_cells + np.take_along_axis(root_offsets, root_index, axis=2)
            )
        return np.concatenate(cells, axis=2).reshape(len(vectors), -1)

    def recall(self, cosine: float, dimension: int = 64, trials: int = 2000) -> float:
        """Estimate recall as the fraction of random pairs at this cosine that share a cell. Useful for tuning."""
        left, noise = np.random.default_rng(0).normal(size=(2, trials, dimension))
        left = unit_vectors(left)
        orthogonal = unit_vectors(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + np.sqrt(1 - cosine**2) * orthogonal
        return float(
            (self.cells(left)[:, :, None] == self.cells(right)[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in double precision, scaling them first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round all coordinates; if their sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(errors < 0, -1, 1)


@lru_cache(maxsize=8)
def _generate_hash_parameters(
    hashing: LatticeHash, dimension: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng([hashing.seed, dimension])
    shape = (hashing.tables, hashing.blocks, 8)
    projections = rng.normal(size=(dimension, np.prod(shape)))
    shifts = rng.uniform(0, 2, shape)
    multipliers = rng.integers(-(2**63), 2**63, shape)
    table_salts = rng.integers(-(2**63), 2**63, (hashing.tables, 1))
    root_offsets = (multipliers @ (2 * ROOTS.T).astype(np.int64)).reshape(
        1, hashing.tables, -1
    )
    return projections, shifts, multipliers, table_salts, root_offsets
