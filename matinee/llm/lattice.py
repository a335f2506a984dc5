"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice, the densest packing in eight dimensions.

The lattice is randomly shifted, so the collision probability of two vectors depends only on their distance and
mean-centring would have no effect. Vectors that share a common direction are just closer and need a finer hash.
"""

import math
from functools import cache, lru_cache
from itertools import count, product
from typing import NamedTuple

import numpy as np

from matinee.operators.kernels import chunk_row_slices

# The 240 shortest vectors of E8. Each is the offset from a cell to a neighbour that shares a face with it.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(0.5) % 2 == 0]
)
# Candidate scales, given as the typical per-coordinate distance between two projected vectors at the threshold.
SPREADS = (0.15, 0.17, 0.19, 0.21, 0.24)
# The cost of shuffling a vector to one additional cell, measured in pairwise comparisons.
COMPARISONS_PER_CELL_ENTRY = 3000
PROBES, MIN_TABLES = 3, 2
SIMULATED_PAIRS = 4000
# Values quantized to this grid multiply and add exactly, so a vector's cells do not depend on its batch.
GRID = 2.0**20


def nearest_e8_points(x: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each vector along the last axis, using Conway and Sloane's decoder."""
    integer = _nearest_even_sum(x)
    half = _nearest_even_sum(x - 0.5) + 0.5
    use_integer = np.square(x - integer).sum(axis=-1, keepdims=True) <= np.square(
        x - half
    ).sum(axis=-1, keepdims=True)
    return np.where(use_integer, integer, half)


def _nearest_even_sum(x: np.ndarray) -> np.ndarray:
    rounded = np.rint(x)
    error = x - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, error)


class LatticeHash(NamedTuple):
    """Multi-probe LSH with ``tables`` hash tables, each a random projection onto ``blocks`` copies of E8.

    In each table, a vector is assigned to the cell it decodes to and to the ``probes`` nearest neighbouring cells.
    """

    blocks: int
    tables: int
    probes: int
    scale: float
    seed: int = 0

    @classmethod
    @cache
    def sized(
        cls,
        threshold: float,
        recall: float,
        blocks: int = 1,
        spread: float = SPREADS[0],
    ) -> "LatticeHash":
        """Build a hash of the given granularity, with enough tables to reach ``recall`` for pairs at the threshold.

        The per-table collision probability of such a pair is estimated by Monte Carlo simulation.
        """
        candidate = cls(
            blocks, 1, PROBES, spread / math.sqrt(max(2 - 2 * threshold, 1e-4))
        )
        rng = np.random.default_rng(candidate.seed)
        left = rng.uniform(0, 2, (SIMULATED_PAIRS, blocks, 8))
        right = left + rng.normal(0, spread, left.shape)
        multipliers = _build_hash_table(candidate, 0, 1)[2]
        collided = has_common_cell(
            candidate._probe(left, multipliers), candidate._probe(right, multipliers)
        )
        miss_rate = (SIMULATED_PAIRS - collided.sum() + 1) / (SIMULATED_PAIRS + 2)
        return candidate._replace(
            tables=max(MIN_TABLES, math.ceil(math.log(1 - recall, miss_rate)))
        )

    @classmethod
    def plan(
        cls, sample: np.ndarray, n_vectors: int, threshold: float, recall: float
    ) -> "LatticeHash":
        """Choose the cheapest :meth:`sized` hash for ``n_vectors`` distributed like a sample of unit vectors.

        Finer hashes have smaller cells but need more tables. Costs are estimated on the sample after removing
        near-duplicates, since no hash would separate them. All candidates target the same recall.
        """
        deduped = _drop_similar_vectors(sample, threshold)
        costs = {}
        for blocks in count(1):
            for spread in SPREADS:
                lsh = cls.sized(threshold, recall, blocks, spread)
                if lsh.filings >= min(costs.values(), default=math.inf):
                    break
                costs[lsh] = (
                    lsh.filings
                    + n_vectors * lsh.meetings(deduped) / COMPARISONS_PER_CELL_ENTRY
                )
            if spread == SPREADS[0]:
                return min(costs, key=costs.get)

    @property
    def filings(self) -> int:
        """The number of cells each vector is assigned to."""
        return self.tables * (self.probes + 1)

    def meetings(self, unit_vectors: np.ndarray) -> float:
        """Estimate the mean number of collisions per pair of vectors from the cell sizes in the first tables."""
        _, sizes = np.unique(
            self._replace(tables=MIN_TABLES).cells(unit_vectors), return_counts=True
        )
        return (
            self.tables
            / MIN_TABLES
            * (sizes @ (sizes - 1))
            / max(len(unit_vectors) * (len(unit_vectors) - 1), 1)
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys of the unit vectors, indexed by vector, table and probe."""
        quantized, keys = _on_grid(unit_vectors), []
        for table_index in range(self.tables):
            projection, offset, multipliers = _build_hash_table(
                self, table_index, unit_vectors.shape[1]
            )
            projected = (quantized @ projection).reshape(-1, self.blocks, 8) + offset
            keys.append(self._probe(projected, multipliers) + table_index)
        return np.stack(keys, axis=1)

    def _probe(self, projected: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the keys of each vector's own cell and its nearest neighbouring cells.

        Keys are linear in the cell coordinates, so a neighbour's key is the base key plus a constant.
        """
        points = nearest_e8_points(projected)
        base_keys = ((2 * points).astype(np.int64) * multipliers).sum(axis=(1, 2))
        key_deltas = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        probe_scores = np.einsum(
            "nbi,ri->nbr", _on_grid(points - projected), E8_ROOTS, optimize=True
        )
        nearest = np.argpartition(
            probe_scores.reshape(len(base_keys), -1), self.probes, axis=1
        )[:, : self.probes]
        return np.column_stack([base_keys, base_keys[:, None] + key_deltas[nearest]])


def has_common_cell(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each row of ``left`` shares a key with the corresponding row of ``right``."""
    return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))


def _drop_similar_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop unit vectors whose cosine similarity to any earlier vector is at least ``threshold``."""
    row_slices = chunk_row_slices(len(vectors), len(vectors))
    matches = (
        np.tril(vectors[rows] @ vectors[: rows.stop].T >= threshold, rows.start - 1)
        for rows in row_slices
    )
    return vectors[~np.concatenate([chunk.any(axis=1) for chunk in matches])]


def _on_grid(x: np.ndarray) -> np.ndarray:
    return np.rint(x * GRID) / GRID


@lru_cache(maxsize=1024)
def _build_hash_table(
    hashing: LatticeHash, number: int, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the random projection, lattice offset and key multipliers for one hash table."""
    rng = np.random.default_rng([hashing.seed, number])
    shape = (hashing.blocks, 8)
    projection = _on_grid(rng.normal(0, hashing.scale, (dimension, 8 * hashing.blocks)))
    return projection, rng.uniform(0, 2, shape), rng.integers(1, 1 << 62, shape)
