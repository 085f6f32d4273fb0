"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Vectors are normalized before hashing, so one vector's norm never affects another's bucket. Each
hash is a Gaussian projection quantized into slots (Datar et al., 2004), and a bucket combines one
slot from each hash in a table. A query also probes adjacent buckets, starting with those most
likely to contain a neighbour (Lv et al., 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class HashTables:
    """Hash functions for a set of LSH tables. A query searches ``probes`` buckets per table."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int = 1

    @classmethod
    def draw(cls, n_tables: int, n_hashes: int, dimensions: int, seed: int) -> Self:
        """Sample random tables with slot width 1. A table with no hashes has a single bucket."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(n_hashes, n_tables, dimensions)),
            rng.random((n_hashes, n_tables)),
            rng.integers(-(2**31), 2**31, (n_hashes, n_tables), dtype=np.int32),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[2]

    def one_by_one(self) -> Iterator[Self]:
        """Yield each table as a separate single-table instance."""
        for table_index in range(self.shifts.shape[1]):
            params = (
                param[:, [table_index]]
                for param in (self.directions, self.shifts, self.multipliers)
            )
            yield type(self)(*params, self.probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(self.places(vectors))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, lowest cost first.

        Perturbing a hash by one slot costs the squared distance to that slot's boundary. Pruning
        to the lowest total costs after each hash gives the exact best perturbations overall.
        """
        projections = self.places(queries)
        keys = self._keys(projections)[..., None]
        costs = np.zeros(keys.shape, dtype=np.float32)
        for offset, multiplier in zip(
            (projections % 1).astype(np.float32), self.multipliers, strict=True
        ):
            offset = offset[..., None]
            multiplier = multiplier[:, None]
            costs = np.concatenate(
                (costs, costs + offset**2, costs + (1 - offset) ** 2), axis=2
            )
            keys = np.concatenate((keys, keys - multiplier, keys + multiplier), axis=2)
            # Positive floats sort like their bit patterns, so pack cost and key into one int64.
            packed = np.sort(
                costs.view(np.int32).astype(np.int64) << 32 | keys.view(np.uint32)
            )
            packed = packed[..., : self.probes]
            costs = (packed >> 32).astype(np.int32).view(np.float32)
            keys = packed.astype(np.int32)
        return keys

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Return the shifted projections in slot units, with shape (hashes, vectors, tables)."""
        return (
            normalize_vectors(vectors) @ self.directions.transpose(0, 2, 1)
            + self.shifts[:, None]
        )

    def part(self, hash_slice: slice, n_tables: int, width: float) -> Self:
        """Select hashes from the first ``n_tables`` tables and scale their slots by ``width``."""
        params = (self.directions, self.shifts, self.multipliers)
        directions, *other_params = (param[hash_slice, :n_tables] for param in params)
        return type(self)(directions / width, *other_params)

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        slots = np.floor(projections).astype(np.int32)
        return (slots * self.multipliers[:, None]).sum(axis=0, dtype=np.int32)
