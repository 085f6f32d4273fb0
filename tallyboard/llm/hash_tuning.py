"""Tune the number of LSH hashes, tables and probes to reach a target recall at minimum cost.

More hashes give smaller buckets, but need more probes or tables to find the neighbours. The
trade-off favours more hashes as the row count increases, so the index grows with the dataset.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count
from math import ceil, inf, log2

import numpy as np

from tallyboard.llm import arrays
from tallyboard.llm.stable_hashing import HashTables, normalize_vectors

# Cost of one probe and of shuffling one row for an extra table, measured in inner products.
_PROBE_COST, _SHUFFLE_COST = 30, 500
_GRID_SIZE = 256


@dataclass(frozen=True)
class Sample:
    """Sampled ``queries``, their ground-truth ``neighbours``, and ``others`` drawn from all rows."""

    queries: np.ndarray
    neighbours: list[np.ndarray]
    others: np.ndarray
    n_rows: int
    n_queries: int


@dataclass(frozen=True)
class TuningResult:
    """Tuned tables, their sample ``recall`` and the fraction of rows probed (``visited_share``)."""

    tables: HashTables
    recall: float
    visited_share: float


def tune_hash_tables(
    sample: Sample, min_tables: int, min_bucket_rows: int, recall: float, seed: int
) -> TuningResult:
    """Find the cheapest tables that reach ``recall`` with at least ``min_bucket_rows`` per bucket."""
    if not 0 <= recall <= 1:
        raise ValueError("a recall lies between 0 and 1")
    log2_rows = ceil(log2(sample.n_rows + 1))
    table_counts = [min_tables << step for step in range(log2_rows // 6 + 1)]
    hash_pool = HashTables.draw(
        table_counts[-1], 4 * log2_rows, sample.queries.shape[1], seed
    )
    query_indices = arrays.parent_indices(list(map(len, sample.neighbours)))
    deltas = normalize_vectors(sample.queries)[query_indices] - normalize_vectors(
        np.concatenate(sample.neighbours)
    )
    p90_distance = max(np.quantile(np.linalg.norm(deltas, axis=1), 0.9), 1e-3)

    best_cost, best_tables = inf, None
    # The loop terminates because wide enough slots put every neighbour at most one slot away.
    for step in count():
        width = p90_distance * 1.5 ** (step + 1)
        for lower_bound, cost, tables in _generate_trials(
            sample, hash_pool, width, table_counts, min_bucket_rows, recall
        ):
            if lower_bound > best_cost:
                break
            if cost < best_cost:
                best_cost, best_tables = cost, tables
        if best_tables is not None and step >= 2:
            return _tune_probes(sample, best_tables, recall)


def _generate_trials(
    sample: Sample,
    hash_pool: HashTables,
    width: float,
    table_counts: list[int],
    min_bucket_rows: int,
    recall: float,
) -> Iterator[tuple[float, float, HashTables]]:
    """Yield (lower bound on later costs, best cost, best tables) for increasing hash counts.

    Buckets are probed in order of distance from the query, so the neighbours' bucket distances
    determine the probe radius, and those of the other rows estimate how many rows are scanned.
    """
    query_indices = arrays.parent_indices(list(map(len, sample.neighbours)))
    neighbours = np.concatenate(sample.neighbours)
    neighbour_dists = 0.0
    other_dists = 0.0
    shuffle_cost = _SHUFFLE_COST * sample.n_rows / sample.n_queries
    for hash_index in range(len(hash_pool.shifts)):
        single_hash = hash_pool.part(
            slice(hash_index, hash_index + 1), table_counts[-1], width
        )
        (query_pos,), (neighbour_pos,), (other_pos,) = map(
            single_hash.places, (sample.queries, neighbours, sample.others)
        )
        neighbour_dists += _slot_distances(query_pos[query_indices], neighbour_pos)
        other_dists += _slot_distances(query_pos[:, None, 0], other_pos[None, :, 0])
        if (
            hash_index
            and sample.n_rows * (np.mean(other_dists == 0) + 1 / other_dists.size)
            < min_bucket_rows
        ):
            return
        overheads, costs = [], {}
        for n_tables in table_counts:
            radius_sq = np.quantile(
                neighbour_dists[:, :n_tables].min(axis=1), recall, method="higher"
            )
            if radius_sq < inf:
                probe_cost = _PROBE_COST * _expected_bucket_count(
                    radius_sq, hash_index + 1
                )
                overheads.append(n_tables * (probe_cost + shuffle_cost))
                costs[n_tables] = overheads[-1] + n_tables * sample.n_rows * np.mean(
                    other_dists <= radius_sq
                )
        if not costs:
            return
        n_tables = min(costs, key=costs.get)
        yield min(overheads), costs[n_tables], hash_pool.part(
            slice(hash_index + 1), n_tables, width
        )


def _slot_distances(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each position's squared distance to its target's slot; inf beyond adjacent slots."""
    steps = np.floor(targets) - np.floor(positions)
    offsets = positions % 1
    return np.select(
        [steps == 0, steps == -1, steps == 1], [0, offsets**2, (1 - offsets) ** 2], inf
    )


def _expected_bucket_count(radius_sq: float, n_hashes: int) -> float:
    """Estimate the bucket count within a squared radius by convolving per-hash perturbations."""
    bin_edges = np.append(0, np.arange(_GRID_SIZE) + 0.5) * radius_sq / _GRID_SIZE
    perturbations = 2 * np.diff(np.minimum(np.sqrt(bin_edges), 1))
    perturbations[0] += 1
    bucket_counts = perturbations
    for _ in range(n_hashes - 1):
        bucket_counts = np.convolve(bucket_counts, perturbations)[:_GRID_SIZE]
    return bucket_counts.sum()


def _tune_probes(sample: Sample, tables: HashTables, recall: float) -> TuningResult:
    """Find the minimum probe count whose measured recall on the sample reaches ``recall``."""

    def count_required_probes(
        rows_per_query: list[np.ndarray], probes: int
    ) -> np.ndarray:
        trial = replace(tables, probes=probes)
        required_probes = []
        for query, rows in zip(sample.queries, rows_per_query, strict=True):
            first_hit = np.full(len(rows), inf)
            (sequences,), buckets = trial.probe_sequences(query[None]), trial.buckets(
                rows
            )
            for sequence, row_keys in zip(sequences, buckets.T, strict=True):
                keys, probe_indices = np.unique(sequence, return_index=True)
                positions = np.searchsorted(keys, row_keys) % len(keys)
                first_hit = np.minimum(
                    first_hit,
                    np.where(
                        keys[positions] == row_keys, probe_indices[positions] + 1, inf
                    ),
                )
            required_probes.append(first_hit)
        return np.concatenate(required_probes)

    for step in count():
        required_probes = count_required_probes(sample.neighbours, 64 << 2 * step)
        if (probes := np.quantile(required_probes, recall, method="higher")) < inf:
            is_visited = (
                count_required_probes(
                    [sample.others] * len(sample.queries), int(probes)
                )
                < inf
            )
            tuned_tables = replace(tables, probes=int(probes))
            return TuningResult(
                tuned_tables, np.mean(required_probes <= probes), is_visited.mean()
            )
