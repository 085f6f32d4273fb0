"""Test nearest-neighbour search against brute force."""

from dataclasses import replace
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import neighbours
from tallyboard.llm.hash_tuning import Sample, tune_hash_tables
from tallyboard.llm.neighbours import IndexConfig, nearest_neighbours
from tallyboard.llm.queries import read_table, similar_embeddings
from tallyboard.llm.stable_hashing import HashTables
from tests.support.compare import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list[tuple], vectors: np.ndarray, k: int = 20) -> float:
    """Return recall@k with every 20th vector as a query, asserting correct ranks and scores."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(ids) == [n for n in nearest if n in ids]
        assert actual_scores == pytest.approx(scores[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(nearest[:k]))
    return hits / len(results)


def test_buckets_are_probed_nearest_first():
    tables = replace(HashTables.draw(1, 4, 3, seed=1), probes=30)
    query = np.array([[0.6, 0.0, 0.8]])
    projections = tables.directions[:, 0, :3] @ query[0] + tables.shifts[:, 0]

    def distance(perturbation: tuple) -> float:
        return np.square(
            np.choose(
                np.add(perturbation, 1), [projections % 1, 0, 1 - projections % 1]
            )
        ).sum()

    slots = (
        np.floor(projections) + sorted(product((-1, 0, 1), repeat=4), key=distance)[:30]
    )
    expected = (slots.astype(int) @ tables.multipliers[:, 0]).astype(np.int32)
    assert tables.probe_sequences(query)[0, 0].tolist() == expected.tolist()
    assert expected[0] == tables.buckets(query)[0, 0]


def test_per_table_buckets_and_probes_match_combined_tables():
    tables = replace(HashTables.draw(3, 4, 5, seed=1), probes=7)
    vectors = np.random.default_rng(0).normal(size=(11, 5))
    for get_keys in (HashTables.buckets, HashTables.probe_sequences):
        per_table_keys = np.hstack(
            [get_keys(table, vectors) for table in tables.one_by_one()]
        )
        assert np.array_equal(per_table_keys, get_keys(tables, vectors))


def test_ties_at_rank_k_are_resolved_across_hash_tables(spark):
    vectors = np.random.default_rng(3).choice([-1.0, 1.0], (400, 12))
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    full_recall_index = IndexConfig(recall=1, bucket_rows=16)
    assert (
        compute_recall(
            collect_sorted_tuples(
                nearest_neighbours(queries, embeddings, index=full_recall_index)
            ),
            vectors,
        )
        == 1
    )


@pytest.mark.parametrize(
    "index", [IndexConfig(), IndexConfig(cell_rows=400, sample_queries=60)]
)
def test_recall_with_unequal_norms_and_many_duplicates(spark, index):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result = nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, index=index
    )
    assert compute_recall(collect_sorted_tuples(result), vectors) >= 0.9


def test_search_of_clustered_vectors_stays_selective_with_norm_outlier(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 24))[rng.integers(0, 200, 8000)]
    vectors += 0.15 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 100
    passes, original_search = [], neighbours._search

    def search_spy(rows, n_rows, k, cell_rows, queries, table, previous_results):
        passes.append((n_rows, table))
        return original_search(
            rows, n_rows, k, cell_rows, queries, table, previous_results
        )

    monkeypatch.setattr(neighbours, "_search", search_spy)
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result = nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)
    assert compute_recall(collect_sorted_tuples(result), vectors) >= 0.9
    _, (n_outliers, _), *lsh_passes = passes
    visited = np.zeros((400, 8000), dtype=bool)
    for _, table in lsh_passes:
        buckets = table.buckets(vectors)[:, 0]
        visited |= [
            np.isin(buckets, probed) for probed in table.probe_sequences(vectors[::20])
        ]
    assert n_outliers == 1 and visited.mean() < 0.1


def test_tuning_adds_hashes_and_tables_and_lowers_scan_fraction_as_rows_grow():
    vectors = np.random.default_rng(5).normal(size=(20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = [vectors[np.argsort(-vectors @ query)[1:11]] for query in vectors[:16]]
    small, large = (
        tune_hash_tables(
            Sample(vectors[:16], nearest, vectors[-512:], n_rows, n_rows // 20),
            2,
            64,
            0.9,
            0,
        )
        for n_rows in (10**4, 10**7)
    )
    assert np.less(small.tables.shifts.shape, large.tables.shifts.shape).all()
    assert (
        min(small.recall, large.recall) >= 0.9
        and large.visited_share < small.visited_share / 2
    )


def test_falls_back_to_exact_search_when_probes_find_too_few_candidates(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 8))
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    low_recall_index = IndexConfig(tables=1, recall=0, bucket_rows=1)
    assert (
        compute_recall(
            collect_sorted_tuples(
                nearest_neighbours(queries, embeddings, 60, low_recall_index)
            ),
            vectors,
            60,
        )
        == 1
    )


def test_handles_invalid_vectors_ties_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (1, [-1.0, 1.0])]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    embeddings = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"id": F.lit(1), "score": F.lit(1)}
    )
    queries = embeddings.filter("vec_id = 0 OR vec_id >= 10")
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert collect_sorted_tuples(nearest_neighbours(queries, embeddings)) == expected
    assert (
        collect_sorted_tuples(nearest_neighbours(queries, embeddings, exact=True))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result = nearest_neighbours(embeddings, embeddings)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.count() == 0
    )


def test_recall_on_sample_embeddings(spark, medium):
    rows = collect_sorted_tuples(
        read_table(spark, medium, "embeddings")["vec_id", "embedding"]
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(
            collect_sorted_tuples(similar_embeddings(spark, medium)), vectors
        )
        >= 0.9
    )
