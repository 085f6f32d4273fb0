"""Maximum inner product search using a distributed multi-probe hash index.

Each hash table's buckets are partitioned into *cells* of bounded size. A row is assigned to one
cell per table, and a query to every cell containing a bucket it probes. Candidates are ranked
exactly within each cell, and Spark merges the per-cell top k. Skewed cells are salted on both the
row and query sides, so no candidate is dropped.

Tables are searched sequentially, so only one shuffle of the rows is on disk at a time. Each query
carries a score threshold (``floor``), the minimum score that can still enter its top k. Rows are
searched in norm *bands*, largest norm first (Yan et al., 2018), and a query skips the bands whose
norms are too small to reach its threshold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.hash_tuning import Sample, tune_hash_tables
from tallyboard.llm.stable_hashing import HashTables
from tallyboard.operators.joins import lookup
from tallyboard.sources.scratch import materialize, materialize_and_release

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_PROBES_PER_BATCH = 1 << 18
_SAMPLE_ROWS = 512
_SCORES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building the hash index.

    The index has at least ``tables`` tables. The numbers of tables, hashes and probes are tuned to
    reach ``recall`` on up to ``sample_queries`` queries, whose true neighbours are found by brute
    force. A bucket should hold at least ``bucket_rows`` rows, so a band of at most that size uses a
    single bucket. A task holds about ``cell_rows`` rows and an eighth as many queries.
    """

    tables: int = 2
    recall: float = 0.96
    sample_queries: int = 128
    bucket_rows: int = 64
    cell_rows: int = 32_768
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    index: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exact: bool = False,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
    double precision. Ties go to the smaller id, and rows with the query's own id are excluded.
    Queries with fewer than ``k`` matches fall back to brute force, and ``exact`` uses brute force
    for all queries. The tuning result is logged, as a warning if the index prunes few rows.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Shorter vectors are zero-padded. Matches are deduplicated by id, keeping
    the highest score.
    """
    queries = materialize(_select_valid_vectors(queries, id_column, vector_column))
    rows = materialize_and_release(
        _drop_excess_duplicates(
            _select_valid_vectors(rows, id_column, vector_column), k
        )
    )
    bands = _compute_norm_bands(rows)
    n_queries, max_query_dims = queries.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    matches = _select_top_k(
        rows.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0), k
    )
    if not bands or not n_queries:
        return matches
    n_rows = sum(band.n_rows for band in bands)
    search = partial(_search, rows, n_rows, k, index.cell_rows)
    single_bucket = HashTables.draw(
        1, 0, max(max_query_dims, *(b.widest for b in bands)), index.seed
    )
    if exact:
        return search(queries, single_bucket, matches)

    sample = materialize(
        queries.orderBy(F.xxhash64("id", "vector")).limit(index.sample_queries)
    )
    ground_truth = materialize_and_release(search(sample, single_bucket, matches))
    tables = _tune(sample, ground_truth, rows, n_rows, n_queries, single_bucket, index)
    active_queries = queries
    for band in bands:
        if band is not bands[0]:
            active_queries = materialize(
                _prune_queries(active_queries, matches, k, band.longest)
            )
            if active_queries.isEmpty():
                break
        band_rows = rows.filter(F.col("log_norm").between(band.shortest, band.longest))
        for table in (
            tables if band.n_rows > index.bucket_rows else single_bucket
        ).one_by_one():
            matches = _search(
                band_rows,
                band.n_rows,
                k,
                index.cell_rows,
                active_queries,
                table,
                matches,
            )
            matches = materialize_and_release(matches)
    complete_ids = matches.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    incomplete_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if n_incomplete := incomplete_queries.count():
        logger.warning(
            "%d queries found too few rows, and are compared with all", n_incomplete
        )
        return search(incomplete_queries, single_bucket, matches)
    return matches


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = vectors_df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    # Scaling by the largest component keeps the sum of squares within the range of a double.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    sum_squares = F.expr(
        "aggregate(vector, 0d, (total, x) -> total + (x / largest) * (x / largest))"
    )
    log_norm = F.log2("largest") + F.log2(sum_squares) / 2
    return valid_df.withColumn("largest", max_abs).select(
        "id", "vector", log_norm.alias("log_norm")
    )


def _compute_norm_bands(rows: DataFrame) -> list[Row]:
    """Return the norm bands, largest first. They span factors of 2, 4, 16, ..., so few exist."""
    log_norm_gap = rows.agg(F.max("log_norm")).scalar() - F.col("log_norm")
    banded = rows.withColumn("number", F.floor(F.log2(1 + log_norm_gap)))
    bands = banded.groupBy("number").agg(
        F.count("*").alias("n_rows"),
        F.min("log_norm").alias("shortest"),
        F.max("log_norm").alias("longest"),
        F.max(F.size("vector")).alias("widest"),
    )
    return sorted(bands.collect())


def _with_score_thresholds(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    thresholds = matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    return lookup(queries, thresholds, ["id"], "left")


def _prune_queries(
    queries: DataFrame, matches: DataFrame, k: int, max_log_norm: float
) -> DataFrame:
    """Drop queries whose threshold is unreachable at ``max_log_norm``, allowing for rounding."""
    can_prune = F.log2("floor") > F.col("log_norm") + max_log_norm + 1e-9
    return (
        _with_score_thresholds(queries, matches, k)
        .filter(~can_prune.eqNullSafe(True))
        .drop("floor")
    )


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector: ``k`` results plus the query itself.

    Each task trims its own duplicates before the shuffle, so they cannot skew a bucket.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _tune(
    sample: DataFrame,
    ground_truth: DataFrame,
    rows: DataFrame,
    n_rows: int,
    n_queries: int,
    single_bucket: HashTables,
    index: IndexConfig,
) -> HashTables:
    """Collect sampled queries, their true neighbours and background rows to tune the tables."""
    pairs = F.broadcast(ground_truth.select("query_id", F.col("vec_id").alias("id")))
    neighbours = (
        rows.join(pairs, "id")
        .groupBy("query_id", "id")
        .agg(F.max("vector").alias("vector"))
        .toArrow()
        .sort_by([("query_id", "ascending"), ("id", "ascending")])
    )
    if not len(neighbours):
        return single_bucket
    queries, query_ids = (
        sample.toArrow().sort_by("id"),
        neighbours["query_id"].to_numpy(),
    )
    offsets = arrays.run_offsets(query_ids)
    queries = queries.take(
        np.searchsorted(queries["id"].to_numpy(), query_ids[offsets[:-1]])
    )
    background = rows.orderBy(F.xxhash64("vector", "id")).limit(_SAMPLE_ROWS).toArrow()
    queries, neighbour_vectors, background = (
        _to_matrix(table["vector"], single_bucket.dimensions)
        for table in (queries, neighbours, background)
    )
    tuning_sample = Sample(
        queries,
        np.split(neighbour_vectors, offsets[1:-1]),
        background,
        n_rows,
        n_queries,
    )
    tuning = tune_hash_tables(
        tuning_sample, index.tables, index.bucket_rows, index.recall, index.seed
    )
    logger.log(
        logging.WARNING if tuning.visited_share > 0.5 else logging.INFO,
        "%d hashes in %d tables, with %d probes each, reach a recall of %.3f by visiting %.1f%% of "
        "the rows",
        *tuning.tables.shifts.shape,
        tuning.tables.probes,
        tuning.recall,
        100 * tuning.visited_share,
    )
    return tuning.tables


def _search(
    rows: DataFrame,
    n_rows: int,
    k: int,
    cell_rows: int,
    queries: DataFrame,
    table: HashTables,
    earlier: DataFrame,
) -> DataFrame:
    """Search one hash table, merge with the ``earlier`` matches and keep each query's top ``k``."""
    cells = math.ceil(2 * n_rows / cell_rows)

    def assign_cells(df: DataFrame, probing: bool) -> DataFrame:
        schema = f"cell long, buckets array<int>, {df.schema.toDDL()}"
        return frames.map_batches(
            df, partial(_assign_to_cells, table, cells, probing), schema
        )

    def count_splits(df: DataFrame, max_rows: int, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / max_rows).alias(output_column)
        )

    row_cells = assign_cells(rows.drop("log_norm"), probing=False)
    query_cells = assign_cells(
        _with_score_thresholds(queries, earlier, k).drop("log_norm"), probing=True
    )
    split_counts = materialize(
        count_splits(row_cells, cell_rows, "slices").join(
            count_splits(query_cells, cell_rows / 8, "blocks"), "cell"
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup(df, split_counts, ["cell"])
            .withColumn(salt_column, F.pmod(F.xxhash64("id"), salt_column))
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
        )

    def rank_candidates(candidates: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _CandidateRanker(candidates, cell_queries, table.dimensions, k).best()

    keys = "cell", "slices", "blocks"
    left = salt_and_replicate(row_cells, "slices", "blocks")
    right = salt_and_replicate(query_cells, "blocks", "slices")
    matches = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(rank_candidates, _MATCHES_SCHEMA)
    )
    return _select_top_k(matches.union(earlier.drop("rank")), k)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < arrays.list_lengths(vectors)[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _assign_to_cells(
    tables: HashTables, cells: int, probing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Emit each vector once per cell it hashes to or probes, with its buckets in that cell."""
    chunk_size = _PROBES_PER_BATCH // (tables.probes + tables.dimensions) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            vectors = _to_matrix(chunk["vector"], tables.dimensions)
            keys = np.atleast_3d(
                (tables.probe_sequences if probing else tables.buckets)(vectors)
            )
            list_ids = np.arange(keys.shape[0] * keys.shape[1]).reshape(
                *keys.shape[:2], 1
            )
            group_keys = (list_ids * cells + (keys >> 8) % cells).ravel()
            order, offsets = arrays.group_by_key(group_keys)
            row_indices, cell_ids = np.divmod(
                group_keys[order[offsets[:-1]]], keys.shape[1] * cells
            )
            buckets = arrays.make_list_array(np.diff(offsets), keys.ravel()[order])
            input_columns = {
                name: chunk[name].take(row_indices) for name in chunk.column_names
            }
            yield {"cell": cell_ids, "buckets": buckets} | input_columns


class _CandidateRanker:
    """Selects each query's top-k candidates from the rows in the buckets it probes."""

    def __init__(
        self, candidates: pa.Table, queries: pa.Table, dimensions: int, k: int
    ):
        buckets = candidates["buckets"].combine_chunks().flatten().to_numpy()
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._row_ids = candidates["id"].to_numpy()[order]
        self._rows = _to_matrix(candidates["vector"].take(order), dimensions)
        self._query_ids = queries["id"].to_numpy()
        self._probed = queries["buckets"].combine_chunks()
        self._queries = _to_matrix(queries["vector"], dimensions)
        self._k = k
        # The slack bounds the rounding difference between a matrix product and the final score.
        max_abs = np.abs(self._rows).max(initial=0)
        self._slack = 1e-15 * dimensions * max_abs * np.abs(self._queries).sum(axis=1)
        self._floors = queries["floor"].fill_null(-np.inf).to_numpy() - self._slack
        self._kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def best(self) -> pa.Table:
        """Return up to ``k`` top-scoring matches per query."""
        pending, n_pending = [], 0
        for query_indices, start, stop in self._visits():
            scores = self._queries[query_indices] @ self._rows[start:stop].T
            query_hits, row_hits = np.nonzero(
                scores >= self._floors[query_indices, None]
            )
            pending.append((query_indices[query_hits], start + row_hits))
            n_pending += len(query_hits)
            if n_pending > self._k * len(self._queries):
                self._rerank(pending)
                pending, n_pending = [], 0
        if pending:
            self._rerank(pending)
        queries, ids, scores = self._kept
        return pa.table(
            {"query_id": self._query_ids[queries], "vec_id": ids, "score": scores}
        )

    def _visits(self) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield ``(query_indices, start, stop)`` for each bounded row range of a probed bucket."""
        probed = self._probed.flatten().to_numpy()
        order, offsets = arrays.group_by_key(probed.view(np.uint32))
        query_indices = arrays.parent_indices(arrays.list_lengths(self._probed))[order]
        keys = probed[order[offsets[:-1]]]
        starts, stops = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        for bucket in np.flatnonzero(starts < stops):
            bucket_queries = query_indices[offsets[bucket] : offsets[bucket + 1]]
            chunk_size = _SCORES_PER_BATCH // len(bucket_queries) + 1
            for start in range(starts[bucket], stops[bucket], chunk_size):
                yield bucket_queries, start, min(start + chunk_size, stops[bucket])

    def _rerank(self, pending: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Score pending candidates exactly, then update each query's top ``k`` and threshold."""
        queries, rows = map(np.concatenate, zip(*pending, strict=True))
        not_self_match = self._query_ids[queries] != self._row_ids[rows]
        queries, rows = queries[not_self_match], rows[not_self_match]
        scores, chunk_size = (
            np.empty(len(rows)),
            _SCORES_PER_BATCH // 4 // self._rows.shape[1] + 1,
        )
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = (
                self._queries[queries[chunk]] * self._rows[rows[chunk]]
            ).sum(axis=1)

        new_matches = queries, self._row_ids[rows], scores
        columns = [
            np.concatenate(pair) for pair in zip(self._kept, new_matches, strict=True)
        ]
        table = pa.table(columns, ["query", "id", "score"])
        table = table.group_by(["query", "id"], use_threads=False).aggregate(
            [("score", "max")]
        )
        sort_keys = [
            ("query", "ascending"),
            ("score_max", "descending"),
            ("id", "ascending"),
        ]
        queries, ids, scores = (
            column.to_numpy() for column in table.sort_by(sort_keys).columns
        )
        ranks = arrays.concat_ranges(1, np.diff(arrays.run_offsets(queries)))
        is_kth = ranks == self._k
        self._floors[queries[is_kth]] = scores[is_kth] - self._slack[queries[is_kth]]
        self._kept = tuple(
            column[ranks <= self._k] for column in (queries, ids, scores)
        )
