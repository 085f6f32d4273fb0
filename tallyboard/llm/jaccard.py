"""Near-duplicate detection using an exact Jaccard self-join of word shingles.

1. Identical sets are deduplicated, and each set is sorted rarest token first (``shingle_sets``).
2. Sets with the same blocking token (``home``) are partitioned into *cells* of bounded size.
3. Two cells form a *tile* if their sets pass the prefix and positional filters. In a dense group,
   where all sets pass, a tile includes only those whose signatures also match (``crowds``).
4. A task filters a tile's pairs under several global token orders and verifies the remaining
   candidates (``order_filters``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import frames
from tallyboard.llm.crowds import find_dense_group
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.order_filters import SetBlock
from tallyboard.llm.shingle_sets import ShingleSets, build_shingle_sets
from tallyboard.operators.components import connected_components
from tallyboard.operators.joins import lookup, union_all
from tallyboard.sources.scratch import materialize, materialize_and_release

_SET_STRUCT_EXPR = "struct(set_id, size, tokens, prefix)"
# A set counts as at least this many tokens, which also bounds the number of sets in a cell.
_MIN_WEIGHT = 512
# Dense group members share this precluster key, so the prefix join does not pair them.
_DENSE_GROUP_KEY = b"crowd"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching near-duplicate documents.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's set holds its
    distinct shingles of ``words`` words, or its whole word sequence if it has fewer. Two documents
    match if the Jaccard similarity of their sets is at least ``threshold``. A document with null
    text or no words has an empty set and matches nothing.

    ``bucket_tokens`` is roughly how many tokens a task counts at once, and ``cell_tokens`` how many
    a cell holds. If more than ``crowd`` sets share a prefix token, they are filtered by signature
    before pairing. These three settings only affect performance, not the result.
    """

    words: int = 5
    threshold: float = 0.8
    bucket_tokens: int = 1 << 20
    cell_tokens: int = 1 << 17
    crowd: int = 128

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, or null if all of its ids
    are null. Rows are compared by text, even if their ids are duplicated or null.
    """
    groups = _groups(
        _shingle_documents(documents, similarity, id_column, text_column), similarity
    )
    return groups.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) from each group of near duplicates.

    Documents without words belong to no group and are kept. Rows with the same id and text are
    deduplicated.
    """
    groups = _groups(
        _shingle_documents(documents, similarity, id_column, text_column), similarity
    )
    duplicate_keys = groups.filter(
        "doc != first.doc OR variant != first.variant"
    ).select("doc", "variant")
    keyed_documents = documents.select(
        *frames.document_key(id_column, text_column),
        F.struct("*").alias("row"),
        frames.row_hash(documents).alias("tie"),
    )
    return (
        keyed_documents.join(
            materialize(duplicate_keys), ["doc", "variant"], "left_anti"
        )
        .groupBy("doc", "variant")
        .agg(F.min_by("row", "tie").alias("row"))
        .select("row.*")
    )


def similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's class membership.

    Documents with identical sets form a class, identified by its minimum id. Pairs have
    ``left_id``, ``right_id`` and ``jaccard``; the membership has the id and ``class_id``. Near
    duplicates can produce a quadratic number of pairs, so prefer ``near_duplicate_groups`` if only
    the groups are needed.
    """
    sets = _shingle_documents(documents, similarity, id_column, text_column)
    empty_preclusters = sets.joinable.selectExpr("set_id", "set_id AS clan").limit(0)
    edges = _compute_edges(
        _tiles(sets.joinable, empty_preclusters, similarity), similarity, spanning=False
    )
    classes = sets.members.groupBy("set_id").agg(F.min("id").alias("class_id"))
    for side in ("a", "b"):
        edges = lookup(edges, classes.toDF(side, f"{side}_id"), [side])
    sorted_ids = F.array_sort(F.array("a_id", "b_id"))
    membership = lookup(sets.members, classes, ["set_id"], "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")
    )
    return (
        edges.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        membership,
    )


def _shingle_documents(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> ShingleSets:
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        *frames.document_key(id_column, text_column),
        F.col(text_column).cast("string").alias("text"),
    )
    return build_shingle_sets(
        texts, similarity.words, similarity.fraction, similarity.bucket_tokens
    )


def _groups(sets: ShingleSets, similarity: SimilarityConfig) -> DataFrame:
    """Label each member with the ``first`` member of its connected component."""
    preclusters = materialize(_find_preclusters(sets.joinable, similarity))
    tile_edges = _compute_edges(
        _tiles(sets.joinable, preclusters, similarity), similarity, spanning=True
    )
    edges = materialize_and_release(tile_edges.select("a", "b").union(preclusters))
    components = connected_components(edges).toDF("set_id", "component")
    labelled = materialize(
        lookup(sets.members, components, ["set_id"], "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .drop("set_id")
    )
    member = F.struct("doc", "variant", "id")
    first_members = labelled.groupBy("component").agg(F.min(member).alias("first"))
    grouped = lookup(labelled, first_members, ["component"], "left")
    return grouped.withColumn("first", F.coalesce("first", member))


def _find_preclusters(joinable: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Precluster each ``home`` group too large for one cell around its most typical set.

    The sets that match this representative form a *precluster* (the ``clan`` column), and
    preclusters whose representatives match are merged. Members are already connected, so they need
    not be compared with each other. This keeps the work linear when much of the corpus consists of
    near duplicates of one text.
    """
    skewed_sets = _assign_cells(joinable, similarity).filter("slices > 1")
    representative = F.min_by(F.expr(_SET_STRUCT_EXPR), F.struct("rarer", "set_id"))
    representatives = materialize(
        skewed_sets.groupBy("home").agg(F.array(representative).alias("others"))
    )
    # A representative probes the groups keyed by its prefix tokens. Its full set is joined back
    # only after the semi join has found those groups.
    prefix_expr = "explode(slice(others[0].tokens, 1, others[0].prefix)) AS home"
    probes = lookup(
        representatives.selectExpr("home AS own_home", prefix_expr),
        representatives,
        ["home"],
        "left_semi",
    )
    probes = lookup(
        probes, representatives.toDF("own_home", "sets"), ["own_home"]
    ).drop("own_home")
    cells = skewed_sets.groupBy("home", "cell").agg(
        F.collect_list(F.expr(_SET_STRUCT_EXPR)).alias("sets")
    )
    tiles = lookup(
        cells.select(probes.columns).union(probes), representatives, ["home"]
    )
    edges = materialize(_compute_edges(tiles, similarity, spanning=False))

    representative_ids = representatives.selectExpr("others[0].set_id AS a")
    neighbours = lookup(edges, representative_ids, ["a"], "left_semi").selectExpr(
        "stack(2, a, b, b, a) AS (b, kin)"
    )
    min_neighbours = neighbours.groupBy("b").agg(F.min("kin").alias("clan"))
    return (
        lookup(edges, min_neighbours, ["b"])
        .groupBy("a")
        .agg(F.min("clan"))
        .toDF("set_id", "clan")
    )


def _assign_cells(
    sets: DataFrame, similarity: SimilarityConfig, clans: DataFrame | None = None
) -> DataFrame:
    """Assign each set a ``cell`` and a ``side``: its precluster id, falling back to its cell id."""
    if clans is None:
        sets = sets.withColumn("clan", F.lit(None).cast("binary"))
    else:
        sets = lookup(sets, clans, ["set_id"], "left")
    sets = sets.withColumn("family", F.xxhash64("home", "clan"))
    weight = F.sum(F.greatest(F.size("tokens"), F.lit(_MIN_WEIGHT)))
    n_cells = F.least(F.ceil(weight / similarity.cell_tokens), F.count("*"))
    cell_counts = sets.groupBy("family").agg(n_cells.alias("slices"))
    cell = F.xxhash64("family", F.pmod(F.xxhash64("set_id"), "slices"))
    return lookup(
        sets, cell_counts.filter("slices > 1"), ["family"], "left"
    ).withColumns({"cell": cell, "side": F.coalesce(F.hex("clan"), F.hex(cell))})


def _tiles(
    joinable: DataFrame, clans: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles of ``sets`` to compare with ``others``, or with each other if that is null."""
    large_preclusters = (
        clans.groupBy("clan").count().filter(F.col("count") > similarity.crowd)
    )
    remaining_sets = joinable.join(
        lookup(clans, large_preclusters, ["clan"], "left_semi"), "set_id", "left_anti"
    )
    dense_group = find_dense_group(
        remaining_sets, similarity.fraction, similarity.crowd
    )
    if dense_group is None:
        return _cell_tiles(
            materialize(_assign_cells(joinable, similarity, clans)), similarity
        )
    dense_members = dense_group.members.withColumn("clan", F.lit(_DENSE_GROUP_KEY))
    clans = clans.join(dense_group.members, "set_id", "left_anti").union(dense_members)
    cells = materialize(_assign_cells(joinable, similarity, clans))
    return union_all(
        [
            _cell_tiles(cells, similarity),
            _candidate_tiles(cells, dense_group.candidates),
        ]
    )


def _candidate_tiles(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build a tile per cell pair, with only the sets that have a candidate in the other cell."""
    for side in ("a", "b"):
        candidates = lookup(
            candidates, cells["set_id", "cell"].toDF(side, f"{side}_cell"), [side]
        )
    endpoints = candidates.selectExpr(
        "least(a_cell, b_cell) AS low",
        "greatest(a_cell, b_cell) AS high",
        "explode(array(a, b)) AS set_id",
    )
    tiles = lookup(endpoints.distinct(), cells, ["set_id"]).groupBy("low", "high")
    return tiles.agg(
        F.expr(f"collect_list({_SET_STRUCT_EXPR}) FILTER (WHERE cell = low) AS sets"),
        F.expr(
            f"if(low < high, collect_list({_SET_STRUCT_EXPR}) FILTER (WHERE cell > low), NULL) AS others"
        ),
    )


def _cell_tiles(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a tile per candidate cell pair, and a self-join tile per cell outside a precluster."""
    cell_sets = cells.groupBy("cell").agg(
        F.collect_list(F.expr(_SET_STRUCT_EXPR)).alias("sets"),
        F.bool_or(F.isnull("clan")).alias("open"),
    )
    pair_tiles = lookup(
        _find_candidate_cell_pairs(cells, similarity.fraction), cell_sets, ["cell"]
    )
    pair_tiles = lookup(
        pair_tiles, cell_sets.selectExpr("cell AS other", "sets AS others"), ["other"]
    )
    self_join_tiles = cell_sets.filter("open AND size(sets) > 1")
    return pair_tiles.unionByName(self_join_tiles, allowMissingColumns=True)


def _find_candidate_cell_pairs(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Find cell pairs that differ in ``side``, share a prefix token and pass the positional filter.

    The token join pairs ``side`` values before expanding them to cells, so cells of the same
    precluster are never paired.
    """
    prefix = F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("place", "token")
    postings = (
        cells.withColumn("shared", F.size("tokens"))
        .select("side", "cell", "size", "shared", prefix)
        .groupBy("token", "side", "cell")
        .agg(F.min("size").alias("size"), F.max(F.expr("shared - place")).alias("rest"))
    )
    sides = postings.selectExpr("token", "side AS other_side").distinct()
    left_postings = lookup(
        postings, sides, ["token"], where=F.expr("side < other_side")
    )
    right_postings = postings.toDF(
        "token", "other_side", "other", "other_size", "other_rest"
    )
    max_overlap = F.least("rest", "other_rest").cast("long")
    min_union = F.col("size") + F.col("other_size") - max_overlap
    can_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    cell_pairs = lookup(
        left_postings, right_postings, ["token", "other_side"], where=can_match
    )
    return cell_pairs.select("cell", "other").distinct()


def _compute_edges(
    tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return each tile's edges ``(a, b)``, or with ``spanning`` just enough to keep connectivity."""
    task = partial(_compute_tile_edges, similarity.fraction, spanning)
    ddl = "a binary, b binary, jaccard double"
    return frames.map_batches(tiles.select("sets", "others"), task, ddl)


def _compute_tile_edges(
    threshold: Fraction, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for sets, others in zip(batch["sets"], batch["others"], strict=True):
            if others.is_valid:
                block = SetBlock(pa.concat_arrays([sets.values, others.values]))
                left, right = np.mgrid[: len(sets), len(sets) : len(block.ids)].reshape(
                    2, -1
                )
            else:
                block = SetBlock(sets.values)
                left, right = np.triu_indices(len(sets), 1)
            left, right, overlaps = block.links(left, right, threshold)
            if not len(left):
                continue
            if spanning:
                left, right = _to_star_edges(left, right, len(block.ids))
                yield {"a": block.ids.take(left), "b": block.ids.take(right)}
            else:
                jaccard = overlaps / (block.sizes[left] + block.sizes[right] - overlaps)
                yield {
                    "a": block.ids.take(left),
                    "b": block.ids.take(right),
                    "jaccard": jaccard,
                }


def _to_star_edges(
    left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node of its connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    nodes = np.flatnonzero(roots != np.arange(size))
    return nodes, roots[nodes]
