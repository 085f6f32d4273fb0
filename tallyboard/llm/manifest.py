"""A Merkle manifest: a root hash for a whole table and a short inclusion proof for every row.

Each group's rows are the leaves of a tree, and those trees' roots (subroots) are the leaves of a
top-level tree. Each level is built by a pivot, in which conditional aggregates put each parent's
children into one column per slot. The parent is the hash of those columns, and a child's siblings
are the same columns without its own. Proofs are built top-down, so full-length proofs are never
shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import number_rows
from tallyboard.sources.files import Folder
from tallyboard.sources.scratch import materialize, new_scratch_path

_SHAPE_FILE = "shape.json"
_ROWS, _GROUPS = "rows", "groups"


@dataclass(frozen=True)
class ManifestSpec:
    """Manifest configuration: the hashed columns, leaf grouping and ordering, and tree fanout."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_column: str = "source"
    id_column: str = "doc_id"
    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a node needs room for at least two children")

    def leaf(self) -> Column:
        """Return a row's hash, prefixing values with their byte length and encoding null as "-"."""
        values = (F.col(name).cast("string") for name in self.columns)
        prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof, without access to the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    df: DataFrame, spec: ManifestSpec = ManifestSpec(), path: str | None = None
) -> Manifest:
    """Write the manifest of a table to the new folder ``path``, or to scratch space.

    Leaves are sorted by id and groups bytewise, both ascending with nulls first. Rows with the same
    id are sorted by leaf hash, and each duplicate row gets its own leaf. Null and empty strings
    hash differently, values are never truncated, and columns not in ``spec`` are ignored. The last
    node of a level is hashed even with one child, but a tree's only node is its root. An empty
    table has no root. Texts are read once and never shuffled, and large groups are numbered in
    slices.
    """
    spark = df.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "manifest"))
    # Duplicate rows have equal leaves, so their order is irrelevant. The "turn" tiebreaker allows
    # them to be split across slices.
    columns = (
        spec.group_column,
        spec.id_column,
        spec.leaf(),
        F.monotonically_increasing_id(),
    )
    hashed = materialize(df.select(*columns).toDF("tree", "member", "digest", "turn"))
    leaves = number_rows(hashed, ["tree"], ["member", "digest", "turn"], "position", 0)
    subroots = _write_levels(leaves.drop("turn"), folder.child(_ROWS), spec.fanout)

    groups = subroots.select(
        F.lit(0).alias("tree"), F.col("tree").alias("member"), "digest"
    )
    group_leaves = number_rows(groups, [], ["member"], "position", 0)
    _write_levels(group_leaves, folder.child(_GROUPS), spec.fanout)
    folder.create_text(_SHAPE_FILE, json.dumps(asdict(spec)))
    return Manifest(spark, folder.path)


class Manifest:
    """Reader for a complete manifest written by ``build_manifest``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.shape = ManifestSpec(**json.loads(folder.read_text(_SHAPE_FILE)))
        self._rows, self._groups = (
            [
                spark.read.parquet(f"{path}/{tier}/{level}")
                for level in folder.names(tier)
            ]
            for tier in (_ROWS, _GROUPS)
        )

    def root(self) -> str | None:
        """Return the root hash, or None if the table was empty."""
        root_row = self._groups[-1].first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's id, group, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the sibling hashes ``before`` and ``after`` each node, from leaf to root.
        """
        return self._proved(self._rows[0])

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a later copy of the table, returning ``proofs`` with added result columns.

        ``found_leaf`` is the original leaf if the copy contains it, otherwise the smallest new leaf
        with the same id, otherwise null. ``folded_root`` is the root recomputed from that leaf and
        the proof, and ``verified`` is true if it matches the manifest root. A single row in the
        copy verifies all of its duplicates in the manifest.
        """
        leaves = self._rows[0]
        actual_leaves = materialize(self._leaves_of(df))
        # Wrap the id in a struct to make the join null-safe.
        join_key = F.struct("member").alias("identity")
        unmatched = actual_leaves.join(
            leaves.select("digest").distinct(), "digest", "left_anti"
        )
        altered = unmatched.groupBy(join_key).agg(F.min("digest").alias("altered"))
        intact = actual_leaves.select(
            "digest", F.col("digest").alias("intact")
        ).distinct()
        joined = lookup(leaves.select("*", join_key), intact, ["digest"], "left")
        joined = lookup(joined, altered, ["identity"], "left")
        found_leaf = F.coalesce("intact", "altered").alias("found_leaf")
        return (
            self._proved(joined.select(*leaves.columns, found_leaf))
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("found_leaf"), F.col("proof")),
            )
            .withColumn("verified", F.equal_null("folded_root", "root"))
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` of each distinct row that is not in the manifest."""
        known_digests = self._rows[0].select("digest").distinct()
        unmatched = self._leaves_of(df).join(known_digests, "digest", "left_anti")
        return unmatched.select("member", "digest").toDF(self.shape.id_column, "leaf")

    def _leaves_of(self, df: DataFrame) -> DataFrame:
        leaves = df.select(self.shape.id_column, self.shape.leaf())
        return leaves.toDF("member", "digest").distinct()

    def _proved(self, leaves: DataFrame) -> DataFrame:
        spec = self.shape
        empty_proof = F.array().cast("array<struct<before:string,after:string>>")
        root_level = self._groups[-1].withColumns(
            {"root": F.col("digest"), "proof": empty_proof}
        )
        groups = _propagate_proofs(root_level, self._groups[:-1], ["root"], spec.fanout)
        group_proofs = groups.select(
            "member", F.col("digest").alias("subroot"), "root", "proof"
        )
        subroots = self._rows[-1].join(
            group_proofs, F.col("tree").eqNullSafe(F.col("member"))
        )
        row_proofs = _propagate_proofs(
            subroots, [leaves, *self._rows[1:-1]], ["subroot", "root"], spec.fanout
        )
        aliases = {
            "member": spec.id_column,
            "tree": spec.group_column,
            "digest": "leaf",
        }
        return row_proofs.select(
            *(F.col(name).alias(aliases.get(name, name)) for name in row_proofs.columns)
        )


def _slot_column_names(fanout: int) -> list[str]:
    return [f"slot_{index}" for index in range(fanout)]


def _write_levels(nodes: DataFrame, folder: Folder, fanout: int) -> DataFrame:
    """Write every level of the given trees, starting with the leaves, and return their roots."""

    def write_and_reload(level: DataFrame, height: int) -> DataFrame:
        path = f"{folder.path}/level_{height:02d}"
        level.write.parquet(path)
        return level.sparkSession.read.schema(level.schema).parquet(path)

    nodes, height = write_and_reload(nodes, 0), 0
    (max_position,) = nodes.agg(F.max("position")).first()
    while height == 0 or (max_position or 0) >= fanout**height:
        height += 1
        nodes = write_and_reload(_build_parent_level(nodes, fanout), height)
    return nodes


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next level up. A tree already reduced to one node keeps its digest unchanged."""
    slot_index = F.col("position") % fanout
    children = (
        F.max(F.when(slot_index == index, F.col("digest"))).alias(slot)
        for index, slot in enumerate(_slot_column_names(fanout))
    )
    pivoted = nodes.groupBy("tree", F.expr(f"position DIV {fanout} AS position")).agg(
        *children
    )
    concatenated = F.concat_ws("", *_slot_column_names(fanout))
    is_single_node = (F.col("position") == 0) & F.isnull("slot_1")
    digest = F.when(is_single_node, concatenated).otherwise(F.sha2(concatenated, 256))
    return pivoted.withColumns({"is_lone": is_single_node, "digest": digest})


def _propagate_proofs(
    proofs: DataFrame,
    levels: Sequence[DataFrame],
    inherited_columns: Sequence[str],
    fanout: int,
) -> DataFrame:
    """Propagate a level's proofs down through the lower ``levels``, given leaves first."""
    slot_index = F.col("position") % fanout
    slots = list(enumerate(F.col("above")[slot] for slot in _slot_column_names(fanout)))
    step = F.struct(
        F.concat_ws("", *(F.when(slot_index > i, slot) for i, slot in slots)).alias(
            "before"
        ),
        F.concat_ws("", *(F.when(slot_index < i, slot) for i, slot in slots)).alias(
            "after"
        ),
    )
    parent_proof = F.col("above.proof")
    proof = F.when(F.col("above.is_lone"), parent_proof).otherwise(
        F.concat(F.array(step), parent_proof)
    )
    for nodes in reversed(levels):
        parents = proofs.select(
            F.struct("tree", "position").alias("parent"),
            F.struct(*_slot_column_names(fanout), "is_lone", "proof").alias("above"),
            *inherited_columns,
        )
        parent_key = F.expr(f"struct(tree, position DIV {fanout} AS position)")
        children = nodes.withColumn("parent", parent_key).join(parents, "parent")
        proofs = children.select(
            *nodes.columns, *inherited_columns, proof.alias("proof")
        )
    return proofs
