"""First-come, first-served conflict resolution for all-or-nothing claims on keys.

Claimants are processed in ID order, and each wins unless an earlier winner holds one of its keys.
Losers acquire no keys, so an outcome can depend on a long chain of earlier outcomes.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.components import connected_components
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import top_per_group
from tallyboard.sources.scratch import LoopState, materialize

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def find_losing_claimants(
    claims: DataFrame, claimant_col: str, key: Sequence[str], batch_size: int = 500_000
) -> DataFrame:
    """Return the IDs of the losing claimants. Keys must be unique within each claimant.

    A claimant with the lowest ID on all of its keys wins, which resolves most conflicts in one
    pass, however many claimants share a key. That leaves dependency chains. Claimants linked by
    shared keys form a connected component, and components are resolved in parallel, each in ID
    order and in batches of ``batch_size`` claims, which bounds task size without changing results.
    """
    key_json = F.to_json(F.struct(*key), _TIMESTAMP_OPTIONS)
    loop, losers = LoopState(), []

    def eliminate_losers(new_losers: DataFrame, conflicts: DataFrame) -> DataFrame:
        losers.append(materialize(new_losers.distinct()))
        return loop.advance(
            _find_conflicting_claims(
                lookup(conflicts, losers[-1], ["claimant"], "left_anti")
            )
        )

    normalized = claims.select(
        F.col(claimant_col).cast("bigint").alias("claimant"), key_json.alias("key")
    )
    pending = loop.advance(_find_conflicting_claims(normalized))
    while not (
        pending := eliminate_losers(_find_first_pass_losers(pending), pending)
    ).isEmpty():
        components = connected_components(
            pending.selectExpr("claimant AS a", "first AS b")
        )
        labeled = lookup(pending, components.toDF("claimant", "conflict"), ["claimant"])
        pending = loop.advance(labeled.drop("first"))
        batches = top_per_group(
            pending, ["conflict"], ["claimant", "key"], batch_size, "turn"
        )
        pending = eliminate_losers(_find_sequential_losers(batches), pending)
    return union_all(losers).withColumnRenamed("claimant", claimant_col)


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys with multiple claimants, adding the lowest claimant ID as ``first``."""
    key_stats = claims.groupBy("key").agg(
        F.min("claimant").alias("first"), F.count("*").alias("size")
    )
    return lookup(
        claims.select("claimant", "key"),
        key_stats.filter("size > 1").drop("size"),
        ["key"],
    )


def _find_first_pass_losers(conflicts: DataFrame) -> DataFrame:
    """Return claimants that share a key with a claimant ranked first on all of its keys."""
    is_always_first = F.bool_and(F.col("claimant") == F.col("first"))
    winners = (
        conflicts.groupBy("claimant")
        .agg(is_always_first.alias("leads"))
        .filter("leads")
    )
    later_claims = conflicts.filter(F.col("claimant") != F.col("first"))
    losers = lookup(
        later_claims, winners.selectExpr("claimant AS first"), ["first"], "left_semi"
    )
    return losers.select("claimant")


def _find_sequential_losers(batches: DataFrame) -> DataFrame:
    """Process each batch of claims sequentially and return the losing claimants."""

    # A nested function is pickled by value, so executors do not need this package installed.
    def resolve_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("turn")
        claims = zip(
            batch["claimant"].to_pylist(), batch["key"].to_pylist(), strict=True
        )
        acquired_keys, losers = set(), []
        for claimant, claimant_claims in groupby(claims, itemgetter(0)):
            keys = set(map(itemgetter(1), claimant_claims))
            if acquired_keys.isdisjoint(keys):
                acquired_keys |= keys
            else:
                losers.append(claimant)
        return pa.table({"claimant": pa.array(losers, pa.int64())})

    return batches.groupBy("conflict").applyInArrow(resolve_batch, "claimant bigint")
