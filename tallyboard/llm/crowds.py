"""Candidate pair generation for sets with heavily overlapping prefixes, such as templated text.

In such a *dense group*, nearly every pair shares a prefix token under any token ordering. However,
two similar sets differ in few tokens. If tokens are hashed into enough parts, at least two parts
contain at most ``radius`` differences. Each part has a covering family of masks: for any
``radius`` tokens, some mask excludes them all (Pagh, "Locality-sensitive Hashing without False
Negatives", 2016). A *signature* is the hash of a set's unmasked tokens, so similar sets share
signatures in at least two parts and there are no false negatives. The radius grows with the group
size to keep false positives rare.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.frames import ColumnBatch
from tallyboard.operators.joins import lookup
from tallyboard.sources.scratch import materialize, materialize_and_release

# Approximate cost of one signature, measured in token comparisons between sets.
_SIGNATURE_COST = 32
_SIGNATURES_PER_BATCH = 1 << 19
_SETS_PER_SLICE = 1024
_SIGNATURES_SCHEMA = "set_id binary, size long, unshared long, parts long, own boolean, signatures array<long>"


@dataclass(frozen=True)
class DenseGroup:
    """A group's ``members`` and ``candidates``: ``(a, b)`` pairs covering all matches among them."""

    members: DataFrame
    candidates: DataFrame


@dataclass(frozen=True)
class CoveringMasks:
    """LSH masks covering any ``radius`` tokens per part, for a given similarity ``threshold``."""

    threshold: Fraction
    radius: int

    @property
    def masks(self) -> int:
        """The number of masks per part."""
        return 2 ** (self.radius + 1) - 1

    def differences(self, combined_size: Column) -> Column:
        """Return the maximum symmetric difference size for two sets that meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return _integer_divide(
            combined_size * (denominator - numerator), denominator + numerator
        )

    def parts(self, size: Column) -> Column:
        """Return a pair's part count from its larger set size, rounded up to 4 significant bits."""
        min_parts = _integer_divide(self.differences(2 * size), self.radius + 1) + 2
        unit = F.pow(
            F.lit(2), F.greatest(F.length(F.bin(min_parts)) - 4, F.lit(0))
        ).cast("long")
        return min_parts + F.pmod(-min_parts, unit)

    def signatures(
        self, tokens: np.ndarray, sizes: np.ndarray, part_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one row of signatures per part of each set from a flattened token array.

        Tokens and masks are bit vectors, and a mask excludes the tokens that are orthogonal to it.
        A single Walsh-Hadamard transform sums the unmasked token hashes for all masks.
        """
        set_indices = arrays.parent_indices(sizes)
        hashes = (arrays.mix64(tokens) >> 1).view(np.int64)
        hashes, vectors = np.divmod(hashes, self.masks)
        sums = np.zeros((self.masks + 1, part_counts.sum()), np.uint64)
        indices = (
            vectors + 1,
            arrays.lengths_to_offsets(part_counts)[set_indices]
            + hashes % part_counts[set_indices],
        )
        np.add.at(sums, indices, tokens.view(np.uint64))
        for bit in range(self.radius + 1):
            bit_clear, bit_set = sums.reshape(
                -1, 2, part_counts.sum() << bit
            ).transpose(1, 0, 2)
            bit_clear[:], bit_set[:] = bit_clear + bit_set, bit_clear - bit_set
        part_ids = (np.repeat(part_counts, part_counts) << 32) + arrays.concat_ranges(
            0, part_counts
        )
        salts = arrays.mix64(part_ids) + arrays.mix64(np.arange(self.masks))[:, None]
        return (sums[0] - sums[1:] + salts).view(np.int64).T


def find_dense_group(
    sets_df: DataFrame, threshold: Fraction, frequency_cutoff: int
) -> DenseGroup | None:
    """Return the sets for which signatures are more selective than prefixes, or None if none are.

    The ``rivals`` column counts the sets that share a set's most frequent prefix token. A set gets
    signatures if that count exceeds ``frequency_cutoff`` and they cost less than direct comparison.
    It joins the group unless its signature collisions outnumber ``rivals``, as happens with
    near-duplicates. Membership affects only performance, not results.
    """
    prefixes_df = sets_df.selectExpr(
        "set_id", "size", "explode(slice(tokens, 1, prefix)) AS token"
    )
    frequent_tokens_df = materialize(
        prefixes_df.groupBy("token").count().filter(F.col("count") > frequency_cutoff)
    )
    (max_frequency,) = frequent_tokens_df.agg(F.max("count")).first()
    if max_frequency is None:
        return None
    # Increasing the radius by one compensates for a group about eight times as large.
    covering = CoveringMasks(threshold, radius=2 + max_frequency.bit_length() // 3)
    prefix_counts_df = lookup(prefixes_df, frequent_tokens_df, ["token"]).groupBy(
        "set_id", "size"
    )
    prefix_counts_df = materialize(prefix_counts_df.agg(F.max("count").alias("rivals")))
    shared_df = materialize_and_release(
        _shared_signatures(
            _build_signatures(sets_df, prefix_counts_df, covering), covering
        )
    )

    # Colliding with one or two near-duplicates on all signatures costs no more than computing them.
    collisions_df = shared_df.groupBy("set_id").agg(
        F.sum(F.expr("greatest(count - 3, 0)")).alias("met")
    )
    members_df = prefix_counts_df.join(collisions_df, "set_id").filter("met <= rivals")
    members_df = materialize(members_df.select("set_id"))
    if members_df.isEmpty():
        return None
    member_signatures_df = shared_df.filter("count > 1").join(
        members_df, "set_id", "left_semi"
    )
    return DenseGroup(
        members_df,
        materialize_and_release(_find_candidate_pairs(member_signatures_df, covering)),
    )


def _build_signatures(
    sets_df: DataFrame, prefix_counts_df: DataFrame, covering: CoveringMasks
) -> DataFrame:
    """Build signatures for each set's ``own`` part count and those of larger potential matches."""
    size, (numerator, denominator) = (
        F.col("size"),
        covering.threshold.as_integer_ratio(),
    )
    own_parts = covering.parts(size)
    max_parts = covering.parts(_integer_divide(size * denominator, numerator))
    # There are at most eight distinct part counts per doubling of the set size.
    part_counts = prefix_counts_df.agg(F.collect_set(own_parts)).first()[0]
    required_counts = F.filter(
        F.lit(part_counts).cast("array<long>"),
        lambda n_parts: n_parts.between(own_parts, max_parts),
    )
    n_signatures = (
        F.expr("aggregate(wanted, 0L, (total, parts) -> total + parts)")
        * covering.masks
    )
    inputs_df = (
        prefix_counts_df.withColumn("wanted", required_counts)
        .filter(n_signatures * _SIGNATURE_COST <= F.col("rivals") * size)
        .join(sets_df.select("set_id", "tokens"), "set_id")
        .select("set_id", "size", "tokens", F.explode("wanted").alias("parts"))
        .withColumns(
            {"own": F.col("parts") == own_parts, "unshared": size - F.size("tokens")}
        )
    )
    # Signatures are larger than their sets, so Spark must not coalesce partitions by input size.
    repartitioned_df = inputs_df.repartition(
        int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return materialize_and_release(
        frames.map_batches(
            repartitioned_df,
            partial(_compute_signature_batches, covering),
            _SIGNATURES_SCHEMA,
        )
    )


def _compute_signature_batches(
    covering: CoveringMasks, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        starts = arrays.lengths_to_offsets(batch["parts"].to_numpy() * covering.masks)[
            :-1
        ]
        for start, stop in pairwise(
            arrays.run_offsets(starts // _SIGNATURES_PER_BATCH)
        ):
            chunk = batch[start:stop]
            tokens = chunk["tokens"].flatten().to_numpy()
            part_counts = chunk["parts"].to_numpy()
            signatures = covering.signatures(
                tokens, arrays.list_lengths(chunk["tokens"]), part_counts
            )
            yield {name: chunk[name] for name in chunk.column_names} | {
                "signatures": arrays.make_list_array(
                    part_counts * covering.masks, signatures.ravel()
                )
            }


def _shared_signatures(signatures_df: DataFrame, covering: CoveringMasks) -> DataFrame:
    """Return each set's shared signatures with their ``count``, plus a null-count row per set."""
    exploded_df = signatures_df.select(
        "*", F.posexplode("signatures").alias("place", "signature")
    )
    exploded_df = exploded_df.withColumn(
        "part", _integer_divide(F.col("place"), covering.masks)
    )
    counts_df = exploded_df.groupBy("signature").agg(
        F.count("*").alias("count"), F.max("own").alias("used")
    )
    counts_df = materialize_and_release(
        counts_df.filter("count > 1 AND used").drop("used")
    )
    shared_df = lookup(
        exploded_df.drop("signatures", "place"), counts_df, ["signature"]
    )
    return shared_df.unionByName(
        signatures_df.filter("own").select("set_id"), allowMissingColumns=True
    )


def _find_candidate_pairs(shared_df: DataFrame, covering: CoveringMasks) -> DataFrame:
    """Return pairs that collide in enough parts to be similar. Frequent signatures are salted."""
    n_slices = F.ceil(F.col("count") / _SETS_PER_SLICE)
    member_struct = "struct(size, set_id, unshared)"
    larger_sets_df = shared_df.filter("own").withColumn(
        "slice", F.pmod(F.xxhash64("set_id"), n_slices)
    )
    smaller_sets_df = shared_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    pairs_df = lookup(
        larger_sets_df.selectExpr(
            "signature", "slice", "parts", "part", f"{member_struct} AS a"
        ),
        smaller_sets_df.selectExpr("signature", "slice", f"{member_struct} AS b"),
        ["signature", "slice"],
        where=F.expr("a > b"),
    )
    # Tokens unique to one set are excluded from signatures but always count as differences.
    difference_budget = covering.differences(F.expr("a.size + b.size")) - F.expr(
        "a.unshared + b.unshared"
    )
    min_matching_parts = F.col("parts") - _integer_divide(
        difference_budget, covering.radius + 1
    )
    return (
        pairs_df.filter(difference_budget >= 0)
        .select("a.set_id", "b.set_id", min_matching_parts, "part")
        .toDF("a", "b", "needed", "part")
        .groupBy("a", "b", "needed")
        .agg(F.count_distinct("part").alias("agreeing"))
        .filter("agreeing >= needed")
        .select("a", "b")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
