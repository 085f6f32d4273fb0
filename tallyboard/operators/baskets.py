"""Exact item co-occurrence counts and frequent itemsets for baskets of any size.

Small baskets are collected into arrays of bounded length. Large baskets stay as rows, are never
collected in a single task, and generate only the pairs needed to find every frequent pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import top_per_group
from tallyboard.sources.scratch import LoopState, materialize

# Maximum number of items in a basket that is collected into a single array.
ARRAY_SIZE = 32


class Baskets:
    """Baskets of integer item IDs, built from one row per basket and item."""

    def __init__(
        self,
        df: DataFrame,
        basket_cols: Sequence[str],
        item: str,
        array_size: int = ARRAY_SIZE,
    ):
        self._array_size = array_size
        df = df.select(*basket_cols, F.col(item).alias("item"))
        sizes = df.groupBy(*basket_cols).agg(F.count("*").alias("size"))
        large_sizes = materialize(sizes.filter(F.col("size") > array_size))
        self._large_sizes = large_sizes
        self._large = materialize(
            lookup(df, large_sizes, basket_cols).select(
                F.struct(*basket_cols).alias("basket"), "size", "item"
            )
        )
        # Deduplicate identical small baskets, keeping their count as the weight.
        self._small = materialize(
            lookup(df, large_sizes, basket_cols, "left_anti")
            .groupBy(*basket_cols)
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .groupBy("items")
            .agg(F.count("*").alias("weight"))
        )

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        weights = [self._small, self._large_sizes.select(F.lit(1).alias("weight"))]
        return union_all(weights).agg(F.sum("weight")).scalar()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        occurrences = [
            self._small.select(F.explode("items").alias("item"), "weight"),
            self._large.select("item", F.lit(1).alias("weight")),
        ]
        return (
            union_all(occurrences).groupBy("item").agg(F.sum("weight").alias("baskets"))
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``a < b`` whose count of shared ``baskets`` is at least ``min_support``.

        Each item defers the ``min_support - 1`` largest of its large baskets (the ``parked``
        column). No pair is generated from a basket that both items defer. This skips fewer than
        ``min_support`` baskets per pair, so a frequent pair still appears elsewhere, and the
        skipped baskets are added back by intersecting the two short lists. A single outsized
        basket therefore generates no pairs.
        """
        if min_support < 1:
            raise ValueError("the support must be at least one basket")
        largest = top_per_group(
            self._large, ["item"], ["-size", "basket"], min_support - 1, "rank"
        )
        deferred = largest.groupBy("item").agg(F.collect_list("basket").alias("parked"))
        pairs = (
            union_all([self._small_pairs(), self._large_pairs(deferred)])
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("seen"))
        )
        for side in ("a", "b"):
            pairs = lookup(pairs, deferred.toDF(side, f"parked_{side}"), [side], "left")
        skipped_count = F.coalesce(
            F.array_size(F.array_intersect("parked_a", "parked_b")), F.lit(0)
        )
        pair_counts = pairs.select(
            "a", "b", (F.col("seen") + skipped_count).alias("baskets")
        )
        return pair_counts.filter(F.col("baskets") >= min_support)

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all sets of three or more ``items`` found in at least ``min_support`` ``baskets``.

        Itemsets grow by one item per iteration. Each row holds an itemset and its candidate
        extensions from one basket, and is pruned as soon as the itemset is found to be infrequent.
        """
        frontier = _extend_itemsets(self._anchored_baskets(min_support))
        frequent, loop = [], LoopState()
        while True:
            grouped = _extend_itemsets(frontier).groupBy("items", "rest")
            candidates = loop.advance(grouped.agg(F.sum("weight").alias("weight")))
            counts = candidates.groupBy("items").agg(F.sum("weight").alias("baskets"))
            frequent.append(materialize(counts.filter(F.col("baskets") >= min_support)))
            extendable = candidates.filter(F.size("rest") > 0)
            if extendable.isEmpty():
                return union_all(frequent).withColumn("items", F.sort_array("items"))
            frontier = lookup(extendable, frequent[-1], ["items"], "left_semi")

    def _small_pairs(self) -> DataFrame:
        exploded = self._small.select("*", F.posexplode("items").alias("position", "a"))
        return exploded.select(
            "a", F.explode(_items_after("items", "position")).alias("b"), "weight"
        )

    def _large_pairs(self, deferred: DataFrame) -> DataFrame:
        """Return pairs from large baskets where at least one item has not deferred the basket.

        Each basket is split into blocks, and its active (non-deferred) items are replicated to
        every block so that the blocks can be processed in separate tasks.
        """
        members = lookup(self._large, deferred, ["item"], "left").select(
            "basket",
            "item",
            F.array_contains("parked", F.col("basket"))
            .eqNullSafe(True)
            .alias("is_parked"),
            F.ceil(F.col("size") / self._array_size).alias("blocks"),
        )
        blocks = members.groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        ).agg(
            F.collect_list(F.when(~F.col("is_parked"), F.col("item"))).alias("active"),
            F.collect_list(F.struct("item", "is_parked")).alias("members"),
        )
        replicated = blocks.filter(F.size("active") > 0).selectExpr(
            "basket", "explode(sequence(0, blocks - 1)) AS block", "active AS visitors"
        )
        return (
            replicated.join(blocks.hint("shuffle_hash"), ["basket", "block"])
            .selectExpr("explode(visitors) AS own", "members")
            .selectExpr("own", "inline(members)")
            .filter("is_parked OR own < item")
            .selectExpr(
                "least(own, item) AS a", "greatest(own, item) AS b", "1 AS weight"
            )
        )

    def _anchored_baskets(self, min_support: int) -> DataFrame:
        """Return one row per basket and anchor item, with its candidate extensions in ``rest``.

        An itemset's anchor is its item with the lowest degree in the graph of frequent pairs.
        High-degree items therefore anchor few itemsets, and the length of ``rest`` is bounded by
        roughly the square root of the number of frequent pairs.
        """
        pairs = materialize(self.frequent_pairs(min_support))
        degrees = (
            pairs.select(F.explode(F.array("a", "b")).alias("item"))
            .groupBy("item")
            .count()
        )
        for side in ("a", "b"):
            pairs = lookup(pairs, degrees.toDF(side, f"degree_{side}"), [side])
        edges = pairs.selectExpr(
            "if(degree_a <= degree_b, a, b) AS item",
            "if(degree_a <= degree_b, b, a) AS partner",
        )
        adjacency = materialize(
            edges.groupBy("item").agg(F.collect_list("partner").alias("partners"))
        )

        anchors = self._small.filter(F.size("items") >= 3).withColumn(
            "item", F.explode("items")
        )
        small_anchored = lookup(anchors, adjacency, ["item"]).select(
            "item", F.array_intersect("items", "partners").alias("rest"), "weight"
        )
        candidate_pairs = lookup(self._large, adjacency, ["item"]).select(
            "basket", "item", F.explode("partners").alias("partner")
        )
        basket_items = self._large.select("basket", F.col("item").alias("partner"))
        large_anchored = (
            lookup(candidate_pairs, basket_items, ["basket", "partner"], "left_semi")
            .groupBy("basket", "item")
            .agg(F.collect_list("partner").alias("rest"), F.lit(1).alias("weight"))
        )
        return (
            union_all([small_anchored, large_anchored])
            .filter(F.size("rest") >= 2)
            .select(
                F.array("item").alias("items"),
                F.sort_array("rest").alias("rest"),
                "weight",
            )
        )


def _items_after(items_col: str, position_col: str) -> Column:
    return F.expr(f"slice({items_col}, {position_col} + 2, size({items_col}))")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for every candidate in ``rest``."""
    return itemsets.select("*", F.posexplode("rest").alias("position", "added")).select(
        F.array_append("items", F.col("added")).alias("items"),
        _items_after("rest", "position").alias("rest"),
        "weight",
    )
