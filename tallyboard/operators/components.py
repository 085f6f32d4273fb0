"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup, union_all
from tallyboard.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration merges every node into the node with the smallest hash within two hops. A star
    graph collapses in one iteration, and any graph loses a constant fraction of its nodes, so even
    a long chain takes a logarithmic number of iterations on progressively smaller graphs.
    """
    mappings = []
    while True:
        contracted = materialize(_contract_graph(edges, seed=len(mappings)))
        mappings.append(contracted.select("node", "component").dropna())
        edges = contracted.select("a", "b").dropna()
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return the union of the ``node`` to ``component`` mapping and the remaining edges."""
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    one_hop = neighbours.groupBy("node").agg(representative).toDF("via", "neighbour")
    two_hop = lookup(neighbours.toDF("node", "via"), one_hop, ["via"])
    mapping = two_hop.groupBy("node").agg(representative.alias("component"))
    for side in ("a", "b"):
        edges = lookup(edges, mapping.toDF(side, f"new_{side}"), [side])
    remaining_edges = edges.filter("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return union_all([mapping, remaining_edges.distinct()])
