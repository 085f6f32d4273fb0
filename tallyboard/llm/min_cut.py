"""Optimal binary labelling of a graph's nodes via minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest True labels.

    A positive score is the cost of labelling a node False, and the magnitude of a negative score is
    the cost of labelling it True. These are the capacities from the source and to the sink. An edge
    ``(a, b, cost)`` adds its cost if its nodes get different labels. Dinic's algorithm finds the
    maximum flow, and nodes reachable from the source in the residual graph are labelled True.
    """
    supply = list(unary_scores)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    while True:
        sources = [node for node, amount in enumerate(supply) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(supply[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(supply))]
        for source in sources:
            _push_blocking_flow(source, supply, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each reachable node in the residual graph to its neighbours at the next BFS level."""
    depths = dict.fromkeys(sources, 0)
    queue = list(sources)
    level_graph = {}
    for node in queue:
        level_graph[node], depth = [], depths[node] + 1
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in depths:
                depths[neighbour] = depth
                queue.append(neighbour)
            if capacity and depths[neighbour] == depth:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow along shortest augmenting paths until ``source`` has no supply or paths left."""
    path = [source]
    while path and supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:], strict=False))
            flow = min(
                supply[source], -supply[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            supply[source] -= flow
            supply[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
