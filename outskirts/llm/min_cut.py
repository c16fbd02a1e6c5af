"""Minimum-cut binary labeling of a page's blocks, using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge
    from the node to the sink. Each `(u, v, capacity)` edge is undirected.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        levels = _levels(supply, residual)
        if all(supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        _push_blocking_flow(supply, residual, levels)


def _levels(supply: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of every node reachable from the source in the residual graph."""
    levels = {node: 0 for node, amount in enumerate(supply) if amount > 0}
    queue = list(levels)
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    supply: list[int], residual: list[dict[int, int]], levels: dict[int, int]
) -> None:
    """Push flow along augmenting paths in the level graph until none remain."""
    successors = {
        node: [v for v in residual[node] if levels.get(v) == level + 1]
        for node, level in levels.items()
    }
    for start in levels:
        path = [start]
        while path and supply[start] > 0:
            node = path[-1]
            if supply[node] < 0:
                flow = min(
                    supply[start],
                    -supply[node],
                    *(residual[u][v] for u, v in pairwise(path)),
                )
                supply[start] -= flow
                supply[node] += flow
                for u, v in pairwise(path):
                    residual[u][v] -= flow
                    residual[v][u] += flow
                path = [start]
            elif not successors[node]:
                path.pop()
            elif residual[node][next_node := successors[node][-1]] and (
                successors[next_node] or supply[next_node] < 0
            ):
                path.append(next_node)
            else:
                successors[node].pop()
