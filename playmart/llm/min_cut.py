"""Find the minimum-cost binary labelling of a graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    Args:
        terminal_capacities: each node's source capacity minus its sink capacity. Capacity common
            to both flows straight through and does not affect the cut.
        edges: undirected (node, node, capacity) tuples, where the capacity is the cost of giving
            the two nodes different labels.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            _augment_flow(start, excess, residual, on_source_side)
    return on_source_side


def _augment_flow(
    start: int, excess: list[int], residual: list[dict], on_source_side: list[bool]
) -> None:
    """Push flow from ``start`` along a shortest augmenting path to the sink.

    If no path exists, later flow cannot create one, so mark all visited nodes as source-side.
    """
    parents, queue = {start: None}, [start]
    for node in queue:
        if excess[node] < 0:
            break
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    else:
        for node in queue:
            on_source_side[node] = True
        return

    end, path = node, []
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
