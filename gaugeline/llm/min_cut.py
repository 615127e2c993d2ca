"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of a minimum cut, choosing the smallest set on ties.

    A positive terminal capacity connects a node to the source, a negative one to the sink. Edges are
    undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest augmenting paths. Once a node with
    excess cannot reach the sink, all nodes reachable from it join the source side and later searches skip them.
    """
    excess = list(terminal_capacities)
    residual = [Counter() for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    source_side = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                source_side.update(predecessors)
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], source_side: set[int]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and neighbour not in source_side
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None
