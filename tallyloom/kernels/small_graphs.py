"""Linear-time traversals for the small subgraphs that remain after the distributed steps."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable

Edges = Iterable[tuple[Hashable, Hashable]]


def find_scc_roots(edges: Edges) -> dict[Hashable, Hashable]:
    """Map each vertex to the representative of its strongly connected component (Kosaraju)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    for start in list(successors):
        path = [] if start in visited else [start]
        visited.add(start)
        while path:
            if not successors[path[-1]]:
                postorder.append(path.pop())
            elif (vertex := successors[path[-1]].pop()) not in visited:
                visited.add(vertex)
                path.append(vertex)

    roots = {}
    for root in reversed(postorder):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in roots:
                roots[vertex] = root
                stack.extend(predecessors[vertex])
    return roots


def compute_frontier_distances(
    edges: Edges, frontier: Iterable[Hashable]
) -> dict[Hashable, int]:
    """Return the BFS distance from the frontier to each vertex reachable in one or more hops."""
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    distances = {}
    queue = deque((vertex, 0) for vertex in frontier)
    while queue:
        vertex, distance = queue.popleft()
        for successor in successors.pop(vertex, ()):
            if successor not in distances:
                distances[successor] = distance + 1
                queue.append((successor, distance + 1))
    return distances
