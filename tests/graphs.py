"""In-memory reference implementation of connected components, used to validate the distributed version."""

from collections.abc import Hashable, Iterable, Iterator


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> Iterator[set]:
    """Yield the vertex set of each connected component, using depth-first search."""
    unvisited = {vertex: set() for vertex in vertices}
    for a, b in edges:
        unvisited[a].add(b)
        unvisited[b].add(a)
    while unvisited:
        component, stack = set(), [next(iter(unvisited))]
        while stack:
            vertex = stack.pop()
            component.add(vertex)
            stack += unvisited.pop(vertex, ())
        yield component
