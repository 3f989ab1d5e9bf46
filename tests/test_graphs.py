"""Test graph algorithms against breadth-first search on long chains, hubs and cycles."""

import random
from collections import defaultdict, deque

from jobtrail.operators import joins
from jobtrail.operators.graphs import (
    connected_components,
    find_forest_roots,
    shortest_paths,
)
from jobtrail.sources.catalog import from_rows
from tests.compare import to_sorted_tuples


def compute_shortest_distances(
    edges: list[tuple[int, int]],
) -> dict[int, dict[int, int]]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    distances_by_source = {}
    for start in list(neighbours):
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbour in neighbours[node] - distances.keys():
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
        distances_by_source[start] = distances
    return distances_by_source


def build_mixed_topology_edges() -> list[tuple[int, int]]:
    rng = random.Random(11)
    chain = rng.sample(range(70), 70)
    hub_edges = [(150, spoke) for spoke in range(100, 130)]
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(70)
    ]
    return [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges,
        *random_edges,
        (300, 301),
        (301, 300),
        (400, 400),
    ]


def test_forest_roots(spark):
    edges = (
        [(node, node - 1) for node in range(1, 65)]
        + [(node, 100) for node in range(101, 110)]
        + [(200, 30)]
    )
    expected = [
        (node, max(distances, key=distances.get), max(distances.values()))
        for node, distances in compute_shortest_distances(edges).items()
    ]
    assert to_sorted_tuples(
        find_forest_roots(from_rows(spark, edges, ["node", "parent"]))
    ) == sorted(expected)


def test_connected_components(spark):
    edges = build_mixed_topology_edges()
    distances_by_source = compute_shortest_distances(edges + [(b, a) for a, b in edges])
    expected = [
        (node, min(reachable))
        for node, reachable in distances_by_source.items()
        if node != min(reachable)
    ]
    assert to_sorted_tuples(
        connected_components(from_rows(spark, edges, ["a", "b"]))
    ) == sorted(expected)


def test_shortest_paths(spark):
    edges = build_mixed_topology_edges()
    expected = [
        (start, end, hops)
        for start, distances in compute_shortest_distances(edges).items()
        for end, hops in distances.items()
        if hops
    ]
    assert to_sorted_tuples(
        shortest_paths(from_rows(spark, edges, ["source", "target"]))
    ) == sorted(expected)


def test_shortest_paths_with_skewed_hub_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 7)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 500)
    edges = [
        *((spoke, 0) for spoke in range(1, 41)),
        *((0, spoke) for spoke in range(30, 80)),
        (79, 80),
    ]
    expected = [
        (start, end, hops)
        for start, distances in compute_shortest_distances(edges).items()
        for end, hops in distances.items()
        if hops
    ]
    assert to_sorted_tuples(
        shortest_paths(from_rows(spark, edges, ["source", "target"]))
    ) == sorted(expected)


def test_shortest_paths_in_strongly_connected_ring_with_shortcuts(spark):
    edges = [
        (node, target % 300)
        for node in range(300)
        for target in (node + 1, 7 * node, 31 * node)
    ]
    expected = [
        (start, end, hops)
        for start, distances in compute_shortest_distances(edges).items()
        for end, hops in distances.items()
        if hops
    ]
    assert to_sorted_tuples(
        shortest_paths(from_rows(spark, edges, ["source", "target"]))
    ) == sorted(expected)
