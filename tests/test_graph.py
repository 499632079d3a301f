"""Route-network operators against brute-force answers on graphs the tests build."""

from __future__ import annotations

import random
from collections import deque

from contrail.operators.graph import connected_components, reachability_hops, route_edges


def union_find_components(pairs: list[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    return {v: min(vs) for vs in members.values() for v in vs}


def bfs_hops(pairs: list[tuple[str, str]], source: str) -> dict[str, int]:
    out: dict[str, list[str]] = {}
    for a, b in pairs:
        out.setdefault(a, []).append(b)
    hops = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in out.get(v, []):
            if w not in hops:
                hops[w] = hops[v] + 1
                queue.append(w)
    return hops


def city(i: int) -> str:
    return f"c{i:04d}"


def components_of(spark, pairs):
    edges = spark.createDataFrame(pairs, "src string, dst string")
    return {r.vertex: r.component for r in connected_components(edges).collect()}


def test_components_long_chain_and_odd_links(spark):
    # a chain whose smallest city sits in the middle, so labels must travel both ways
    order = [city(i) for i in range(60)]
    random.Random(7).shuffle(order)
    pairs = list(zip(order, order[1:]))
    pairs += [("zz-self", "zz-self"), ("p", "q"), ("q", "p"), ("p", "q"), ("x", "y")]
    assert components_of(spark, pairs) == union_find_components(pairs)


def test_components_random_graphs(spark):
    rng = random.Random(11)
    for n, m in [(40, 30), (80, 120), (25, 200)]:
        pairs = [(city(rng.randrange(n)), city(rng.randrange(n))) for _ in range(m)]
        assert components_of(spark, pairs) == union_find_components(pairs)


def test_components_of_trips_drop_unnamed_cities(spark):
    trips = spark.createDataFrame(
        [("A", "B"), ("B", None), (None, "C"), ("D", "D"), ("E", "A")],
        "origin_city string, destination_city string",
    )
    got = {r.vertex: r.component for r in connected_components(route_edges(trips, directed=False)).collect()}
    assert got == {"A": "A", "B": "A", "E": "A", "D": "D"}


def test_reachability_matches_breadth_first_search(spark):
    rng = random.Random(5)
    pairs = [(city(rng.randrange(50)), city(rng.randrange(50))) for _ in range(90)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    source = pairs[0][0]
    got = {r.city: r.hops for r in reachability_hops(edges, source).collect()}
    assert got == bfs_hops(pairs, source)
