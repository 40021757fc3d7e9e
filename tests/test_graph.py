"""Link following and connected components against brute force on made-up graphs."""

from __future__ import annotations

import random

from postventa.operators.graph import connected_components, follow_links


def _walk(links: dict[int, int | None], start: int):
    seen, cur, hops = {start}, start, 0
    while links.get(cur) is not None and links[cur] in links:
        cur = links[cur]
        if cur in seen:
            return None, None
        seen.add(cur)
        hops += 1
    return cur, hops


def test_follow_links_matches_walk(spark):
    rng = random.Random(7)
    links: dict[int, int | None] = {}
    for i in range(1, 400):
        r = rng.random()
        links[i] = None if r < 0.2 else (rng.randint(1, 500) if r < 0.3 else rng.randint(1, i))
    links[400], links[401], links[402] = 401, 402, 400  # a cycle
    links[403] = 400  # runs into the cycle
    links[404] = 404  # points to itself
    links[405] = 999  # points to a missing node
    df = spark.createDataFrame(list(links.items()), "id bigint, next bigint")
    got = {r["id"]: (r["root"], r["hops"]) for r in follow_links(df).collect()}
    want = {i: _walk(links, i) for i in links}
    assert got == want


def test_connected_components_smallest_id(spark):
    rng = random.Random(3)
    members = [(i, f"k{rng.randint(0, 120)}") for i in range(1, 300)] + [(i, f"t{rng.randint(0, 200)}") for i in range(1, 300)]
    members += [(1000, None)]
    df = spark.createDataFrame(members, "id bigint, key string")
    got = {r["id"]: r["label"] for r in connected_components(df).collect()}
    parent = {i: i for i, _ in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict[str, int] = {}
    for i, k in members:
        if k is None:
            continue
        if k in by_key:
            a, b = find(i), find(by_key[k])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = i
    comps: dict[int, list[int]] = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    want = {i: min(c) for c in comps.values() for i in c}
    assert got == want


def test_connected_components_of_a_long_falling_chain(spark):
    # Each node shares a key with the next smaller one only.
    n = 250
    members = [(i, i) for i in range(1, n + 1)] + [(i, i - 1) for i in range(2, n + 1)]
    df = spark.createDataFrame(members + [(None, 3), (900, None)], "id bigint, key bigint")
    got = {r["id"]: r["label"] for r in connected_components(df).collect()}
    assert got == {i: 1 for i in range(1, n + 1)} | {900: 900}
