"""Connected components on chains, stars, cycles and odd links."""

from __future__ import annotations

import random

from droidsift.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_long_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(5).shuffle(chain)
    star = [(1000, i) for i in range(1001, 1050)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000)]
    links = chain + star + cycle
    rows = spark.createDataFrame([*links, (None, 5), (7, 7)], "x long, y long")
    got = {r.node: r.component for r in connected_components(rows).collect()}
    assert got == union_find(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
