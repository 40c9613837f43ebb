"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tiegraph.operators.components import connected_components


def plain_components(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(root)}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(n, n + 1) for n in range(1000, 1060)]          # a chain
    links += [(5000, n) for n in range(5001, 5100)]           # a star
    links += [(7, 7), (None, 3), (9, None), links[0], links[0][::-1]]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == plain_components(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0
