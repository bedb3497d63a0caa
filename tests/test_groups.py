"""Connected groups against a plain walk along the links."""

from __future__ import annotations

import random

from jobsift.operators.groups import connected


def test_groups_equal_a_walk_along_the_links(spark):
    random.seed(2)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(230)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2200)] + links[:9]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = connected(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == root
    text = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "x")], "a string, b string")
    assert sorted(map(tuple, connected(text).collect())) == [("a", "a"), ("b", "a"), ("c", "a")]
    assert connected(text.limit(0)).count() == 0
