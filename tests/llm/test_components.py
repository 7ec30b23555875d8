"""Connected components against a union-find over small graphs."""

import random

from starmart.operators.graph import connected_components


def _union_find(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def test_paths_stars_and_random_graphs(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(1000, 1060)]
    links += [(2 * i, 2 * i + 3) for i in range(30)] + [(2 * i + 3, 2 * i + 2) for i in range(30)]
    links += [(9999, k) for k in range(5000, 5100)] + [(7000, k) for k in range(7001, 7100)] + [(7, 7)]
    links += [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(450)]
    found = connected_components(spark.createDataFrame([*links, (None, 5), (12345, None)], "a bigint, b bigint")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component"] for row in found} == _union_find(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
