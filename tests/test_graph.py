"""Connected components against a plain search."""

import random

from meridian.operators.graph import connected_components


def _reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def _components(spark, links, schema="a bigint, b bigint"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, schema)).collect()}


def test_random_links_chains_and_hubs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    chain = [(1000 + (7 * i) % 101, 1000 + (7 * (i + 1)) % 101) for i in range(100)]
    hub = [(5000, i) for i in range(2000, 2300)]
    links += chain + hub + links[:20] + [(9000, 9000)]
    assert _components(spark, links) == _reachable(links)


def test_composite_nodes_and_no_links(spark):
    a, b, c = (1.0, 2.0), (1.0, 3.0), (0.0, 9.0)
    schema = "a struct<x:double,y:double>, b struct<x:double,y:double>"
    assert _components(spark, [(a, b), (b, c)], schema) == {a: c, b: c, c: c}
    assert _components(spark, []) == {}
