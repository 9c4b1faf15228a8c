"""Single linkage against a comparison of all pairs of points."""

import numpy as np
import pytest

from meridian.operators import linkage
from meridian.operators.linkage import linked_groups


def brute_force(ids, X, distance):
    """Each point's group: its least id, found from all pairwise distances."""
    order = np.argsort(ids)
    ids, X = ids[order], X[order]
    near = np.array([((X - x) ** 2).sum(axis=1) <= distance ** 2 for x in X])
    group = np.full(len(ids), -1)
    for start in range(len(ids)):
        todo = [start] if group[start] < 0 else []
        while todo:
            at = todo.pop()
            if group[at] < 0:
                group[at] = start
                todo += list(np.flatnonzero(near[at] & (group < 0)))
    return dict(zip(ids.tolist(), ids[group].tolist()))


def test_pairs_that_boxes_leave_open(spark):
    """Made-up shells around a cluster, just within and just beyond the linking distance."""
    rng = np.random.default_rng(5)
    spread = rng.uniform(0, 0.8, size=(400, 3))
    turn = rng.normal(size=(400, 3))
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    shell = 0.4 + turn * rng.choice([1.55, 1.7, 1.8], size=400)[:, None]
    X = np.vstack([spread, shell[::40], [[9, 9, 9], [10, 9, 9], [9, 9, 9]], rng.uniform(20, 30, size=(150, 3))])
    rows = [(i * 7 % 1009, *map(float, x)) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, z double")
    got = {r.id: r.group_id for r in linked_groups(df, "id", ["x", "y", "z"], 1.0).collect()}
    assert got == brute_force(np.array([r[0] for r in rows]), X, 1.0)
    assert linked_groups(df.limit(0), "id", ["x", "y", "z"], 1.0).collect() == []


def test_cells_joined_by_the_nearest_are_not_compared_again(spark, monkeypatch):
    pairs, stored = [], linkage.stored

    def kept(df, label):
        table = stored(df, label)
        if label == "linkage-pairs":
            pairs.append(table)
        return table

    monkeypatch.setattr(linkage, "stored", kept)
    cube = spark.range(1000).selectExpr("id", "id % 10 * 1.8D AS x", "id div 10 % 10 * 1.8D AS y", "id div 100 * 1.8D AS z")
    assert {r.group_id for r in linkage.linked_cells(cube, "id", ["x", "y", "z"], 3.0).collect()} == {0}
    assert [table.isEmpty() for table in pairs] == [False, True]
