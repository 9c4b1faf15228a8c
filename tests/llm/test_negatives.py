"""Hard-negative mining against a comparison of all rows, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import negatives
from meridian.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def rows_of(seed=1, count=700, groups=None):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups or 1, 12))
    out = []
    for i in range(count):
        vector = rng.normal(size=12) if groups is None else centres[i % groups] + 0.05 * rng.normal(size=12)
        out.append((i, [float(np.float32(x)) for x in vector / np.linalg.norm(vector)], int(rng.integers(0, 4)), "x"))
    return out


def brute_force(rows):
    """The same by comparing every anchor with every row."""
    known = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        known[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor, (vector, label) in known.items():
        if anchor % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, known[i][1])
                        for i, (other, _) in known.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:3]
            found += [(anchor, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()))


def test_equals_brute_force_with_odd_rows(spark):
    rows = rows_of()
    one = rows[0][1]
    rows += [(1000 + i, one, i % 4, None) for i in range(40)]  # ties
    rows += [rows[50], rows[50], (None, one, 1, "x"), (2000, None, 1, "x"), (2050, one, None, "x"), (2001, [0.0] * 12, 2, "x"),
             (2100, one[:5], 3, "x"), (2002, [None] + one[1:], 1, "x"), (2003, [float("nan")] + one[1:], 1, "x"),
             (2004, [float("inf")] + one[1:], 1, "x"), (2150, [], 1, "x")]
    expected = brute_force(rows)
    assert expected and mined(spark, rows) == expected


def test_many_small_trees_and_chunks_find_the_same(spark, monkeypatch):
    rows = rows_of(seed=2, count=1500, groups=30)
    for name, value in {"BLOCK_ROWS": 512, "ID_BITS": 9, "CHUNK_ANCHORS": 10, "LEAF_ROWS": 4, "SLICE_ANCHORS": 3}.items():
        monkeypatch.setattr(negatives, name, value)
    assert mined(spark, rows) == brute_force(rows)


def test_covering_radii_leave_nodes_out():
    rows = rows_of(seed=3, count=2000, groups=20)
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    tree = negatives.build_tree(vectors)
    anchors = vectors[:40]
    everything = np.full((40,), -(1 << 49)), np.full((40,), 1 << 49)
    all_leaves = len(list(negatives._leaves_to_visit(tree, anchors, *everything))[0])
    near = len(list(negatives._leaves_to_visit(tree, anchors, np.full(40, 60000), everything[1]))[0])
    assert all_leaves > 40 and near < all_leaves / 4


def test_no_rows_and_no_matches(spark):
    assert mined(spark, []) == []
    assert mined(spark, rows_of(count=1)) == []
