"""Hard negatives for contrastive training: exact inner-product search with cover trees."""

from __future__ import annotations

import io
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.storage import stored

BLOCK_ROWS = 8192  # candidates of one tree
CHUNK_ANCHORS = 4096  # anchors that meet a tree at once
LEAF_ROWS = 64
SLICE_ANCHORS = 256  # anchors of one matrix product
SHRINK = 0.5  # a child's covering radius against its parent's
ID_BITS = 13  # a candidate's place in its block, 2^13 = BLOCK_ROWS
NOTHING = np.iinfo(np.int64).min


def _cover(points: np.ndarray, radius: float, most: int) -> np.ndarray | None:
    """Which of the points chosen as centres covers each point within ``radius`` (an angle).

    Every centre is farther than ``radius`` from the others.  Nothing when that takes over ``most``
    centres: such points have no structure that a tree could use."""
    owner = np.zeros(len(points), np.int64)
    nearest = points @ points[0]
    limit = np.cos(radius)
    for centre in range(1, most + 1):
        far = int(nearest.argmin())
        if nearest[far] >= limit:
            return owner
        cosine = points @ points[far]
        closer = cosine > nearest
        owner[closer], nearest[closer] = centre, cosine[closer]
        owner[far], nearest[far] = centre, 1.0
    return None


def build_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over ``vectors`` (one a row).

    A further coordinate raises every vector to the longest one's norm, so the vectors lie on a
    sphere and a larger inner product with an anchor means a smaller angle to it.  Nodes are listed
    level by level: the direction of the centre, the angle that covers all members, where the
    members lie in ``order``, and the parent."""
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    longest = float(np.sqrt(norms.max()))
    directions = np.hstack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]]) / (longest or 1.0)
    order = np.arange(len(vectors))
    nodes = []

    def add(first: int, last: int, parent: int) -> None:
        members = directions[order[first:last]]
        centre = members[0]
        angle = float(np.arccos(np.clip((members @ centre).min(), -1, 1))) + 1e-6  # above any rounding
        nodes.append((centre, angle, first, last, parent))

    add(0, len(vectors), -1)
    at = 0
    while at < len(nodes):
        _, angle, first, last, _ = nodes[at]
        if last - first > LEAF_ROWS and angle > 1e-5:
            owner = _cover(directions[order[first:last]], angle * SHRINK, (last - first) // 4)
            if owner is not None:
                order[first:last] = order[first:last][np.argsort(owner, kind="stable")]
                edges = first + np.concatenate([[0], np.cumsum(np.bincount(owner))])
                for begin, end in zip(edges[:-1], edges[1:]):
                    if end > begin:
                        add(int(begin), int(end), at)
        at += 1
    centres, angles, first, last, parent = map(np.array, zip(*nodes))
    return {"order": order, "centres": centres, "angles": angles, "first": first, "last": last, "parent": parent,
            "norm": np.array(longest)}


def _leaves_to_visit(tree: dict, anchors: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Pairs of anchor and leaf that may hold a score between ``low`` and ``high``, and the score they may reach.

    Goes down level by level; the angles between anchor, centre and members bound the scores of a node."""
    norms = np.sqrt((anchors ** 2).sum(axis=1))
    parent = tree["parent"]
    leaf = ~np.isin(np.arange(len(parent)), parent)
    pairs = []
    level, near = np.array([0]), np.ones((len(anchors), 1), bool)
    while len(level):
        reach = norms[:, None] * tree["norm"]
        cosine = (anchors @ tree["centres"][level, :-1].T) / np.maximum(norms, 1e-300)[:, None]
        angle = np.arccos(np.clip(cosine, -1, 1))
        upper = reach * np.cos(np.maximum(angle - tree["angles"][level], 0)) + 1e-3
        lower = reach * np.cos(np.minimum(angle + tree["angles"][level], np.pi)) - 1e-3
        near = near & (upper >= low[:, None]) & (lower <= high[:, None])
        who, which = np.nonzero(near & leaf[level])
        pairs.append((who, level[which], upper[who, which]))
        below = np.flatnonzero(np.isin(parent, level))
        near = near[:, np.searchsorted(level, parent[below])]
        level = below
    return (np.concatenate(part) for part in zip(*pairs))


def search_tree(tree: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray,
                low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> np.ndarray:
    """For every anchor and window the ``count`` best scores between ``low`` and ``high`` (both anchors x windows).

    Only candidates of the anchor's label, or only those of others, take part, and never the anchor
    itself.  ``ids`` must ascend: a result is ``score << ID_BITS | (BLOCK_ROWS - 1 - place of the id)``,
    so the larger number is the better one also between equal scores.  Missing ones are ``NOTHING``.

    Leaves are visited from the most promising one on, and left out once a window holds ``count``
    scores that they cannot reach."""
    best = np.full((*low.shape, count), NOTHING)
    who, leaf, upper = _leaves_to_visit(tree, anchors, low.min(axis=1), high.max(axis=1))
    turn = np.lexsort((-upper, who))
    who, leaf, upper = who[turn], leaf[turn], upper[turn]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    done = 0
    while (place >= done).any():
        now = (place >= done) & (place < max(1, 2 * done))
        floor = np.where(best[..., -1] == NOTHING, low, np.maximum(low, best[..., -1] >> ID_BITS))
        now &= (upper[:, None] >= floor[who]).any(axis=1)
        for node in np.unique(leaf[now]):
            rows = tree["order"][tree["first"][node]:tree["last"][node]]
            several = who[now & (leaf == node)]
            for at in range(0, len(several), SLICE_ANCHORS):
                some = several[at:at + SLICE_ANCHORS]
                scores = (anchors[some] @ vectors[rows].T).astype(np.int64)
                fits = (labels[rows] == anchor_labels[some, None]) == same_label
                fits &= ids[rows] != anchor_ids[some, None]
                ranked = (scores << ID_BITS) + (BLOCK_ROWS - 1 - rows)
                for window in range(low.shape[1]):
                    inside = fits & (scores >= low[some, window, None]) & (scores <= high[some, window, None])
                    found = np.hstack([best[some, window], np.where(inside, ranked, NOTHING)])
                    best[some, window] = -np.sort(-np.partition(found, -count, axis=1)[:, -count:], axis=1)
        done = max(1, 2 * done)
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tree_of_block(block: pa.Table, width: int) -> pa.Table:
    block = block.sort_by("id")
    vectors = _matrix(block["vector"], width)
    out = io.BytesIO()
    np.savez(out, ids=block["id"].to_numpy(), labels=block["label"].to_numpy(), vectors=vectors,
             **build_tree(vectors))
    return pa.table({"block": block["block"][:1], "tree": pa.array([out.getvalue()], pa.binary())})


def _search(trees: pa.Table, anchors: pa.Table, width: int, same_label: bool, count: int) -> pa.Table:
    found = {"anchor_id": [], "window": [], "id": [], "score": []}
    if len(trees) and len(anchors):
        tree = dict(np.load(io.BytesIO(trees["tree"][0].as_py())))
        ids, labels, vectors = tree.pop("ids"), tree.pop("labels"), tree.pop("vectors")
        anchor_ids = anchors["id"].to_numpy()
        low, high = _windows(anchors["low"], 1 << 49), _windows(anchors["high"], -(1 << 49))
        best = search_tree(tree, ids, labels, vectors, anchor_ids, anchors["label"].to_numpy(),
                           _matrix(anchors["vector"], width), low, high, same_label, count)
        who, window, place = np.nonzero(best != NOTHING)
        ranked = best[who, window, place]
        found = {"anchor_id": anchor_ids[who], "window": window,
                 "id": ids[BLOCK_ROWS - 1 - (ranked & (BLOCK_ROWS - 1))], "score": ranked >> ID_BITS}
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def _windows(column: pa.ChunkedArray, none: int) -> np.ndarray:
    """One border of every anchor's windows as a matrix; ``none`` where an anchor has fewer windows."""
    lists = column.to_pylist()
    out = np.full((len(lists), max(map(len, lists))), none, np.int64)
    for row, borders in zip(out, lists):
        row[:len(borders)] = borders
    return out


def _floor_share(score: Column, share: Fraction) -> Column:
    """``share`` of an integer, rounded down without leaving integers."""
    parts = score * F.lit(share.numerator)
    return ((parts - F.pmod(parts, F.lit(share.denominator))) / share.denominator).cast("bigint")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        window: Sequence[Fraction] = (Fraction(1, 2), Fraction(19, 20))) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best matches of other labels
    that score within ``window`` of it: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``; of equal
    scores the smaller id comes first.  ``is_anchor`` picks the anchors by the columns of ``rows``.

    1. Rows are dealt by id into blocks of a few thousand, and each block gets a cover tree.
    2. Every anchor meets every tree, in chunks of bounded size.  A tree's covering radii rule out
       nodes whose scores lie outside the window or below what is found already; the members of the
       others are compared exactly.
    3. The best ones of all blocks are merged, first for the matches of the anchor's label, then for the
       windows that these set.

    The result is exact.  The work is at most anchors times rows, and less where vectors form groups.

    ``id_col`` and ``label_col`` hold integers.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part.  Rows that repeat an id count as one, the smallest by label and
    vector.  Shorter vectors count as filled up with zeros.  Scores must stay within 2^49.  An empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
             .select(F.col(id_col).cast("bigint").alias("id"),
                     F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"),
                              F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row")))
    candidates = stored(given.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives-rows")
    total, chosen, width = candidates.agg(
        F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # half as many again as would fill the blocks evenly, so that none grows beyond BLOCK_ROWS
    blocks, chunks = 1 + 3 * total // (2 * BLOCK_ROWS), 1 + chosen // CHUNK_ANCHORS
    trees = stored(
        candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .select("block", "id", "label", "vector").groupBy("block")
        .applyInArrow(lambda block: _tree_of_block(block, width), "block int, tree binary"), "negatives-trees")
    anchors = candidates.filter("anchor").select("id", "label", "vector")

    def best(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        dealt = (queries.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        spread = trees.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        found = (spread.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk"))
                 .applyInArrow(lambda tree, some: _search(tree, some, width, same_label, count),
                               "anchor_id bigint, window bigint, id bigint, score bigint"))
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anything = [F.array(F.lit(limit).cast("bigint")) for limit in (-(1 << 49), 1 << 49)]
    matches = stored(best(anchors.select("*", anything[0].alias("low"), anything[1].alias("high")), True, positives)
                     .select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score")), "negatives-positives")
    least, most = window
    score = F.col("positive_score")
    borders = (matches.withColumn("low", -_floor_share(-score, least)).withColumn("high", _floor_share(score, most))
               .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("_w"))
               .select("anchor_id", F.col("_w.low").alias("low"), F.col("_w.high").alias("high")))
    windows = anchors.join(borders, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    return (best(windows, False, negatives).join(matches, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
