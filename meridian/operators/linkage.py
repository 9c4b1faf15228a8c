"""Single linkage: groups of points joined by chains of short distances, over a grid.

Cells are so small that all points of one are linked without comparison, so a cell is one node however many
points it holds.  Between cells, the boxes around their points and one point of each decide nearly every pair.
Pairs that stay open and would join two groups are cut into smaller cells until their boxes decide as well.
Points are only ever aggregated by cell; no step compares the points of a cell with those of another.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.graph import connected_components
from meridian.session import stored

FINER = 4  # cells on each axis that replace one in the next round; a power of 2 keeps the borders exact
COARSER = 3  # cells on each axis of a neighbourhood: at least the linking distance
SEARCH_AXES = 6  # neighbourhoods are looked up by these axes at most, 3 places on each


def _side(axes: int, distance: float) -> float:
    """Width of a grid cell at level 0."""
    return distance / sqrt(axes) * (1 - 1e-9)


def cell_of(cols: Sequence[str], distance: float, level: int = 0) -> Column:
    """The grid cell of a point; points of one cell at level 0 are at most ``distance`` apart."""
    side = _side(len(cols), distance) / FINER ** level
    return F.array(*[F.floor(F.col(c) / F.lit(side)).cast("bigint") for c in cols])


def _boxes(points: DataFrame, id_col: str, cols: Sequence[str], cell: Column) -> DataFrame:
    """Per cell its least id (``node``), that point, and the box around its points."""
    first = F.min(F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"p{i}") for i, c in enumerate(cols)]))
    return (points.groupBy(cell.alias("cell"))
            .agg(first.alias("_first"), *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)])
            .select("cell", F.col("_first.id").alias("node"), *[f"_first.p{i}" for i in range(len(cols))],
                    *[f"{side}{i}" for side in ("lo", "hi") for i in range(len(cols))]))


def _named(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(*[F.col(c).alias(f"{side}_{c}") for c in boxes.columns])


def _squares(terms: list[Column]) -> Column:
    squares = [t * t for t in terms]
    return sum(squares[1:], squares[0])


def _gap(axes: int) -> Column:
    """Squared least distance between the boxes of ``a`` and ``b``."""
    return _squares([F.greatest(F.lit(0.0), F.col(f"a_lo{i}") - F.col(f"b_hi{i}"), F.col(f"b_lo{i}") - F.col(f"a_hi{i}"))
                     for i in range(axes)])


def _near_for_sure(axes: int, limit: float) -> Column:
    """Whether the whole boxes, or the two points known of them, lie within the squared distance ``limit``."""
    reach = _squares([F.greatest(F.col(f"a_hi{i}") - F.col(f"b_lo{i}"), F.col(f"b_hi{i}") - F.col(f"a_lo{i}"))
                      for i in range(axes)])
    known = _squares([F.col(f"a_p{i}") - F.col(f"b_p{i}") for i in range(axes)])
    return (reach <= limit) | (known <= limit)


def _neighbouring(boxes: DataFrame, groups: DataFrame, axes: int, distance: float, beside: bool) -> DataFrame:
    """Pairs of cells of different ``groups`` whose boxes lie within ``distance``.

    Cells are gathered in neighbourhoods at least the distance wide.  A neighbourhood looks for others in those of
    half of the places around it that its points can reach, so the work grows with the occupied places.  Only hashes
    of places are looked up: two places with one hash add pairs that their boxes rule out again.

    ``beside`` takes the neighbourhood itself and the next one on each axis, otherwise the remaining places are taken.
    Once the first have joined most cells, few neighbourhoods with more than one group are left for the others.
    """
    used, limit = min(axes, SEARCH_AXES), distance * distance
    width = COARSER * _side(axes, distance)
    boxes = boxes.join(groups.select("node", "group_id"), "node").withColumn("area", F.transform(F.slice("cell", 1, used), lambda x: F.floor(x / COARSER)))
    around = boxes.groupBy("area").agg(*[F.min(f"lo{i}").alias(f"lo{i}") for i in range(used)],
                                       *[F.max(f"hi{i}").alias(f"hi{i}") for i in range(used)],
                                       F.min("group_id").alias("least"), F.max("group_id").alias("most"))
    # the digits of a number to base 3 are one step on every axis; the upper half and the middle are enough
    digits = [F.floor(F.col("step") / 3 ** i) % 3 - 1 for i in range(used)]
    ways = []
    for i, digit in enumerate(digits):
        at = F.element_at("area", i + 1)
        up, down = (at + 1) * F.lit(width), at * F.lit(width)
        slack = (F.abs(at) + 1) * F.lit(width * 1e-12)  # borders are rounded
        ways.append(F.when(digit == 0, 0.0).otherwise(F.greatest(
            F.lit(0.0), F.when(digit == 1, up - F.col(f"hi{i}")).otherwise(F.col(f"lo{i}") - down) - slack)))
    steps = sum((F.abs(d) for d in digits), F.lit(0))
    places = (around.withColumn("step", F.explode(F.sequence(F.lit(3 ** used // 2), F.lit(3 ** used - 1))))
              .filter((steps <= 1) if beside else (steps > 1)).filter(_squares(ways) <= limit)
              .select("least", "most", F.xxhash64("area").alias("a_area"),
                      F.xxhash64(F.array(*[F.element_at("area", i + 1) + d for i, d in enumerate(digits)])).alias("b_area")))
    others = around.select(F.xxhash64("area").alias("b_area"), F.col("least").alias("_least"), F.col("most").alias("_most"))
    areas = (places.join(others, "b_area").filter(F.least("least", "_least") < F.greatest("most", "_most"))
             .select("a_area", "b_area").distinct()
             .repartition(4 * boxes.sparkSession.sparkContext.defaultParallelism, "a_area"))
    boxes = boxes.withColumn("area", F.xxhash64("area"))
    return (areas.join(_named(boxes, "a"), "a_area").join(_named(boxes, "b"), "b_area")
            .filter((F.col("a_area") != F.col("b_area")) | (F.col("a_node") < F.col("b_node")))
            .filter("a_group_id <> b_group_id")
            .filter(_gap(axes) <= limit))


def linked_cells(points: DataFrame, id_col: str, cols: Sequence[str], distance: float) -> DataFrame:
    """``cell`` and ``group_id`` of every occupied grid cell.

    Two points are linked when their Euclidean distance is at most ``distance``; a group is a largest set of
    points joined by chains of links, and ``group_id`` its least id.  ``points`` has one row per id and a value
    for every coordinate.
    """
    axes, limit = len(cols), distance * distance
    points = stored(points.select(id_col, *cols), "linkage-points")
    boxes = stored(_boxes(points, id_col, cols, cell_of(cols, distance)), "linkage-cells")
    groups = stored(boxes.select("cell", "node", F.col("node").alias("group_id")), "linkage-groups")

    def neighbours(beside: bool) -> DataFrame:
        return stored(_neighbouring(boxes, groups, axes, distance, beside).select(
            F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_cell", "b_cell",
            F.col("a_cell").alias("a_whole"), F.col("b_cell").alias("b_whole"),
            _near_for_sure(axes, limit).alias("linked")), "linkage-pairs")

    pairs = neighbours(beside=True)
    groups = _joined(groups, pairs.filter("linked"))
    pairs = pairs.filter("NOT linked").union(neighbours(beside=False))
    level = 0
    while True:
        groups = _joined(groups, pairs.filter("linked"))
        open_pairs = stored(_between_groups(pairs.filter("NOT linked"), groups), "linkage-open")
        if open_pairs.isEmpty():
            return groups.select("cell", "group_id")
        level += 1
        pairs = stored(_finer_pairs(points, open_pairs, id_col, cols, distance, level), "linkage-pairs")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` between their cells connect."""
    group = groups.select("node", "group_id")
    between = (links.select("a", "b").join(group.toDF("a", "_a"), "a").join(group.toDF("b", "_b"), "b")
               .filter("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    merged = connected_components(between).toDF("group_id", "_least")
    return stored(groups.join(merged, "group_id", "left")
                  .select("cell", "node", F.coalesce("_least", "group_id").alias("group_id")), "linkage-groups")


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    group = groups.select("node", "group_id")
    return (pairs.join(group.toDF("a", "_a"), "a").join(group.toDF("b", "_b"), "b").filter("_a <> _b")
            .drop("_a", "_b", "linked"))


def _finer_pairs(points: DataFrame, pairs: DataFrame, id_col: str, cols: Sequence[str], distance: float,
                 level: int) -> DataFrame:
    """The open pairs again, each cell replaced by the smaller ones inside it."""
    axes, limit = len(cols), distance * distance
    whole = pairs.select(F.explode(F.array("a_whole", "b_whole")).alias("_whole")).distinct()
    inside = points.join(whole, cell_of(cols, distance) == F.col("_whole"), "left_semi")
    boxes = stored(_boxes(inside, id_col, cols, cell_of(cols, distance, level)).withColumn(
        "parent", F.transform("cell", lambda x: F.floor(x / FINER))), "linkage-finer")
    return (pairs.withColumnsRenamed({"a_cell": "a_parent", "b_cell": "b_parent"})
            .join(_named(boxes, "a"), "a_parent").join(_named(boxes, "b"), "b_parent")
            .filter(_gap(axes) <= limit)
            .select("a", "b", "a_cell", "b_cell", "a_whole", "b_whole", _near_for_sure(axes, limit).alias("linked")))


def linked_groups(points: DataFrame, id_col: str, cols: Sequence[str], distance: float) -> DataFrame:
    """``points`` with the ``group_id`` of each; see ``linked_cells``."""
    cells = linked_cells(points, id_col, cols, distance)
    return points.withColumn("cell", cell_of(cols, distance)).join(cells, "cell").drop("cell")
