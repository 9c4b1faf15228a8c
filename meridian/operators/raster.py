"""Raster operators on cell tables ``(grid keys..., i, j, value)``.

A smoothing pass replaces each interior cell by the mean of its four edge
neighbours.  Instead of four self-joins, every cell sends its value to itself
and to its four neighbours tagged with the direction it is seen from, and one
grouped aggregation per target cell reassembles the stencil: a single shuffle,
keyed by cell, so no grid or plate is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (direction name, row offset, column offset) of the neighbour as seen from the
# target cell; a source cell at (i, j) is the "up" neighbour of (i + 1, j).
_DIRECTIONS = (("up", -1, 0), ("down", 1, 0), ("left", 0, -1), ("right", 0, 1))


def neighbor_mean(cells: DataFrame, keys: Sequence[str], i: str = "i", j: str = "j",
                  value: str = "value") -> DataFrame:
    """One smoothing pass.

    Returns ``keys, i, j, interior, value, own_value`` with one row per input
    cell.  A cell is interior when all four neighbours exist with non-null
    values; its new value is ``(up + down + left + right) / 4`` (its own value
    excluded, added in that fixed order).  Other cells keep their value.
    """
    keys = list(keys)
    sends = [F.struct(F.lit("self").alias("d"), F.col(i).alias("ti"), F.col(j).alias("tj"))]
    for name, di, dj in _DIRECTIONS:
        # the target sees this cell at offset (di, dj), so target = cell - offset
        sends.append(F.struct(F.lit(name).alias("d"), (F.col(i) - di).alias("ti"), (F.col(j) - dj).alias("tj")))
    spread = (cells.select(*keys, F.col(value).alias("_v"), F.explode(F.array(*sends)).alias("_s"))
              .select(*keys, F.col("_s.d").alias("_d"), F.col("_s.ti").alias(i), F.col("_s.tj").alias(j), "_v"))
    aggs = [F.max(F.when(F.col("_d") == "self", F.lit(1))).alias("_exists"),
            F.max(F.when(F.col("_d") == "self", F.col("_v"))).alias("own_value")]
    for name, _, _ in _DIRECTIONS:
        aggs.append(F.max(F.when(F.col("_d") == name, F.col("_v"))).alias(f"_{name}"))
    grouped = spread.groupBy(*keys, i, j).agg(*aggs).filter(F.col("_exists") == 1)
    interior = None
    for name, _, _ in _DIRECTIONS:
        c = F.col(f"_{name}").isNotNull()
        interior = c if interior is None else interior & c
    mean = (F.col("_up") + F.col("_down") + F.col("_left") + F.col("_right")) / F.lit(4.0)
    return grouped.select(*keys, i, j, interior.alias("interior"),
                          F.when(interior, mean).otherwise(F.col("own_value")).alias(value),
                          "own_value")


def snapshot_max_delta(cells: DataFrame, keys: Sequence[str], snapshot: str, old, new,
                       i: str = "i", j: str = "j", value: str = "value") -> DataFrame:
    """Per ``keys`` group: cells present with non-null values in both snapshots
    (``compared``) and the largest absolute change (``max_change``).

    Both snapshots are pivoted in one grouped aggregation by cell, then rolled
    up per group; no join.
    """
    keys = list(keys)
    per_cell = (cells.groupBy(*keys, i, j)
                .agg(F.max(F.when(F.col(snapshot) == old, F.col(value))).alias("_a"),
                     F.max(F.when(F.col(snapshot) == new, F.col(value))).alias("_b")))
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return (per_cell.groupBy(*keys)
            .agg(F.count(F.when(both, F.lit(1))).alias("compared"),
                 F.max(F.when(both, F.abs(F.col("_a") - F.col("_b")))).alias("max_change")))
