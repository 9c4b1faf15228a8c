"""Heat-plate raster jobs over ``plate_cells(plate_id, snapshot, i, j, value)``.

Each plate snapshot is a grid of temperatures whose outer cells are the fixed
border.  A smoothing pass (mean of the four edge neighbours) is one step of
the plate's relaxation; its largest move is the convergence residual, and the
largest change between two snapshots shows how far a plate has moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.raster import neighbor_mean, snapshot_max_delta
from meridian.session import read_table

_KEYS = ("plate_id", "snapshot")


def _cells(spark, base):
    return read_table(spark, base, "plate_cells").select("plate_id", "snapshot", "i", "j", "value")


def plate_neighbor_mean(spark: SparkSession, base: str) -> DataFrame:
    """One smoothing pass over every plate snapshot."""
    return neighbor_mean(_cells(spark, base), _KEYS).select(
        "plate_id", "snapshot", "i", "j", "interior", "value")


def plate_max_change(spark: SparkSession, base: str) -> DataFrame:
    """Per plate, the largest absolute change of a cell between snapshots 0 and 1."""
    return snapshot_max_delta(_cells(spark, base), ["plate_id"], "snapshot", 0, 1).select(
        "plate_id", "compared", "max_change")


def plate_pass_residual(spark: SparkSession, base: str) -> DataFrame:
    """Per plate snapshot: interior cells with a value and the largest move
    one smoothing pass would make."""
    smoothed = neighbor_mean(_cells(spark, base), _KEYS)
    counted = F.col("interior") & F.col("own_value").isNotNull()
    return (smoothed.groupBy(*_KEYS)
            .agg(F.count(F.when(counted, F.lit(1))).alias("interior_cells"),
                 F.max(F.when(counted, F.abs(F.col("value") - F.col("own_value")))).alias("residual")))


# DuckDB SQL stating the same results over a view named ``plate_cells``.
_STENCIL = """(SELECT c.plate_id, c.snapshot, c.i, c.j, c.value AS own_value,
  u.value AS up, d.value AS down, l.value AS lft, r.value AS rgt,
  (u.value IS NOT NULL AND d.value IS NOT NULL AND l.value IS NOT NULL AND r.value IS NOT NULL) AS interior
  FROM plate_cells c
  LEFT JOIN plate_cells u ON u.plate_id = c.plate_id AND u.snapshot = c.snapshot AND u.i = c.i - 1 AND u.j = c.j
  LEFT JOIN plate_cells d ON d.plate_id = c.plate_id AND d.snapshot = c.snapshot AND d.i = c.i + 1 AND d.j = c.j
  LEFT JOIN plate_cells l ON l.plate_id = c.plate_id AND l.snapshot = c.snapshot AND l.i = c.i AND l.j = c.j - 1
  LEFT JOIN plate_cells r ON r.plate_id = c.plate_id AND r.snapshot = c.snapshot AND r.i = c.i AND r.j = c.j + 1)"""

PLATE_NEIGHBOR_MEAN_SQL = f"""
SELECT plate_id, snapshot, i, j, interior,
       CASE WHEN interior THEN (up + down + lft + rgt) / 4.0 ELSE own_value END AS value
FROM {_STENCIL} s
"""

PLATE_MAX_CHANGE_SQL = """
SELECT p.plate_id, count(x.plate_id) AS compared, max(abs(x.a - x.b)) AS max_change
FROM (SELECT DISTINCT plate_id FROM plate_cells) p
LEFT JOIN (SELECT a.plate_id, a.value AS a, b.value AS b
           FROM plate_cells a JOIN plate_cells b
             ON a.plate_id = b.plate_id AND a.i = b.i AND a.j = b.j AND a.snapshot = 0 AND b.snapshot = 1
           WHERE a.value IS NOT NULL AND b.value IS NOT NULL) x ON p.plate_id = x.plate_id
GROUP BY p.plate_id
"""

PLATE_PASS_RESIDUAL_SQL = f"""
SELECT plate_id, snapshot,
       count(CASE WHEN interior AND own_value IS NOT NULL THEN 1 END) AS interior_cells,
       max(CASE WHEN interior AND own_value IS NOT NULL THEN abs((up + down + lft + rgt) / 4.0 - own_value) END)
         AS residual
FROM {_STENCIL} s GROUP BY plate_id, snapshot
"""
