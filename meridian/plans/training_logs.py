"""Training-log jobs over ``fit_history(run_id, epoch, mae, val_mae, logged_at)``.

Runs that were stopped and resumed log some epochs twice; the record with the
latest ``logged_at`` is the one that counts.  Curves are smoothed with a
window-51 cubic Savitzky-Golay filter, and the first epoch at which an error
reaches 0.1 marks when a run became good enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.series import first_step_at_or_below, savgol_smooth
from meridian.session import read_table

THRESHOLD = 0.1
WINDOW = 51
ORDER = 3


def _history(spark, base):
    return read_table(spark, base, "fit_history").select("run_id", "epoch", "mae", "val_mae", "logged_at")


def _latest_with_restart_flag(raw: DataFrame) -> DataFrame:
    """Per (run, epoch): the latest record and how many distinct times it was logged.

    One grouped aggregation with map-side partial results; the max of a
    struct led by ``logged_at`` picks the latest record.
    """
    return (raw.groupBy("run_id", "epoch")
            .agg(F.max(F.struct("logged_at", "mae", "val_mae")).alias("_last"),
                 F.count_distinct("logged_at").alias("_logs"))
            .select("run_id", "epoch", F.col("_last.mae").alias("mae"), F.col("_last.val_mae").alias("val_mae"),
                    F.col("_last.logged_at").alias("logged_at"), "_logs"))


def latest_fit_history(spark: SparkSession, base: str) -> DataFrame:
    """One record per run and epoch: the latest logged."""
    return _latest_with_restart_flag(_history(spark, base)).drop("_logs")


def smoothed_history(spark: SparkSession, base: str) -> DataFrame:
    """Latest records with both error curves smoothed per run."""
    latest = latest_fit_history(spark, base).select("run_id", "epoch", "mae", "val_mae")
    out = savgol_smooth(latest, ["run_id"], "epoch", ["mae", "val_mae"], ["smooth_mae", "smooth_val_mae"],
                        WINDOW, ORDER)
    return out.select("run_id", "epoch", "mae", "val_mae", "smooth_mae", "smooth_val_mae")


def mae_threshold_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the first epoch with error at most 0.1: training, validation
    and smoothed validation."""
    s = smoothed_history(spark, base)
    return (s.groupBy("run_id")
            .agg(first_step_at_or_below(F.col("epoch"), F.col("mae"), THRESHOLD).alias("first_epoch_mae"),
                 first_step_at_or_below(F.col("epoch"), F.col("val_mae"), THRESHOLD).alias("first_epoch_val"),
                 first_step_at_or_below(F.col("epoch"), F.col("smooth_val_mae"), THRESHOLD)
                 .alias("first_epoch_smooth_val")))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per run: epochs, final and best errors, and whether it restarted."""
    latest = _latest_with_restart_flag(_history(spark, base))
    best = F.min(F.when(F.col("val_mae").isNotNull(), F.struct("val_mae", "epoch")))
    return (latest.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("epochs"),
                 F.max(F.struct("epoch", "mae", "val_mae")).alias("_final"),
                 best.alias("_best"),
                 F.max(F.col("_logs") >= 2).alias("restarted"))
            .select("run_id", "epochs", F.col("_final.epoch").alias("last_epoch"),
                    F.col("_final.mae").alias("final_mae"), F.col("_final.val_mae").alias("final_val_mae"),
                    F.col("_best.val_mae").alias("best_val_mae"), F.col("_best.epoch").alias("best_val_epoch"),
                    "restarted"))


# DuckDB SQL stating the same results over a view named ``fit_history``.
LATEST_FIT_HISTORY_SQL = """
SELECT run_id, epoch, mae, val_mae, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
  FROM (SELECT DISTINCT run_id, epoch, mae, val_mae, logged_at FROM fit_history) d) t
WHERE rn = 1
"""


def _savgol_sql(value: str) -> str:
    # Weights from orthogonal (Gram) polynomials of degree 0..3 on x = -25..25,
    # an independent statement of the least-squares cubic.
    return f"""
WITH xs AS (SELECT range - 25 AS x FROM range(51)),
nrm AS (SELECT count(*) AS s0, sum(x * x) AS s1, sum(pow(x * x - 650.0 / 3, 2)) AS s2,
               sum(pow(x * x * x - x * 389.8, 2)) AS s3 FROM xs),
w AS (SELECT a.x AS t, b.x AS k,
             1.0 / s0 + a.x * b.x / s1 + (a.x * a.x - 650.0 / 3) * (b.x * b.x - 650.0 / 3) / s2
             + (a.x * a.x * a.x - a.x * 389.8) * (b.x * b.x * b.x - b.x * 389.8) / s3 AS w
      FROM xs a, xs b, nrm),
l AS (SELECT run_id, epoch, {value} AS v,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS p,
             count(*) OVER (PARTITION BY run_id) AS n,
             count({value}) OVER (PARTITION BY run_id) AS nv
      FROM ({LATEST_FIT_HISTORY_SQL}) h),
pos AS (SELECT *, least(greatest(p - 25, 0), n - 51) AS s FROM l WHERE n >= 51 AND nv = n)
SELECT pos.run_id, pos.epoch, sum(w.w * q.v) AS smooth
FROM pos JOIN l q ON q.run_id = pos.run_id AND q.p BETWEEN pos.s AND pos.s + 50
JOIN w ON w.t = pos.p - pos.s - 25 AND w.k = q.p - pos.s - 25
GROUP BY pos.run_id, pos.epoch
"""


SMOOTHED_HISTORY_SQL = f"""
SELECT h.run_id, h.epoch, h.mae, h.val_mae, a.smooth AS smooth_mae, b.smooth AS smooth_val_mae
FROM ({LATEST_FIT_HISTORY_SQL}) h
LEFT JOIN ({_savgol_sql('mae')}) a ON a.run_id = h.run_id AND a.epoch = h.epoch
LEFT JOIN ({_savgol_sql('val_mae')}) b ON b.run_id = h.run_id AND b.epoch = h.epoch
"""

MAE_THRESHOLD_EPOCH_SQL = f"""
SELECT run_id, min(CASE WHEN mae <= 0.1 THEN epoch END) AS first_epoch_mae,
       min(CASE WHEN val_mae <= 0.1 THEN epoch END) AS first_epoch_val,
       min(CASE WHEN smooth_val_mae <= 0.1 THEN epoch END) AS first_epoch_smooth_val
FROM ({SMOOTHED_HISTORY_SQL}) s GROUP BY run_id
"""

RUN_SUMMARY_SQL = f"""
WITH h AS ({LATEST_FIT_HISTORY_SQL}),
r AS (SELECT run_id, bool_or(c >= 2) AS restarted FROM (
        SELECT run_id, epoch, count(DISTINCT logged_at) AS c FROM fit_history GROUP BY run_id, epoch) x
      GROUP BY run_id),
f AS (SELECT run_id, count(*) AS epochs, max(epoch) AS last_epoch FROM h GROUP BY run_id),
b AS (SELECT run_id, val_mae AS best_val_mae, epoch AS best_val_epoch FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_mae, epoch) AS rn
        FROM h WHERE val_mae IS NOT NULL) y WHERE rn = 1)
SELECT f.run_id, f.epochs, f.last_epoch, h.mae AS final_mae, h.val_mae AS final_val_mae,
       b.best_val_mae, b.best_val_epoch, r.restarted
FROM f JOIN h ON h.run_id = f.run_id AND h.epoch = f.last_epoch
LEFT JOIN b ON b.run_id = f.run_id JOIN r ON r.run_id = f.run_id
"""

