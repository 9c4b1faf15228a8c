"""Session helpers: recommended settings, table loading and durable scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and partition counts
# at runtime and splits skewed sort-merge-join partitions; ANSI stays on so bad
# casts and overflows fail loudly instead of producing nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions sized to fit executor memory
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    # streaming state (de-duplication keys, per-station windows) lives in
    # RocksDB on local disk instead of the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "meridian", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session has none
    (a local run) is a folder under the SQL warehouse registered instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = _join(warehouse, "_meridian_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    return _join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint root and read back.

    Later steps read finished rows with known sizes; a lost executor costs at most the tasks it was running."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_path(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the SQL warehouse for job outputs."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "meridian_outputs", f"{label}-{uuid.uuid4().hex[:12]}")


def unique_table_name(label: str) -> str:
    """A run-unique table name, so repeated runs never collide."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def _join(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *parts])
