"""Small utilities for building test tables."""

from __future__ import annotations

import os
import uuid


def write_tables(spark, root: str, tables: dict) -> str:
    """Write ``{name: (rows, ddl_schema)}`` as ``<dir>/<name>.parquet`` and return the dir."""
    base = os.path.join(root, f"tables-{uuid.uuid4().hex[:8]}")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base
