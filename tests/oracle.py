"""Helpers that compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "detections", "search_boxes", "raw_files", "space_points", "trajectory_samples",
    "fit_history", "plate_cells", "zip_zones", "depots", "shop_customers", "shop_orders",
    "order_details",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    return v


def normalized_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, 15) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(_norm(x, digits) if isinstance(x, (float, tuple)) else x))
                                           for x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, digits: int = 6, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Order-insensitive equality of Spark and DuckDB rows, floats within tolerance."""
    got = normalized_rows(spark_rows(spark_df), digits)
    exp = normalized_rows(duck_rows(con, sql), digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_tol), f"{g} != {e}"
