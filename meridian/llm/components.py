"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored


def _lowered(links: DataFrame, large: bool) -> DataFrame:
    """One star step: each node hands its smallest neighbour (or itself) to its larger neighbours,
    or, in the small step, to its smaller neighbours and itself."""
    if large:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("_least")).select(
        F.col("a").alias("_node"), F.least("a", "_least").alias("_least"))
    told = sides.join(least, F.col("a") == F.col("_node"))
    if large:
        told = told.filter("b > a")
        return told.select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    own = least.select(F.col("_node").alias("a"), F.col("_least").alias("b"))
    return told.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(own).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (bigint columns ``a`` and ``b``, in any order,
    repeats and self-links allowed); ``component`` is the smallest node reachable.

    Every step is a pair of aggregations and joins on the links left, written to the shared folder,
    so no node's neighbours are gathered anywhere and the lineage stays short.  The number of rounds
    grows with the logarithm of the longest chain."""
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "components")
    seen = None
    while True:
        links = stored(_lowered(_lowered(links, large=True), large=False), "components")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
