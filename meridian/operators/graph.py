"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Both star steps of one round over ``links`` (``a`` > ``b``).

    First every node's larger neighbours are linked to the least node it sees, then its smaller
    neighbours are.  Neither step joins or splits a component.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("seen")).select(
        F.col("a").alias("node"), F.least("a", "seen").alias("least"))
    larger = (links.join(least, F.col("b") == F.col("node"))
              .select("a", F.col("least").alias("b")).distinct())
    own = larger.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
    smaller = larger.join(own, F.col("a") == F.col("node"))
    return (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(own.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .filter("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the least node reachable.

    ``links`` has columns ``a`` and ``b`` of one orderable type (structs too), in any order; repeated
    links change nothing, and a node linked with itself only is a component of its own.

    The links of a round are written to the shared folder.  Least neighbours are found by aggregations
    that combine before the shuffle; a node with very many links is split by Spark's skew join.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    given = stored(links.select("a", "b"), "links")
    links = stored(given.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        links = stored(_towards_least(links), "links")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return (nodes.join(links, F.col("node") == F.col("a"), "left")
            .select("node", F.coalesce("b", "node").alias("component")))
