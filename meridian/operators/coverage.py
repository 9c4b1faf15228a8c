"""Greedy maximum coverage: sites picked one after another by what they reach that no earlier one does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.ordering import dense_sequence
from meridian.session import stored


def greedy_cover(reach: DataFrame) -> DataFrame:
    """The greedy picks: ``pick`` (from 1), ``site``, ``added_items`` and ``added_weight``.

    ``reach`` has one row per ``site`` and ``item`` it reaches, with the item's positive ``weight``.  Each pick is the
    site with the largest weight of items not reached yet, on ties the least ``site``, until every item is.

    Picks are not made one by one.  A site that beats every other site it shares an open item with will be picked
    with just that gain whatever happens elsewhere, because gains only fall.  So each round picks all such sites over
    the cluster and takes their items away; sorted by gain, the picks are those of the one-by-one order.
    """
    reach = stored(reach.select("site", "item", "weight"), "coverage")
    picks = None
    while True:
        gains = reach.groupBy("site").agg(F.sum("weight").alias("added_weight"), F.count(F.lit(1)).alias("added_items"))
        claims = (reach.join(gains, "site").groupBy("item")
                  .agg(F.min(F.struct(-F.col("added_weight"), "site")).alias("_best")).select(F.col("_best.site").alias("site")))
        won = claims.groupBy("site").agg(F.count(F.lit(1)).alias("_won"))
        now = stored(gains.join(won, "site").filter("_won = added_items").drop("_won"), "coverage-picks")
        picks = now if picks is None else picks.union(now)
        if now.isEmpty():
            break
        gone = reach.join(now.select("site"), "site", "left_semi").select("item")
        reach = stored(reach.join(gone, "item", "left_anti"), "coverage")
    return (dense_sequence(picks, [F.col("added_weight").desc(), F.col("site")], "pick")
            .select("pick", "site", "added_items", "added_weight"))
