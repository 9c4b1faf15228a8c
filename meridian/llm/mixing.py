"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.storage import stored
from meridian.llm.words import WORD
from meridian.operators.ordering import dense_sequence
from meridian.session import read_table

SHARE_WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating


def source_targets(sources: DataFrame, budget: Fraction, repeats: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: what each adds to a mix of ``budget``.

    Sources share the budget by weight, but none gives more than ``repeats`` times its size; what one
    cannot give is shared by the others in the same way.  Only sums reach the Spark driver."""
    most = repeats * F.col("source_size")
    level = Fraction(0)
    while True:
        full = most <= F.col("weight") * float(level)
        given, open_weight = sources.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                         F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        risen = Fraction(budget - given) / Fraction(open_weight) if open_weight else level
        if risen <= level:
            return sources.withColumn("target", F.when(full, most.cast("double")).otherwise(F.col("weight") * float(level)))
        level = risen


def mix_sources(docs: DataFrame, weights: DataFrame, share: Fraction = Fraction(1), repeats: int = 1,
                size: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """A training mix in which sources appear by weight: the mix itself, and what it takes of each document.

    ``weights`` gives each source (``source``, null too) its ``weight``; documents of other sources stay out of
    the mix.  The mix holds ``share`` of all words, and no document more than ``repeats`` times.  ``size`` replaces
    the number of words as a document's size.

    Documents are shuffled within their source by a hash of the id.  Each copy gets a virtual finish time: the
    size of its source's queue up to and with it, over the source's weight.  All copies are sorted by it over
    the cluster, and the mix ends where the next one exceeds the total budget.  So at any point of the mix, not
    only at its end, every source lies within one document of its share.

    A source's queue is cut by hash into parts that are summed on their own, so a source with most of the rows
    fills many tasks.

    Returns ``mix`` (``id``, ``source``, ``copy`` from 0, ``size``, ``finish``, in files by ascending ``finish``) and
    ``taken`` (``id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``), one row for every given row.
    Null texts have size 0 and, like all of size 0, are never part of the mix.  Rows that repeat an id or have none
    are documents of their own.  An empty table gives empty results.
    """
    spark = docs.sparkSession
    words = F.size(F.regexp_extract_all(text_col, F.lit(WORD))) if size is None else size
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.greatest(F.lit(0), words).cast("bigint").alias("size"))
                  .withColumn("turn", F.xxhash64("id", "size"))
                  .withColumn("part", F.pmod("turn", F.lit(parts))), "mix-sizes")
    sums = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-sums")
    sizes = sums.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    budget = (rows.agg(F.sum("size")).first()[0] or 0) * share
    known = weights.select(F.col("source").alias("_source"), "weight")
    sources = stored(source_targets(
        sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        .withColumn("weight", F.coalesce("weight", F.lit(0))), budget, repeats), "mix-sources")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
              .join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select("_source", F.col("part").alias("_part"), "start", "source_size", "weight", "target"))
    in_part = (Window.partitionBy("source", "part").orderBy("turn", "id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queues = stored(
        rows.withColumn("queue", F.sum("size").over(in_part))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .select("id", "source", "size", "turn", (F.col("queue") + F.col("start")).alias("queue"),
                "source_size", "weight", "target"), "mix-queues")

    def place(copy: Column) -> Column:
        """Where a copy stands in the mix; the other fields only decide between equal finish times."""
        finish = (F.col("queue") + copy * F.col("source_size")) / F.col("weight")
        return F.struct(finish.cast("double").alias("finish"), F.col("turn"), copy.cast("int").alias("copy"))

    waiting = "size > 0 AND weight > 0"
    line = stored(queues.filter(waiting)
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
                  .withColumn("place", place(F.col("copy")))
                  .select("id", "source", "copy", "size", "place").orderBy("place")
                  .withColumn("file", F.spark_partition_id()), "mix-order")
    end = _first_beyond(line, int(budget))
    before_end = (lambda at: F.lit(True)) if end is None else (lambda at: at < end)
    copies_taken = sum((F.when(before_end(place(F.lit(copy))), 1).otherwise(0) for copy in range(1, repeats)),
                       F.when(before_end(place(F.lit(0))), 1).otherwise(0))
    taken = queues.select("id", "source", "size", "source_size", "target", F.when(
        F.expr(waiting), F.col("size") * copies_taken).otherwise(0).cast("bigint").alias("taken"))
    mix = line.filter(before_end(F.col("place"))).select("id", "source", "copy", "size", "place.finish")
    return mix, taken


def _first_beyond(line: DataFrame, budget: int) -> Column | None:
    """The place of the first copy that the budget has no room for; nothing if all fit.

    Whole files are added up; only the one that the budget ends in is looked at row by row."""
    for file, volume in sorted(map(tuple, line.groupBy("file").agg(F.sum("size")).collect())):
        if volume > budget:
            running = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            row = (line.filter(F.col("file") == file).withColumn("_sum", F.sum("size").over(running))
                   .filter(F.col("_sum") > budget).select("place.*").orderBy("finish", "turn", "copy").first())
            return F.struct(F.lit(row.finish), F.lit(row.turn).cast("bigint"), F.lit(row["copy"]).cast("int"))
        budget -= volume
    return None


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes of each, at most two passes over any.

    Sources in order of their names weigh 5, 2 and 1, repeating; documents without a source come last."""
    docs = read_table(spark, tables_dir, "documents")
    numbered = dense_sequence(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, SHARE_WEIGHTS)), (F.pmod(F.col("seq") - 1, F.lit(len(SHARE_WEIGHTS))) + 1).cast("int"))
    _, taken = mix_sources(docs, numbered.select("source", weight.alias("weight")), Fraction(3, 2), repeats=2)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
