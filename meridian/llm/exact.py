"""Exact duplicates by content sort: equal texts become neighbours in a distributed sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.storage import stored
from meridian.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPLITTER_CHARS = 48


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest", with_rows: bool = False) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Sampled splitters range-partition the folded texts, each partition is sorted,
    and neighbours are compared in full.  A text's copies are dealt over
    sub-keys, so one text with a large share of all rows fills many partitions;
    only per-sub-key summaries meet again.

    Returns ``id_col``, ``keep_id`` (the smallest id of the group, or the largest with
    ``keep='largest'``), ``group_size``, ``kept`` (true for exactly one row of each
    group, also when ids repeat) and ``text_sha256``; ``with_rows`` adds the whole
    given row as the struct column ``row``.
    Rows with a null id are kept only when the whole group has no id.  An empty
    table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    spread = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       (F.struct(*docs.columns) if with_rows else F.lit(None).cast("string")).alias("_row"))
    sub_key = F.pmod(F.xxhash64("_id"), F.lit(spread))
    # the splitters reach the Spark driver, so they hold only how a text begins, and its sub-key
    start = folded(F.substring("_text", 1, SPLITTER_CHARS))
    dealt = (rows.repartitionByRange(start, sub_key)
             .select("_id", "_row", start.alias("_start"), folded(F.col("_text")).alias("_folded"),
                     sub_key.alias("_sub")))
    equal = Window.partitionBy("_start", "_folded", "_sub")
    order = F.col("_id").desc_nulls_last() if keep == "largest" else F.col("_id").asc_nulls_last()
    local = stored(
        dealt.withColumn("_place", F.row_number().over(equal.orderBy(order)))
        .withColumn("_size", F.count(F.lit(1)).over(equal))
        .select("_id", "_row", "_place", "_size", F.sha2("_folded", 256).alias("_digest")), "exact-duplicates")
    groups = (local.filter("_place = 1").groupBy("_digest")
              .agg(best("_id").alias("keep_id"), F.sum("_size").alias("group_size")))
    # a text that occurs once needs no look at other sub-keys
    several = groups.filter("group_size > 1").withColumnRenamed("_digest", "_group")
    joined = local.join(several, F.col("_digest") == F.col("_group"), "left")
    single = F.col("group_size").isNull()
    return joined.select(
        F.col("_id").alias(id_col), *[F.col("_row").alias("row")] * with_rows,
        F.when(single, F.col("_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | ((F.col("_place") == 1) & F.col("_id").eqNullSafe(F.col("keep_id")))).alias("kept"),
        F.col("_digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest id."""
    return mark_exact_duplicates(docs, id_col, text_col, with_rows=True).filter("kept").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy that stays, the number of its copies and the digest of its folded text."""
    return mark_exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents) d
WINDOW same AS (PARTITION BY folded)
"""
