"""What each filter of a chain removes, in every order the filters can be applied in."""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.storage import stored
from meridian.llm.words import WORD
from meridian.session import read_table

FIELD_BITS = 64  # a field holds any count of rows; the sum of all rows' fields never reaches the next field


def packed_outcomes(filters: str, mask: int) -> int:
    """One integer with a field for each order of ``filters`` and step: 1 where that step removes a row
    that fails the filters in ``mask`` (bit i: the i-th filter)."""
    total = 0
    for at, order in enumerate(permutations(filters)):
        for step, name in enumerate(order):
            if mask >> filters.index(name) & 1:
                total |= 1 << FIELD_BITS * (at * len(filters) + step)
                break
    return total


def _unpacked(total: int, fields: int) -> list[int]:
    size = FIELD_BITS // 8
    raw = total.to_bytes(fields * size, "little")
    return [int.from_bytes(raw[at:at + size], "little") for at in range(0, len(raw), size)]


def _audit(filters: str):
    """One part's counts of rows by mask to one row for each order and step."""
    fields = len(list(permutations(filters))) * len(filters)
    outcomes = {}

    def run(counts: pd.DataFrame) -> pd.DataFrame:
        removed, good, toxic, rows = 0, 0, 0, 0
        fails, alone = dict.fromkeys(filters, 0), dict.fromkeys(filters, 0)
        for mask, n, n_good, n_toxic in counts[["mask", "n", "n_good", "n_toxic"]].itertuples(index=False):
            packed = outcomes.setdefault(mask, packed_outcomes(filters, int(mask)))
            removed, good, toxic = removed + packed * int(n), good + packed * int(n_good), toxic + packed * int(n_toxic)
            rows += n
            for bit, name in enumerate(filters):
                fails[name] += n if mask >> bit & 1 else 0
                alone[name] += n if mask == 1 << bit else 0
        removed, good, toxic = (_unpacked(total, fields) for total in (removed, good, toxic))
        found, everywhere = [], dict.fromkeys(filters, 0)
        for at, order in enumerate(permutations(filters)):
            kept = rows
            for step, name in enumerate(order):
                here = at * len(filters) + step
                kept -= removed[here]
                everywhere[name] += removed[here]
                found.append((counts["part"].iloc[0], "".join(order), step + 1, name, kept, removed[here],
                              fails[name] - removed[here], alone[name], good[here], toxic[here]))
        out = pd.DataFrame(found, columns=["part", "filter_order", "step", "filter", "kept", "removed", "redundant",
                                           "unique_fails", "good_lost", "toxic_lost"])
        return out.assign(shapley=out.pop("filter").map(everywhere))

    return run


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column,
                  same: tuple[str, Column, Column] | None = None) -> DataFrame:
    """How the filters of a chain act on each other, per part, order of the filters and step.

    ``filters`` maps one-letter names to conditions under which a row fails.  ``same`` adds a filter
    ``(name, content, id)`` that rows fail when another row of equal content has a smaller id; of rows that
    are equal in both, one passes.  ``good`` and ``toxic`` mark the rows whose loss is counted apart.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the filter at that step, ``kept`` rows
    after it, ``removed`` ones, ``redundant`` ones (they fail it, but went earlier), ``unique_fails`` (they
    fail nothing else), ``good_lost``, ``toxic_lost`` and ``shapley``, the rows it removes summed over all orders.

    1. One pass turns every row into the mask of the filters it fails.  Rows of equal content fail the same
       conditions, so only the first of each content, found by its digest, is told from its copies; no row
       is joined with its copies.
    2. Masks are counted per part, before the shuffle already: at most 2^filters rows a part are left.
    3. Each mask stands for one wide integer with a 64-bit field for every order and step.  The integers,
       times their counts, are summed per part and taken apart again.

    Conditions that are null count as passed, null marks as false, a null part as the empty string.  An
    empty table gives an empty result.
    """
    names = "".join(filters) + (same[0] if same else "")
    bits = [F.when(F.coalesce(fails, F.lit(False)), 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())]
    mask = sum(bits[1:], bits[0]) if bits else F.lit(0)
    content, row_id = (F.sha2(F.coalesce(same[1], F.lit("")), 256), same[2]) if same else (F.lit(None), F.lit(None))
    marks = stored(rows.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.cast("int").alias("mask"),
        F.coalesce(good, F.lit(False)).alias("good"), F.coalesce(toxic, F.lit(False)).alias("toxic"),
        content.cast("string").alias("content"), row_id.cast("bigint").alias("id")), "filter-marks")
    counted = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")]
    counts = marks.groupBy("part", "mask").agg(*counted)
    if same:
        copy_bit = 1 << len(filters)
        first = (marks.groupBy("content")
                 .agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "mask", "good", "toxic")).alias("first"))
                 .select("first.*").groupBy("part", "mask").agg(*counted))
        # all rows count as copies at first; then the first of each content changes sides
        minus = [(-F.col(name)).alias(name) for name in ("n", "n_good", "n_toxic")]
        copies = (F.col("mask") + copy_bit).alias("mask")
        counts = (counts.select("part", copies, "n", "n_good", "n_toxic").union(first)
                  .union(first.select("part", copies, *minus))
                  .groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in ("n", "n_good", "n_toxic")]))
    return counts.groupBy("part").applyInPandas(
        _audit(names), "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                       "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality filters over all documents, per language: too short (A), repetitive (B), shouting (C),
    markup signs (D) and copies of earlier texts (E)."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", text.alias("text"))
    # a column of its own, so that each text is cut into words once
    measured = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD)))
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    found = measured.select(
        "doc_id", "lang", F.sha2("text", 256).alias("digest"), (words < 200).alias("short"), (100 * distinct < 50 * words).alias("repetitive"),
        (100 * capitals > 3 * F.char_length("text")).alias("shouting"), F.col("text").rlike("[#$%&*|]").alias("signs"))
    labels = (read_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("_labelled"))
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    return audit_filters(
        found.join(labels, F.col("doc_id") == F.col("_labelled"), "left"),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("signs")},
        F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1, ("E", F.col("digest"), F.col("doc_id")))
