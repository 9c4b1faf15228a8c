"""Near-duplicate documents: MinHash candidates, exact comparison of full shingle sets, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.minhash import band_keys, banding, minima
from meridian.llm.storage import stored
from meridian.llm.words import mixed, shingle_hashes, text_groups, word_hashes
from meridian.session import read_table

BLOCK_TEXTS = 512  # texts of one side of a comparison
BLOCK_SHINGLES = 1 << 20  # and their shingles, about 8 MB
MATRIX_COLUMNS = 2048  # shingles per matrix product

Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # each text's distinct shingles, and where they start


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and where each text's set starts."""
    shingles, borders = shingle_hashes(*word_hashes(column), width)
    sets = [np.unique(shingles[borders[i]:borders[i + 1]]) for i in range(len(column))]
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum([0] + [len(s) for s in sets])


def _describe(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        words, word_borders = word_hashes(texts)
        for first, last in text_groups(word_borders, 1 << 19):
            sets, borders = _sets(texts[first:last], width)
            sizes = np.diff(borders)
            keys = band_keys(minima(sets, borders, bands * rows), bands, rows)
            full = sizes > 0
            # two sums over differently mixed shingles stand for the whole set
            digests = np.zeros((2, last - first), np.uint64)
            if full.any():
                digests[0, full] = np.add.reduceat(sets, borders[:-1][full])
                digests[1, full] = np.add.reduceat(mixed(sets ^ np.uint64(0x5DEECE66D)), borders[:-1][full])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (last - first + 1) * bands, bands, dtype=np.int32)),
                                             pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [ids[first:last], pa.array(sizes.astype(np.int64)),
                 pa.array(digests[0].view(np.int64), mask=~full), pa.array(digests[1].view(np.int64), mask=~full),
                 lists], names=["id", "n_shingles", "digest1", "digest2", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], sets_of: Sets) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for at in range(0, len(texts), 64):
            sets, borders = sets_of(texts[at:at + 64])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:at + 64], *[c[at:at + 64] for c in batch.columns[2:]],
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(sets.view(np.int64)))],
                names=["id", "candidate_group", "cells", "shingles"])


def _linked_roots(sets: np.ndarray, sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """For each of a few texts the first text that chains of links lead to, from their full sets."""
    n = len(sizes)
    text = np.repeat(np.arange(n), sizes)
    order = np.argsort(sets, kind="stable")
    new = np.concatenate([[True], np.diff(sets[order]) != 0]) if len(sets) else np.zeros(0, bool)
    number = np.cumsum(new) - 1
    common = np.bincount(number)[number] > 1  # a shingle of one text adds to no overlap
    rows, columns = text[order][common], np.unique(number[common], return_inverse=True)[1]
    overlap = np.zeros((n, n), np.int64)
    for first in range(0, int(columns.max(initial=-1)) + 1, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + MATRIX_COLUMNS]))
        has = np.zeros((n, MATRIX_COLUMNS), np.float32)
        has[rows[part], columns[part] - first] = 1
        overlap += (has @ has.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = overlap * similarity.denominator >= similarity.numerator * union
    np.fill_diagonal(linked, True)
    roots = np.arange(n)
    while True:
        lower = np.where(linked, roots, n).min(axis=1)
        if (lower == roots).all():
            return roots
        roots = lower


def _links(cell: pa.Table, similarity: Fraction) -> pa.Table:
    """Links that join all similar texts of a cell, at most one per text."""
    cell = cell.combine_chunks().sort_by([("candidate_group", "ascending"), ("id", "ascending")])
    ids, groups = cell["id"].to_numpy(), cell["candidate_group"].to_numpy()
    lists = cell["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    borders, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
    a, b = [], []
    for first, last in zip(edges[:-1], edges[1:]):
        if last - first > 1:
            roots = _linked_roots(values[borders[first]:borders[last]], np.diff(borders[first:last + 1]), similarity)
            moved = np.flatnonzero(roots != np.arange(last - first))
            a.append(ids[first + moved])
            b.append(ids[first + roots[moved]])
    none = [np.zeros(0, np.int64)]
    return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Each row's near-duplicate component: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles (A-Z folded, split at ASCII white space) is at least
    ``similarity``; ``component_id`` is the smallest id reachable through links and
    ``kept`` marks the rows that carry it.

    1. One pass over the texts gives every set's size, digest and MinHash band keys.
    2. Equal sets become one representative, however many copies there are.
    3. Representatives that share a band, directly or through others, form candidate
       groups (a linked pair shares no band with a probability of 1e-5).
    4. Inside a candidate group the full sets are compared exactly, in pairs of blocks of
       bounded size spread over the cluster; a block pair returns at most one link per text.
    5. Connected components of these links.

    ``id_col`` holds integers.  Documents without words, null texts and rows with a null id are
    linked with nothing and kept.  Rows that repeat an id count as one document and share a verdict.
    """
    spark = docs.sparkSession
    bands, rows = banding(float(similarity))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    marks = stored(texts.mapInArrow(
        lambda batches: _describe(batches, width, bands, rows),
        "id bigint, n_shingles bigint, digest1 bigint, digest2 bigint, bands array<bigint>"), "near-marks")

    sets = (marks.filter("id IS NOT NULL AND digest1 IS NOT NULL").groupBy("digest1", "digest2")
            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                 F.min_by("bands", "id").alias("bands")))
    sets = stored(sets, "near-sets")
    shared = (sets.select("id", F.explode("bands").alias("band"))
              .withColumn("first_id", F.min("id").over(Window.partitionBy("band"))))
    candidates = connected_components(shared.filter("id > first_id").select(F.col("id").alias("a"),
                                                                            F.col("first_id").alias("b")))
    members = candidates.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    links = similar_pairs(texts, stored(members, "near-members"), lambda column: _sets(column, width), similarity)
    linked = connected_components(links).withColumnRenamed("node", "id")

    by_set = (sets.select("id", "digest1", "digest2").join(linked, "id", "left")
              .select("digest1", "digest2", F.coalesce("component", "id").alias("_component")))
    found = marks.drop("bands").join(by_set, ["digest1", "digest2"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id."""
    dropped = (mark_near_duplicates(docs, id_col, text_col, width, similarity)
               .filter("NOT kept").select(F.col(id_col).alias("_dropped")).distinct())
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def likely_among(texts: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """``texts`` without most rows whose id is not a ``node`` of ``members``, so that their text is not shuffled.

    The ids' hashes set bits of a bitmap of at most 2^29 bits (64 MB), which is small enough to broadcast
    at any size; a row whose bit happens to be set only travels in vain."""
    slots = 1 << min(29, max(15, (8 * count).bit_length()))

    def slot(column):
        return F.pmod(F.xxhash64(column), F.lit(slots)) + 1

    bitmap = members.groupBy(F.bitmap_bucket_number(slot("node")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("node"))).alias("_bits"))
    place = F.bitmap_bit_position(slot("id"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))) != 0
    return (texts.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot("id")) == F.col("_bucket"))
            .filter(is_set).select(texts.columns))


def similar_pairs(texts: DataFrame, members: DataFrame, sets_of: Sets, similarity: Fraction) -> DataFrame:
    """Links ``a``, ``b`` that join all texts (``id``, ``text``) of a candidate group whose full sets are similar.

    ``members`` has each candidate's ``node``, its group ``component`` and its ``n_shingles``."""
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    count, volume = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    bundles = 1 + volume // BLOCK_SHINGLES  # small groups travel together
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda j: j != F.col("own"))
    placed = (members.join(blocks, "component").withColumn("own", own).select(
        F.col("node").alias("id"), F.col("component").alias("candidate_group"),
        F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(bundles))))
        .otherwise(F.transform(others, lambda j: F.xxhash64("component", F.least("own", j), F.greatest("own", j))))
        .alias("cells")))
    full = likely_among(texts, members, count).join(placed, "id").select("id", "text", "candidate_group", "cells").mapInArrow(
        lambda batches: _shingle_sets(batches, sets_of),
        "id bigint, candidate_group bigint, cells array<bigint>, shingles array<bigint>")
    return (full.select("id", "candidate_group", F.explode("cells").alias("cell"), "shingles")
            .groupBy("cell").applyInArrow(lambda cell: _links(cell.drop_columns("cell"), similarity),
                                          "a bigint, b bigint"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, similarity of at least 0.85."""
    return mark_near_duplicates(read_table(spark, tables_dir, "documents"), width=3, similarity=Fraction(85, 100))
