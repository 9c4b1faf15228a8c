"""Packing of tokenized documents into training sequences by a grouping genetic algorithm.

A solution is a set of sequences, not a list of places: crossover injects whole
well-filled sequences of one parent into the other, removes the sequences that
hold the same pieces, and puts displaced pieces where they fit best.  Islands
evolve the same pieces from different seeds as separate Spark rows and hand
their best solution to the next island.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.bpe import Vocabulary, default_vocabulary, encode_column, load_vocabulary
from meridian.llm.storage import stored
from meridian.session import read_table

REGION = 4096  # pieces that one island packs together
ISLANDS = 3
EPOCHS = 2  # migrations between islands come after each but the last
GENERATIONS = 16
POPULATION = 4
RELEASED = 32  # a region's emptiest sequences, packed again with those of other regions

Bins = list[tuple[int, list[int]]]  # the room left in each sequence, and its pieces


def best_fit(bins: Bins, pieces: Sequence[int], sizes: Sequence[int], capacity: int) -> Bins:
    """``bins`` with ``pieces`` added, longest first, each where the least room stays."""
    own = [b[1] for b in bins]
    room = sorted((b[0], n) for n, b in enumerate(bins))
    for piece in sorted(pieces, key=sizes.__getitem__, reverse=True):
        at = bisect_left(room, (sizes[piece], -1))
        if at < len(room):
            free, n = room.pop(at)
            own[n] = [*own[n], piece]
        else:
            free, n = capacity, len(own)
            own.append([piece])
        insort(room, (free - sizes[piece], n))
    return [(free, own[n]) for free, n in room]


def _fitness(bins: Bins) -> tuple[int, int]:
    """Fewer sequences first, then unevenly spread room, which is easier to use up."""
    return -len(bins), sum(room * room for room, _ in bins)


def _crossed(one: Bins, other: Bins, sizes: Sequence[int], capacity: int, rng: random.Random) -> Bins:
    """``one`` with whole well-filled sequences of ``other``; its emptiest sequence is dissolved as well."""
    fullest = sorted(other, key=lambda b: b[0])[:max(1, len(other) // 2)]
    injected = rng.sample(fullest, max(1, len(fullest) // 4))
    taken = {i for _, own in injected for i in own}
    whole = sorted((b for b in one if taken.isdisjoint(b[1])), key=lambda b: b[0])[:-1]
    placed = taken.union(*[own for _, own in whole])
    return best_fit(injected + whole, [i for i in range(len(sizes)) if i not in placed], sizes, capacity)


def evolve(sizes: Sequence[int], elites: Sequence[Bins], capacity: int, seed: int) -> Bins:
    """The best packing after some generations, never worse than any of ``elites``.  Ends early when no
    packing can have fewer sequences."""
    least = -(-sum(sizes) // capacity)
    rng = random.Random(seed)
    people = [*elites, best_fit([], range(len(sizes)), sizes, capacity)]
    while len(people) < POPULATION:
        some = rng.sample(range(len(sizes)), len(sizes) // 4)
        first = best_fit([], some, sizes, capacity)
        people.append(best_fit(first, list(set(range(len(sizes))).difference(some)), sizes, capacity))
    ranked = sorted(((_fitness(p), p) for p in people), key=lambda x: x[0], reverse=True)
    for _ in range(GENERATIONS):
        if len(ranked[0][1]) <= least:
            break
        one, other = rng.sample(ranked, 2)
        child = _crossed(one[1], other[1], sizes, capacity, rng)
        ranked[-1] = (_fitness(child), child)
        ranked.sort(key=lambda x: x[0], reverse=True)
    return ranked[0][1]


def _as_bins(places: Sequence[int], sizes: Sequence[int], capacity: int) -> Bins:
    bins: dict[int, list[int]] = {}
    for piece, n in enumerate(places):
        bins.setdefault(n, []).append(piece)
    return [(capacity - sum(sizes[i] for i in own), own) for own in bins.values()]


def _evolve_rows(rows: Iterator[pd.DataFrame], capacity: int, epoch: int) -> Iterator[pd.DataFrame]:
    for part in rows:
        best = []
        for region, island, sizes, elites in zip(part["region"], part["island"], part["sizes"], part["elites"]):
            lengths = sizes.tolist()
            bins = evolve(lengths, [_as_bins(e.tolist(), lengths, capacity) for e in elites], capacity,
                          seed=hash((int(region), int(island), epoch)))
            places = np.empty(len(sizes), np.int64)
            for n, (_, own) in enumerate(bins):
                places[own] = n
            best.append(places)
        yield part[["region", "island", "sizes"]].assign(best=best, n_bins=[int(b.max()) + 1 for b in best])


def _pack_regions(regions: DataFrame, capacity: int) -> DataFrame:
    """``region`` and ``places`` (the sequence of each piece) for rows of ``region``, ``sizes`` and a first
    packing ``given``."""
    tasks = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = regions.select("region", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "sizes",
                           F.array("given").alias("elites"))
    ring = Window.partitionBy("region").orderBy("island")
    around = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for epoch in range(EPOCHS):
        state = state.repartition(tasks, "region", "island").mapInPandas(
            lambda rows, epoch=epoch: _evolve_rows(rows, capacity, epoch),
            "region bigint, island int, sizes array<int>, best array<bigint>, n_bins int")
        if epoch < EPOCHS - 1:
            migrant = F.coalesce(F.lag("best").over(ring), F.last("best").over(around))
            state = state.select("region", "island", "sizes", F.array("best", migrant).alias("elites"))
    return state.groupBy("region").agg(F.min_by("best", F.struct("n_bins", "island")).alias("places"))


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of at most ``capacity`` as can be found.

    Pieces are dealt at random over regions of bounded size, which are packed in parallel; then every region
    releases its emptiest sequences, with at most half of its pieces, and these are dealt and packed again, until
    one region holds them all.
    So room is wasted in a few sequences of the whole table, not of each region.  Lengths lie between 1 and
    ``capacity``; an empty table gives an empty result."""
    columns = pieces.columns
    left = pieces.select(F.struct(*columns).alias("_piece"), F.col(length_col).cast("int").alias("_size"),
                         F.monotonically_increasing_id().alias("_place"))
    done = []
    while True:
        left = stored(left, "packing")
        regions = -(-left.count() // REGION)
        # sequences of the step before stay together, so that its packing is one to start from
        dealt = left.withColumn("region", F.pmod(F.xxhash64("_place", F.lit(len(done))), F.lit(max(1, regions))))
        grouped = stored(dealt.groupBy("region").agg(
            F.sort_array(F.collect_list(F.struct("_place", "_size", "_piece"))).alias("items")), "packing")
        packed = _pack_regions(grouped.select("region", F.col("items._size").alias("sizes"),
                                              F.col("items._place").alias("given")), capacity)
        placed = (grouped.join(packed, "region")
                  .select("region", F.explode(F.arrays_zip("items", "places")).alias("_at"))
                  .select("region", F.col("_at.items._piece").alias("_piece"), F.col("_at.items._size").alias("_size"),
                          F.col("_at.places").alias("_bin")))
        own = Window.partitionBy("region", "_bin")
        emptiest = Window.partitionBy("region").orderBy("_filled", "_bin")
        # short pieces fill few sequences: at most half of them are released, so every step has fewer than the last
        few = 2 * F.count(F.lit(1)).over(emptiest) <= F.count(F.lit(1)).over(Window.partitionBy("region"))
        placed = placed.withColumn("_filled", F.sum("_size").over(own)).withColumn(
            "_released", (F.dense_rank().over(emptiest) <= RELEASED) & few)
        # 6 bits for the step, 37 for the region, 20 for the sequence in it
        number = F.lit(len(done) << 57) + F.shiftleft("region", 20) + F.col("_bin")
        placed = stored(placed.withColumn("_place", number), "packing")
        last = regions <= 1
        done.append(placed if last else placed.filter("NOT _released"))
        if last:
            break
        left = placed.filter("_released").select("_piece", "_size", "_place")
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    order = Window.partitionBy("_place").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return whole.select("_piece.*", F.col("_place").alias("sequence_id"),
                        F.coalesce(F.sum("_size").over(order), F.lit(0)).cast("bigint").alias("offset"))


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_token: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens and a final ``end_token``, cut every ``capacity`` tokens.

    One row per piece: ``id_col``, ``piece`` from 0, ``start``, ``length`` and ``ids_crc32`` of the piece's ids
    as little-endian unsigned 32-bit integers.  A null or empty text is the end token alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            for first, ids, borders in encode_column(batch.column(1), vocabulary):
                ids, rows = ids.astype("<u4"), []
                for doc, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist()), start=first):
                    data = ids[a:b].tobytes() + end
                    rows += [(doc, n, at, min(capacity, b - a + 1 - at), zlib.crc32(data[4 * at:4 * (at + capacity)]))
                             for n, at in enumerate(range(0, b - a + 1, capacity))]
                doc, piece, start, length, crc = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc)], names=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id_col))


def packed_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 4096,
                     end_token: int = 1) -> DataFrame:
    """Where each piece of every document goes in training sequences of ``capacity`` tokens."""
    vocabulary = load_vocabulary(vocabulary_path or default_vocabulary())
    return pack(token_pieces(docs, vocabulary, capacity, end_token), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each document closed by token 1."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
