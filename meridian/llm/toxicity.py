"""Toxicity as an ordered severity: cumulative-link regression over sparse word features.

A feature is a word's first few bytes (A-Z folded), so inflected and joined forms
of a word share features.  It counts as present and, separately, as repeated: a
harmless text may hold such a beginning once by chance.  All severity thresholds
share the features' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import SPACE, mixed, stream, text_bytes
from meridian.session import read_table

BEGINNINGS = (4, 5, 6, 7, 8, 9)  # bytes of a word that make features
BLOCK_TEXTS = 64
FEATURES = 1024  # most telling features kept
LEAST_EVIDENCE = 20.0  # chi-square of a feature against the toxic label
LABELLED = 10_000  # rows that the model is fitted on at most
STEPS, RATE, SHRINKAGE = 400, 0.1, 1e-4

_LETTERS = stream(21, 256)
_LETTERS[65:91] = _LETTERS[97:123]


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # of each feature's presence and, in every second place, of its repetition
    thresholds: np.ndarray  # rising; one less than there are grades
    cut: float  # score from which a text counts as toxic

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a graver one, a column per grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word features of a few texts at a time: first and last text, the text number and hash of each feature
    occurrence."""
    data, offsets = text_bytes(column)
    for first in range(0, len(column), BLOCK_TEXTS):
        last = min(first + BLOCK_TEXTS, len(column))
        part = np.concatenate([data[offsets[first]:offsets[last]], np.full(max(BEGINNINGS), 32, np.uint8)])
        borders = offsets[first:last + 1] - offsets[first]
        inside = ~SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[borders[:-1]] = inside[borders[:-1]]
        starts = np.flatnonzero(begins)
        texts = np.searchsorted(borders, starts, side="right") - 1
        ends = borders[texts + 1]
        value, numbers, hashes = np.zeros(len(starts), np.uint64), [], []
        for i in range(max(BEGINNINGS)):
            whole = inside[starts + i] & (starts + i < ends)
            starts, texts, ends, value = starts[whole], texts[whole], ends[whole], value[whole]
            value = value * np.uint64(0x9E3779B97F4A7C15) + _LETTERS[part[starts + i]]
            if i + 1 in BEGINNINGS:
                numbers.append(texts)
                hashes.append(mixed(value + np.uint64(i)) & ~np.uint64(1))
        yield first, last, np.concatenate(numbers), np.concatenate(hashes)


def _present(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different features: the text numbers, and the hashes with the lowest bit set where repeated."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    again = first[np.diff(np.append(first, len(texts))) > 1]
    return np.concatenate([texts[first], texts[again]]), np.concatenate([hashes[first], hashes[again] | np.uint64(1)])


def _columns(texts: np.ndarray, hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model's columns that each text fills: text numbers and column numbers."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 16, bool)
    likely[features >> np.uint64(48)] = True
    at = np.flatnonzero(likely[hashes >> np.uint64(48)])
    known = features[np.minimum(np.searchsorted(features, hashes[at]), len(features) - 1)] == hashes[at]
    texts, hashes = _present(texts[at[known]], hashes[at[known]])
    repeated = hashes & np.uint64(1)
    return texts, 2 * np.searchsorted(features, hashes - repeated) + repeated.astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False) > 0
        found = [(texts + first, hashes) for first, _, own, every in text_features(batch.column(1))
                 for texts, hashes in [_present(own, every)]]
        texts, hashes = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        features, place = np.unique(hashes, return_inverse=True)
        bad = np.bincount(place, weights=toxic[texts], minlength=len(features))
        yield pa.RecordBatch.from_arrays(
            [pa.array(features.view(np.int64)), pa.array(np.bincount(place, minlength=len(features)).astype(np.int64)),
             pa.array(bad.astype(np.int64))], names=["feature", "texts", "toxic_texts"])


def _filled(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for first, last, texts, hashes in text_features(batch.column(1)):
            own, columns = _columns(texts, hashes, features)
            rows += [columns[own == i].tolist() for i in range(last - first)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))],
                                         names=["grade", "filled"])


def fit_severity(graded: DataFrame, grade_col: str = "grade", text_col: str = "text") -> SeverityModel:
    """Fit the regression on at most ``LABELLED`` rows with an integer grade from 0 (clean) upwards.

    Where the labels only tell toxic (1) from clean (0), toxic texts are graded 1 to 3 by how many of the
    telling features they hold.  Rows without a grade are left out; with one grade only, the model finds
    every text clean."""
    texts = graded.select(F.col(grade_col).cast("int").alias("grade"), F.col(text_col).alias("text")).filter(
        "grade IS NOT NULL")
    counts = texts.mapInArrow(_count_features, "feature bigint, texts bigint, toxic_texts bigint")
    n, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0))).first()
    if not 0 < toxic < n:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]), np.inf)
    both, one = F.col("texts"), F.col("toxic_texts")
    surplus = one - both * F.lit(toxic / n)
    chi_square = surplus * surplus / (both * (1 - both / F.lit(n + 1.0)) * F.lit(toxic / n * (1 - toxic / n)))
    best = (counts.groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic_texts").alias("toxic_texts"))
            .filter(surplus > 0).filter(chi_square >= LEAST_EVIDENCE)
            .orderBy(chi_square.desc(), "feature").limit(FEATURES).collect())
    features = np.unique(np.array([r["feature"] for r in best], dtype=np.int64).view(np.uint64) & ~np.uint64(1))
    rows = texts.mapInArrow(lambda batches: _filled(batches, features), "grade int, filled array<int>").collect()
    has = np.zeros((len(rows), 2 * len(features)), np.float32)
    for i, row in enumerate(rows):
        has[i, row["filled"]] = 1
    grades = np.array([r["grade"] for r in rows])
    if grades.max() == 1:
        held = has.sum(axis=1)
        grades = np.where(grades == 1, 1 + np.searchsorted(np.quantile(held[grades == 1], [1 / 3, 2 / 3]), held), 0)
    weights, thresholds = _fit_cumulative(has, grades)
    return SeverityModel(features, weights, thresholds, _best_cut(has @ weights, grades > 0))


def _best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic from clean with the least share of misses and false alarms, in the middle
    of the gap to the next lower score."""
    values, place = np.unique(score, return_inverse=True)
    missed = np.concatenate([[0], np.cumsum(np.bincount(place, weights=toxic))]) / toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(np.bincount(place, weights=~toxic))]) / (~toxic).sum()
    best = int(np.argmin((missed + alarms)[1:-1])) + 1 if len(values) > 1 else 0
    return float((values[best - 1] + values[best]) / 2) if best else np.inf


def _fit_cumulative(has: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of least penalised log-loss, summed over the thresholds, by Adam."""
    levels = int(grades.max())
    above = (grades[:, None] > np.arange(levels)[None, :]).astype(np.float32)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    values = np.concatenate([np.zeros(has.shape[1]), np.log((1 - share) / share)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        score = has @ values[:has.shape[1]].astype(np.float32)
        wrong = 1 / (1 + np.exp(np.clip(values[None, has.shape[1]:] - score[:, None], -50, 50))) - above
        slope = np.concatenate([has.T @ wrong.sum(axis=1).astype(np.float32), -wrong.sum(axis=0)]) / len(has)
        slope[:has.shape[1]] += SHRINKAGE * values[:has.shape[1]]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        values -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return values[:has.shape[1]], np.maximum.accumulate(values[has.shape[1]:])


def _scores(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    score = np.zeros(len(texts))
    for first, _, own, hashes in text_features(texts):
        own, columns = _columns(own, hashes, model.features)
        np.add.at(score, first + own, model.weights[columns])
    return score


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``severity`` (the expected grade) and ``toxic`` (the score reaches the model's cut)
    for every row.  Null and empty texts are scored as texts without features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.at_least(score).sum(axis=1)),
                                              pa.array(score >= model.cut)], names=["id", "severity", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, severity double, toxic boolean").withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text the model finds toxic."""
    is_toxic = F.arrow_udf(lambda texts: pa.array(_scores(texts, model) >= model.cut), "boolean")
    return docs.filter(~is_toxic(text_col))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``grade`` and ``text`` of at most ``LABELLED`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(labelled_texts(docs, read_table(spark, tables_dir, "labels"))))
