"""Document fingerprints: short MinHash signatures as text, their likeness, and matches between tables."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm.exact import folded
from meridian.llm.minhash import minima
from meridian.llm.words import shingle_hashes, text_groups, word_hashes

WIDTH = 5  # words per shingle
MINIMA = 240  # hash functions, of whose minima the lowest byte is kept; a multiple of 3, so base64 needs no padding
BAND = 6  # bytes of a fingerprint that two likely matches share
CHANCE = 1 / 256  # share of bytes that agree between unrelated texts


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each whole text over its five-word shingles (a shorter text is one shingle).

    Texts with the same words in the same order have the same fingerprint; A-Z is folded, null counts as empty."""
    words, borders = word_hashes(texts)
    out = []
    for first, last in text_groups(borders, 1 << 19):
        part = words[borders[first]:borders[last]]
        signatures = minima(*shingle_hashes(part, borders[first:last + 1] - borders[first], WIDTH), MINIMA)
        out += [base64.b64encode(row).decode() for row in signatures.astype(np.uint8)]
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity (0 to 1) of two texts from their fingerprints; null where one is null."""
    known = np.array([a.is_valid and b.is_valid for a, b in zip(one, other)], dtype=bool)
    a, b = (np.frombuffer(base64.b64decode("".join(c.filter(pa.array(known)).to_pylist())), np.uint8)
            .reshape(-1, MINIMA) for c in (one, other))
    found = np.zeros(len(known))
    found[known] = np.clip(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), 0, 1)
    return pa.array(found, mask=~known)


@F.arrow_udf(T.DoubleType())
def shingle_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Jaccard similarity of two texts' full sets of shingles; 1 where both have none."""
    def sets(texts: pa.Array) -> list[np.ndarray]:
        shingles, borders = shingle_hashes(*word_hashes(texts), WIDTH)
        return [np.unique(shingles[a:b]) for a, b in zip(borders[:-1], borders[1:])]

    found = []
    for at in range(0, len(one), 64):
        for a, b in zip(sets(one[at:at + 64]), sets(other[at:at + 64])):
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0)
    return pa.array(found, pa.float64())


def _same_text(text_col: str) -> Column:
    return F.sha2(folded(F.coalesce(F.col(text_col), F.lit(""))), 256)


def text_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 fingerprint_col: str = "fingerprint") -> DataFrame:
    """``id_col`` of every row with a fingerprint and the ``match_id`` that stands for its text in
    ``matching_texts``: the smallest id with the same text, A-Z folded."""
    rows = docs.filter(F.col(fingerprint_col).isNotNull()).select(id_col, _same_text(text_col).alias("_same"))
    return rows.join(rows.groupBy("_same").agg(F.min(id_col).alias("match_id")), "_same").select(id_col, "match_id")


def matching_texts(left: DataFrame, right: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Rows of ``left`` with the texts of ``right`` they resemble: ``id_col``, ``match_id``, ``likeness``.

    Both tables hold texts and their fingerprints.  Pairs that share a band of the fingerprint are candidates; the
    Jaccard similarity of their full shingle sets decides.  Equal texts are compared once, and those of ``right``
    appear under their smallest id, whose other rows ``text_members`` lists.  A pair at a similarity of 0.8 shares
    no band with a probability of 5 in a million."""
    def texts(rows: DataFrame, name: str) -> DataFrame:
        known = rows.filter(F.col(fingerprint_col).isNotNull()).select(
            F.col(id_col).alias("_id"), _same_text(text_col).alias(f"_{name}"),
            F.struct(F.col(fingerprint_col).alias("print"), F.col(text_col).alias("text")).alias("_own"))
        return known.groupBy(f"_{name}").agg(F.min("_id").alias(f"_{name}_id"), F.min_by("_own", "_id").alias("_own"))

    def banded(rows: DataFrame, name: str) -> DataFrame:
        signature = F.unbase64("_own.print")
        bands = [F.xxhash64(F.substring(signature, 1 + at, BAND), F.lit(at)) for at in range(0, MINIMA, BAND)]
        return rows.select(f"_{name}", F.explode(F.array(*bands)).alias("_band"))

    asked, known = texts(left, "one"), texts(right, "other")
    pairs = (banded(asked, "one").join(banded(known, "other"), "_band").select("_one", "_other").distinct()
             .join(asked.select("_one", F.col("_own.text").alias("_one_text")), "_one")
             .join(known.select("_other", F.col("_other_id").alias("match_id"), F.col("_own.text").alias("_other_text")),
                   "_other")
             .select("_one", "match_id", shingle_similarity("_one_text", "_other_text").alias("likeness"))
             .filter(F.col("likeness") >= similarity))
    rows = left.filter(F.col(fingerprint_col).isNotNull()).select(id_col, _same_text(text_col).alias("_one"))
    return rows.join(pairs, "_one").select(id_col, "match_id", "likeness")
