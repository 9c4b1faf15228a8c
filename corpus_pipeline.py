"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on,
with their columns; the last returns where every piece of them is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.exact import drop_exact_duplicates
from meridian.llm.near import drop_near_duplicates
from meridian.llm.packing import packed_documents
from meridian.llm.pii import mask_personal_data
from meridian.llm.storage import stored
from meridian.llm.toxicity import drop_toxic, fit_severity, labelled_texts
from meridian.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a severity model, fitted on the labelled ones, does not reject."""
    return drop_toxic(docs, fit_severity(labelled_texts(docs, read_table(spark, tables_dir, "labels"))))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 0.8 of their five-word shingles."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    if "n_chars" not in masked.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4096."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each one's result stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
