"""Labelled documents for fitting classifiers, and the rows held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and integer ``label`` of up to ``limit`` labelled documents.

    The sample is the training rows with the smallest hash of their id, so
    it is the same on every run.  Only ids and labels are sorted; Spark keeps
    ``limit`` rows of each task.  Null labels are skipped.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
