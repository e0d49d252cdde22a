"""Clean a document table for training and turn it into tokens.

Each stage takes (spark, docs, data_dir), works on what the stage before it
kept and returns a DataFrame.  :func:`run` writes every stage's result as
Parquet into the shared checkpoint folder and reads it again, so a lost
executor never repeats an earlier stage.

Every stage judges rows by their whole text, however long.  A null text counts as
empty: the classifiers give it the score of no words, all texts without words are
copies of each other, and it has no tokens.  Ids may be null or repeat, other
columns may have any name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import bpe, decontamination, filtering, quality, simhash, toxicity
from adledger.llm.batches import stored
from adledger.sources import load


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return filtering.of_quality(docs, quality.train(docs, load(spark, data_dir, "labels")))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return filtering.not_toxic(docs, toxicity.train(docs, load(spark, data_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, load(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_texts(docs).select("doc_id", "token_ids")


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
