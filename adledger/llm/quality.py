"""Text quality by logistic regression over hashed word n-grams.

A text becomes a sparse vector: counts of its words, signs and word pairs,
hashed into ``BUCKETS`` slots and scaled to length 1.  A word that repeats one
of the two before it counts as a marker of its own, so stuttering text looks alike
whatever the word.  Weights are learned with follow-the-regularised-leader
updates, which keep most of them at exactly zero, and a score is the logistic
function of a sparse dot product.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices
from adledger.llm.labelled import held_out, training_sample
from adledger.sources import load

BUCKETS = 1 << 20
TRAINING_ROWS = 6_000  # most labelled texts that a model is fitted on
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1  # learning rate and penalties
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEAT = 1  # hash of a word that stands one or two places earlier too


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of the sparse vector of a text; empty for no words."""
    words = TOKEN.findall(text.lower())
    one = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint32, len(words))
    again = np.zeros(len(one), bool)
    again[1:] |= one[1:] == one[:-1]
    again[2:] |= one[2:] == one[:-2]
    one[again] = REPEAT
    two = one[:-1] * np.uint32(0x9E3779B1) ^ one[1:]
    both = np.concatenate([one, two]) * np.uint32(0x85EBCA6B) >> np.uint32(12)
    slots, counts = np.unique(both, return_counts=True)
    return slots.astype(np.int32), (counts / max(np.linalg.norm(counts), 1.0)).astype(np.float32)


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the slots, and last the intercept, by FTRL-proximal updates."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        size = np.maximum(np.abs(z[at]) - L1, 0.0)
        return -np.sign(z[at]) * size / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            at, x = np.append(samples[i][0], BUCKETS), np.append(samples[i][1], 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def score(weights: np.ndarray, text: str) -> float:
    """Probability of label 1."""
    slots, values = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[slots] @ values + weights[-1], -30, 30))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on a bounded sample of the labelled texts outside the held-out
    third.  Texts become vectors on the executors; the driver gets those."""

    def run(part):
        made = [features(text) for text in part["text"]]
        return {"doc_id": part["doc_id"], "label": part["label"],
                "slots": [s.tobytes() for s, _ in made], "counts": [v.tobytes() for _, v in made]}

    sample = map_slices(training_sample(docs, labels, label, rows), run,
                        "doc_id long, label int, slots binary, counts binary").orderBy("doc_id").collect()
    return fit([(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["counts"], np.float32)) for r in sample],
               [r["label"] for r in sample])


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, one row per
    input row.  Null and empty texts get the score of no words at all, which
    is the intercept's.  Other columns are not carried along."""
    used = np.flatnonzero(weights)
    values = weights[used]

    def run(part):
        full = np.zeros(BUCKETS + 1, np.float32)
        full[used] = values
        return {"doc_id": part["doc_id"], "score": [score(full, text or "") for text in part["text"]]}

    return map_slices(docs.select("doc_id", "text"), run, "doc_id long, score double", slice_rows=2048)


def judged(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on)."""
    return score_texts(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = load(spark, data_dir, "documents")
    return judged(docs, train(docs, load(spark, data_dir, "labels")))
