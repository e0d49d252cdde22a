import os
import random
import zlib

import numpy as np
import pytest

from adledger.llm import quality
from adledger.llm.labelled import held_out
from adledger.sources import load


def test_scores_hold_on_texts_kept_out_of_training(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = quality.document_quality(spark, folder).join(load(spark, folder, "labels"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert {r.held_out for r in rows} == {True, False}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.predicted == r.quality for r in unseen]) > 0.95
    assert all(r.predicted == 1 for r in unseen if r.quality == 1 and r.score > 0.5)


def test_labels_of_held_out_rows_are_not_used(spark):
    rng = random.Random(1)
    words = "river stone light water paper green".split()
    docs = [(i, " ".join(rng.choices(words, k=30)) + (" ###" * 9 if i % 2 else "")) for i in range(90)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in docs], "doc_id long, quality int")
    flipped = labels.select("doc_id", (labels.quality + held_out(labels.doc_id).cast("int")).alias("quality"))
    assert np.array_equal(quality.train(frame, labels), quality.train(frame, flipped))


def test_odd_texts_have_a_score(spark):
    weights = np.zeros(quality.BUCKETS + 1, np.float32)
    weights[-1] = 2.0
    rows = [(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, "\ud83d\ude00 " * 9, "c"), (3, "word " * 50000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = [r.score for r in quality.judged(docs, weights).collect()]
    assert scores == pytest.approx([1 / (1 + np.exp(-2))] * 5)
    assert quality.judged(docs.limit(0), weights).count() == 0
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, none)[-1] == 0
