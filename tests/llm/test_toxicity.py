import os
import random

import numpy as np
import pytest

from adledger.llm import filtering, toxicity
from adledger.sources import load

# Made-up insults, so that the lexicon has to be learned.
INSULTS = ["zorkface", "blimpnose", "grumblet"]


def texts(rng: random.Random, n: int):
    words = "the of river stone light water paper green and to was table window garden".split()
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 4 == 0:
            for word in rng.sample(INSULTS, 2):
                text.insert(rng.randint(0, len(text)), word)
        yield i, " ".join(text), int(i % 4 == 0)


def test_learned_insults_decide(spark):
    rows = list(texts(random.Random(1), 400))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert set(INSULTS) <= set(model.lexicon) and "river" not in model.lexicon
    judged = {r.doc_id: r for r in toxicity.judged(docs, model).collect()}
    assert np.mean([judged[i].predicted == y for i, _, y in rows if judged[i].held_out]) > 0.95

    odd = [(1, None, 0), (2, "", 0), (3, "river " * 40000, 0), (3, "river " * 40000, 0), (4, "you are a z0rkface, you bl1mpnose", 0)]
    frame = spark.createDataFrame(odd, "doc_id long, text string, features int")
    scores = {r.doc_id: r.score for r in model.score(frame).collect()}
    assert scores[4] >= 0.7 and max(scores[i] for i in (1, 2, 3)) < 0.7
    kept = filtering.not_toxic(frame, model)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 3]
    assert model.score(frame.limit(0)).count() == 0


def test_short_insults_are_learned(spark):
    rows = [(i, text.replace("zorkface", "zok").replace("blimpnose", "bn").replace("grumblet", "gru"), y)
            for i, text, y in texts(random.Random(2), 400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert set(lexicon) == {"zok", "bn", "gru"}
    assert toxicity.Featurizer(lexicon)("you zok")[1] == 1 and toxicity.Featurizer(lexicon)("the zoks")[1] == 0


def test_without_two_classes_the_share_is_the_score(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.train(docs, labels).score(docs).collect()} == {0.0}
    assert {r.score for r in toxicity.train(docs, labels.limit(0)).score(docs).collect()} == {0.0}
    only_toxic = toxicity.train(docs, labels.selectExpr("doc_id", "1 AS toxic"))
    with pytest.raises(ValueError, match="no clean text"):
        filtering.not_toxic(docs, only_toxic)


def test_clean_texts_are_left_alone(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = toxicity.document_toxicity(spark, folder).join(load(spark, folder, "labels"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == r.toxic for r in unseen]) > 0.93
    assert np.mean([r.predicted for r in unseen if r.toxic == 0]) < 0.02
