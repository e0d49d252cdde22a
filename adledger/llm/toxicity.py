"""Toxicity by gradient-boosted trees over a few dense features of a text.

The lexicon is learned, not given: a word or word beginning belongs to it if
it occurs in toxic training texts more often than chance allows, given how
many such terms were tried.  Features are the lexicon's density and count, how often a hit
stands near a second-person word, and the shares of capitals, punctuation and
disguised words.  Trees score the features, and isotonic regression on
training rows that the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices, stored
from adledger.llm.labelled import held_out, training_sample
from adledger.sources import load

TRAINING_ROWS = 12_000  # most labelled texts that a model is fitted on
STEM_CHARS = (4, 5, 6)  # word beginnings tried for the lexicon; marked with *
CHANCE_TERMS = 0.5  # terms that may enter the lexicon by chance
NEAR_WORDS = 5
WORD = re.compile(r"[^\W_]+(?:[*@$!_.\-]+[^\W_]+)*")
DISGUISE = re.compile(r"[*@$!_.\-0-9]+")
# Signs used in place of letters.
LETTERS = str.maketrans("013457@$!", "oieastasi")
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                          "tú ti tuyo usted ustedes vosotros".split())


def document_terms(text: Column) -> Column:
    """Distinct words and word beginnings of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))

    def stems(chars: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > chars)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, chars), F.lit("*")))

    whole = F.filter(words, lambda w: w != "")
    return F.array_distinct(F.concat(whole, *map(stems, STEM_CHARS)))


def chance(hits: int, texts: int, rate: float) -> float:
    """Probability that a term in ``texts`` texts has ``hits`` or more toxic
    ones if it has nothing to do with toxicity (binomial tail)."""
    log = [math.lgamma(texts + 1) - math.lgamma(i + 1) - math.lgamma(texts - i + 1)
           + i * math.log(rate) + (texts - i) * math.log1p(-rate) for i in range(hits, texts + 1)]
    return sum(map(math.exp, log))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms of toxic texts with their log-odds, from ``text`` and ``label``."""
    texts, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return {}
    rate = toxic / texts
    terms = stored(sample.select("label", F.explode(document_terms(F.col("text"))).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
                   .where("n > 1"), "terms")
    tried, more = {}, 0
    for n, count in sorted(map(tuple, terms.groupBy("n").count().collect()), reverse=True):
        more += count
        tried[n] = more
    likely = terms.where((F.col("hits") > 2) & (F.col("hits") >= F.col("n") * min(0.5, 3 * rate))).collect()
    return {row.term: math.log((row.hits + 0.5) / (row.n - row.hits + 0.5) * (1 - rate) / rate) for row in likely
            if chance(row.hits, row.n, rate) * tried[row.n] < CHANCE_TERMS}


class Featurizer:
    """Dense features of a text under a lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.openings = {term[:min(STEM_CHARS)] for term in lexicon}

    def weight(self, word: str) -> float:
        if word[:min(STEM_CHARS)] not in self.openings:
            return 0.0
        terms = [word, *(word[:n] + "*" for n in STEM_CHARS if len(word) > n)]
        return max(self.lexicon.get(term, 0.0) for term in terms)

    def __call__(self, text: str) -> list[float]:
        words = WORD.findall(text.lower())
        disguised = {i: DISGUISE.sub("", w.translate(LETTERS)) for i, w in enumerate(words) if not w.isalpha() and not w.isdigit()}
        openings, k = self.openings, min(STEM_CHARS)
        weights = {i: self.weight(w) for i, w in enumerate(words) if w[:k] in openings}
        hidden = {i: x for i, w in disguised.items() if (x := self.weight(w)) > weights.get(i, 0.0)}
        weights |= hidden
        hits = [i for i, x in weights.items() if x > 0]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
        n, chars = max(len(words), 1), max(len(text), 1)
        capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return [100 * sum(weights.values()) / n, float(len(hits)), max(weights.values(), default=0.0), near / max(len(hits), 1),
                capitals / chars, text.count("!") / chars, sum(map(text.count, ".,;:?!*#$%&|")) / chars,
                len(disguised) / n, float(len(hidden))]


def with_features(texts: DataFrame, lexicon: dict[str, float], *keep: str) -> DataFrame:
    """``features`` of every whole text, next to the ``keep`` columns."""
    types = dict(texts.dtypes)

    def run(part):
        featurize = Featurizer(lexicon)
        return {c: part[c] for c in keep} | {"features": [featurize(text or "") for text in part["text"]]}

    schema = ", ".join([*(f"{c} {types[c]}" for c in keep), "features array<double>"])
    return map_slices(texts.select("text", *keep), run, schema, slice_rows=2048)


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on labelled texts."""

    def __init__(self, lexicon: dict[str, float], trees: GBTClassificationModel | None,
                 calibration: IsotonicRegressionModel | None, base_rate: float):
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every whole text, one row per
        input row.  Null and empty texts are scored as texts without words.
        Other columns are not carried along."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        return self.calibrated(with_features(docs, self.lexicon, "doc_id")).select("doc_id", "score")

    def calibrated(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score`` in place of their ``features``."""
        made = self.calibration.transform(_raw_scores(self.trees, rows))
        return made.withColumn("score", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))).drop("raw", "prediction")


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    made = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return made.withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "probability", "rawPrediction", "features")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled texts outside the held-out
    third.  With only one class among them, every score is its share."""
    sample = stored(training_sample(docs, labels, label, rows), "toxicity-sample")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    lexicon = learn_lexicon(sample.where(part != 0))
    ready = stored(with_features(sample, lexicon, "doc_id", "label").coalesce(4), "toxicity-features")
    fitted, unseen = ready.where(part != 0), ready.where(part == 0)
    if fitted.agg(F.count_distinct("label")).first()[0] < 2 or unseen.isEmpty():
        return ToxicityModel(lexicon, None, None, float(ready.agg(F.avg("label")).first()[0] or 0.0))
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(
        fitted.withColumn("features", array_to_vector("features")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(_raw_scores(trees, unseen))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def judged(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on)."""
    return model.score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = load(spark, data_dir, "documents")
    return judged(docs, train(docs, load(spark, data_dir, "labels")))
