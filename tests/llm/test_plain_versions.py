"""Vectorised operators against plain ones that follow the definition step by step."""

import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adledger.llm import quality
from adledger.llm.shard_tree import Leaf, shard_of

BITS = 0xFFFFFFFF


def test_rows_descend_the_tree_by_the_highest_draw(spark):
    leaves = [Leaf("a", "r1", 0), Leaf("a", "r1", 1, 3.0), Leaf("a", "r2", 2, 0.5), Leaf("b", "r1", 3, 5.0), Leaf("b", "r9", 4, 2.0),
              Leaf("c", "r1", 5, 0.0)]

    def draw(node: str, key: int, weight: float) -> float:
        seed = xxhash.xxh64_intdigest(node.encode(), 42)
        return math.log(((xxhash.xxh64_intdigest(struct.pack("<q", key), seed) >> 11) + 0.5) / 2**53) / weight

    def descend(key: int) -> int:
        below = [leaf for leaf in leaves if leaf.weight > 0]
        for depth in (1, 2, 3):
            node = lambda leaf: "/".join(map(str, leaf[:depth]))
            weights = defaultdict(float)
            for leaf in below:
                weights[node(leaf)] += leaf.weight
            best = max(weights, key=lambda name: draw(name, key, weights[name]))
            below = [leaf for leaf in below if node(leaf) == best]
        return below[0].shard

    keys = [*range(-50, 1500), 2**62, -(2**63)]
    frame = spark.createDataFrame([(key,) for key in keys], "key long")
    assert {r[0]: r[1] for r in frame.select("key", shard_of(F.col("key"), leaves)).collect()} == {key: descend(key) for key in keys}


def vector(text: str) -> dict[int, float]:
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    codes = [quality.REPEAT if word in words[max(0, i - 2):i] else zlib.crc32(word.encode()) for i, word in enumerate(words)]
    pairs = [(a * 0x9E3779B1 & BITS) ^ b for a, b in zip(codes, codes[1:])]
    counts = Counter((code * 0x85EBCA6B & BITS) >> 12 for code in codes + pairs)
    length = max(math.sqrt(sum(n * n for n in counts.values())), 1.0)
    return {slot: n / length for slot, n in counts.items()}


def test_quality_weights_and_scores_follow_the_update_rule(spark):
    rng = random.Random(3)
    words = "River stone, light; water water paper! green -- ünder 42".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) + " ###" * (i % 2 * 3) for i in range(40)]
    labels = [1 - i % 2 for i in range(40)]

    z, n = defaultdict(float), defaultdict(float)

    def weight(slot: int) -> float:
        if abs(z[slot]) <= quality.L1:
            return 0.0
        return -(z[slot] - math.copysign(quality.L1, z[slot])) / ((quality.BETA + math.sqrt(n[slot])) / quality.ALPHA + quality.L2)

    def probability(x: dict[int, float]) -> float:
        return 1 / (1 + math.exp(-sum(weight(slot) * value for slot, value in x.items())))

    with_intercept = [vector(text) | {quality.BUCKETS: 1.0} for text in texts]
    order = np.random.default_rng(0)
    for _ in range(2):
        for i in order.permutation(len(texts)):
            error = probability(with_intercept[i]) - labels[i]
            for slot, value in with_intercept[i].items():
                gradient, old = error * value, weight(slot)
                z[slot] += gradient - (math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])) / quality.ALPHA * old
                n[slot] += gradient**2

    learned = quality.fit([quality.features(text) for text in texts], labels, epochs=2)
    assert {int(slot) for slot in np.flatnonzero(learned)} == {slot for slot in list(z) if weight(slot)}
    assert all(learned[slot] == pytest.approx(weight(slot), abs=1e-4) for slot in list(z))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, learned).collect()}
    assert all(scores[i] == pytest.approx(probability(x), abs=1e-4) for i, x in enumerate(with_intercept))
