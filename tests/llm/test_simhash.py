import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from adledger.llm.batches import stored
from adledger.llm.components import _least_neighbour, components
from adledger.llm.simhash import close_pairs, fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text: str) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprint_equals_plain_count():
    rng = random.Random(1)
    words = ["The", "of", "ÉT", "x\xa0y", "a\x1fb", "end.", "日本"]
    for n in [0, 1, 2, 3, 4, 5, 40, 200]:
        text = "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in rng.choices(words, k=n))
        assert fingerprint(text) == plain_fingerprint(text)


def test_join_finds_every_close_pair(spark):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for base in list(bits):
        for flips in (1, 2, 3, 4, 4, 5):
            bits.add(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = {frozenset(r) for r in close_pairs(spark.createDataFrame([(b,) for b in values], "bits long")).collect()}
    array = np.array(values, np.int64).view(np.uint64)
    close = np.bitwise_count(array[:, None] ^ array[None, :]) <= 4
    assert found == {frozenset((values[i], values[j])) for i, j in zip(*np.nonzero(np.triu(close, 1)))}


def test_signatures_are_never_broadcast(spark, capsys):
    prints = stored(spark.range(100).select(F.xxhash64("id").alias("bits")), "fingerprints")
    close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_join_sends_rows_through_the_driver(spark, capsys):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text number ', id % 40) as text")
    links = stored(spark.range(1, 50).selectExpr("id as u", "0L as v"), "links")
    for joined in (near_duplicates(docs), without_near_duplicates(docs), _least_neighbour(links)):
        joined.collect()  # sizes measured while it runs may change the plan too
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
        assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan


def test_edges_of_a_hub_meet_in_several_tasks(spark):
    hub = stored(spark.range(1, 500).selectExpr("0L as u", "id as v"), "links")
    merging = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the few rows here are merged into one task
    try:
        rows = _least_neighbour(hub).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", merging)
    assert sorted((r.u, r.v, r.m) for r in rows) == [(0, v, 0) for v in range(1, 500)]
    assert len({r.task for r in rows}) > 2


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, i) for i in range(1001, 1200)]
    rows = components(spark.createDataFrame(chain + hub + [(7, 7), (5, 4)], "u long, v long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1200)}
    assert len(rows) == 399


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, "same text here now", "x"), (3, "Same  text here\nNOW", "y"), (9, None, "z"), (8, "", "z"), (7, " \t", "z"),
            (1, long, ""), (2, long + " end", ""), (4, "nothing like the others at all", ""), (4, "nothing like the others at all", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 7, 8: 7, 7: 7, 1: 1, 2: 1, 4: 4}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7]
    unnamed = docs.unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "component_id"))
    assert without_near_duplicates(unnamed).count() == 4
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    one, other, third = "a first text about rivers", "quite another one on paper", "the last has no id at all"
    docs = spark.createDataFrame([(5, one), (5, other), (2, other), (None, third), (None, third), (None, one)], "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(2, other), (5, one), (None, third)]
