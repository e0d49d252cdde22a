import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adledger.llm import shard_tree
from adledger.llm.shard_tree import Leaf, balanced_tree, place_documents, shard_of, write_shards


def shards(spark, leaves, n=20000):
    return [r[0] for r in spark.range(n).select(shard_of(F.col("id"), leaves)).collect()]


def test_rows_follow_weights_and_move_only_into_what_grew(spark):
    tree = [Leaf("a", "r1", 0), Leaf("a", "r1", 1, 3.0), Leaf("a", "r2", 2), Leaf("b", "r1", 3, 5.0)]
    before = shards(spark, tree)
    for shard, share in {0: 0.1, 1: 0.3, 2: 0.1, 3: 0.5}.items():
        assert abs(Counter(before)[shard] / 20000 - share) < 0.015
    heavier = [tree[0], tree[1], tree[2]._replace(weight=2.0), tree[3]]
    moved = [(x, y) for x, y in zip(before, shards(spark, heavier)) if x != y]
    assert moved and all(y != 3 for _, y in moved)  # region b did not grow
    eight, nine = shards(spark, balanced_tree(8)), shards(spark, balanced_tree(9))
    assert {y for x, y in zip(eight, nine) if x != y} == {8}
    assert abs(Counter(nine)[8] / 20000 - 1 / 9) < 0.01


def test_slots_have_no_gap_across_buckets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shard_tree, "ROWS_PER_BUCKET", 40)
    rows = [(i, f"text {i % 7}") for i in range(500)] + [(None, None), (None, ""), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, slot long")
    placed = place_documents(docs, balanced_tree(8), balanced_tree(9)).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = dict(rows[:500])
    assert all(r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
               for r in placed if r.doc_id not in (None, 3))
    assert place_documents(docs.limit(0), balanced_tree(8)).count() == 0
    write_shards(docs, balanced_tree(8), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.count() == len(rows) and set(docs.columns) <= set(stored.columns)
