import random
import zlib

import numpy as np

from adledger.llm.bpe import BpeCodec, vocabulary_path
from adledger.llm.training_order import read_slots, slots, write_training_order


def test_slots_are_a_permutation_that_the_key_chooses():
    for total in (1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097):
        index = np.arange(total)
        assert sorted(slots(index, total, 1)) == list(range(total))
    a, b = slots(index, total, 1), slots(index, total, 2)
    assert (a == b).mean() < 0.01 and abs(np.corrcoef(a, index)[0, 1]) < 0.1


def test_files_hold_every_token_once(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "again", "again", *(" ".join(rng.choices(["the", "of", "river", "stone,"], k=rng.randint(1, 90))) for _ in range(80)),
             "long " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, slot string").repartition(3)
    folder = f"file://{tmp_path}/shards"
    index = write_training_order(docs, folder, key=3, length=32, shard_sequences=16).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    read = list(read_slots(folder, 0, len(index), 32, 16))
    assert [zlib.crc32(x.tobytes()) for x in read] == [r.crc32 for r in index]
    assert all(np.array_equal(a, b) for a, b in zip(read_slots(folder, 21, 40, 32, 16), read[21:40]))
    bpe = BpeCodec(vocabulary_path())
    end = bpe.special["<|endoftext|>"]
    expected = np.sort(np.concatenate([[*bpe.encode(t or ""), end] for t in texts]))
    found = np.sort(np.concatenate([x[:r.n_tokens] for x, r in zip(read, index)]))
    assert np.array_equal(expected, found)
    assert {d for r in index for d in r.doc_ids} == set(range(len(texts)))
    for x, r in zip(read, index):
        if len(r.doc_ids) == 1 and r.doc_ids[0] == len(texts) - 1:
            assert set(bpe.decode(x[:r.n_tokens].tolist()).replace("<|endoftext|>", "").split()) <= {"long"}


def test_packing_and_slots_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "twice", "twice", "long " * 400, *(" ".join(rng.choices(["the", "river", "stone,"], k=rng.randint(1, 60))) for _ in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = f"file://{tmp_path}/plain"
    index = {r.slot: r for r in write_training_order(docs, folder, key=11, length=24, shard_sequences=8).collect()}
    bpe = BpeCodec(vocabulary_path())
    end = bpe.special["<|endoftext|>"]
    stream = [(i, doc_id) for doc_id, text in enumerate(texts) for i in [*bpe.encode(text or "").tolist(), end]]
    total = -(-len(stream) // 24)
    read = list(read_slots(folder, 0, total, 24, 8))
    assert len(index) == total
    for number, slot in enumerate(slots(np.arange(total), total, 11).tolist()):
        own = stream[number * 24:number * 24 + 24]
        assert read[slot].tolist() == [i for i, _ in own] + [end] * (24 - len(own))
        assert index[slot].doc_ids == sorted({doc_id for _, doc_id in own}) and index[slot].n_tokens == len(own)
        assert (index[slot].shard, index[slot].byte_offset) == (slot // 8, slot % 8 * 48)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_training_order(docs, f"file://{tmp_path}/none", key=1).count() == 0
