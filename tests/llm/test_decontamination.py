import random

import numpy as np

from adledger.llm import decontamination
from adledger.llm.decontamination import common_words, find_leaks, latent_axes, without_leaks, words_of


def prose(rng: random.Random, words: int) -> str:
    """Made-up text: frequent short words and rare long ones."""
    rare = lambda: "".join(rng.choice("abdegiklmnoprstu") for _ in range(7))
    return " ".join(rng.choice(["the", "of", "and", "to", "in", "was"]) if rng.random() < 0.4 else rare() for _ in range(words))


def test_common_words_equals_table_of_subsequences():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.choices("abcde", k=rng.randint(1, 30)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_words(a, b) == best[-1, -1]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.choice([16, 30, 55, 150]))) for i in range(40)]
    docs, expected = [], set()
    for doc_id in range(160):
        text = prose(rng, rng.choice([5, 80, 700]))
        if doc_id % 4 == 0:
            item_id, leak = items[doc_id // 4]
            words = leak.split()
            if doc_id % 8 == 0:  # reworded: every eighth word replaced, a word put in
                words[3::8] = ["instead"] * len(words[3::8])
                words.insert(len(words) // 2, "really")
            before = text.split()
            at = rng.randint(0, len(before))
            text = " ".join([*before[:at], *words, *before[at:]])
            expected.add((doc_id, item_id))
        docs.append((doc_id, text, doc_id))
    long = prose(rng, decontamination.SPAN - 20) + " " + items[7][1] + " " + prose(rng, 9000)
    docs += [(900, long, 0), (901, None, 0), (902, "", 0), (None, items[3][1], 0), (903, items[3][1], 0), (903, items[3][1], 0)]
    expected |= {(900, 7), (None, 3), (903, 3)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (79, "?!")], "item_id long, text string")
    rows = find_leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert len(rows) == len(expected) + 1  # the repeated row
    clean = without_leaks(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(
        {d[0] for d in docs if d[0] is not None} - {d for d, _ in expected if d is not None})
    assert find_leaks(frame.limit(0), benchmark).count() == find_leaks(frame, benchmark.limit(0)).count() == 0


def test_each_row_is_judged_by_its_own_text(spark, monkeypatch):
    rng = random.Random(8)
    items, clean = [(i, prose(rng, 40)) for i in range(4)], [prose(rng, 50) for _ in range(2)]
    docs = [(None, items[0][1]), (None, clean[0]), (1, items[1][1]), (1, clean[1]), (2, items[2][1]), (3, items[3][1])]
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 1)
    monkeypatch.setattr(decontamination, "PASS_BLOCKS", 2)  # several passes
    kept = without_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, clean[0]), (1, clean[1])}


def test_exact_copies_are_found_among_thousands_of_items(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, rng.randint(15, 59))) for i in range(2100)]
    docs = [(d, " ".join(prose(rng, 60) + " " + text for _, text in items[d::210])) for d in range(210)]
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(i, i % 210) for i in range(2100)} <= {(r.item_id, r.doc_id) for r in rows}


def test_recall_falls_slowly_with_rewording(spark):
    """Least share of items found with so many of their words replaced at random; clean texts never match."""
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(20, 60))) for i in range(60)]
    least = {0.0: 1.0, 0.2: 0.95, 0.3: 0.8, 0.4: 0.5}
    docs = [(1000 + i, prose(rng, 300)) for i in range(100)]
    for n, strength in enumerate(least):
        for i, item in items:
            words = [w if rng.random() >= strength else prose(rng, 1) for w in item.split()]
            docs.append((n * 100 + i, " ".join([prose(rng, 50), *words, prose(rng, 50)])))
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                                      spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(doc_id < 1000 and doc_id % 100 == item_id for doc_id, item_id in found)
    for n, share in enumerate(least.values()):
        assert sum(doc_id // 100 == n for doc_id, _ in found) >= share * len(items)


def test_randomised_axes_span_the_strongest_directions(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 40)) for i in range(12)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, t in items for w in words_of(t)}))}
    idf = np.ones(len(vocabulary))
    rows = np.zeros((len(items), len(vocabulary)))
    for i, text in items:
        columns, values = decontamination.tf_idf(words_of(text), vocabulary, idf)
        rows[i, columns] = values
    axes = latent_axes(spark.createDataFrame(items, "item_id long, text string"), vocabulary, idf)
    exact = np.linalg.svd(rows, full_matrices=False)[1]
    assert np.allclose(np.linalg.norm(rows @ axes, axis=0), exact, atol=1e-6)
