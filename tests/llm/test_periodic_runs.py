import hashlib
import random

import pytest

from adledger.llm.periodic_runs import find_runs, periodic_runs, run_digests, without_repeats


def plain_runs(words):
    """Every lag and every stretch, checked word by word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, start + length)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_all_lags_word_by_word():
    rng = random.Random(6)
    seen = 0
    for _ in range(4000):
        words = [b"%d" % rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randint(3, 10)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))] * rng.choice([1, 5])
        runs = periodic_runs(words)
        assert [tuple(run) for run in runs] == plain_runs(words), words
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert without_repeats(words, runs) == kept
        seen += len(runs)
    assert seen > 4000


def test_long_periodic_texts():
    assert periodic_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs([b"%d" % (i % 40_000) for i in range(170_000)]) == [(0, 170_000, 40_000)]


def test_two_repetitions_are_refused():
    with pytest.raises(ValueError):
        periodic_runs([], repeats=2)


def test_rows(spark):
    again = "so it goes " * 5
    texts = [None, "", " \n", again + "on", again + "on", "no break no break " * 4, "x " * 20_000]
    docs = spark.createDataFrame([(i or None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [len(found[i or None].runs) for i in range(7)] == [0, 0, 0, 1, 1, 1, 1]
    assert found[3].collapsed == "so it goes on" and found[5].collapsed == "no break" and found[6].collapsed == "x"
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digests[3][1:6] == (1, 0, 15, 3, 5000)
    assert digests[3].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert digests[3].collapsed_sha256 == hashlib.sha256(b"so it goes on").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert digests[None][1:] == digests[1][1:] == (0, None, None, None, None, empty, empty)
    assert run_digests(docs.limit(0)).count() == 0


def test_longest_run_first_then_start(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d e d e d e d e")], "doc_id long, text string")
    assert run_digests(docs).first()[1:6] == (3, 6, 8, 2, 4000)
