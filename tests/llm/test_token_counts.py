import os
import random

import pytest
from tokenizers import Tokenizer

from adledger.llm.token_counts import VOCABULARY, Transducer, count_tokens, cut

PIECES = ["a", "the", " ", "'s", "'re", "'ll", "'v", "'r", "'", "''", "!", "?'", "é", "É", "日本", "😀", "12", "9", "ß", "İ", "Σ", "ing",
          "<|endoftext|>", "<|endof", "\x85", "\xa0", "　", "\x1c", "é", "́", "</w>", "w>", "aaa", "\x00", "===", "½", "re", "l", "th", "\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def made_up_texts(count):
    rng = random.Random(8)
    for _ in range(count):
        yield "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        yield "".join(rng.choices("etaoinsrhlabcd", k=rng.randint(1, 20)))


def test_equals_the_library(path, library):
    counter = Transducer(path)
    for text in made_up_texts(4000):
        assert counter.count(text.encode()) == library(text), repr(text)


def test_forgotten_states_are_compiled_anew(path, library, monkeypatch):
    monkeypatch.setattr("adledger.llm.token_counts.STATES_KEPT", 20)
    monkeypatch.setattr("adledger.llm.token_counts.WORDS_KEPT", 5)
    counter = Transducer(path)
    for text in made_up_texts(300):
        assert counter.count(text.encode()) == library(text)


def test_pieces_of_any_size_give_the_same_count(path):
    counter = Transducer(path)
    text = " ".join(made_up_texts(60)).encode() + b"nospace" * 90
    for size in (4, 11, 150, 10_000):
        pieces = list(cut(text, size))
        assert b"".join(pieces) == text and all(p.decode() for p in pieces)
        assert counter.count_pieces([counter.state_map(p) for p in pieces]) == counter.count(text)


def test_rows(spark, library):
    texts = [None, "", "It's <|endoftext|> GOOD", "It's <|endoftext|> GOOD", "tree house " * 900, "x" * 9000, " " * 9000]
    docs = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = sorted(tuple(r) for r in count_tokens(docs.unionByName(docs), piece_bytes=1000).fillna(0, ["doc_id"]).collect())
    assert found == sorted([(i, len(t or ""), library(t or "")) for i, t in enumerate(texts)] * 2)
    assert count_tokens(docs.limit(0)).count() == 0
