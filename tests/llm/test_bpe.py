import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adledger.llm.bpe import BpeCodec, encode_texts, token_digests, vocabulary_path


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(vocabulary_path())


PIECES = ["a", "the", " ", "  ", "\n", "\t ", "'s", "'re", "'", "!", "--", "é", "日本", "😀", "12", "9", "ß", "ing",
          "<|endoftext|>", "<|endof", "text|>", " ", "　", "x" * 40, "\x00", "=" * 30]


def test_joined_leaves_equal_encoding_in_one_piece(reference):
    rng = random.Random(3)
    short = BpeCodec(vocabulary_path(), leaf_chars=37)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 400))) for _ in range(400)]
    texts += ["a" * 5001, " " * 3001 + "b", "ab" * 2000, "\n" * 999, "", "é" * 700, "thequickbrownfox" * 300]
    for text in texts:
        ids = short.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids, text[:80]
        assert short.decode(ids.tolist()) == text


def test_part_of_a_character_decodes_like_the_library(reference):
    codec = BpeCodec(vocabulary_path())
    ids = codec.encode("日本😀é").tolist()
    for cut in range(len(ids) + 1):
        assert codec.decode(ids[:cut]) == reference.decode(ids[:cut], skip_special_tokens=False)


def test_digests_of_odd_rows(spark, reference):
    texts = [None, "", "plain text", "plain text", "word" * 30000]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string")
    rows = token_digests(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(docs.limit(0)).count() == 0


def test_pieces_from_several_tasks_equal_encoding_in_one_piece(spark, reference):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 120))) for _ in range(40)] + [None, "é" * 700, "the end<|endoftext|>" * 30]
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = encode_texts(docs.unionByName(docs), piece_chars=50).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        text = texts[row.doc_id or 0] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
