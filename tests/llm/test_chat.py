import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from adledger.llm.bpe import codec, vocabulary_path
from adledger.llm.chat import CONTROL, conversation_digests, escape, format_turns, read_turn, turn_tokens, unescape

PIECES = [*CONTROL, "\\", "<", "[", "/s>", "<\\/s>", "text ", "é"]


@given(st.lists(st.sampled_from(PIECES)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    written = escape(text)
    assert unescape(written) == text and not any(c in written for c in CONTROL)


def test_turns_read_back_whatever_they_say():
    rng, bpe = random.Random(1), codec(vocabulary_path())
    for _ in range(200):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        role = rng.choice(["user", "assistant", "<|end|>"])
        ids, mask = turn_tokens(bpe, role, text)
        assert sum(ids >= bpe.size) == 3 and len(mask) == len(ids)
        assert read_turn(bpe, ids, mask)[:3] == (role, text, text if role == "assistant" else "")


def test_digests_and_positions(spark):
    # Made-up conversations; one has far more turns than the others.
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", None), (2, 0, None, ""), (2, 0, None, ""), (None, None, "user", "x")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(700)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, token_ids string")
    turns = format_turns(frame)
    placed = [r for r in turns.orderBy("turn_no").collect() if r.conv_id == 3]
    assert [r.position for r in placed] == [0, *np.cumsum([len(r.loss_mask) for r in placed])[:-1]]
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1] or 0)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_turns(frame.limit(0))).count() == 0
