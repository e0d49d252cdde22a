"""Token sequences for chat training, with a loss mask over replies.

Role and text of a turn are encoded separately and put between reserved ids
that no text can produce::

    TURN role BODY text END

so a message that spells a control string cannot open or close a turn.  The
same sequence can be shown as text, where the reserved ids read as control
strings; any control string inside a role or text is therefore escaped with a
backslash after its first character, which :func:`unescape` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices, to_arrow
from adledger.llm.bpe import BpeCodec, codec, vocabulary_path

# Reserved ids follow the vocabulary in this order.
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# Control strings of this and other common templates.
CONTROL = [TURN, BODY, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_PLAIN = re.compile("|".join(rf"({re.escape(c[0])}\\*)(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"({re.escape(c[0])}\\*)\\(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    r"""Add a backslash inside every control string: ``</s>`` becomes ``<\/s>``."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def turn_tokens(bpe: BpeCodec, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn and its loss mask: 1 on the text of an assistant."""
    turn, body, end = (np.array([bpe.size + i], "<u4") for i in range(3))
    head, content = bpe.encode(escape(role), plain=True), bpe.encode(escape(text), plain=True)
    ids = np.concatenate([turn, head, body, content, end]).astype("<u4")
    steps = np.zeros(len(ids), np.int8)
    if role == "assistant" and len(content):
        steps[len(head) + 2] = 1
        steps[-1] = -1
    return ids, np.cumsum(steps, dtype=np.int8)


def format_turns(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The token sequence of every conversation, one row per turn.

    Returns ``conv_id``, ``turn_no`` (from 1), ``position`` (of the turn's
    first token in the conversation), ``token_ids`` (little-endian unsigned
    32-bit integers) and ``loss_mask`` (a byte per token).  Turns follow ``turn``, nulls first;
    equal turns follow role and text.  Null roles and texts count as
    empty, repeated rows as turns of their own.  Turns are encoded before they are grouped, and a
    conversation of any length is never held in memory.
    """
    path = vocabulary or vocabulary_path()

    def run(rows):
        bpe = codec(path)
        made = [turn_tokens(bpe, role or "", text or "") for role, text in zip(rows["role"], rows["text"])]
        return {"conv_id": rows["conv_id"], "turn": rows["turn"], "role": rows["role"], "text": rows["text"],
                "token_ids": [ids.tobytes() for ids, _ in made], "loss_mask": [mask.tobytes() for _, mask in made]}

    encoded = map_slices(
        conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text"), run,
        "conv_id long, turn long, role string, text string, token_ids binary, loss_mask binary")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return encoded.select(
        "conv_id", F.row_number().over(order).alias("turn_no"),
        F.coalesce(F.sum(F.octet_length("loss_mask")).over(before), F.lit(0)).alias("position"),
        "token_ids", "loss_mask")


def read_turn(bpe: BpeCodec, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text and text under the loss mask of one formatted turn, and
    the length of the turn shown as text."""
    body = int(np.flatnonzero(ids == bpe.size + 1)[0])
    role, text = bpe.decode(ids[1:body].tolist()), bpe.decode(ids[body + 1:-1].tolist())
    learned = bpe.decode(ids[mask.astype(bool)].tolist())
    shown = len(TURN) + len(role) + len(BODY) + len(text) + len(END)
    return unescape(role), unescape(text), unescape(learned), shown


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Digests of what :func:`format_turns` stored, read back from the tokens.

    Per conversation: ``n_turns``, SHA-256 of the roles and texts, length
    and SHA-256 of the text under the loss mask, and ``formatted_chars``.
    A digest has to see its conversation in order, so turns stream through
    one task per conversation while only the running digests are kept.
    """
    path = vocabulary or vocabulary_path()
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    target = to_arrow(turns, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, open_id, state = codec(path), None, None

        def row():
            n, turns_sha, loss_chars, loss_sha, chars = state
            return open_id, n, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), chars

        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "token_ids", "loss_mask"))):
                if state is None or conv_id.as_py() != open_id:
                    if state is not None:
                        done.append(row())
                    open_id, state = conv_id.as_py(), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, shown = read_turn(
                    bpe, np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(mask.as_py(), np.int8))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += shown
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), target)], schema=target)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row(), target)], schema=target)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").mapInArrow(run, schema)
