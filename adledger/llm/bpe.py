"""Byte-level BPE encoding and decoding of whole texts.

Text longer than ``LEAF_CHARS`` is encoded as a tree: it is cut into leaves
of at most that length, the leaves are encoded on their own, and neighbours
are then joined pairwise up the tree.  A cut can fall inside a word, a run
of spaces or a multi-token character run, so each join re-encodes a window
of tokens around the cut and widens it until the tokens at both of its ends
are the ones the two sides already had.  A BPE encoding is valid exactly when every
two neighbouring tokens are, so from there on nothing outside the window can
differ and the result equals encoding the text in one piece.  The cost of a
text without any spaces then grows with its length, not with its square.

The upper part of the tree is spread over tasks: texts over ``PIECE_CHARS`` are cut into
pieces that separate tasks encode, before one task joins the finished pieces.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices, stored
from adledger.sources import load

# Pre-tokeniser pattern of the vocabulary: contractions, words, numbers,
# other signs, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
LEAF_CHARS = 8192
PIECE_CHARS = 1 << 20
WINDOW_TOKENS = 32
EDGE_TOKENS = 2


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files spell each byte as one printable character: printable
    bytes as themselves, the others, in order, from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        signs = _byte_of_sign()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.leaf_chars = leaf_chars
        self.special = special
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in ranks.items():
            self._bytes[i] = token
        for token, i in special.items():
            self._bytes[i] = token.encode()

    @property
    def size(self) -> int:
        return len(self._bytes)

    def _leaf(self, text: str, plain: bool) -> np.ndarray:
        allowed = set() if plain else set(self.special)
        return self._bpe.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    def encode(self, text: str, plain: bool = False) -> np.ndarray:
        """Token ids (uint32).  The vocabulary's special strings become their
        reserved ids, or ordinary text with ``plain``."""
        return self.joined([self._leaf(text[i:i + self.leaf_chars], plain) for i in range(0, max(len(text), 1), self.leaf_chars)], plain)

    def joined(self, parts: list[np.ndarray], plain: bool = False) -> np.ndarray:
        """Ids of a text from the ids of its consecutive parts."""
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [self._join(a, b, plain) for a, b in pairs] + parts[len(parts) // 2 * 2:]
        return parts[0]

    def _inside_character(self, token: int) -> bool:
        return 0x80 <= self._bytes[token][0] < 0xC0

    def _join(self, left: np.ndarray, right: np.ndarray, plain: bool) -> np.ndarray:
        width = WINDOW_TOKENS
        while True:
            start, end = max(0, len(left) - width), min(len(right), width)
            while start > 0 and self._inside_character(left[start]):
                start -= 1
            while end < len(right) and self._inside_character(right[end]):
                end += 1
            window = self._leaf(self.decode_bytes([*left[start:].tolist(), *right[:end].tolist()]).decode(), plain)
            agrees_left = start == 0 or np.array_equal(window[:EDGE_TOKENS], left[start:start + EDGE_TOKENS])
            agrees_right = end == len(right) or np.array_equal(window[-EDGE_TOKENS:], right[end - EDGE_TOKENS:end])
            if agrees_left and agrees_right:
                return np.concatenate([left[:start], window, right[end:]])
            width *= 2

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of the tokens; bytes that form no character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def codec(path: str, leaf_chars: int = LEAF_CHARS) -> BpeCodec:
    """The codec of a vocabulary file, read once per Python worker."""
    return BpeCodec(path, leaf_chars)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _encode_long(texts: DataFrame, path: str, piece_chars: int) -> DataFrame:
    """:func:`encode_texts` for long texts, whose pieces go to separate tasks."""
    pieces = F.expr(f"transform(sequence(0, (char_length(text) - 1) div {piece_chars}), i -> substring(text, int(i * {piece_chars} + 1), {piece_chars}))")
    parts = stored(texts.withColumn("key", F.monotonically_increasing_id()).select("key", "doc_id", F.posexplode(pieces).alias("piece", "text")), "text-pieces")

    def encode(rows):
        ids = [codec(path).encode(text).astype("<u4").tobytes() for text in rows["text"]]
        return {name: rows[name] for name in ("key", "doc_id", "piece")} | {"ids": ids}

    def join(rows):
        bpe = codec(path)
        ids = [bpe.joined([np.frombuffer(part["ids"], "<u4") for part in parts]) for parts in rows["parts"]]
        return {"doc_id": rows["doc_id"], "token_ids": [x.astype("<u4").tobytes() for x in ids], "decoded": [bpe.decode(x.tolist()) for x in ids]}

    encoded = map_slices(parts.repartition("key", "piece"), encode, "key long, doc_id long, piece int, ids binary", slice_rows=4)
    whole = encoded.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    return map_slices(whole.select("doc_id", "parts"), join, "doc_id long, token_ids binary, decoded string", slice_rows=1)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: ``doc_id``, ``token_ids`` (ids as
    little-endian unsigned 32-bit integers in one binary value) and
    ``decoded``.  A null or empty text has no tokens and decodes to the empty text; repeated rows
    stay; other columns are not carried along.  A text over ``piece_chars`` is encoded
    by several tasks, with the same result.
    """
    path = vocabulary or vocabulary_path()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > piece_chars

    def run(rows):
        bpe = codec(path)
        ids = [bpe.encode(text) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "token_ids": [x.astype("<u4").tobytes() for x in ids],
                "decoded": [bpe.decode(x.tolist()) for x in ids]}

    short = map_slices(texts.where(~is_long), run, "doc_id long, token_ids binary, decoded string")
    return short.unionByName(_encode_long(texts.where(is_long), path, piece_chars))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return token_digests(load(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of
    :func:`encode_texts`."""
    return encode_texts(docs).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
