"""Token counts of whole texts by a compiled finite-state tokenizer.

The vocabulary splits words by merging pairs of symbols.  Such a split has one
property that makes it a finite-state job: the last token of a word's beginning
follows from the last tokens of its shorter beginnings, and only those matter at
which a longer token may still start.  A state holds just these, so a
transducer can read a text once, character by character, and each transition
carries the number of tokens that it makes final.  Transitions are compiled when
they are first taken.  The classes of characters and their bytes are asked from the vocabulary's own pre-tokenizer.

White space takes every state back to the start.  What a piece of a long text does
to any incoming state is therefore given by its head (up to the first white
space, where that state still matters), the tokens emitted after that, and its tail, which
leads to the state it ends in.  These state maps compose associatively, so
pieces are counted by separate tasks and joined pairwise in rounds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adledger.llm.batches import map_slices, stored, to_arrow
from adledger.sources import load

VOCABULARY = "word_bpe_49k.json"
PIECE_BYTES = 1 << 20  # longer texts are counted in pieces by several tasks
TOKEN_LIMIT = 2048
STATES_KEPT = 200_000  # a worker forgets its compiled states beyond this number and compiles anew
WORDS_KEPT = 500_000
LONGEST_KEPT_WORD = 64
WORD_END = "</w>"
NEVER = 1 << 62
SPACE, LETTER, NUMBER, MARK = "space", "letter", "number", "mark"
# What may follow an apostrophe to form a piece of its own: 's 't 'm 'd 're 've 'll.
SHORT_FORMS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


class Merges:
    """The vocabulary's merges, and which tokens can stand next to each other."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.beginnings = {token[:i] for token in self.parts for i in range(1, len(token))}
        self._spines: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._next_to: dict[tuple[str, str], bool] = {}

    def _spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens at one edge (0 left, 1 right) of ``token`` while it is being
        merged, each with the rank of the merge that ends it."""
        found = self._spines.get((token, side))
        if found is None:
            found, part, ends = [], token, NEVER
            while part in self.parts:
                found.append((part, ends))
                ends = self.rank[self.parts[part]]
                part = self.parts[part][side]
            found.append((part, ends))
            found.reverse()
            self._spines[token, side] = found
        return found

    def _apart(self, left: str, right: str, until: int) -> bool:
        """Whether no merge below rank ``until`` joins the two tokens' symbols.
        Of equal merges the leftmost comes first."""
        lefts, rights = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.rank.get((a, b), NEVER)
            if rank < until and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def next_to(self, left: str, right: str) -> bool:
        """Whether ``right`` stays a token after ``left`` or, if that is empty,
        at the beginning of a word."""
        found = self._next_to.get((left, right))
        if found is None:
            if left:
                found = self.next_to("", right) and self._apart(left, right, NEVER)
            elif right in self.parts:
                a, b = self.parts[right]
                found = self.next_to("", a) and self.next_to("", b) and self._apart(a, b, self.rank[a, b])
            else:
                found = True
            self._next_to[left, right] = found
        return found


class WordState(NamedTuple):
    """Where a word's beginning stands: ``live``, its last symbols, at any of which
    a longer token may start, and for each such position and the end the last token
    up to there and the number of tokens since the first position."""

    live: str
    last: tuple[str, ...]
    count: tuple[int, ...]


NO_WORD = WordState("", ("",), (0,))


class State:
    """A state of the transducer.  ``arcs`` maps a character to the next
    state and the tokens emitted; ``closing`` are those emitted if the text ends here."""

    __slots__ = ("kind", "word", "arcs", "closing")

    def __init__(self, kind: str, word: WordState, closing: int):
        self.kind, self.word, self.closing = kind, word, closing
        self.arcs: dict[str, tuple[State, int]] = {}


class Transducer:
    """Counts tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokenizer = Tokenizer.from_file(path)
        self._split, self._normal = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.normalizer.normalize_str
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self._merges = Merges([tuple(pair) for pair in spec["model"]["merges"]])
        self._classes: dict[str, tuple[str, str]] = {}
        self._words: dict[bytes, int] = {}
        self._forget()

    def _forget(self) -> None:
        self._states: dict[tuple[str, WordState], State] = {}
        self._start = self._state(SPACE, NO_WORD)

    def _class(self, char: str) -> tuple[str, str]:
        """Kind of a character and its bytes in the vocabulary's spelling."""
        found = self._classes.get(char)
        if found is None:
            pieces = self._split(char)
            if not pieces:
                found = SPACE, ""
            elif len(self._split(char + char)) == 2:
                found = NUMBER, pieces[0][0]
            else:
                found = LETTER if len(self._split("a" + char)) == 1 else MARK, pieces[0][0]
            self._classes[char] = found
        return found

    def _longer(self, word: WordState, symbol: str) -> tuple[WordState, int]:
        """The state after one more symbol, and the tokens that became final."""
        live = word.live + symbol
        at = next(i for i in range(len(live)) if self._is_token(live[i:]) and self._merges.next_to(word.last[i], live[i:]))
        last, count = (*word.last, live[at:]), (*word.count, word.count[at] + 1)
        open_at = [i for i in range(len(live)) if live[i:] in self._merges.beginnings or i == len(live) - 1]
        first, final = open_at[0], count[open_at[0]]
        kept = {*open_at, len(live)}
        return WordState(live[first:], tuple(last[i] if i in kept else "" for i in range(first, len(live) + 1)),
                         tuple(count[i] - final if i in kept else 0 for i in range(first, len(live) + 1))), final

    def _is_token(self, symbols: str) -> bool:
        return len(symbols) == 1 or symbols in self._merges.parts

    def _closing(self, word: WordState) -> int:
        """Tokens emitted when the word ends: its last symbol then carries the word end."""
        for i in range(len(word.live)):
            token = word.live[i:] + WORD_END
            if (i == len(word.live) - 1 or token in self._merges.parts) and self._merges.next_to(word.last[i], token):
                return word.count[i] + 1
        return 0

    def _spelled(self, chars: str, word: WordState = NO_WORD) -> tuple[WordState, int]:
        emitted = 0
        for char in chars:
            for symbol in self._class(char)[1]:
                word, final = self._longer(word, symbol)
                emitted += final
        return word, emitted

    def _whole(self, chars: str) -> int:
        word, emitted = self._spelled(chars)
        return emitted + self._closing(word)

    def _state(self, kind: str, word: WordState) -> State:
        found = self._states.get((kind, word))
        if found is None:
            closing = self._closing(word)
            if kind in SHORT_FORMS:  # an apostrophe and the letter ``kind``, not yet known to be a short form
                closing = self._whole("'") + self._whole(kind)
            found = self._states[kind, word] = State(kind, word, closing)
        return found

    def _arc(self, state: State, char: str) -> tuple[State, int]:
        kind, _ = self._class(char)
        if state.kind == "'" and char in SHORT_FORMS:
            made = (self._state(char, NO_WORD), 0) if SHORT_FORMS[char] else (self._start, self._whole("'" + char))
        elif state.kind in SHORT_FORMS:
            if char == SHORT_FORMS[state.kind]:
                made = self._start, self._whole("'" + state.kind + char)
            else:
                word, emitted = self._spelled(state.kind)
                after, more = self._arc(self._state(LETTER, word), char)
                made = after, self._whole("'") + emitted + more
        elif kind == SPACE:
            made = self._start, state.closing
        elif kind == state.kind != NUMBER or kind == MARK and state.kind == "'":
            word, emitted = self._spelled(char, state.word)
            made = self._state(kind, word), emitted
        else:
            word, emitted = self._spelled(char)
            made = self._state("'" if char == "'" else kind, word), state.closing + emitted
        state.arcs[char] = made
        return made

    def _run(self, chars: str) -> int:
        state, total = self._start, 0
        for char in chars:
            arc = state.arcs.get(char) or self._arc(state, char)
            state = arc[0]
            total += arc[1]
        if len(self._states) > STATES_KEPT:
            self._forget()
        return total + state.closing

    def _count_word(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        parts = self._special.split(text)
        total = len(parts) - 1 + sum(self._run(part.lower() if part.isascii() else self._normal(part)) for part in parts if part)
        if len(word) <= LONGEST_KEPT_WORD:
            self._words[word] = total
        return total

    def count(self, text: bytes) -> int:
        """Tokens of a UTF-8 text.  Equal stretches between white space are run once."""
        if len(self._words) > WORDS_KEPT:
            self._words.clear()
        known, total = self._words, 0
        for word in text.split():
            tokens = known.get(word)
            total += self._count_word(word) if tokens is None else tokens
        return total

    def state_map(self, piece: bytes) -> StateMap:
        """What ``piece`` does to any state in which it may be entered."""
        first = re.search(rb"\s", piece)
        if not first:
            return StateMap(piece, 0, None)
        head, rest = piece[:first.start()], piece[first.start():]
        tail = re.search(rb"\S*\Z", rest)[0]
        return StateMap(head, self.count(rest[:len(rest) - len(tail)]), tail)

    def composed(self, one: StateMap, other: StateMap) -> StateMap:
        if one.tail is None:
            return StateMap(one.head + other.head, other.emitted, other.tail)
        if other.tail is None:
            return StateMap(one.head, one.emitted, one.tail + other.head)
        return StateMap(one.head, one.emitted + self.count(one.tail + other.head) + other.emitted, other.tail)

    def count_pieces(self, maps: list[StateMap]) -> int:
        """Tokens of a text from the state maps of its pieces, in order."""
        while len(maps) > 1:
            maps = [self.composed(*pair) for pair in zip(maps[::2], maps[1::2])] + maps[len(maps) // 2 * 2:]
        head, emitted, tail = maps[0]
        return self.count(head) + emitted + self.count(tail or b"")


class StateMap(NamedTuple):
    """Effect of a piece of text: ``head`` up to its first white space,
    tokens ``emitted`` from there to the last one, and the ``tail`` after it;
    without any white space, all is head and ``tail`` is None."""

    head: bytes
    emitted: int
    tail: bytes | None


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of a vocabulary file, kept with its compiled states by each Python worker."""
    return Transducer(path)


def cut(text: bytes, size: int) -> Iterator[bytes]:
    """Pieces of ``size`` bytes or up to three less, cut between characters."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        yield text[start:end]
        start = end


def _count_long(texts: DataFrame, path: str, piece_bytes: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of long texts, whose pieces go to separate tasks."""
    schema = "key long, doc_id long, n_bytes long, piece int, part binary"
    target = to_arrow(texts, schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, doc_id, text = (batch.column(name)[row].as_py() for name in ("key", "doc_id", "data"))
                for i, part in enumerate(cut(text, piece_bytes)):
                    yield pa.RecordBatch.from_pylist([{"key": key, "doc_id": doc_id, "n_bytes": len(text), "piece": i, "part": part}], target)

    def maps(rows):
        made = [transducer(path).state_map(part) for part in rows["part"]]
        return {name: rows[name] for name in ("key", "doc_id", "n_bytes", "piece")} | {
            name: [getattr(m, name) for m in made] for name in StateMap._fields}

    def totals(rows):
        made = [transducer(path).count_pieces([StateMap(m["head"], m["emitted"], m["tail"]) for m in text]) for text in rows["maps"]]
        return {"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"], "n_tokens": made}

    parts = stored(texts.withColumn("key", F.monotonically_increasing_id()).mapInArrow(pieces, schema), "text-pieces")
    mapped = map_slices(parts.repartition("key", "piece"), maps,
                        "key long, doc_id long, n_bytes long, piece int, head binary, emitted long, tail binary", slice_rows=8)
    whole = mapped.groupBy("key").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_list(F.struct("piece", "head", "emitted", "tail"))).alias("maps"))
    return map_slices(whole.select("doc_id", "n_bytes", "maps"), totals, "doc_id long, n_bytes long, n_tokens long", slice_rows=8)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one
    row per input row.

    Counts equal those of the vocabulary's own library without added special
    tokens; the vocabulary's special strings inside a text count as one token.
    A null or empty text has no bytes and no tokens; repeated rows stay;
    other columns are not carried along.  A text over ``piece_bytes`` is
    counted in pieces by several tasks, with the same result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    is_long = F.octet_length("data") > piece_bytes

    def run(rows):
        count = transducer(path).count
        return {"doc_id": rows["doc_id"], "n_bytes": [len(x) for x in rows["data"]], "n_tokens": [count(x) for x in rows["data"]]}

    short = map_slices(texts.where(~is_long), run, "doc_id long, n_bytes long, n_tokens long")
    return short.unionByName(_count_long(texts.where(is_long), path, piece_bytes))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(load(spark, data_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
