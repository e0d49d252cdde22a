"""Benchmark passages inside training documents, reworded ones included.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus.  A randomised SVD of that matrix, whose
products run as Spark jobs over the passages, gives a latent space of ``RANK``
dimensions.  Every window of every document is projected into it; windows
close to a passage by cosine are candidates.  A candidate counts as a leak if the item
and the text around the window share a long enough common subsequence of
words; a shorter one suffices if most of the item's answer, its last words, is there as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import stored, to_arrow
from adledger.llm.filtering import with_value
from adledger.sources import load

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WINDOWS = (24, 56)  # words of a document window, for short and for longer passages
RANK = 128
OVERSAMPLING = 8
COSINE = 0.3  # least closeness of a candidate, as a share of what an exact copy reaches
SAME_WORDS = 0.7  # share of the item's words, in order, that makes a leak
REWORDED = 0.5  # share that makes a leak if the answer is there too
ANSWER_WORDS = 8
ANSWER_PRESENT = 5  # words of the answer that must be there
BLOCK_ITEMS = 1024  # items that share a latent space; the axes keep less of each if there are more
PASS_BLOCKS = 8  # blocks searched for in one pass over the documents, which bounds a task's memory
SPAN = 8192  # words of a text projected at a time
COMMON = 0.2  # share of documents from which on a word says little about a passage
TELLING_WORDS = 8  # rarest words of an item that count however common they are


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATED).split()


def passages_of(words: list[bytes]) -> list[tuple[int, list[bytes]]]:
    """Window class and words of each passage of an item; half overlapping."""
    kind = int(len(words) > (WINDOWS[0] + WINDOWS[0] // 4))
    width = WINDOWS[kind] + WINDOWS[kind] // 4
    return [(kind, words[i:i + width]) for i in range(0, max(len(words) - width // 2, 1), width // 2)]


def document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and the number of documents."""
    schema = "word int, n long"
    target = to_arrow(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(vocabulary.keys() & set(words_of(text.as_py())))
                seen[None] += 1
        rows = [(-1 if word is None else vocabulary[word], n) for word, n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)], schema=target)

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(run, schema).groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts[:-1], int(counts[-1])


def weighted_vocabulary(items: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int], frequency: np.ndarray,
                        texts: int) -> tuple[dict[bytes, int], np.ndarray]:
    """The words that tell passages apart, numbered anew, and their inverse
    document frequencies.  Very common words are left out, except where an
    item has few others."""
    telling = {w for w, i in vocabulary.items() if frequency[i] <= COMMON * texts}
    for _, words in items:
        telling.update(sorted(set(words), key=lambda w: (frequency[vocabulary[w]], w))[:TELLING_WORDS])
    kept = sorted(telling)
    counts = frequency[[vocabulary[w] for w in kept]]
    return {w: i for i, w in enumerate(kept)}, np.log((texts + 1) / (counts + 1)) + 0.01


def tf_idf(words: list[bytes], vocabulary: dict[bytes, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of a passage's row, scaled to length 1."""
    columns, counts = np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], np.int64), return_counts=True)
    values = counts * idf[columns]
    return columns, values / max(np.linalg.norm(values), 1e-12)


def _product(items: DataFrame, vocabulary: dict[bytes, int], idf: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A' A right`` for the TF-IDF matrix ``A`` of the items' passages; each
    task sums over its own passages."""
    schema = "word int, y array<double>"
    target = to_arrow(items, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for text in batch.column("text"):
                for _, words in passages_of(words_of(text.as_py())):
                    if words:
                        columns, values = tf_idf(words, vocabulary, idf)
                        along = values @ right[columns]
                        for column, value in zip(columns.tolist(), values):
                            total[column] = total.get(column, 0.0) + value * along
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), target[0].type), pa.array([y.tolist() for y in total.values()], target[1].type)], schema=target)

    width = right.shape[1]
    sums = F.array(*[F.sum(F.col("y")[i]) for i in range(width)])
    out = np.zeros_like(right)
    for word, y in items.select("text").mapInArrow(run, schema).groupBy("word").agg(sums).collect():
        out[word] = y
    return out


def latent_axes(items: DataFrame, vocabulary: dict[bytes, int], idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The first right singular vectors, a row per word, by a randomised SVD
    with one power step."""
    width = min(rank + OVERSAMPLING, len(vocabulary))
    start = np.random.default_rng(0).standard_normal((len(vocabulary), width))
    basis, _ = np.linalg.qr(_product(items, vocabulary, idf, start))
    image = _product(items, vocabulary, idf, basis)
    values, turn = np.linalg.eigh(basis.T @ image)
    strong = values[::-1] > 1e-9 * max(values[-1], 1e-12)
    return (basis @ turn[:, ::-1][:, strong])[:, :rank]


def common_words(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit per word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_bits = full
    for word in text:
        if match := places.get(word, 0) & open_bits:
            open_bits = (open_bits + match | open_bits - match) & full
    return len(item) - open_bits.bit_count()


class PassageSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int], idf: np.ndarray, axes: np.ndarray):
        self.items = items
        self.axes = (idf[:, None] * axes).astype(np.float32)
        # Words of a text that no item has weigh as much as an average known one; common ones nothing.
        common = {w for _, words in items for w in words} - vocabulary.keys()
        self.places = vocabulary | dict.fromkeys(common, len(vocabulary))
        self.energy = np.array([*idf**2, 0.0, np.mean(idf**2)])
        self.targets = []
        for kind in range(len(WINDOWS)):
            made = [(i, tf_idf(words, vocabulary, idf)) for i, (_, item) in enumerate(items)
                    for k, words in passages_of(item) if k == kind and not vocabulary.keys().isdisjoint(words)]
            latent = np.array([values @ axes[columns] for _, (columns, values) in made]).reshape(len(made), axes.shape[1])
            # The axes keep only this share of a passage's length, so even its exact copy comes no closer.
            kept = np.linalg.norm(latent, axis=1)
            latent /= np.maximum(kept, 1e-12)[:, None]
            self.targets.append((np.array([i for i, _ in made], np.int64), latent.astype(np.float32), (COSINE * kept).astype(np.float32)))

    def candidates(self, words: list[bytes]) -> dict[tuple[int, int], float]:
        """Cosine of each close pair of item and window start; of windows
        that overlap, only the closest."""
        known_words = len(self.axes)
        ids = np.fromiter(map(self.places.get, words, repeat(known_words + 1)), np.int64, len(words))
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for base in range(0, len(ids), SPAN):
            part = ids[base:base + SPAN + max(WINDOWS)]
            known = part < known_words
            energy = np.concatenate([[0.0], np.cumsum(self.energy[part])])
            before = np.concatenate([[0], np.cumsum(known)])  # known words up to each place
            sums = np.zeros((before[-1] + 1, self.axes.shape[1]), np.float32)
            np.cumsum(self.axes[part[known]], axis=0, out=sums[1:])
            for width, (owners, latent, least) in zip(WINDOWS, self.targets):
                if not len(owners):
                    continue
                starts = np.arange(0, max(min(SPAN, len(part)), 1), width // 4)
                ends = np.minimum(starts + width, len(part))
                length = np.sqrt(np.maximum(energy[ends] - energy[starts], 1e-6)).astype(np.float32)
                cosine = (sums[before[ends]] - sums[before[starts]]) @ latent.T / length[:, None]
                for at, target in zip(*np.nonzero(cosine >= least)):
                    key = (int(owners[target]), (base + int(starts[at])) // width)
                    if cosine[at, target] > found.get(key, (-1.0, 0))[0]:
                        found[key] = (float(cosine[at, target]), base + int(starts[at]))
        return {(item, start): cosine for (item, _), (cosine, start) in found.items()}

    def leaks(self, words: list[bytes]) -> list[tuple[int, float, float, int]]:
        """Item id, cosine, share of common words and first word of the window, once per item."""
        best: dict[int, tuple[int, float, float, int]] = {}
        for (i, start), cosine in self.candidates(words).items():
            item_id, item = self.items[i]
            near = words[max(0, start - len(item)):start + max(WINDOWS) + len(item)]
            present = set(near)
            if sum(map(present.__contains__, item)) < REWORDED * len(item):
                continue  # in any order, too few of the item's words
            share = common_words(item, near) / len(item)
            answer = item[-ANSWER_WORDS:]
            answered = sum(map(present.__contains__, answer)) * ANSWER_WORDS >= ANSWER_PRESENT * len(answer)
            if share >= SAME_WORDS or share >= REWORDED and answered:
                if share > best.get(i, (0, 0, 0, 0))[2]:
                    best[i] = (item_id, cosine, share, start)
        return list(best.values())


def _numbered(items: list[tuple[int, list[bytes]]]) -> dict[bytes, int]:
    return {word: i for i, word in enumerate(sorted({w for _, words in items for w in words}))}


def _searches(texts: DataFrame, benchmark: DataFrame) -> Iterator[list[tuple]]:
    """For each pass over the documents, the arguments of :class:`PassageSearch`
    for its blocks of items.  Word frequencies are counted once for all blocks of a pass."""
    numbered = stored(benchmark.select("item_id", "text").where(F.col("text").isNotNull())
                      .withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(-(-benchmark.count() // BLOCK_ITEMS) or 1))),
                      "benchmark-items")
    blocks = [row[0] for row in numbered.select("block").distinct().orderBy("block").collect()]
    for first in range(0, len(blocks), PASS_BLOCKS):
        items: dict[int, list[tuple[int, list[bytes]]]] = {}
        for row in numbered.where(F.col("block").isin(blocks[first:first + PASS_BLOCKS])).collect():
            if words := words_of(row.text):
                items.setdefault(row.block, []).append((row.item_id, words))
        if not items:
            continue
        everything = _numbered([item for block in items.values() for item in block])
        frequency, count = document_frequencies(texts, everything)
        made = []
        for block, own in items.items():
            vocabulary = _numbered(own)
            vocabulary, idf = weighted_vocabulary(own, vocabulary, frequency[[everything[w] for w in vocabulary]], count)
            made.append((own, vocabulary, idf, latent_axes(numbered.where(F.col("block") == block), vocabulary, idf)))
        yield made


def _finder(made: list[tuple]) -> Callable[[str | None], list[tuple[int, float, float, int]]]:
    """The function that lists the leaks of a text for all blocks of a pass."""
    searches = [PassageSearch(*given) for given in made]

    def leaks(text: str | None) -> list[tuple[int, float, float, int]]:
        words = words_of(text)
        return [leak for search in searches for leak in search.leaks(words)]

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with every benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``cosine``, ``common_words`` (share of
    the item's words found in order) and ``first_word``, where the window
    starts.  Items without words match nothing, nor do null and empty texts.  Repeated rows of either table
    repeat their results.  A benchmark of any size is searched in blocks of ``BLOCK_ITEMS`` items, ``PASS_BLOCKS`` at a time.
    """
    schema = "doc_id long, item_id long, cosine double, common_words double, first_word int"
    target = to_arrow(docs, schema)
    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for made in _searches(texts, benchmark):

        def run(batches: Iterator[pa.RecordBatch], given=made) -> Iterator[pa.RecordBatch]:
            leaks = _finder(given)
            for batch in batches:
                rows = [(doc_id.as_py(), *leak) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                        for leak in leaks(text.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)], schema=target)

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the rows whose text holds an item.
    Ids play no part; they may repeat or be null.  Null and empty texts stay."""
    kept = None
    for made in _searches(docs.select("text"), benchmark):

        def is_clean(given=made):
            leaks = _finder(given)
            return lambda text: not leaks(text)

        # Stored between passes, so that a task holds the blocks of one at a time.
        rows = docs if kept is None else stored(kept, "without-leaks")
        kept = with_value(rows, is_clean, "boolean").where("value").select("row.*")
    return docs if kept is None else kept


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
