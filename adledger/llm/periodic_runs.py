"""Periodic runs: stretches of words that repeat with a fixed period.

Every word is compared with its earlier occurrences in the same text.  An
occurrence ``q`` words back makes the match on lag ``q`` one word longer; where a
lag's match ends, a sufficient length makes it a run.  Three facts keep this
sparse, so that it stays near linear in the text's length even if one word fills it:

* a run of period ``q`` repeats at least three more times, so a word counts as
  occurring earlier only if the ``g`` words from it on do, ``g`` being the power of two from ``q`` up;
* within a run, the nearest such occurrence lies exactly ``q`` words back, as a
  nearer one would give the run a smaller period.  One lag per word is thus
  active for each ``g``, and it is the run's smallest period;
* what occurs once stays unique when more words are added, so each
  doubling of ``g`` only looks at words that still occur twice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices

SHORTEST = 6  # words
REPEATS = 4  # periods


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _numbers(words: list[bytes]) -> np.ndarray:
    """Equal words as equal numbers from 0 on."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def _earlier(at: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of positions ``at`` (rising) with these names: those whose name occurs again, their
    names renumbered, and how far back each has its nearest equal (0: none)."""
    order = np.argsort(name, kind="stable")
    ordered, place = name[order], at[order]
    same, back = np.zeros(len(at), bool), np.zeros(len(at), np.int64)
    same[1:] = ordered[1:] == ordered[:-1]
    back[1:] = np.where(same[1:], np.diff(place), 0)
    repeated = same.copy()
    repeated[:-1] |= same[1:]
    number = np.cumsum(~same)
    rising = np.argsort(order[repeated], kind="stable")
    return place[repeated][rising], number[repeated][rising], back[repeated][rising]


def periodic_runs(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[Run]:
    """All maximal runs of at least ``shortest`` words and ``repeats`` (3 or more) times
    their smallest period, by start, then period."""
    if repeats < 3:
        raise ValueError("runs must repeat at least three times")
    found = []
    at, name, back = _earlier(np.arange(len(words)), _numbers(words))
    known = np.full(len(words) + 1, -1)  # names by position, for the words that still occur twice
    width = 1
    while len(at) and (width // 2 + 1) * repeats <= len(words):
        active = (back > width // 2) & (back <= width)
        place, lag = at[active], back[active]
        opens = np.concatenate([[True], (place[1:] != place[:-1] + 1) | (lag[1:] != lag[:-1])]) if len(place) else np.zeros(0, bool)
        first = np.flatnonzero(opens)
        matched = np.diff(np.append(first, len(place)))
        period = lag[first]
        length = matched + period + width - 1
        enough = length >= np.maximum(shortest, repeats * period)
        found += map(Run, (place[first] - period)[enough].tolist(), length[enough].tolist(), period[enough].tolist())

        known[:] = -1
        known[at] = name
        later = known[np.minimum(at + width, len(words))]
        both = later >= 0
        at, name, back = _earlier(at[both], name[both] * (len(words) + 1) + later[both])
        width *= 2
    return sorted(found, key=lambda run: (run.start, run.period))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that any run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    dropped = np.cumsum(change[:-1]) > 0
    return [word for word, drop in zip(words, dropped.tolist()) if not drop] if runs else words


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed``, the text with each run cut to its first period
    and one space between words.

    Words are split at ASCII white space and compared byte by byte.  One row
    per input row: a null, empty or blank text has no runs and collapses to the
    empty text; repeated rows stay; other columns are not carried along.  Long texts
    take time in proportion to their length, times its logarithm at worst.
    """

    def run(rows):
        runs, collapsed = [], []
        for text in rows["data"]:
            words = text.split()
            runs.append(periodic_runs(words))
            collapsed.append(b" ".join(without_repeats(words, runs[-1])).decode("utf-8", "replace"))
        return {"doc_id": rows["doc_id"], "runs": [[r._asdict() for r in some] for some in runs], "collapsed": collapsed}

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    return map_slices(texts, run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (then the first, then the one of smallest
    period) with its thousandths of periods, and digests of all runs and of the collapsed text."""
    runs = find_runs(docs)
    best = F.expr("""array_min(transform(runs, r -> struct(-r.length as shorter, r.start as start, r.period as period)))""")
    lines = F.concat_ws("", F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"))
    return runs.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
