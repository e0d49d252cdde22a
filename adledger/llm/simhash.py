"""Near-duplicate groups of texts by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in at most
``DISTANCE`` bits.  The bits are cut into three segments, so of four
differing bits at least one segment holds no more than one.  Each fingerprint is
indexed under every segment as it stands and under every segment with one bit
deleted; an equality join on those signatures then meets every linked pair,
and the distance check keeps only real ones.  In a deleted-bit signature a
fingerprint with the bit set only meets those without it, which halves the
join and finds a pair once per segment.

Every table joined here has rows in proportion to the texts, so all joins are
sort-merge joins: a broadcast would take each of them through the driver's memory.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import map_slices, stored
from adledger.llm.components import components
from adledger.llm.filtering import with_value
from adledger.sources import load

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4
SEGMENT_BITS = (22, 21, 21)  # from the lowest bit on


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingle hashes, as a signed 64-bit integer.

    Words are split at ASCII white space and A-Z lower-cased.  A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    more = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - more].tolist(), ends[more:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` of every whole text, one row per input row."""

    def run(rows):
        return {"doc_id": rows["doc_id"], "bits": [fingerprint(text or "", shingle_words) for text in rows["text"]]}

    return map_slices(docs.select("doc_id", "text"), run, "doc_id long, bits long", slice_rows=2048)


def _signatures(prints: DataFrame, bit_set: bool) -> DataFrame:
    """``at`` and ``rest``: for each bit, its segment without that bit, if the
    bit is (or is not) set; for each segment (64 on), the whole of it."""
    segment, low = [], 0
    for bits in SEGMENT_BITS:
        segment.append(((1 << bits) - 1) << low)
        low += bits
    kept = [mask & ~(1 << bit) for bit in range(64) for mask in segment if mask >> bit & 1] + segment
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in kept]
    masks = F.array(*map(F.lit, signed)).cast("array<bigint>")
    rows = prints.select("bits", F.posexplode(masks).alias("at", "mask"))
    whole_or_bit = (F.col("at") >= 64) | (F.expr("shiftright(bits, at) & 1") == int(bit_set))
    return rows.where(whole_or_bit).select("at", F.col("bits").bitwiseAND(F.col("mask")).alias("rest"), "bits")


def close_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``u``, ``v`` of the distinct ``bits`` that differ in one to
    ``distance`` bits (up to 5); a pair may come once per segment.

    The signatures are dozens of rows per fingerprint, which Spark's size estimate of the
    stored fingerprints leaves out.
    """
    if distance > 2 * len(SEGMENT_BITS) - 1:
        raise ValueError(f"{len(SEGMENT_BITS)} segments find at most {2 * len(SEGMENT_BITS) - 1} differing bits")
    one, other = _signatures(prints, True).alias("a"), _signatures(prints, False).alias("b")
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance
    once = (F.col("a.at") < 64) | (F.col("a.bits") < F.col("b.bits"))
    same = (F.col("a.at") == F.col("b.at")) & (F.col("a.rest") == F.col("b.rest"))
    return one.join(other.hint("merge"), same & near & once).select(F.col("a.bits").alias("u"), F.col("b.bits").alias("v"))


def _with_root(groups: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``groups``, one row per distinct ``bits``, with ``root``, which linked ones share."""
    linked = components(close_pairs(groups.select("bits"), distance)).withColumnRenamed("node", "bits")
    return groups.join(linked.hint("merge"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id``
    reachable over links, one row per input row.

    Texts with equal fingerprints are grouped before anything is joined, so
    a text with a million copies costs as much as one.  Null and empty texts are linked like any
    other.  Other columns are not carried along.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    rooted = _with_root(groups, distance)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("bits", "component_id")
    return prints.join(named.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def as_hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, and of each group of near-duplicates only
    the row with the smallest ``doc_id``; rows without an id come last.

    Rows are told apart by a stored key of their own, so ids may repeat or be null.
    """
    rows = stored(with_value(docs, lambda: fingerprint, "long").withColumn("key", F.monotonically_increasing_id()), "fingerprinted-rows")
    doc_id = F.col("row.doc_id")
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "key")).alias("first")
    groups = stored(rows.groupBy(F.col("value").alias("bits")).agg(first), "fingerprint-groups")
    kept = _with_root(groups).groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    return rows.join(kept.hint("merge"), "key", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(load(spark, data_dir, "documents")).select(
        "doc_id", as_hex(F.col("bits")).alias("fingerprint"), "component_id")
