"""Token sequences on disk in the order in which training reads them.

Documents become token ids and are packed into sequences of ``SEQUENCE_TOKENS``
ids.  A keyed permutation of 0..n-1 gives every sequence its slot in the
training order: a Feistel network permutes the next larger power of four, and a value
that falls outside 0..n-1 is put through it again until it is inside.
Slots need no shuffled list, no state and no sorting by random numbers.  Each shard file then holds
a fixed number of slots as records of equal length, so a trainer reads files
front to back and resumes at any slot by seeking to ``slot * stride``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.batches import stored, to_arrow
from adledger.llm.bpe import codec, vocabulary_path
from adledger.session import run_folder
from adledger.sources import load

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
END_OF_TEXT = "<|endoftext|>"
ROUNDS = 6
STORED_LEVEL = {"parquet.compression.codec.zstd.level": "9"}  # for the packed sequences between passes


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """Round function: scatters 64-bit values by multiply and shift."""
    x = values + np.uint64(key)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of ``0..total-1`` chosen by ``key``, applied to ``index``."""
    half = np.uint64(max((total - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS).tolist()
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ _mixed(right, round_key) & mask
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, length: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Ids of all documents, end marks between them, cut every ``length`` ids.

    Returns ``part`` and ``number`` (which name a sequence), ``tokens``
    (little-endian unsigned 16-bit ids), ``n_tokens`` (without padding) and
    ``doc_ids``.  Each task packs its own documents and pads its last
    sequence with end marks.  Null and empty texts add only their end mark, repeated
    rows are packed each, and a long text runs on over as many sequences as it needs.
    A vocabulary of over 65,536 ids is an error.
    """
    path = vocabulary or vocabulary_path()
    if codec(path).size > 1 << 16:
        raise ValueError("ids do not fit into 16 bits")
    schema = "part int, number long, tokens binary, n_tokens int, doc_ids array<long>"
    target = to_arrow(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part = codec(path), TaskContext.get().partitionId()
        end = np.array([bpe.special[END_OF_TEXT]], np.uint32)
        number, held, kept, size = 0, [], [], 0  # kept: documents of the open sequence

        def cut(final: bool) -> pa.RecordBatch:
            nonlocal number, held, kept, size
            ids = np.concatenate([*held, np.repeat(end, -size % length if final else 0)]).astype("<u2")
            whole = len(ids) // length
            starts = np.cumsum([0, *(len(x) for x in held)])
            rows = []
            for i in range(whole):
                first, last = np.searchsorted(starts, [i * length, min((i + 1) * length, size) - 1], side="right") - 1
                rows.append((part, number + i, ids[i * length:(i + 1) * length].tobytes(), min(length, size - i * length),
                             kept[first:last + 1]))
            rest = ids[whole * length:].astype(np.uint32)
            number, held, kept, size = number + whole, [rest] if len(rest) else [], kept[-1:] if len(rest) else [], len(rest)
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)], schema=target)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.concatenate([bpe.encode(text.as_py() or ""), end])
                held.append(ids)
                kept.append(doc_id.as_py())
                size += len(ids)
                if size >= 256 * length:
                    yield cut(final=False)
        if size:
            yield cut(final=True)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def write_training_order(docs: DataFrame, folder: str, key: int, length: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES, vocabulary: str | None = None) -> DataFrame:
    """Write ``shard-NNNNNN.bin`` files into ``folder``, which every executor must reach.

    Returns the index, a row per sequence: ``slot``, ``shard``,
    ``byte_offset`` in the file, ``n_tokens``, ``doc_ids`` and the record's
    ``crc32``.  A task writes a shard under a temporary name and then renames it, so a repeated task leaves
    the same file.
    """
    packed = stored(packed_sequences(docs, length, vocabulary), "sequences", compression="zstd", **STORED_LEVEL)
    counts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = packed.count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task that packed
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def squeezed(tokens: pd.Series) -> pd.Series:  # the shuffle carries them compressed
        return tokens.map(zstandard.ZstdCompressor().compress)

    ordered = (packed.join(F.broadcast(starts), "part")
               .withColumn("slot", slot(F.col("start") + F.col("number")))
               .withColumn("shard", F.expr(f"cast(slot div {shard_sequences} as int)"))
               .select("slot", "shard", "n_tokens", "doc_ids", squeezed("tokens").alias("tokens"))
               .repartitionByRange("shard").sortWithinPartitions("slot"))
    schema = "slot long, shard int, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long"
    target = to_arrow(docs, schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        attempt, whole = TaskContext.get().taskAttemptId(), zstandard.ZstdDecompressor().decompress
        open_shard, out = None, None
        name = lambda shard: f"{root}/shard-{shard:06d}.bin"

        def close():
            out.close()
            files.move(f"{name(open_shard)}.{attempt}", name(open_shard))

        for batch in batches:
            offsets, sums = [], []
            for slot, shard, tokens in zip(*(batch.column(c).to_pylist() for c in ("slot", "shard", "tokens"))):
                if shard != open_shard:
                    if out:
                        close()
                    files.create_dir(root, recursive=True)
                    open_shard, out = shard, files.open_output_stream(f"{name(shard)}.{attempt}")
                tokens = whole(tokens)
                out.write(tokens)
                offsets.append(slot % shard_sequences * 2 * length)
                sums.append(zlib.crc32(tokens))
            yield pa.RecordBatch.from_arrays([
                batch.column("slot"), batch.column("shard"), pa.array(offsets, pa.int64()), batch.column("n_tokens"),
                batch.column("doc_ids").cast(target.field("doc_ids").type), pa.array(sums, pa.int64())], schema=target)
        if out:
            close()

    return stored(ordered.mapInArrow(write, schema), "sequence-index")


def read_slots(folder: str, first: int, last: int, length: int = SEQUENCE_TOKENS,
               shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences of slots ``first`` to ``last - 1``, read front to back."""
    files, root = FileSystem.from_uri(folder)
    while first < last:
        shard, at = divmod(first, shard_sequences)
        count = min(last - first, shard_sequences - at)
        with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as source:
            source.seek(at * 2 * length)
            for _ in range(count):
                yield np.frombuffer(source.read(2 * length), "<u2")
        first += count


def document_training_order(spark: SparkSession, data_dir: str, key: int = 7) -> DataFrame:
    """Write all documents in training order; the index of their sequences."""
    return write_training_order(load(spark, data_dir, "documents"), run_folder(spark, "training-order"), key)
