"""Exact top-k inner products over integer vectors.

All vectors are stored in blocks by descending length, rotated onto the singular
directions of the whole table, strongest first, so that the first few
coordinates carry most of an inner product.  A task holds a set of queries and reads the
blocks from the shared folder, longest vectors first.  Two bounds keep it short, both by Cauchy-Schwarz:

* no product exceeds the product of the two lengths, so a query is done, and
  finally the task, once the longest vector left cannot reach its k-th score;
* a partial sum over the first coordinates plus the product of the two remainders' lengths bounds
  the full product; a vector whose bound stays below the k-th score is dropped.

Only survivors get their exact integer product, so no result is approximate.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.batches import stored, to_arrow
from adledger.sources import load

VECTOR_BLOCK = 4096
QUERY_BLOCK = 2048
FILE_VECTORS = 1 << 20  # vectors per file; a task reads whole files
STEP = 16  # coordinates added to the partial sums at a time


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, each component ``floor(scale * x)``, one row per input row.

    Vectors that are null or hold a null or non-finite component are left
    out, as are rows without an id.  Repeated rows and ids stay.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    full = np.zeros((len(lengths), width), np.int64)
    full[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return full


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Pack consecutive rows into ``keys``, ``ids`` and ``data``, with ``longest``, the
    greatest vector length in the block."""
    schema = "longest double, keys binary, ids binary, data binary"
    target = to_arrow(vectors, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                data = _matrix(part.column("v"), width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([np.linalg.norm(data.astype(float), axis=1).max()]),
                    *[pa.array([part.column(name).to_numpy().astype("<i8").tobytes()]) for name in ("key", "vec_id")],
                    pa.array([data.astype("<i8").tobytes()])], schema=target)

    return vectors.select("key", "vec_id", "v").mapInArrow(run, schema)


def singular_directions(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors together, strongest first.

    Each task sums its blocks' products into one ``width`` x ``width``
    matrix; only their total comes to the driver.
    """
    schema = "i int, j int, value double"
    target = to_arrow(blocks, schema)
    i, j = (x.ravel().astype(np.int32) for x in np.indices((width, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for data in batch.column("data"):
                x = np.frombuffer(data.as_py(), "<i8").reshape(-1, width).astype(float)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], schema=target)

    total = np.zeros((width, width))
    for row in blocks.select("data").mapInArrow(run, schema).groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row.i, row.j] = row.value
    return np.linalg.eigh(total)[1][:, ::-1].copy()


def ranked(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    own = query[order]
    first = np.searchsorted(own, own, side="left")
    return order[np.arange(len(order)) - first < k]


class TopK:
    """Running top ``k`` of one block of queries over blocks of vectors."""

    def __init__(self, keys: np.ndarray, data: np.ndarray, rotation: np.ndarray, k: int):
        self.keys, self.data, self.rotation, self.k = keys, data, rotation, k
        self.turned = data.astype(float) @ rotation
        self.length = np.linalg.norm(self.turned, axis=1)
        self.floor = np.full(len(keys), -np.inf)  # a query's current k-th score
        self.best = tuple(np.zeros(0, np.int64) for _ in range(3))  # query position, score, vec_id

    def open_queries(self, longest: float) -> np.ndarray:
        """Positions of the queries that a vector of length ``longest`` can still change."""
        return np.flatnonzero(self.length * longest * (1 + 1e-9) + 1e-6 >= self.floor)

    def _survivors(self, queries: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned, own, floor = data.astype(float) @ self.rotation, self.turned[queries], self.floor[queries]
        keep = np.arange(len(data))
        partial = np.zeros((len(queries), len(data)))
        slack = 1e-9 * self.length.max(initial=0) * np.linalg.norm(turned, axis=1).max(initial=0) + 1e-6
        for done in range(0, data.shape[1], STEP):
            now, rest = slice(done, done + STEP), slice(done + STEP, None)
            partial += own[:, now] @ turned[keep, now].T
            bound = partial + np.linalg.norm(own[:, rest], axis=1)[:, None] * np.linalg.norm(turned[keep, rest], axis=1)
            alive = bound >= floor[:, None] - slack
            some = alive.any(axis=0)
            keep, partial, alive = keep[some], partial[:, some], alive[:, some]
        query, column = np.nonzero(alive)
        return queries[query], keep[column]

    def add(self, longest: float, keys: np.ndarray, ids: np.ndarray, data: np.ndarray) -> bool:
        """Take in a block; False if neither it nor any shorter vector changes anything."""
        queries = self.open_queries(longest)
        if not len(queries):
            return False
        query, row = self._survivors(queries, data)
        other = self.keys[query] != keys[row]
        query, row = query[other], row[other]
        score = np.concatenate([np.einsum("ij,ij->i", self.data[query[i:i + 65536]], data[row[i:i + 65536]])
                                for i in range(0, max(len(query), 1), 65536)])
        query, score, found = (np.concatenate(x) for x in zip(self.best, (query, score, ids[row])))
        top = ranked(query, score, found, self.k)
        self.best = query[top], score[top], found[top]
        counts = np.bincount(self.best[0], minlength=len(self.keys))
        full = counts == self.k
        self.floor[full] = self.best[1][np.cumsum(counts)[full] - 1]
        return True


def top_inner_products(vectors: DataFrame, asked: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each row that ``asked`` holds for
    with all other rows.

    ``vectors`` has ``vec_id`` and an integer array ``v``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``; a query has fewer rows if there are fewer vectors.  Rows are told apart by a key of
    their own, so those that share an id are all queries and candidates.
    """
    spark = vectors.sparkSession
    size = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    keyed = stored(vectors.select("vec_id", "v", asked.alias("asked"), size.alias("size"), F.monotonically_increasing_id().alias("key")), "vectors")
    count, width = keyed.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    tasks = spark.sparkContext.defaultParallelism
    files = max(tasks, -(-count // FILE_VECTORS))
    by_length = keyed.repartitionByRange(files, F.desc("size"), "key").sortWithinPartitions(F.desc("size"), "key")
    blocks = stored(_blocks(by_length, width, VECTOR_BLOCK), "vector-blocks")
    queries = stored(_blocks(keyed.where("asked"), width, QUERY_BLOCK), "query-blocks")
    rotation = singular_directions(blocks, width)

    # Files are numbered from the longest vectors on.  Few queries: several tasks share the files, each taking every n-th.
    paths = sorted(blocks.inputFiles(), key=os.path.basename)
    lanes = max(1, min(len(paths), 2 * tasks // max(queries.count(), 1)))
    schema = "query_key long, query_id long, vec_id long, score long"
    target = to_arrow(vectors, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda row, name: np.frombuffer(row[name], "<i8")

        def longest_first(lane: int) -> Iterator[dict]:
            for path in paths[lane::lanes]:
                system, at = FileSystem.from_uri(path)
                with system.open_input_file(at) as file:
                    for batch in pq.ParquetFile(file).iter_batches(batch_size=1):
                        yield from batch.to_pylist()

        for batch in batches:
            for row in batch.to_pylist():
                keys, ids = numbers(row, "keys"), numbers(row, "ids")
                top = TopK(keys, numbers(row, "data").reshape(-1, width), rotation, k)
                for block in longest_first(row["lane"]):
                    if not top.add(block["longest"], numbers(block, "keys"), numbers(block, "ids"), numbers(block, "data").reshape(-1, width)):
                        break
                query, score, found = top.best
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[query], ids[query], found, score)], schema=target)

    work = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    per_lane = work.repartition(max(tasks, queries.count() * lanes), "keys", "lane").mapInArrow(run, schema)
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return (per_lane.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by inner product of
    components scaled to integers."""
    vectors = integer_vectors(load(spark, data_dir, "embeddings"), scale)
    return top_inner_products(vectors, F.col("vec_id") % every == 0, k)
