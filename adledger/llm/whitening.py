"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let C be the table of all vectors less their mean.  The method builds orthonormal
vectors v (one entry per dimension) and u (one entry per row) by turns: u from C v, then the next v from
C^T u, each freed from all earlier ones.  In these bases C is a small bidiagonal matrix; its
singular value decomposition gives the principal components and their
standard deviations.

The block form is used, which advances ``components`` vectors at a time: it needs
that many times fewer passes over the data and finds equal eigenvalues too.  The u are as long
as the table, so they are never stored.  Each is C p for a short vector p, which
tasks apply to their own rows; one pass thus forms C v, its products with all earlier u,
and C^T (C v), and only these small sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.batches import stored, to_arrow
from adledger.sources import load

SCALE, OFFSET = 1024, 100_000
BLOCK_ROWS = 4096
COMPONENTS = 8
CONVERGED = 1e-14  # residual of a component, relative to the largest singular value
NEGLIGIBLE = 1e-10  # variances below this share of the largest count as none
SEED = 7


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector is not null and has only finite entries."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", "embedding")


def _blocks(vectors: DataFrame, width: int, scale: int, offset: int) -> DataFrame:
    """``ids`` and ``data``: up to ``BLOCK_ROWS`` vectors as one matrix of integers."""
    schema = "ids array<long>, data binary"
    target = to_arrow(vectors, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                column = part.column("embedding")
                given = np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]
                data = np.zeros(given.shape)
                data[given] = column.flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(scale * data).astype("<i8") + offset
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_pylist()], target.field("ids").type), pa.array([whole.tobytes()])], schema=target)

    return vectors.mapInArrow(run, schema)


def _summed(blocks: DataFrame, width: int, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of the ``kind`` (long or double) vector that ``function`` makes of
    each.  Tasks add up their own blocks, a shuffle adds up tasks, and the driver gets one vector."""
    schema = f"position int, value {kind}"
    target = to_arrow(blocks, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("data"):
                made = function(np.frombuffer(data.as_py(), "<i8").reshape(-1, width))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], schema=target)

    rows = blocks.select("data").mapInArrow(run, schema).groupBy("position").agg(F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(rows, key=lambda row: row.position)])


def _joined(*parts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ravel(part) for part in parts])


def _free_of(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` less their shares in ``basis``, taken off twice against rounding."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def principal_components(passed: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]], width: int,
                         count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` strongest right singular vectors (as columns) and singular values of C.

    ``passed(v, p)`` makes one pass over the rows: with w = C v and u = C p
    it returns w^T w, u^T w and C^T w.  Fewer than ``count`` come back if C has a lower rank.
    """
    rng = np.random.default_rng(SEED)
    right = np.linalg.qr(rng.normal(size=(width, min(count, width))))[0]
    new = right
    left = np.zeros((width, 0))  # p of every u
    returned = np.zeros((width, 0))  # C^T u of every u
    small = np.zeros((0, 0))  # u^T C v: upper bidiagonal in blocks
    while True:
        own, shares, back = passed(new, left)
        variance, turn = np.linalg.eigh(own - shares.T @ shares)
        fresh = variance > 1e-15 * max(np.trace(own), np.square(small).sum())
        root, turn = np.sqrt(variance[fresh]), turn[:, fresh]
        small = np.block([[small, shares], [np.zeros((len(root), small.shape[1])), root[:, None] * turn.T]])
        newest = (back - returned @ shares) @ turn / root
        left = np.hstack([left, (new - left @ shares) @ turn / root])
        returned = np.hstack([returned, newest])

        u, sizes, v = np.linalg.svd(small, full_matrices=False)
        ahead = _free_of(right, newest)
        missed = np.linalg.norm(ahead @ u[len(u) - len(root):, :count], axis=0)
        room = min(count, width - right.shape[1])
        if room == 0 or (missed <= CONVERGED * sizes.max(initial=0)).all():
            strong = sizes[:count] ** 2 > NEGLIGIBLE * sizes.max(initial=0) ** 2
            return right @ v[:count][strong].T, sizes[:count][strong]
        # Directions that C^T u no longer gives are filled up at random.
        spread = np.linalg.norm(ahead, axis=0).max(initial=0) or 1
        filled = _free_of(right, np.hstack([ahead / spread, 1e-12 * rng.normal(size=(width, room))]))
        new = np.linalg.svd(filled, full_matrices=False)[0][:, :room]
        new = np.linalg.qr(_free_of(right, new))[0]
        right = np.hstack([right, new])


def _squares(distance: np.ndarray) -> list[int] | np.ndarray:
    """Exact sum of squares per row, also beyond 64 bits."""
    if int(np.abs(distance).max(initial=0)) ** 2 * distance.shape[1] < 1 << 63:
        return np.square(distance).sum(axis=1)
    return [sum(x * x for x in row) for row in distance.tolist()]


def whiten(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Coordinates of every vector on the strongest principal components, each with variance one.

    Entries c become integers ``x = floor(scale * c) + offset``.  Returns one row
    per vector and component: ``vec_id``, ``component`` from 1, ``n`` (vectors),
    ``deviation`` (decimal: sum over dimensions of (n * x - sum of x)^2, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (largest absolute entry of the result's covariance less the identity).

    Vectors that are null or hold a null or non-finite entry are left out.
    Shorter vectors end in zeros.  Repeated rows and ids stay.  Components without
    variance are not returned, so equal vectors only, or none, give no rows.
    """
    vectors = finite_vectors(embeddings)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if width == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    blocks = stored(_blocks(vectors, width, scale, offset), "vector-blocks")
    totals = _summed(blocks, width, lambda x: _joined([len(x)], x.sum(axis=0)), "long")
    n, sums = int(totals[0]), totals[1:]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def passed(v: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, ...]:
        def products(x):
            c = centred(x)
            w = c @ v
            return _joined(w.T @ w, (c @ p).T @ w, c.T @ w)

        found = _summed(blocks, width, products, "double").reshape(-1, v.shape[1])
        return tuple(np.split(found, [v.shape[1], v.shape[1] + p.shape[1]]))

    axes, sizes = principal_components(passed, width, components)
    count = len(sizes)
    if count == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    project = axes * (np.sqrt(n) / sizes)

    def spread(x):
        c = centred(x)
        white = c @ project
        return _joined(np.square(c).sum(), white.sum(axis=0), white.T @ white)

    found = _summed(blocks, width, spread, "double") / n
    variance, mean, products = found[0], found[1:count + 1], found[count + 1:].reshape(count, count)
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())
    explained = sizes ** 2 / n / variance
    target = to_arrow(blocks, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("data")):
                x = np.frombuffer(data.as_py(), "<i8").reshape(-1, width)
                row = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(row),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    pa.array(_squares(n * x - sums)).cast(target.field("deviation").type).take(row),
                    pa.array((centred(x) @ project).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(row), error))], schema=target)

    return blocks.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened coordinates of every embedding."""
    return whiten(load(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
