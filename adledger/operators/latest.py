"""Last-wins selection and upsert merges.

A report that is fetched again restates its values; the stored row for a key
is the one from the latest fetch.  ``max_by`` over a struct keeps the winning
row whole and is partially aggregated before the shuffle, so a key repeated
in many fetches costs one row per map task, not one per fetch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order``.

    ``order`` should be unique within a key (add a tie-breaker column) so
    the choice does not depend on row order.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Merge a batch into stored rows by key, the greater ``order`` winning.

    Keys absent from the batch keep their stored row; a key present in both
    takes the later row whole, NULLs included.  Keys match null-safely as
    grouping does.  Both inputs must share columns, including the ones that
    ``order`` reads.
    """
    merged = stored.unionByName(batch)
    return latest_by(merged, keys, order)
