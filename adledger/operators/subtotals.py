"""Subtotal rows stored beside detail rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def proper_subsets(dimensions: list[str]) -> list[list[str]]:
    """All subsets of ``dimensions`` except the full set, largest first."""
    out = []
    for size in range(len(dimensions) - 1, -1, -1):
        out.extend(list(c) for c in combinations(dimensions, size))
    return out


def subtotals_with_detail(detail: DataFrame, day: str, dimensions: list[str], measure: str, label: str,
                          order: list[str]) -> DataFrame:
    """Detail rows plus per-day subtotals of ``measure`` over every proper
    subset of ``dimensions``.

    One ``GROUPING SETS`` aggregate computes all levels in a single
    ``Expand`` over one scan; rolled-up dimensions read ``label``.  Rows with
    a NULL dimension, or a dimension already equal to ``label`` (any case),
    take no part in the subtotals."""
    eligible = detail
    for d in dimensions:
        eligible = eligible.where(F.col(d).isNotNull() & (F.lower(F.col(d)) != F.lit(label.lower())))
    sets = [[day, *s] for s in proper_subsets(dimensions)]
    grouped = eligible.groupingSets(sets, day, *dimensions).agg(
        F.sum(measure).alias(measure), F.grouping_id().cast("int").alias("grouping_id"))
    rolled = grouped.select(
        day,
        *[F.when(F.col("grouping_id").bitwiseAND(1 << (len(dimensions) - 1 - i)) != 0, F.lit(label))
          .otherwise(F.col(d)).alias(d) for i, d in enumerate(dimensions)],
        measure, "grouping_id",
    )
    with_gid = detail.withColumn("grouping_id", F.lit(0))
    out = with_gid.unionByName(rolled, allowMissingColumns=True)
    return out.select(*order)
