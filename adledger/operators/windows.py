"""Day ranges: spines and request windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def check_range(from_day: dt.date, to_day: dt.date) -> None:
    if from_day > to_day:
        raise ValueError(f"reversed day range: {from_day} > {to_day}")


def day_spine(spark: SparkSession, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """One row per day of the inclusive range; a reversed range is an error."""
    check_range(from_day, to_day)
    return spark.range(1).select(F.explode(F.sequence(F.lit(from_day), F.lit(to_day))).alias("day"))


def day_windows(spark: SparkSession, from_day: dt.date, to_day: dt.date, days: int) -> DataFrame:
    """Disjoint windows of ``days`` days covering the inclusive range exactly
    once; the last window is shorter when the range does not divide evenly."""
    check_range(from_day, to_day)
    starts = F.sequence(F.lit(from_day), F.lit(to_day), F.expr(f"INTERVAL {days} DAYS"))
    return (
        spark.range(1)
        .select(F.explode(starts).alias("from_day"))
        .select("from_day", F.least(F.date_add("from_day", days - 1), F.lit(to_day)).alias("to_day"))
    )


def uncovered_ranges(spans: DataFrame, covers: DataFrame, key: str) -> DataFrame:
    """Longest stretches of days of each span that no cover holds.

    ``spans`` has one row per ``key``; both frames have inclusive ``from_day`` and
    ``to_day``.  Covers may overlap, repeat, lie inside each other or reach
    beyond the span; one that ends before it begins covers nothing, as does one with a null end.  Sorted by their first
    day, a gap lies before each cover that begins after all earlier ones have ended; no range is spread into days.
    """
    asked = spans.where(F.col("from_day") <= F.col("to_day")).select(key, F.col("from_day").alias("first"), F.col("to_day").alias("last"))
    useful = covers.where(F.col("from_day") <= F.col("to_day")).select(key, "from_day", "to_day").distinct()
    inside = useful.join(asked, key).where((F.col("to_day") >= F.col("first")) & (F.col("from_day") <= F.col("last")))
    behind = asked.withColumn("from_day", F.date_add("last", 1)).withColumn("to_day", F.col("from_day"))
    earlier = Window.partitionBy(key).orderBy("from_day", "to_day").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("to_day").over(earlier), F.date_sub("first", 1))
    gaps = inside.unionByName(behind).select(key, F.date_add(covered_to, 1).alias("gap_from"), F.date_sub("from_day", 1).alias("gap_to"))
    return gaps.where(F.col("gap_from") <= F.col("gap_to"))
