"""Distinct active devices over any days and media sources.

Distinct counts of single days cannot be added up.  One mergeable sketch per day, app and
media source is stored instead; merged, the sketches answer any range
and any choice of sources without the events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.plans.jobs import open_table
from adledger.session import run_folder
from adledger.sinks import StoredTable, affected_days, replace_days
from adledger.sources import load

# log2 of a sketch's registers: 0.8 % standard error in 16 KB at most; small sets are counted nearly exactly.
REGISTER_BITS = 14
SHORT, LONG = 7, 28
SUMMARY_KEYS = ["stats_day", "app_id", "media_source"]


def device_sketches(events: DataFrame) -> DataFrame:
    """One sketch of the devices active per UTC day, app and media source.
    Tasks send sketches, not events; repeated events change nothing."""
    return events.groupBy(utc_date("event_time").alias("stats_day"), "app_id", "media_source").agg(
        F.hll_sketch_agg("appsflyer_id", REGISTER_BITS).alias("devices"))


def load_summaries(table: StoredTable, events: DataFrame, days: Sequence[dt.date] | None = None) -> None:
    """Store the sketches of the given days, by default all that ``events``
    holds, replacing those days' own summaries and no others.  ``events`` must be complete for these days."""
    sketches = device_sketches(events)
    if days is None:
        days = affected_days(events.select(utc_date("event_time").alias("stats_day")))
    replace_days(table, sketches.select(*table.columns), days)


def active_devices(summaries: DataFrame, *by: str) -> DataFrame:
    """Distinct devices per app and the columns ``by``, over all summaries given: filter
    them by day and media source to ask for any range."""
    per_app = summaries.groupBy(*dict.fromkeys(["app_id", *by])).agg(F.hll_union_agg("devices").alias("devices"))
    return per_app.withColumn("devices", F.hll_sketch_estimate("devices"))


def _over_last(days: int, keys: Sequence[str]) -> Column:
    """Estimate over the ``days`` days that end with the row's day."""
    recent = Window.partitionBy(*keys).orderBy(F.unix_date("stats_day")).rangeBetween(1 - days, 0)
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices").over(recent)), F.lit(0)).cast("bigint")


def rolling(summaries: DataFrame) -> DataFrame:
    """Devices active in the 7 and 28 days that end with each day, per app and
    media source and (``all_sources``) per app.

    A row exists for every day up to the last one with a summary in its 28 days.  Days without
    one are added as rows without a sketch, so each sketch is shuffled once, not once per window."""
    last = F.lit(summaries.agg(F.max("stats_day")).first()[0]).cast("date")
    whole = summaries.groupBy("stats_day", "app_id").agg(F.hll_union_agg("devices").alias("devices")).withColumns(
        {"media_source": F.lit(None).cast("string"), "all_sources": F.lit(True)})
    both = summaries.withColumn("all_sources", F.lit(False)).select("stats_day", "app_id", "media_source", "all_sources", "devices").unionByName(whole)
    keys = ["app_id", "media_source", "all_sources"]
    later = F.explode(F.sequence(F.date_add("stats_day", 1), F.least(F.date_add("stats_day", LONG - 1), last)))
    empty = both.where(F.col("stats_day") < last).select(
        later.alias("stats_day"), *keys, F.lit(None).cast("binary").alias("devices")).distinct()
    days = both.unionByName(empty.join(both.select("stats_day", *keys), [
        empty.stats_day == both.stats_day, *[empty[k].eqNullSafe(both[k]) for k in keys]], "left_anti"))
    return days.select(F.col("stats_day").alias("day"), *keys, _over_last(SHORT, keys).alias("active_7d"), _over_last(LONG, keys).alias("active_28d"))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries of a data folder's events and read the rolling counts from them."""
    events = load(spark, data_dir, "af_raw_events")
    table = open_table(spark, "device_summaries", run_folder(spark, "device-summaries"), device_sketches(events))
    load_summaries(table, events)
    return rolling(table.read())
