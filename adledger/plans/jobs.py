"""Stored-table loads: the same transforms as the reports, written through
partition-scoped sinks so that a rerun of a load leaves the same table.

Each load takes the report rows and fetch log of one run (typically the
fetches landed since the previous run) and the stored tables to update.
Runs are applied in fetch order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans import attribution, facebook, google, retention
from adledger.sinks import StoredTable, affected_days, merge_scope, replace_days, upsert_days
from adledger.sources.fetches import day_winners, recency, successful
from adledger.sources.report_files import path_fields


def open_table(spark: SparkSession, name: str, location: str, like: DataFrame,
               partition_col: str = "stats_day") -> StoredTable:
    """Register a stored table shaped like ``like``, with what ``location``
    already holds.  The catalog name gets a suffix of its own, so runs over
    different folders do not meet."""
    return StoredTable(spark, f"{name}_{uuid.uuid4().hex[:12]}", location, like.schema, partition_col)


def load_attribution(spark: SparkSession, report: DataFrame, fetches: DataFrame, ads: StoredTable,
                     by_ad: StoredTable | None = None, by_campaign: StoredTable | None = None) -> list[dt.date]:
    """Replace the attribution rows of every app, platform and day won by a
    fetch of this run that has rows, then refresh the rollups given for those
    days (keys gone from the reload disappear).  An empty report changes
    nothing.  Returns the reloaded days."""
    new = attribution.attribution_ads(report, fetches)
    ok = successful(fetches, attribution.SOURCE)
    scope = day_winners(ok, attribution.SCOPE, with_rows=report)
    merge_scope(ads, new, scope, [*attribution.SCOPE, "stats_day"])
    days = affected_days(scope, "stats_day")
    stored = ads.days(days)
    for rollup, key in ((by_ad, "ad_id"), (by_campaign, "campaign_id")):
        if rollup:
            replace_days(rollup, attribution.rollup(stored, key), days)
    return days


def load_retention(spark: SparkSession, report: DataFrame, fetches: DataFrame, detail: StoredTable,
                   summary: StoredTable | None = None) -> list[dt.date]:
    """Replace retention detail per app, platform and fetched day (an empty
    latest fetch clears its days) and rebuild the subtotals, if given, of the reloaded
    days; other days keep their rows."""
    new = retention.retention_rows(report, fetches)
    scope = day_winners(successful(fetches, retention.SOURCE), retention.SCOPE)
    merge_scope(detail, new, scope, [*retention.SCOPE, "stats_day"])
    days = affected_days(scope, "stats_day")
    if summary:
        replace_days(summary, retention.retention_with_subtotals(detail.days(days)), days)
    return days


FILE_KEYS = ["stats_day", "mcc", "account_id"]


def _file_scope(lines: DataFrame, fetches: DataFrame, kind: str) -> DataFrame:
    """Folder day, manager and account of the report files that a run brought."""
    pf = path_fields()
    day = F.to_date(F.regexp_extract("file_path", r"^(\d{8})/", 1), "yyyyMMdd")
    return (lines.join(successful(fetches).select("fetch_id"), "fetch_id", "left_semi").where(pf["kind"] == kind)
            .select(day.alias("stats_day"), pf["mcc"].alias("mcc"), pf["account_id"].alias("account_id")).distinct())


def load_conversions(lines: DataFrame, fetches: DataFrame, conversions: StoredTable) -> DataFrame:
    """Replace the stored conversions of each day, manager and account that the run
    brought a conversion file for.  Returns these keys."""
    scope = _file_scope(lines, fetches, "conv")
    merge_scope(conversions, google.conversion_rows(lines, fetches), scope, FILE_KEYS)
    return scope


def load_google(spark: SparkSession, lines: DataFrame, fetches: DataFrame, accounts: DataFrame, types: DataFrame,
                cost: StoredTable, conversions: StoredTable) -> list[dt.date]:
    """Load the report files of one run, for whole days or single accounts.

    A file replaces the stored rows of its day, manager and account and
    nothing else.  Conversions go first; then the cost rows of every day the run touched get
    their platform and conversions anew from all that is stored for the day,
    so a late conversion file also corrects costs loaded before it.  Returns
    the days touched."""
    cost_scope, conversion_scope = _file_scope(lines, fetches, "cost"), load_conversions(lines, fetches, conversions)
    days = affected_days(cost_scope.unionByName(conversion_scope))
    kept = cost.days(days).join(cost_scope, FILE_KEYS, "left_anti").drop("platform", "conversions")
    reported = kept.unionByName(google.cost_rows(lines, fetches))
    replace_days(cost, google.corrected_cost(reported, conversions.days(days), accounts, types), days)
    return days


def upsert_facebook(spark: SparkSession, records: DataFrame, fetches: DataFrame, table: StoredTable) -> None:
    """Upsert insight records with a named campaign by key; the later fetch wins
    and nothing is deleted.  The table keeps each record's fetch time, so loads may come in any order."""
    upsert_days(table, facebook.named_winners(records, fetches), facebook.KEY, recency())


def facebook_view(table: StoredTable) -> DataFrame:
    """The Facebook ads table as reports read it."""
    return table.read().select(*facebook.COLUMNS)


def replace_fact_range(spark: SparkSession, fact: DataFrame, table: StoredTable, from_day: dt.date,
                       to_day: dt.date) -> None:
    """Replace the stored date range of the unified fact."""
    days = [from_day + dt.timedelta(days=i) for i in range((to_day - from_day).days + 1)]
    replace_days(table, fact, days)


def overwrite_present_days(table: StoredTable, rows: DataFrame) -> list[dt.date]:
    """Overwrite only the day partitions that ``rows`` has rows for and whose
    content differs.  Returns the days written."""
    return replace_days(table, rows)
