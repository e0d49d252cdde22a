"""Load queries that store their result: each loads the reports of a data
folder into fresh day-partitioned tables and returns what is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adledger.plans import attribution, facebook, google, jobs, retention, snapchat, unified
from adledger.plans.fetch_log import REPORT_TABLES, landed_counts
from adledger.session import run_folder
from adledger.sinks import StoredTable, replace_days
from adledger.sinks.landing import land_reports
from adledger.sources import load


def _stored(table: StoredTable, like: DataFrame) -> DataFrame:
    return table.read().select(*like.columns)


def attribution_ads(spark: SparkSession, data_dir: str, rollup: str | None = None) -> DataFrame:
    """The stored attribution rows or, with ``rollup`` (``ad_id`` or
    ``campaign_id``), the stored day sums over them."""
    report, fetches = load(spark, data_dir, "af_ad_report"), load(spark, data_dir, "report_fetches")
    folder, like = run_folder(spark, "attribution"), attribution.attribution_ads(report, fetches)
    ads = jobs.open_table(spark, "attribution_ads", f"{folder}/ads", like)
    if rollup is None:
        jobs.load_attribution(spark, report, fetches, ads)
        return _stored(ads, like)
    like = attribution.rollup(like, rollup)
    sums = jobs.open_table(spark, f"attribution_{rollup}", f"{folder}/{rollup}", like)
    jobs.load_attribution(spark, report, fetches, ads, **{"by_ad" if rollup == "ad_id" else "by_campaign": sums})
    return _stored(sums, like)


def attribution_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_ads(spark, data_dir, "ad_id")


def attribution_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_ads(spark, data_dir, "campaign_id")


def _retention(spark: SparkSession, data_dir: str, subtotals: bool) -> DataFrame:
    report, fetches = load(spark, data_dir, "af_retention_report"), load(spark, data_dir, "report_fetches")
    folder, rows = run_folder(spark, "retention"), retention.retention_rows(report, fetches)
    detail = jobs.open_table(spark, "retention", f"{folder}/detail", rows)
    if not subtotals:
        jobs.load_retention(spark, report, fetches, detail)
        return _stored(detail, rows)
    sums = retention.retention_with_subtotals(rows)
    summary = jobs.open_table(spark, "retention_summary", f"{folder}/summary", sums)
    jobs.load_retention(spark, report, fetches, detail, summary)
    return _stored(summary, sums)


def retention_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _retention(spark, data_dir, subtotals=False)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _retention(spark, data_dir, subtotals=True)


def retention_backfill(spark: SparkSession, data_dir: str, as_of: dt.date = retention.DEFAULT_AS_OF) -> DataFrame:
    """Reload the trailing 30 days of the stored retention detail."""
    rows = retention.retention_cohort_backfill(spark, data_dir, as_of)
    table = jobs.open_table(spark, "retention_backfill", run_folder(spark, "retention-backfill"), rows)
    jobs.replace_fact_range(spark, rows, table, as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=1))
    return _stored(table, rows)


def google_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("gads_report_lines", "report_fetches", "ad_accounts", "conversion_types")
    lines, fetches, accounts, types = (load(spark, data_dir, name) for name in names)
    folder = run_folder(spark, "google")
    cost = jobs.open_table(spark, "google_cost", f"{folder}/cost", google.google_cost(lines, fetches, accounts, types))
    conversions = jobs.open_table(spark, "google_conversions", f"{folder}/conversions", google.conversion_rows(lines, fetches))
    jobs.load_google(spark, lines, fetches, accounts, types, cost, conversions)
    return cost.read().select(*google.COST_COLUMNS)


def google_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, fetches = load(spark, data_dir, "gads_report_lines"), load(spark, data_dir, "report_fetches")
    table = jobs.open_table(spark, "google_conversions", run_folder(spark, "conversions"), google.conversion_rows(lines, fetches))
    jobs.load_conversions(lines, fetches, table)
    return table.read().select(*google.CONVERSION_COLUMNS)


def facebook_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    records, fetches = load(spark, data_dir, "fb_insights"), load(spark, data_dir, "report_fetches")
    like = facebook.named_winners(records, fetches)
    table = jobs.open_table(spark, "facebook_ads", run_folder(spark, "facebook"), like)
    jobs.upsert_facebook(spark, records, fetches, table)
    return jobs.facebook_view(table)


def snapchat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapchat.snapchat_daily(spark, data_dir)
    table = jobs.open_table(spark, "snapchat_days", run_folder(spark, "snapchat"), rows, "day")
    jobs.overwrite_present_days(table, rows)
    return _stored(table, rows)


def unified_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = unified.unified_ad_performance(spark, data_dir)
    table = jobs.open_table(spark, "unified_fact", run_folder(spark, "unified"), rows)
    replace_days(table, rows, whole=True)  # a stored day without rows now is cleared
    return _stored(table, rows)


def landed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all raw report rows, then count what each fetch brought."""
    fetches, root = load(spark, data_dir, "report_fetches"), run_folder(spark, "landing")
    tables = {name: load(spark, data_dir, name) for name in REPORT_TABLES}
    land_reports(spark, tables, fetches, root)
    landed = {name: spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name, rows in tables.items()}
    return landed_counts(spark, fetches, landed)
