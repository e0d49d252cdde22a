"""One day's whole load into the stored tables, and what it changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans import attribution, facebook, google, jobs, retention, unified
from adledger.session import run_folder
from adledger.sinks import StoredTable, affected_days, replace_days
from adledger.sources import load
from adledger.sources.fetches import covered_days, successful

REPORTS = ("af_ad_report", "af_retention_report", "gads_report_lines", "fb_insights")
LOOKUPS = ("ad_accounts", "conversion_types", "account_codes")


class AdsTables:
    """The stored tables of one warehouse folder, loaded fetch by fetch."""

    def __init__(self, spark: SparkSession, folder: str, inputs: dict[str, DataFrame]):
        self.spark = spark
        self.accounts, self.types, self.codes = (inputs[name] for name in LOOKUPS)
        ad_report, retention_report, lines, records = (inputs[name] for name in REPORTS)
        fetches = inputs["report_fetches"]
        ads = attribution.attribution_ads(ad_report, fetches)
        detail = retention.retention_rows(retention_report, fetches)
        cost = google.google_cost(lines, fetches, self.accounts, self.types)
        fact = unified.unified_fact(cost, facebook.facebook_ads(records, fetches), ads, self.codes)
        shapes = {
            "attribution_ads_load": ads,
            "attribution_rollup_day_ad": attribution.rollup(ads, "ad_id"),
            "attribution_rollup_day_campaign": attribution.rollup(ads, "campaign_id"),
            "retention_load": detail,
            "retention_summary": retention.retention_with_subtotals(detail),
            "google_cost_daily": cost,
            "google_conversions_daily": google.conversion_rows(lines, fetches),
            "facebook_daily": facebook.named_winners(records, fetches),
            "unified_ad_performance": fact,
        }
        self.tables: dict[str, StoredTable] = {
            name: jobs.open_table(spark, name, f"{folder}/{name}", like) for name, like in shapes.items()}

    def read(self, name: str, days: list[dt.date]) -> DataFrame:
        """Rows of the given days as reports see them."""
        rows = self.tables[name].days(days)
        if name == "facebook_daily":
            return rows.select(*facebook.COLUMNS)
        return rows.select(*google.CONVERSION_COLUMNS) if name == "google_conversions_daily" else rows

    def load(self, inputs: dict[str, DataFrame], fetches: DataFrame) -> list[dt.date]:
        """Bring the reports of ``fetches`` into all tables; returns the days
        that they cover.  A day loaded for some accounts keeps the rows of the others."""
        brought = successful(fetches)
        days = affected_days(covered_days(brought))
        if not days:
            return []
        t, own = self.tables, {n: inputs[n].join(brought.select("fetch_id"), "fetch_id", "left_semi") for n in REPORTS}
        jobs.load_attribution(self.spark, own["af_ad_report"], fetches, t["attribution_ads_load"],
                              t["attribution_rollup_day_ad"], t["attribution_rollup_day_campaign"])
        jobs.load_retention(self.spark, own["af_retention_report"], fetches, t["retention_load"], t["retention_summary"])
        jobs.load_google(self.spark, own["gads_report_lines"], fetches, self.accounts, self.types,
                         t["google_cost_daily"], t["google_conversions_daily"])
        jobs.upsert_facebook(self.spark, own["fb_insights"], fetches, t["facebook_daily"])
        fact = unified.unified_fact(self.read("google_cost_daily", days), self.read("facebook_daily", days),
                                    self.read("attribution_ads_load", days), self.codes)
        replace_days(t["unified_ad_performance"], fact, days)
        return days


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per ``stats_day`` whose rows differ: rows after, rows without an equal
    one before, and earlier rows without an equal one after."""
    counts = (before.withColumns({"_before": F.lit(1), "_after": F.lit(0)})
              .unionByName(after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}))
              .groupBy(*after.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after")))
    return counts.groupBy("stats_day").agg(
        F.sum("_after").alias("rows_after"),
        F.sum(F.when(F.col("_before") == 0, F.col("_after")).otherwise(0)).alias("rows_added"),
        F.sum(F.when(F.col("_after") == 0, F.col("_before")).otherwise(0)).alias("rows_removed"),
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"),
    ).where("_differs").drop("_differs")


def refresh(spark: SparkSession, inputs: dict[str, DataFrame], run_day: dt.date) -> DataFrame:
    """Load everything fetched before ``run_day``, then that day's fetches,
    and report per table and day what the second load changed."""
    folder = run_folder(spark, "daily-refresh")
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    fetches, at = inputs["report_fetches"], F.col("fetched_at")
    earlier = fetches.where(at < midnight(run_day))
    today = fetches.where((at >= midnight(run_day)) & (at < midnight(run_day + dt.timedelta(days=1))))
    tables = AdsTables(spark, folder, inputs)
    tables.load(inputs, earlier)

    days = affected_days(covered_days(successful(today)))
    names = [name for name in tables.tables if name != "retention_load"]
    for name in names:  # what the run may change, as it stands
        tables.read(name, days).write.parquet(f"{folder}/before/{name}")
    tables.load(inputs, today)
    changes = []
    for name in names:
        after = tables.read(name, days)
        before = spark.read.schema(after.schema).parquet(f"{folder}/before/{name}")
        changes.append(changed_days(before, after).select(F.lit(name).alias("table_name"), "stats_day", "rows_after", "rows_added", "rows_removed"))
    return reduce(DataFrame.unionByName, changes)


DEFAULT_RUN_DAY = dt.date(2024, 5, 10)


def daily_ads_refresh(spark: SparkSession, data_dir: str, run_day: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return refresh(spark, {name: load(spark, data_dir, name) for name in ("report_fetches", *REPORTS, *LOOKUPS)}, run_day)
