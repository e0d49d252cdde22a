"""Tracker ad reports: the stored attribution table and its day rollups.

The tracker's ad report arrives as one file per fetch, covering a day range
for one app and platform.  For every app, platform and day the stored rows
are those of the latest successful fetch with rows that covers the day, so a
restated report replaces the earlier one and an empty response changes
nothing.  The rollups sum installs and day-1 retention per day and ad or
campaign; they feed the cross-network fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import parse_report_date, to_decimal
from adledger.sources import load
from adledger.sources.fetches import covered_days, day_winners, successful

SOURCE = "af_ads"
SCOPE = ["app_id", "platform"]

# Report header (as landed) -> stored column.
AD_REPORT_COLUMNS = {
    "media_source": "media_source",
    "campaign": "campaign_name",
    "campaign_id": "campaign_id",
    "adset": "adset_name",
    "adset_id": "adset_id",
    "ad": "ad_name",
    "ad_id": "ad_id",
    "channel": "channel",
    "installs": "installs",
    "retention_day_1": "retention_day_1",
    "uu_linkd_connect": "linkd_conn_uniq_user",
    "ec_linkd_connect": "linkd_conn_event_counter",
    "uu_complete_registration": "complete_reg_uniq_user",
    "ec_complete_registration": "complete_reg_event_counter",
    "uu_purchase": "purchase_uniq_user",
    "ec_purchase": "purchase_event_counter",
}

STORED_COLUMNS = [
    "stats_day", "app_id", "platform", "media_source", "campaign_name", "campaign_id", "adset_name", "adset_id",
    "ad_name", "ad_id", "channel", "installs", "retention_day_1", "linkd_conn_uniq_user", "linkd_conn_event_counter",
    "complete_reg_uniq_user", "complete_reg_event_counter", "purchase_uniq_user", "purchase_event_counter",
    "revenue", "fetch_id", "row_no",
]


def normalize_ad_rows(report: DataFrame) -> DataFrame:
    """Rename report headers, parse the install day and type the measures."""
    cols = [F.col(src).alias(dst) for src, dst in AD_REPORT_COLUMNS.items()]
    return report.select(
        "fetch_id", "row_no",
        F.col("install_time"),
        parse_report_date("install_time").alias("stats_day"),
        *cols,
        to_decimal("revenue", 19, 6).alias("revenue"),
    )


def classify_ad_rows(report: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report rows with their fetch's scope and a ``status``:
    ``kept`` (the day's winning fetch), ``superseded`` (a later fetch won),
    ``bad_day`` (unparseable install day) or ``out_of_range`` (day outside
    the fetch's request range)."""
    ok = successful(fetches, SOURCE).select("fetch_id", *SCOPE, "fetched_at", "from_day", "to_day")
    rows = normalize_ad_rows(report).join(ok, "fetch_id")
    winners = day_winners(ok, SCOPE, with_rows=report).withColumn("_win", F.lit(True))
    rows = rows.join(winners.select("fetch_id", "stats_day", "_win"), ["fetch_id", "stats_day"], "left")
    status = (
        F.when(F.col("stats_day").isNull(), F.lit("bad_day"))
        .when(~F.col("stats_day").between(F.col("from_day"), F.col("to_day")), F.lit("out_of_range"))
        .when(F.col("_win"), F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    return rows.withColumn("status", status).drop("_win")


def attribution_ads(report: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored attribution ads table: one row per kept report row."""
    return classify_ad_rows(report, fetches).where(F.col("status") == "kept").select(*STORED_COLUMNS)


def rejected_ad_rows(report: DataFrame, fetches: DataFrame) -> DataFrame:
    """Quarantined report rows: unparseable or out-of-range install day."""
    return classify_ad_rows(report, fetches).where(F.col("status").isin("bad_day", "out_of_range"))


def rollup(ads: DataFrame, key: str) -> DataFrame:
    """Installs and day-1 retained users per day and ``key`` (``ad_id`` or
    ``campaign_id``) across platforms, channels and media sources."""
    return (
        ads.where(F.col(key).isNotNull())
        .groupBy("stats_day", key)
        .agg(F.sum("installs").alias("af_install"), F.sum("retention_day_1").alias("af_day1"))
    )


def restatement_drift(report: DataFrame, fetches: DataFrame) -> DataFrame:
    """How far the latest report of a day moved from the first one.

    Among successful fetches with rows, for every app, platform and day that
    report rows are dated with: the number of fetches covering the day, and
    the installs dated that day in the earliest and in the latest covering
    fetch (0 when that fetch has no row for the day)."""
    ok = successful(fetches, SOURCE).select("fetch_id", *SCOPE, "fetched_at", "from_day", "to_day")
    ok = ok.join(report.select("fetch_id").distinct(), "fetch_id", "left_semi")
    covering = covered_days(ok)
    order = F.struct("fetched_at", "fetch_id")
    span = covering.groupBy(*SCOPE, "stats_day").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min_by("fetch_id", order).alias("first_fetch"),
        F.max_by("fetch_id", order).alias("latest_fetch"),
    )
    rows = normalize_ad_rows(report).select("fetch_id", "stats_day", "installs").join(
        covering.select("fetch_id", "stats_day"), ["fetch_id", "stats_day"], "left_semi")
    per_fetch_day = rows.groupBy("fetch_id", "stats_day").agg(F.sum("installs").alias("n"))
    dated = per_fetch_day.select("stats_day", "fetch_id").join(ok.select("fetch_id", *SCOPE), "fetch_id")
    span = span.join(dated.select(*SCOPE, "stats_day").distinct(), [*SCOPE, "stats_day"], "left_semi")
    first = per_fetch_day.select(F.col("fetch_id").alias("first_fetch"), "stats_day", F.col("n").alias("first_n"))
    latest = per_fetch_day.select(F.col("fetch_id").alias("latest_fetch"), "stats_day", F.col("n").alias("latest_n"))
    out = span.join(first, ["first_fetch", "stats_day"], "left").join(latest, ["latest_fetch", "stats_day"], "left")
    first_installs = F.coalesce(F.col("first_n"), F.lit(0).cast("bigint"))
    latest_installs = F.coalesce(F.col("latest_n"), F.lit(0).cast("bigint"))
    return out.select(
        *SCOPE, "stats_day", "n_reports",
        first_installs.alias("first_installs"), latest_installs.alias("latest_installs"),
        (latest_installs - first_installs).alias("delta"),
    )


def top_campaigns(ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most installs per platform, ties by id.

    The rank filter lets Spark keep only the top ``k`` rows per platform in
    each map task before the shuffle, so a platform holding most campaigns
    does not pull them all into one task."""
    totals = (
        ads.where(F.col("campaign_id").isNotNull())
        .groupBy("platform", "campaign_id")
        .agg(F.sum("installs").alias("installs"))
    )
    w = Window.partitionBy("platform").orderBy(F.col("installs").desc_nulls_last(), F.col("campaign_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform", F.col("rank").cast("int"), "campaign_id", "installs")
    )


# Jobs over a data folder ------------------------------------------------------------

def load_attribution_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_ads(load(spark, data_dir, "af_ad_report"), load(spark, data_dir, "report_fetches"))


def attribution_rollup_day_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(load_attribution_ads(spark, data_dir), "ad_id")


def attribution_rollup_day_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(load_attribution_ads(spark, data_dir), "campaign_id")


def attribution_restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement_drift(load(spark, data_dir, "af_ad_report"), load(spark, data_dir, "report_fetches"))


def top_campaigns_by_installs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_campaigns(load_attribution_ads(spark, data_dir), k)


# Reference SQL (DuckDB) over the input tables as views, stating what the
# jobs above return.  Tests compare the jobs with it.

REPORT_DAY_SQL = (
    "CAST(coalesce(try_strptime(trim({c}), '%Y-%m-%d'), try_strptime(trim({c}), '%Y/%m/%d'), "
    "try_strptime(trim({c}), '%Y%m%d'), try_cast(trim({c}) AS TIMESTAMP)) AS DATE)"
)

ATTRIBUTION_ADS_SQL = f"""
WITH ok AS (
  SELECT fetch_id, app_id, platform, fetched_at, from_day, to_day FROM report_fetches
  WHERE source = 'af_ads' AND http_status = 200 AND fetch_id IN (SELECT fetch_id FROM af_ad_report)
), cov AS (
  SELECT app_id, platform, CAST(unnest(generate_series(from_day, to_day, INTERVAL 1 DAY)) AS DATE) AS stats_day,
         fetch_id, fetched_at FROM ok
), win AS (
  SELECT app_id, platform, stats_day, fetch_id FROM cov
  QUALIFY row_number() OVER (PARTITION BY app_id, platform, stats_day ORDER BY fetched_at DESC, fetch_id DESC) = 1
), r AS (
  SELECT *, {REPORT_DAY_SQL.format(c='install_time')} AS stats_day FROM af_ad_report
)
SELECT r.stats_day, win.app_id, win.platform, media_source, campaign AS campaign_name, campaign_id,
       adset AS adset_name, adset_id, ad AS ad_name, ad_id, channel, installs, retention_day_1,
       uu_linkd_connect AS linkd_conn_uniq_user, ec_linkd_connect AS linkd_conn_event_counter,
       uu_complete_registration AS complete_reg_uniq_user, ec_complete_registration AS complete_reg_event_counter,
       uu_purchase AS purchase_uniq_user, ec_purchase AS purchase_event_counter,
       try_cast(trim(revenue) AS DECIMAL(19,6)) AS revenue, fetch_id, row_no
FROM r JOIN win USING (fetch_id, stats_day)
"""

ROLLUP_DAY_AD_SQL = f"""
WITH ads AS ({ATTRIBUTION_ADS_SQL})
SELECT stats_day, ad_id, CAST(sum(installs) AS BIGINT) AS af_install, CAST(sum(retention_day_1) AS BIGINT) AS af_day1
FROM ads WHERE ad_id IS NOT NULL GROUP BY ALL
"""

ROLLUP_DAY_CAMPAIGN_SQL = f"""
WITH ads AS ({ATTRIBUTION_ADS_SQL})
SELECT stats_day, campaign_id, CAST(sum(installs) AS BIGINT) AS af_install,
       CAST(sum(retention_day_1) AS BIGINT) AS af_day1
FROM ads WHERE campaign_id IS NOT NULL GROUP BY ALL
"""

TOP_CAMPAIGNS_SQL = f"""
WITH ads AS ({ATTRIBUTION_ADS_SQL}),
t AS (SELECT platform, campaign_id, CAST(sum(installs) AS BIGINT) AS installs FROM ads
      WHERE campaign_id IS NOT NULL GROUP BY ALL)
SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY installs DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, installs
FROM t QUALIFY rank <= 10
"""

RESTATEMENT_DRIFT_SQL = f"""
WITH ok AS (
  SELECT fetch_id, app_id, platform, fetched_at, from_day, to_day FROM report_fetches
  WHERE source = 'af_ads' AND http_status = 200 AND fetch_id IN (SELECT fetch_id FROM af_ad_report)
), cov AS (
  SELECT app_id, platform, CAST(unnest(generate_series(from_day, to_day, INTERVAL 1 DAY)) AS DATE) AS stats_day,
         fetch_id, fetched_at FROM ok
), n AS (
  SELECT r.fetch_id, {REPORT_DAY_SQL.format(c='install_time')} AS stats_day, sum(installs) AS n
  FROM af_ad_report r GROUP BY ALL
), dated AS (
  SELECT DISTINCT cov.app_id, cov.platform, cov.stats_day FROM cov JOIN n USING (fetch_id, stats_day)
), ranked AS (
  SELECT cov.*, row_number() OVER (PARTITION BY app_id, platform, stats_day ORDER BY fetched_at, fetch_id) AS a,
         row_number() OVER (PARTITION BY app_id, platform, stats_day ORDER BY fetched_at DESC, fetch_id DESC) AS b,
         count(*) OVER (PARTITION BY app_id, platform, stats_day) AS n_reports
  FROM cov
), ends AS (
  SELECT app_id, platform, stats_day, any_value(n_reports) AS n_reports,
         max(CASE WHEN a = 1 THEN fetch_id END) AS first_fetch, max(CASE WHEN b = 1 THEN fetch_id END) AS latest_fetch
  FROM ranked GROUP BY ALL
)
SELECT e.app_id, e.platform, e.stats_day, CAST(e.n_reports AS BIGINT) AS n_reports,
       CAST(coalesce(f.n, 0) AS BIGINT) AS first_installs, CAST(coalesce(l.n, 0) AS BIGINT) AS latest_installs,
       CAST(coalesce(l.n, 0) - coalesce(f.n, 0) AS BIGINT) AS delta
FROM ends e JOIN dated USING (app_id, platform, stats_day)
LEFT JOIN n f ON f.fetch_id = e.first_fetch AND f.stats_day = e.stats_day
LEFT JOIN n l ON l.fetch_id = e.latest_fetch AND l.stats_day = e.stats_day
"""


def attribution_ads_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined tracker ad rows: install day unparseable or outside the
    request range of a successful fetch, with the raw install_time."""
    rejected = rejected_ad_rows(load(spark, data_dir, "af_ad_report"), load(spark, data_dir, "report_fetches"))
    return rejected.select("fetch_id", "row_no", "app_id", "platform", "install_time", "stats_day", "from_day",
                           "to_day", F.col("status").alias("reason"))
