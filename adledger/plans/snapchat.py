"""Snapchat: campaign dimension, daily stats with unit costs, day bounds.

Campaign listings repeat every campaign in every later listing with a
changing status; the latest listing holding a campaign is its current
version.  Stats responses hold nested time series; every bucket becomes one
row per campaign and local day, the latest successful response winning.
Unit costs stay doubles (nothing is truncated to whole numbers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import cost_per_unit, day_start_utc, ecpm, micros_to_currency, name_tokens
from adledger.operators.latest import latest_by
from adledger.operators.windows import check_range
from adledger.sources import load
from adledger.sources.fetches import recency, successful

DEFAULT_ZONE = "America/Los_Angeles"
CAMPAIGN_FIELDS = ["ad_account_id", "name", "status", "objective", "start_time", "created_at", "updated_at"]

# Field order of the tab-separated daily export.
EXPORT_FIELDS = [
    "ad_account_id", "status", "campaign_start_time", "name", "created_at", "updated_at", "android_app_url",
    "ios_app_id", "objective", "campaign_id", "paid_impressions", "total_installs", "orig_spend", "swipe_ups",
    "spend", "paid_ecpm", "ecpsu", "ecpi", "country", "your_code", "account_code", "os",
]
DAILY_COLUMNS = [
    "day", "campaign_id", "ad_account_id", "status", "campaign_start_time", "name", "created_at", "updated_at",
    "android_app_url", "ios_app_id", "objective", "paid_impressions", "total_installs", "orig_spend", "swipe_ups",
    "spend", "paid_ecpm", "ecpsu", "ecpi", "country", "your_code", "account_code", "os",
]


def campaign_dimension(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Current version of each campaign and when it was first listed."""
    rows = listings.join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id").select(
        F.col("campaign.id").alias("campaign_id"), "fetch_id", "fetched_at",
        *[F.col(f"campaign.{c}").alias(c) for c in CAMPAIGN_FIELDS],
        F.col("campaign.measurement_spec.android_app_url").alias("android_app_url"),
        F.col("campaign.measurement_spec.ios_app_id").alias("ios_app_id"),
    )
    order = F.struct("fetched_at", "fetch_id", "updated_at")
    packed = F.struct(*CAMPAIGN_FIELDS, "android_app_url", "ios_app_id")
    out = rows.groupBy("campaign_id").agg(
        F.max_by(packed, order).alias("c"), F.min("fetched_at").alias("first_seen"))
    return out.select("campaign_id", *[F.col(f"c.{f}").alias(f) for f in [*CAMPAIGN_FIELDS, "android_app_url",
                                                                          "ios_app_id"]], "first_seen")


def stat_buckets(stats: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per bucket of every successful response, with the bucket's
    local day (the date written in its start time) and the response's fetch time."""
    ok = stats.where(F.col("request_status") == "SUCCESS").join(
        successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    series = ok.select("fetch_id", "fetched_at", "campaign_id", F.explode("timeseries_stats").alias("s"))
    buckets = series.select("fetch_id", "fetched_at", "campaign_id",
                            F.explode("s.timeseries_stat.timeseries").alias("b"))
    return buckets.select(
        "fetch_id", "fetched_at", "campaign_id",
        F.to_date(F.substring("b.start_time", 1, 10)).alias("day"),
        F.col("b.stats.impressions").alias("paid_impressions"),
        F.col("b.stats.total_installs").alias("total_installs"),
        F.col("b.stats.spend").alias("orig_spend"),
        F.col("b.stats.swipes").alias("swipe_ups"),
    )


def snapchat_by_day(stats: DataFrame, listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Daily campaign stats with unit costs and name-derived dimensions."""
    buckets = latest_by(stat_buckets(stats, fetches), ["campaign_id", "day"], recency(),
                        ["paid_impressions", "total_installs", "orig_spend", "swipe_ups"])
    dim = campaign_dimension(listings, fetches).withColumnRenamed("start_time", "campaign_start_time")
    rows = buckets.join(dim, "campaign_id", "left")
    tokens = name_tokens("name")
    return rows.select(
        "day", "campaign_id", "ad_account_id", "status", "campaign_start_time", "name", "created_at", "updated_at",
        "android_app_url", "ios_app_id", "objective", "paid_impressions", "total_installs", "orig_spend",
        "swipe_ups",
        micros_to_currency("orig_spend").alias("spend"),
        ecpm("orig_spend", "paid_impressions").alias("paid_ecpm"),
        cost_per_unit("orig_spend", "swipe_ups").alias("ecpsu"),
        cost_per_unit("orig_spend", "total_installs").alias("ecpi"),
        tokens["country"].alias("country"), tokens["your_code"].alias("your_code"),
        tokens["account_code"].alias("account_code"), tokens["os"].alias("os"),
    )


def day_bounds(accounts: DataFrame, from_day: dt.date, to_day: dt.date, default_zone: str = DEFAULT_ZONE) -> DataFrame:
    """UTC instants of local midnight at the start and end of every day for
    every Snapchat account; daylight-saving days last 23 or 25 hours."""
    check_range(from_day, to_day)
    snap = accounts.where(F.col("network") == "snapchat").select(
        "account_id", F.coalesce(F.col("time_zone"), F.lit(default_zone)).alias("zone"),
        F.explode(F.sequence(F.lit(from_day), F.lit(to_day))).alias("day"))
    return snap.select(
        "account_id", "day", "zone",
        day_start_utc("day", "zone").alias("utc_start"),
        day_start_utc(F.date_add("day", 1), "zone").alias("utc_end"),
    )


ZONE_IN_MESSAGE = r"([A-Z][A-Za-z]+/[A-Za-z_]+(?:/[A-Za-z_]+)?)"


def stats_errors(stats: DataFrame, listings: DataFrame, accounts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Failed stats requests per campaign and requested local day: error
    codes, the account time zone an error message names, the zone on file
    for the account, and whether a successful response for the same
    campaign and day followed.  A named zone that differs from the one on
    file points at an account whose day bounds are computed in the wrong
    zone."""
    rows = stats.join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id").select(
        "campaign_id", F.to_date(F.substring("start_time", 1, 10)).alias("day"), "request_status", "error_code",
        F.nullif(F.regexp_extract("debug_message", ZONE_IN_MESSAGE, 1), F.lit("")).alias("named_zone"),
        "fetched_at")
    is_error = F.col("request_status") != "SUCCESS"
    per_day = rows.groupBy("campaign_id", "day").agg(
        F.count(F.when(is_error, 1)).alias("errors"),
        F.sort_array(F.collect_set(F.when(is_error, F.col("error_code")))).alias("error_codes"),
        F.max(F.when(is_error, F.col("named_zone"))).alias("named_zone"),
        F.max(F.when(is_error, F.col("fetched_at"))).alias("_last_error"),
        F.max(F.when(~is_error, F.col("fetched_at"))).alias("_last_ok"),
    ).where(F.col("errors") > 0)
    owners = campaign_dimension(listings, fetches).select("campaign_id", "ad_account_id")
    zones = accounts.where(F.col("network") == "snapchat").select(
        F.col("account_id").alias("ad_account_id"), F.col("time_zone").alias("zone_on_file"))
    out = per_day.join(owners, "campaign_id", "left").join(zones, "ad_account_id", "left")
    return out.select(
        "campaign_id", "day", "ad_account_id", "errors", "error_codes", "named_zone", "zone_on_file",
        F.coalesce(F.col("_last_ok") > F.col("_last_error"), F.lit(False)).alias("recovered"))


# Jobs over a data folder ------------------------------------------------------------

DEFAULT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 5, 29))


def snapchat_campaign_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_dimension(load(spark, data_dir, "snap_campaigns"), load(spark, data_dir, "report_fetches"))


def snapchat_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapchat_by_day(load(spark, data_dir, "snap_stats"), load(spark, data_dir, "snap_campaigns"),
                           load(spark, data_dir, "report_fetches"))


def snapchat_stats_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_errors(load(spark, data_dir, "snap_stats"), load(spark, data_dir, "snap_campaigns"),
                        load(spark, data_dir, "ad_accounts"), load(spark, data_dir, "report_fetches"))


def snapchat_day_bounds(spark: SparkSession, data_dir: str, from_day: dt.date = DEFAULT_RANGE[0],
                        to_day: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    return day_bounds(load(spark, data_dir, "ad_accounts"), from_day, to_day)


# Reference SQL (DuckDB) over the input tables as views.

CAMPAIGN_DIMENSION_SQL = """
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
r AS (SELECT c.fetch_id, ok.fetched_at, c.campaign AS c FROM snap_campaigns c JOIN ok USING (fetch_id)),
firsts AS (SELECT c.id AS campaign_id, min(fetched_at) AS first_seen FROM r GROUP BY ALL),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC, fetch_id DESC,
                                                                          c.updated_at DESC) = 1)
SELECT c.id AS campaign_id, c.ad_account_id, c.name, c.status, c.objective, c.start_time, c.created_at,
       c.updated_at, c.measurement_spec.android_app_url AS android_app_url,
       c.measurement_spec.ios_app_id AS ios_app_id, firsts.first_seen
FROM latest JOIN firsts ON firsts.campaign_id = latest.c.id
"""

SNAPCHAT_DAILY_SQL = f"""
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
l1 AS (SELECT s.fetch_id, ok.fetched_at, s.campaign_id, unnest(s.timeseries_stats) AS ts
       FROM snap_stats s JOIN ok USING (fetch_id) WHERE s.request_status = 'SUCCESS'),
l2 AS (SELECT fetch_id, fetched_at, campaign_id, unnest(ts.timeseries_stat.timeseries) AS b FROM l1),
buckets AS (
  SELECT campaign_id, CAST(substr(b.start_time, 1, 10) AS DATE) AS day, b.stats.impressions AS paid_impressions,
         b.stats.total_installs AS total_installs, b.stats.spend AS orig_spend, b.stats.swipes AS swipe_ups
  FROM l2 QUALIFY row_number() OVER (PARTITION BY campaign_id, CAST(substr(b.start_time, 1, 10) AS DATE)
                                     ORDER BY fetched_at DESC, fetch_id DESC) = 1
), dim AS ({CAMPAIGN_DIMENSION_SQL}),
j AS (SELECT b.*, d.*, string_split(d.name, '_') AS t FROM buckets b LEFT JOIN dim d USING (campaign_id))
SELECT day, campaign_id, ad_account_id, status, start_time AS campaign_start_time, name, created_at, updated_at,
       android_app_url, ios_app_id, objective, paid_impressions, total_installs, orig_spend, swipe_ups,
       CAST(orig_spend / 1000000 AS DECIMAL(19,6)) AS spend,
       CASE WHEN paid_impressions = 0 OR paid_impressions IS NULL THEN 0.0
            ELSE orig_spend / paid_impressions / 1000.0 END AS paid_ecpm,
       CASE WHEN swipe_ups = 0 OR swipe_ups IS NULL THEN 0.0 ELSE orig_spend / 1000000.0 / swipe_ups END AS ecpsu,
       CASE WHEN total_installs = 0 OR total_installs IS NULL THEN 0.0
            ELSE orig_spend / 1000000.0 / total_installs END AS ecpi,
       CASE WHEN coalesce(len(t), 0) >= 5 THEN t[3] ELSE 'UNKNOWN' END AS country,
       CASE WHEN coalesce(len(t), 0) >= 5 THEN t[5] ELSE 'UNKNOWN' END AS your_code,
       CASE WHEN coalesce(len(t), 0) >= 5 THEN t[4] ELSE 'UNKNOWN' END AS account_code,
       CASE WHEN coalesce(len(t), 0) >= 5 THEN upper(t[2]) ELSE 'UNKNOWN' END AS os
FROM j
"""

DAY_BOUNDS_SQL = """
WITH a AS (SELECT account_id, coalesce(time_zone, 'America/Los_Angeles') AS zone FROM ad_accounts
           WHERE network = 'snapchat'),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-05-29', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT account_id, day, zone, timezone(zone, CAST(day AS TIMESTAMP)) AS utc_start,
       timezone(zone, CAST(day + 1 AS TIMESTAMP)) AS utc_end
FROM a, d
"""

STATS_ERRORS_SQL = f"""
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
r AS (SELECT campaign_id, CAST(substr(start_time, 1, 10) AS DATE) AS day, request_status, error_code,
             nullif(regexp_extract(debug_message, '([A-Z][A-Za-z]+/[A-Za-z_]+(?:/[A-Za-z_]+)?)', 1), '') AS named_zone,
             fetched_at
      FROM snap_stats JOIN ok USING (fetch_id)),
d AS (SELECT campaign_id, day, count(*) FILTER (WHERE request_status <> 'SUCCESS') AS errors,
             list_sort(list(DISTINCT error_code) FILTER (WHERE request_status <> 'SUCCESS' AND error_code IS NOT NULL))
               AS error_codes,
             max(named_zone) FILTER (WHERE request_status <> 'SUCCESS') AS named_zone,
             max(fetched_at) FILTER (WHERE request_status <> 'SUCCESS') AS last_error,
             max(fetched_at) FILTER (WHERE request_status = 'SUCCESS') AS last_ok
      FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE request_status <> 'SUCCESS') > 0),
dim AS ({CAMPAIGN_DIMENSION_SQL})
SELECT d.campaign_id, d.day, dim.ad_account_id, d.errors, coalesce(d.error_codes, []) AS error_codes, d.named_zone,
       a.time_zone AS zone_on_file, coalesce(d.last_ok > d.last_error, false) AS recovered
FROM d LEFT JOIN dim USING (campaign_id)
LEFT JOIN (SELECT account_id, time_zone FROM ad_accounts WHERE network = 'snapchat') a
  ON a.account_id = dim.ad_account_id
"""
