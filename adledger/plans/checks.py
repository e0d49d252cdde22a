"""Checks of the cross-network fact against the reports behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import platform_label
from adledger.operators.latest import latest_by
from adledger.plans import attribution, facebook, google, unified
from adledger.sources import load
from adledger.sources.fetches import recency, successful

MONEY = "decimal(19,6)"


def reported_facebook_spend(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """``stats_day`` and ``spend`` of each ad, country and campaign's latest
    record, whatever the campaign is called."""
    rows = facebook.normalize_insights(records).join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    keys = ["account_id", "adset_id", "ad_id", "stats_day", "country", "campaign_id"]
    return latest_by(rows, keys, recency(), ["spend"]).select("stats_day", "spend")


def cost_balance(reported: DataFrame, loaded: DataFrame, spend: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily cost per network at four stages: in the reports, as loaded, with
    equal fact rows collapsed, and after the account code lookup, which
    repeats a row for every code of its account.

    The first three frames have ``network``, ``stats_day`` and ``cost``;
    ``spend`` also ``account_id``."""
    copies = codes.select("account_id", "code", "media_source").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("copies"))
    merged = spend.join(copies, "account_id", "left")
    stages = [
        reported.groupBy("network", "stats_day").agg(F.sum("cost").alias("reported_cost")),
        loaded.groupBy("network", "stats_day").agg(F.sum("cost").alias("loaded_cost")),
        merged.groupBy("network", "stats_day").agg(
            F.sum("cost").alias("distinct_cost"),
            F.sum(F.col("cost") * F.coalesce("copies", F.lit(1))).alias("fact_cost")),
    ]
    out = stages[0]
    for stage in stages[1:]:
        out = out.join(stage, ["network", "stats_day"], "left")
    return out.select("network", "stats_day", *[
        F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in ("reported_cost", "loaded_cost", "distinct_cost", "fact_cost")])


def label_conflicts(cost: DataFrame, ads: DataFrame, installs: DataFrame) -> DataFrame:
    """Campaigns whose spend carries the label of the platform on which the
    tracker counts fewer of their installs."""
    g = cost.select(F.lit("google").alias("network"), "campaign_id", platform_label("platform").alias("label"), "cost")
    f = ads.select(F.lit("facebook").alias("network"), "campaign_id", platform_label("platform").alias("label"),
                   F.col("spend").alias("cost"))
    spend = g.unionByName(f).groupBy("network", "campaign_id", "label").agg(F.sum("cost").alias("cost"))
    on = lambda platform: F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col("installs"))), F.lit(0)).cast("bigint")
    per_campaign = installs.groupBy("campaign_id").agg(on("android").alias("android_installs"), on("ios").alias("ios_installs"))
    android = F.col("label") == "Android"
    own = F.when(android, F.col("android_installs")).otherwise(F.col("ios_installs"))
    other = F.when(android, F.col("ios_installs")).otherwise(F.col("android_installs"))
    return spend.join(per_campaign, "campaign_id").where(own < other).select(
        "network", "campaign_id", "label", F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY).alias("cost"),
        "android_installs", "ios_installs")


# Jobs over a data folder ------------------------------------------------------------

def _spend(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (google.google_cost_daily(spark, data_dir), facebook.facebook_daily(spark, data_dir),
            attribution.load_attribution_ads(spark, data_dir))


def unified_cost_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the merge into the fact loses or doubles spend."""
    fetches = load(spark, data_dir, "report_fetches")
    cost, ads, installs = _spend(spark, data_dir)

    def both(g: DataFrame, f: DataFrame, *more: str) -> DataFrame:
        g, f = g.withColumn("network", F.lit("google")), f.withColumn("network", F.lit("facebook"))
        return g.select("network", "stats_day", "cost", *more).unionByName(f.select("network", "stats_day", "cost", *more))

    reported = both(google.reported_rows(load(spark, data_dir, "gads_report_lines"), fetches),
                    reported_facebook_spend(load(spark, data_dir, "fb_insights"), fetches).withColumnRenamed("spend", "cost"))
    loaded = both(cost, ads.withColumnRenamed("spend", "cost"))
    spend = both(unified.google_branch(cost, attribution.rollup(installs, "campaign_id")).distinct(),
                 unified.facebook_branch(ads, attribution.rollup(installs, "ad_id")).distinct(), "account_id")
    return cost_balance(reported, loaded, spend, load(spark, data_dir, "account_codes"))


def platform_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns labelled with another platform than most of their installs."""
    return label_conflicts(*_spend(spark, data_dir))


# Reference SQL (DuckDB) over the input tables as views.

PLATFORM_LABEL_CONFLICTS_SQL = f"""
WITH c AS ({google.GOOGLE_COST_SQL}), f AS ({facebook.FACEBOOK_DAILY_SQL}), a AS ({attribution.ATTRIBUTION_ADS_SQL}),
s AS (SELECT 'google' AS network, campaign_id, platform, cost FROM c
      UNION ALL SELECT 'facebook', campaign_id, platform, spend FROM f),
l AS (SELECT network, campaign_id, CASE WHEN platform = 'android' THEN 'Android' ELSE 'iOS' END AS label,
             coalesce(sum(cost), 0) AS cost FROM s GROUP BY ALL),
i AS (SELECT campaign_id, CAST(coalesce(sum(installs) FILTER (WHERE platform = 'android'), 0) AS BIGINT) AS android_installs,
             CAST(coalesce(sum(installs) FILTER (WHERE platform = 'ios'), 0) AS BIGINT) AS ios_installs FROM a GROUP BY ALL)
SELECT network, campaign_id, label, CAST(cost AS DECIMAL(19,6)) AS cost, android_installs, ios_installs
FROM l JOIN i USING (campaign_id)
WHERE CASE WHEN label = 'Android' THEN android_installs < ios_installs ELSE ios_installs < android_installs END
"""

UNIFIED_COST_BALANCE_SQL = f"""
WITH body AS ({google.REPORT_BODY_SQL}), c AS ({google.GOOGLE_COST_SQL}), f AS ({facebook.FACEBOOK_DAILY_SQL}),
u AS ({unified.UNIFIED_FACT_SQL}),
ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
latest AS (SELECT r.* FROM fb_insights r JOIN ok USING (fetch_id)
           QUALIFY row_number() OVER (PARTITION BY account_id, adset_id, ad_id, date_start, country, campaign_id
                                      ORDER BY fetched_at DESC, fetch_id DESC) = 1),
reported AS (
  SELECT 'google' AS network, CAST(cells[list_position(header, 'Day')] AS DATE) AS stats_day,
         try_cast(cells[list_position(header, 'Cost')] AS DECIMAL(25,6)) / 1000000 AS cost FROM body WHERE kind = 'cost'
  UNION ALL SELECT 'facebook', CAST(date_start AS DATE), try_cast(spend AS DECIMAL(19,6)) FROM latest),
loaded AS (SELECT 'google' AS network, stats_day, cost FROM c UNION ALL SELECT 'facebook', stats_day, spend FROM f),
fact AS (SELECT CASE WHEN ad_id = '0' THEN 'google' ELSE 'facebook' END AS network, * FROM u),
single AS (SELECT DISTINCT * EXCLUDE (code, media_source) FROM fact),
r AS (SELECT network, stats_day, sum(cost) AS cost FROM reported GROUP BY ALL),
l AS (SELECT network, stats_day, sum(cost) AS cost FROM loaded GROUP BY ALL),
d AS (SELECT network, stats_day, sum(cost) AS cost FROM single GROUP BY ALL),
w AS (SELECT network, stats_day, sum(cost) AS cost FROM fact GROUP BY ALL)
SELECT r.network, r.stats_day, CAST(coalesce(r.cost, 0) AS DECIMAL(19,6)) AS reported_cost,
       CAST(coalesce(l.cost, 0) AS DECIMAL(19,6)) AS loaded_cost, CAST(coalesce(d.cost, 0) AS DECIMAL(19,6)) AS distinct_cost,
       CAST(coalesce(w.cost, 0) AS DECIMAL(19,6)) AS fact_cost
FROM r LEFT JOIN l USING (network, stats_day) LEFT JOIN d USING (network, stats_day) LEFT JOIN w USING (network, stats_day)
"""
