"""The cross-network fact and the metrics built on it.

Google spend joins attributed installs per day and campaign, Facebook spend
per day and ad; both branches are padded to the same 22 columns, exact
duplicates collapse, and the internal account code is looked up last.
Facebook rows are per country while attribution is per ad, so installs
repeat on every country row of an ad: install totals come from the
rollups, never from summing the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import country_alias, platform_label, retargeting_flag
from adledger.plans.attribution import ATTRIBUTION_ADS_SQL as _ADS
from adledger.plans.attribution import load_attribution_ads, rollup
from adledger.plans.facebook import FACEBOOK_DAILY_SQL as _FB
from adledger.plans.facebook import facebook_ads
from adledger.plans.google import GOOGLE_COST_SQL as _COST
from adledger.plans.google import google_cost
from adledger.sources import load

FACT_COLUMNS = [
    "stats_day", "account_name", "account_id", "campaign_name", "campaign_id", "adset_name", "adset_id", "ad_name",
    "ad_id", "platform", "country", "impressions", "views", "clicks", "unique_link_clicks", "conversions", "cost",
    "is_retargeting", "af_install", "af_day1", "code", "media_source",
]
SPEND_COLUMNS = FACT_COLUMNS[:20]


def _bigint(v: int) -> Column:
    return F.lit(v).cast("bigint")


def google_branch(cost: DataFrame, by_campaign: DataFrame) -> DataFrame:
    """Google campaign rows padded to the fact's columns and joined to
    attribution per day and campaign; unmatched spend keeps NULL installs."""
    rows = cost.join(by_campaign, ["stats_day", "campaign_id"], "left")
    return rows.select(
        "stats_day", "account_name", "account_id", "campaign_name", "campaign_id",
        F.lit("--").alias("adset_name"), F.lit("0").alias("adset_id"),
        F.lit("--").alias("ad_name"), F.lit("0").alias("ad_id"),
        platform_label("platform").alias("platform"), country_alias("country").alias("country"),
        "impressions", _bigint(0).alias("views"), "clicks", _bigint(0).alias("unique_link_clicks"),
        F.col("conversions").cast("decimal(19,2)").alias("conversions"), "cost",
        F.lit(False).alias("is_retargeting"), "af_install", "af_day1",
    )


def facebook_branch(ads: DataFrame, by_ad: DataFrame) -> DataFrame:
    """Facebook ad x country rows joined to attribution per day and ad."""
    rows = ads.join(by_ad, ["stats_day", "ad_id"], "left")
    return rows.select(
        "stats_day", "account_name", "account_id", "campaign_name", "campaign_id", "adset_name", "adset_id",
        "ad_name", "ad_id", platform_label("platform").alias("platform"), country_alias("country").alias("country"),
        "impressions", F.col("action_video_view").alias("views"), F.col("action_link_click").alias("clicks"),
        F.col("uniq_action_link_click").alias("unique_link_clicks"),
        F.col("action_mobile_app_install").cast("decimal(19,2)").alias("conversions"),
        F.col("spend").alias("cost"), retargeting_flag("campaign_name").alias("is_retargeting"),
        "af_install", "af_day1",
    )


def with_account_codes(spend: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join of the distinct account codes: an account with two codes
    doubles its rows, one without keeps NULLs.  The code lookup has one
    row per account and code, so Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles it otherwise."""
    lookup = codes.select("account_id", "code", "media_source").distinct()
    return spend.join(lookup, "account_id", "left").select(*FACT_COLUMNS)


def unified_fact(cost: DataFrame, ads: DataFrame, attribution: DataFrame, codes: DataFrame) -> DataFrame:
    google = google_branch(cost, rollup(attribution, "campaign_id")).distinct()
    facebook = facebook_branch(ads, rollup(attribution, "ad_id")).distinct()
    return with_account_codes(google.unionByName(facebook), codes)


def spend_by_code(fact: DataFrame) -> DataFrame:
    return fact.groupBy("stats_day", "code", "media_source").agg(
        F.sum("cost").cast("decimal(19,6)").alias("cost"), F.sum("impressions").alias("impressions"),
        F.sum("af_install").alias("af_install"))


def spend_pacing(by_code: DataFrame) -> DataFrame:
    """Month-to-date spend and impressions per internal code and media
    source, with the month's spend projected at the run rate so far
    (``cost_mtd / day of month * days in month``).

    The input has one row per day, code and media source, so a window
    partition (code, media source, month) holds at most 31 rows however
    much spend stands behind them.  Installs are left out: fact rows are
    per country on Facebook, so summed installs would overcount."""
    month = F.trunc("stats_day", "month")
    w = (Window.partitionBy("code", "media_source", month).orderBy("stats_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cost_mtd = F.sum("cost").over(w).cast("decimal(19,6)")
    day, month_days = F.dayofmonth("stats_day"), F.dayofmonth(F.last_day("stats_day"))
    return by_code.select(
        "stats_day", "code", "media_source", "cost", cost_mtd.alias("cost_mtd"),
        F.coalesce(F.sum("impressions").over(w), F.lit(0)).cast("bigint").alias("impressions_mtd"),
        (cost_mtd.cast("double") / day * month_days).alias("projected_month_cost"))


def network_spend(cost: DataFrame, ads: DataFrame) -> DataFrame:
    """Spend rows of both networks keyed for joining to the rollups:
    network, stats_day, the join id (campaign for Google, ad for Facebook),
    campaign_id and cost."""
    g = cost.select(F.lit("google").alias("network"), "stats_day", F.col("campaign_id").alias("key_id"),
                    "campaign_id", "cost")
    f = ads.select(F.lit("facebook").alias("network"), "stats_day", F.col("ad_id").alias("key_id"),
                   "campaign_id", F.col("spend").alias("cost"))
    return g.unionByName(f)


def network_installs(attribution: DataFrame) -> DataFrame:
    """Rollup rows of both networks in the same key shape."""
    by_campaign = rollup(attribution, "campaign_id").select(
        F.lit("google").alias("network"), "stats_day", F.col("campaign_id").alias("key_id"), "af_install")
    by_ad = rollup(attribution, "ad_id").select(
        F.lit("facebook").alias("network"), "stats_day", F.col("ad_id").alias("key_id"), "af_install")
    return by_campaign.unionByName(by_ad)


def cost_per_install(cost: DataFrame, ads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Daily cost, installs and cost per install per network, each rollup
    row counted once however many spend rows share its key."""
    spend = network_spend(cost, ads)
    keys = ["network", "stats_day", "key_id"]
    daily_cost = spend.groupBy("network", "stats_day").agg(F.sum("cost").cast("decimal(19,6)").alias("cost"))
    matched = network_installs(attribution).join(spend.select(*keys).distinct(), keys, "left_semi")
    daily_installs = matched.groupBy("network", "stats_day").agg(F.sum("af_install").alias("installs"))
    out = daily_cost.join(daily_installs, ["network", "stats_day"], "left")
    cpi = F.when(F.col("installs") != 0, F.col("cost").cast("double") / F.col("installs").cast("double"))
    return out.select("network", "stats_day", "cost", "installs", cpi.alias("cpi"))


def reconciliation(cost: DataFrame, ads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Spend keys without installs and install keys without spend, per
    network and day.  Install keys only count when their id was seen on the
    network's spend side on some day, so another network's ids do not."""
    keys = ["network", "stats_day", "key_id"]
    spend = network_spend(cost, ads).groupBy(*keys).agg(F.sum("cost").alias("cost"))
    installs = network_installs(attribution)
    s = spend.join(installs.select(*keys, F.lit(True).alias("_hit")), keys, "left")
    spend_side = s.groupBy("network", "stats_day").agg(
        F.count(F.lit(1)).alias("spend_keys"),
        F.count(F.when(F.col("_hit").isNull(), 1)).alias("spend_keys_unmatched"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("cost"))).alias("cost_unmatched"),
    )
    seen_ids = spend.select("network", "key_id").distinct()
    orphan = (installs.join(seen_ids, ["network", "key_id"], "left_semi")
              .join(spend.select(*keys), keys, "left_anti"))
    install_side = orphan.groupBy("network", "stats_day").agg(
        F.count(F.lit(1)).alias("install_keys_unmatched"), F.sum("af_install").alias("installs_unmatched"))
    out = spend_side.join(install_side, ["network", "stats_day"], "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "network", "stats_day",
        F.coalesce("spend_keys", zero).alias("spend_keys"),
        F.coalesce("spend_keys_unmatched", zero).alias("spend_keys_unmatched"),
        F.coalesce(F.col("cost_unmatched"), F.lit(0)).cast("decimal(19,6)").alias("cost_unmatched"),
        F.coalesce("install_keys_unmatched", zero).alias("install_keys_unmatched"),
        F.coalesce("installs_unmatched", zero).alias("installs_unmatched"),
    )


def network_reported_installs(cost: DataFrame, ads: DataFrame) -> DataFrame:
    """Installs as each network reports them, per network, day and join id:
    Google's whitelisted conversions of the campaign (every cost row of a
    campaign and day carries the same corrected value, so it counts once)
    and the sum of Facebook's app-install actions over the ad's countries."""
    g = cost.groupBy(F.lit("google").alias("network"), "stats_day", F.col("campaign_id").alias("key_id")).agg(
        F.max("conversions").cast("decimal(19,2)").alias("reported"))
    f = ads.groupBy(F.lit("facebook").alias("network"), "stats_day", F.col("ad_id").alias("key_id")).agg(
        F.sum("action_mobile_app_install").cast("decimal(19,2)").alias("reported"))
    return g.unionByName(f)


def install_discrepancy(cost: DataFrame, ads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Network-reported installs against tracker-attributed installs per
    network and day, over the ids the network reported that day.  Each
    rollup row meets its key once, so Facebook's country rows do not
    multiply tracker installs.  ``difference`` is tracker minus network and
    ``tracker_share`` their ratio (NULL when the network reported none)."""
    keys = ["network", "stats_day", "key_id"]
    per_key = network_reported_installs(cost, ads).join(network_installs(attribution), keys, "left")
    daily = per_key.groupBy("network", "stats_day").agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("reported"), F.lit(0)).cast("decimal(19,2)").alias("reported_installs"),
        F.coalesce(F.sum("af_install"), F.lit(0)).cast("bigint").alias("tracker_installs"),
    )
    share = F.when(F.col("reported_installs") != 0,
                   F.col("tracker_installs").cast("double") / F.col("reported_installs").cast("double"))
    return daily.select(
        "network", "stats_day", "keys", "reported_installs", "tracker_installs",
        (F.col("tracker_installs") - F.col("reported_installs")).cast("decimal(19,2)").alias("difference"),
        share.alias("tracker_share"))


def roas(cost: DataFrame, ads: DataFrame, attribution: DataFrame) -> DataFrame:
    """Tracker revenue over network spend per campaign, whole period."""
    spend = network_spend(cost, ads).groupBy("campaign_id").agg(F.sum("cost").alias("cost")).where(
        F.col("cost") > 0)
    revenue = attribution.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.sum("revenue").alias("revenue"))
    out = spend.join(revenue, "campaign_id", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(19,6)")
    return out.select("campaign_id", F.col("cost").cast("decimal(19,6)").alias("cost"), rev.alias("revenue"),
                      (rev.cast("double") / F.col("cost").cast("double")).alias("roas"))


def delivery(cost: DataFrame, ads: DataFrame, snap: DataFrame) -> DataFrame:
    """Daily impressions, clicks and spend per network at campaign level."""
    g = cost.select(F.lit("google").alias("network"), "stats_day", "campaign_id", "impressions", "clicks", "cost")
    f = ads.select(F.lit("facebook").alias("network"), "stats_day", "campaign_id", "impressions",
                   F.col("action_link_click").alias("clicks"), F.col("spend").alias("cost"))
    s = snap.select(F.lit("snapchat").alias("network"), F.col("day").alias("stats_day"), "campaign_id",
                    F.col("paid_impressions").alias("impressions"), F.col("swipe_ups").alias("clicks"),
                    F.col("spend").alias("cost"))
    return g.unionByName(f).unionByName(s).groupBy("network", "stats_day", "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost").cast("decimal(19,6)").alias("cost"))


def code_conflicts(accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Non-manager accounts whose code lookup would double (two or more
    distinct code and media source pairs) or drop (none) their spend."""
    pairs = codes.select("account_id", "code", "media_source").distinct()
    per_account = pairs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_set("code")).alias("codes"))
    rows = accounts.where(~F.col("is_manager")).select("account_id", "network").join(
        per_account, "account_id", "left")
    n = F.coalesce(F.col("n_codes"), F.lit(0).cast("bigint"))
    return rows.where(n != 1).select(
        "account_id", "network", n.alias("n_codes"),
        F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"))


def spend_attribution_join(google_spend: DataFrame, facebook_spend: DataFrame, by_campaign: DataFrame,
                           by_ad: DataFrame) -> DataFrame:
    """Left join of network spend rows to attributed installs.

    ``google_spend`` has (stats_day, campaign_id, cost_micros),
    ``facebook_spend`` (stats_day, campaign_id, ad_id, country, cost_micros);
    ``by_campaign`` and ``by_ad`` hold installs per day and id.  Returns one
    row per spend row with cost in currency and installs, NULL when no
    attribution matches."""
    from adledger.functions import micros_to_currency

    g = google_spend.join(by_campaign, ["stats_day", "campaign_id"], "left").select(
        F.lit("google").alias("network"), "stats_day", "campaign_id", F.lit(None).cast("string").alias("ad_id"),
        F.lit(None).cast("string").alias("country"), micros_to_currency("cost_micros").alias("cost"),
        F.col("installs").cast("bigint").alias("af_install"))
    f = facebook_spend.join(by_ad, ["stats_day", "ad_id"], "left").select(
        F.lit("facebook").alias("network"), "stats_day", "campaign_id", "ad_id", "country",
        micros_to_currency("cost_micros").alias("cost"), F.col("installs").cast("bigint").alias("af_install"))
    return g.unionByName(f)


# Jobs over a data folder ------------------------------------------------------------

def _spend_inputs(spark: SparkSession, data_dir: str):
    fetches = load(spark, data_dir, "report_fetches")
    cost = google_cost(load(spark, data_dir, "gads_report_lines"), fetches, load(spark, data_dir, "ad_accounts"),
                       load(spark, data_dir, "conversion_types"))
    ads = facebook_ads(load(spark, data_dir, "fb_insights"), fetches)
    attribution = load_attribution_ads(spark, data_dir)
    return cost, ads, attribution


def unified_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    cost, ads, attribution = _spend_inputs(spark, data_dir)
    return unified_fact(cost, ads, attribution, load(spark, data_dir, "account_codes"))


def unified_spend_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_code(unified_ad_performance(spark, data_dir))


def spend_pacing_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_pacing(unified_spend_by_code(spark, data_dir))


def cost_per_install_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_per_install(*_spend_inputs(spark, data_dir))


def attribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation(*_spend_inputs(spark, data_dir))


def install_discrepancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return install_discrepancy(*_spend_inputs(spark, data_dir))


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    return roas(*_spend_inputs(spark, data_dir))


def report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    from adledger.plans.snapchat import snapchat_daily

    cost, ads, _ = _spend_inputs(spark, data_dir)
    return delivery(cost, ads, snapchat_daily(spark, data_dir))


def account_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_conflicts(load(spark, data_dir, "ad_accounts"), load(spark, data_dir, "account_codes"))


# Reference SQL (DuckDB) over the input tables as views.

_INPUTS_SQL = f"""
WITH cost AS ({_COST}), fb AS ({_FB}), ads AS ({_ADS}),
by_campaign AS (SELECT stats_day, campaign_id, CAST(sum(installs) AS BIGINT) AS af_install,
                       CAST(sum(retention_day_1) AS BIGINT) AS af_day1
                FROM ads WHERE campaign_id IS NOT NULL GROUP BY ALL),
by_ad AS (SELECT stats_day, ad_id, CAST(sum(installs) AS BIGINT) AS af_install,
                 CAST(sum(retention_day_1) AS BIGINT) AS af_day1
          FROM ads WHERE ad_id IS NOT NULL GROUP BY ALL)
"""

UNIFIED_FACT_SQL = _INPUTS_SQL + """
, g AS (
  SELECT DISTINCT c.stats_day, account_name, account_id, campaign_name, c.campaign_id, '--' AS adset_name,
         '0' AS adset_id, '--' AS ad_name, '0' AS ad_id,
         CASE WHEN platform = 'android' THEN 'Android' ELSE 'iOS' END AS platform,
         CASE WHEN upper(country) = 'UK' THEN 'GB' ELSE country END AS country,
         impressions, CAST(0 AS BIGINT) AS views, clicks, CAST(0 AS BIGINT) AS unique_link_clicks,
         CAST(conversions AS DECIMAL(19,2)) AS conversions, cost, false AS is_retargeting, af_install, af_day1
  FROM cost c LEFT JOIN by_campaign b ON b.stats_day = c.stats_day AND b.campaign_id = c.campaign_id
), f AS (
  SELECT DISTINCT f.stats_day, account_name, account_id, campaign_name, campaign_id, adset_name, adset_id,
         ad_name, f.ad_id, CASE WHEN platform = 'android' THEN 'Android' ELSE 'iOS' END AS platform,
         CASE WHEN upper(country) = 'UK' THEN 'GB' ELSE country END AS country,
         impressions, action_video_view AS views, action_link_click AS clicks,
         uniq_action_link_click AS unique_link_clicks,
         CAST(action_mobile_app_install AS DECIMAL(19,2)) AS conversions, spend AS cost,
         coalesce(contains(lower(campaign_name), 'retargeting'), false) AS is_retargeting, af_install, af_day1
  FROM fb f LEFT JOIN by_ad b ON b.stats_day = f.stats_day AND b.ad_id = f.ad_id
), u AS (SELECT * FROM g UNION ALL SELECT * FROM f),
codes AS (SELECT DISTINCT account_id, code, media_source FROM account_codes)
SELECT u.*, codes.code, codes.media_source FROM u LEFT JOIN codes USING (account_id)
"""

SPEND_BY_CODE_SQL = f"""
WITH fact AS ({UNIFIED_FACT_SQL})
SELECT stats_day, code, media_source, CAST(sum(cost) AS DECIMAL(19,6)) AS cost,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(af_install) AS BIGINT) AS af_install
FROM fact GROUP BY ALL
"""

SPEND_PACING_SQL = f"""
WITH d AS ({SPEND_BY_CODE_SQL})
SELECT stats_day, code, media_source, cost, CAST(sum(cost) OVER w AS DECIMAL(19,6)) AS cost_mtd,
       CAST(coalesce(sum(impressions) OVER w, 0) AS BIGINT) AS impressions_mtd,
       CAST(CAST(sum(cost) OVER w AS DECIMAL(19,6)) AS DOUBLE) / day(stats_day) * day(last_day(stats_day))
         AS projected_month_cost
FROM d
WINDOW w AS (PARTITION BY code, media_source, date_trunc('month', stats_day) ORDER BY stats_day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_SPEND_SQL = _INPUTS_SQL + """
, spend AS (
  SELECT 'google' AS network, stats_day, campaign_id AS key_id, campaign_id, cost FROM cost
  UNION ALL SELECT 'facebook', stats_day, ad_id, campaign_id, spend FROM fb
), installs AS (
  SELECT 'google' AS network, stats_day, campaign_id AS key_id, af_install FROM by_campaign
  UNION ALL SELECT 'facebook', stats_day, ad_id, af_install FROM by_ad
)
"""

COST_PER_INSTALL_SQL = _SPEND_SQL + """
, dc AS (SELECT network, stats_day, CAST(sum(cost) AS DECIMAL(19,6)) AS cost FROM spend GROUP BY ALL),
di AS (SELECT network, stats_day, CAST(sum(af_install) AS BIGINT) AS installs FROM installs i
       WHERE EXISTS (SELECT 1 FROM spend s WHERE s.network = i.network AND s.stats_day = i.stats_day
                     AND s.key_id = i.key_id) GROUP BY ALL)
SELECT network, stats_day, cost, installs,
       CASE WHEN installs = 0 OR installs IS NULL THEN NULL ELSE CAST(cost AS DOUBLE) / installs END AS cpi
FROM dc LEFT JOIN di USING (network, stats_day)
"""

RECONCILIATION_SQL = _SPEND_SQL + """
, sk AS (SELECT network, stats_day, key_id, sum(cost) AS cost FROM spend GROUP BY ALL),
ss AS (SELECT network, stats_day, count(*) AS spend_keys,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.network = sk.network
                               AND i.stats_day = sk.stats_day AND i.key_id = sk.key_id)) AS spend_keys_unmatched,
              sum(cost) FILTER (WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.network = sk.network
                               AND i.stats_day = sk.stats_day AND i.key_id = sk.key_id)) AS cost_unmatched
       FROM sk GROUP BY ALL),
orphan AS (SELECT * FROM installs i
           WHERE EXISTS (SELECT 1 FROM sk WHERE sk.network = i.network AND sk.key_id = i.key_id)
             AND NOT EXISTS (SELECT 1 FROM sk WHERE sk.network = i.network AND sk.key_id = i.key_id
                             AND sk.stats_day = i.stats_day)),
os AS (SELECT network, stats_day, count(*) AS install_keys_unmatched, sum(af_install) AS installs_unmatched
       FROM orphan GROUP BY ALL)
SELECT network, stats_day, CAST(coalesce(spend_keys, 0) AS BIGINT) AS spend_keys,
       CAST(coalesce(spend_keys_unmatched, 0) AS BIGINT) AS spend_keys_unmatched,
       CAST(coalesce(cost_unmatched, 0) AS DECIMAL(19,6)) AS cost_unmatched,
       CAST(coalesce(install_keys_unmatched, 0) AS BIGINT) AS install_keys_unmatched,
       CAST(coalesce(installs_unmatched, 0) AS BIGINT) AS installs_unmatched
FROM ss FULL JOIN os USING (network, stats_day)
"""

ROAS_SQL = _SPEND_SQL + """
, c AS (SELECT campaign_id, sum(cost) AS cost FROM spend GROUP BY ALL HAVING sum(cost) > 0),
r AS (SELECT campaign_id, sum(revenue) AS revenue FROM ads WHERE campaign_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, CAST(cost AS DECIMAL(19,6)) AS cost, CAST(coalesce(revenue, 0) AS DECIMAL(19,6)) AS revenue,
       CAST(coalesce(revenue, 0) AS DOUBLE) / CAST(cost AS DOUBLE) AS roas
FROM c LEFT JOIN r USING (campaign_id)
"""

CODE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT account_id, code, media_source FROM account_codes),
n AS (SELECT account_id, count(*) AS n_codes, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS codes
      FROM p GROUP BY ALL)
SELECT a.account_id, a.network, CAST(coalesce(n.n_codes, 0) AS BIGINT) AS n_codes, coalesce(n.codes, []) AS codes
FROM ad_accounts a LEFT JOIN n USING (account_id)
WHERE NOT a.is_manager AND coalesce(n.n_codes, 0) <> 1
"""

def _delivery_sql() -> str:
    from adledger.plans.snapchat import SNAPCHAT_DAILY_SQL

    return _INPUTS_SQL + f"""
, snap AS ({SNAPCHAT_DAILY_SQL}),
u AS (
  SELECT 'google' AS network, stats_day, campaign_id, impressions, clicks, cost FROM cost
  UNION ALL SELECT 'facebook', stats_day, campaign_id, impressions, action_link_click, spend FROM fb
  UNION ALL SELECT 'snapchat', day, campaign_id, paid_impressions, swipe_ups, spend FROM snap
)
SELECT network, stats_day, campaign_id, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(cost) AS DECIMAL(19,6)) AS cost
FROM u GROUP BY ALL
"""


REPORT_DELIVERY_SQL = _delivery_sql()

INSTALL_DISCREPANCY_SQL = _SPEND_SQL + """
, rep AS (
  SELECT 'google' AS network, stats_day, campaign_id AS key_id, max(conversions) AS reported FROM cost GROUP BY ALL
  UNION ALL
  SELECT 'facebook', stats_day, ad_id, sum(action_mobile_app_install) FROM fb GROUP BY ALL
), d AS (
  SELECT network, stats_day, count(*) AS keys, CAST(coalesce(sum(reported), 0) AS DECIMAL(19,2)) AS reported_installs,
         CAST(coalesce(sum(af_install), 0) AS BIGINT) AS tracker_installs
  FROM rep LEFT JOIN installs USING (network, stats_day, key_id) GROUP BY ALL
)
SELECT network, stats_day, keys, reported_installs, tracker_installs,
       CAST(tracker_installs - reported_installs AS DECIMAL(19,2)) AS difference,
       CASE WHEN reported_installs = 0 THEN NULL ELSE CAST(tracker_installs AS DOUBLE) / reported_installs END
         AS tracker_share
FROM d
"""
