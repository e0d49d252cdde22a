"""Facebook ad insights: the upserted ad x country x day table.

Insight records come per ad, country and day, with two optional lists of
``{action_type, value}`` actions.  Every key takes the record of the latest
fetch holding it, so re-fetched days overwrite earlier values while keys
missing from a later fetch keep their earlier row.  Records whose campaign
name has no ``_`` carry no platform token and are set aside, with their
spend, rather than loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import last_action_value, parse_iso_date, platform_from_name, to_bigint, to_decimal
from adledger.operators.latest import latest_by
from adledger.sources import load
from adledger.sources.fetches import successful

KEY = ["account_id", "adset_id", "ad_id", "stats_day", "country", "platform", "campaign_id"]
COLUMNS = [
    *KEY, "account_name", "adset_name", "ad_name", "campaign_name", "spend", "impressions",
    "action_video_view", "action_mobile_app_install", "action_link_click", "uniq_action_link_click",
]


def normalize_insights(records: DataFrame) -> DataFrame:
    """Flatten insight records to typed columns; the action lists pivot to
    four counts (the last entry of a type counts, absent is 0)."""
    return records.select(
        "fetch_id", "account_id", "adset_id", "ad_id",
        parse_iso_date("date_start").alias("stats_day"),
        "country", platform_from_name("campaign_name").alias("platform"), "campaign_id",
        "account_name", "adset_name", "ad_name", "campaign_name",
        to_decimal("spend", 19, 6).alias("spend"),
        to_bigint("impressions").alias("impressions"),
        last_action_value("actions", "video_view").alias("action_video_view"),
        last_action_value("actions", "mobile_app_install").alias("action_mobile_app_install"),
        last_action_value("actions", "link_click").alias("action_link_click"),
        last_action_value("unique_actions", "link_click").alias("uniq_action_link_click"),
    )


def has_named_campaign():
    return F.coalesce(F.col("campaign_name").contains("_"), F.lit(False))


def winning_records(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per key, the record of the latest successful fetch holding it.
    Exact duplicate records (page overlap) are the same record."""
    rows = normalize_insights(records).join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    return latest_by(rows, KEY, F.struct("fetched_at", "fetch_id"), [*COLUMNS, "fetched_at", "fetch_id"])


def named_winners(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per key, the latest record with a named campaign.  Records without one are
    set aside first, so they never replace or remove an earlier record."""
    return winning_records(records.where(has_named_campaign()), fetches)


def facebook_ads(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """The Facebook ads table as reports read it."""
    return named_winners(records, fetches).select(*COLUMNS)


def rejected_campaigns(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keys whose latest record, of whatever name, was set aside for a campaign
    name that is NULL or has no ``_``."""
    return winning_records(records, fetches).where(~has_named_campaign()).select(
        "account_id", "ad_id", "stats_day", "country", "campaign_id", "campaign_name", "spend", "impressions")


def ad_dimension(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Current ids and names of every ad, from its latest record (fetch time,
    fetch id, then the latest day; country breaks remaining ties)."""
    rows = records.select(
        "fetch_id", "ad_id", "account_id", "adset_id", "campaign_id", "account_name", "adset_name", "ad_name",
        "campaign_name", parse_iso_date("date_start").alias("stats_day"), "country",
    ).join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    order = F.struct("fetched_at", "fetch_id", "stats_day", "country")
    return latest_by(rows, ["ad_id"], order, [
        "account_id", "adset_id", "campaign_id", "account_name", "adset_name", "ad_name", "campaign_name"])


def active_accounts(accounts: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Facebook accounts whose validity overlaps ``[from_day, to_day]``, both
    ends inclusive; a missing start or end excludes the account."""
    return accounts.where(
        (F.col("network") == "facebook")
        & (F.col("start_date") <= F.lit(to_day))
        & (F.col("end_date") >= F.lit(from_day))
    ).select("account_id", "start_date", "end_date")


# Jobs over a data folder ------------------------------------------------------------

DEFAULT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 5, 29))


def facebook_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facebook_ads(load(spark, data_dir, "fb_insights"), load(spark, data_dir, "report_fetches"))


def facebook_rejected_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_campaigns(load(spark, data_dir, "fb_insights"), load(spark, data_dir, "report_fetches"))


def facebook_ad_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_dimension(load(spark, data_dir, "fb_insights"), load(spark, data_dir, "report_fetches"))


def active_facebook_accounts(spark: SparkSession, data_dir: str, from_day: dt.date = DEFAULT_RANGE[0],
                             to_day: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    return active_accounts(load(spark, data_dir, "ad_accounts"), from_day, to_day)


# Reference SQL (DuckDB) over the input tables as views.

NAMED = "coalesce(contains(campaign_name, '_'), false)"


def _winning_records(condition: str) -> str:
    return f"""
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
r AS (
  SELECT f.*, ok.fetched_at, CAST(try_strptime(date_start, '%Y-%m-%d') AS DATE) AS stats_day,
         CASE upper(string_split(campaign_name, '_')[2]) WHEN 'ANDR' THEN 'android' WHEN 'IOS' THEN 'ios'
              ELSE 'other' END AS platform
  FROM fb_insights f JOIN ok USING (fetch_id) WHERE {condition}
)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY account_id, adset_id, ad_id, stats_day, country, platform, campaign_id
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def _last(list_col: str, action: str) -> str:
    return (f"coalesce(try_cast(trim(list_filter({list_col}, lambda a: a.action_type = '{action}')[-1].value) "
            f"AS BIGINT), 0)")


FACEBOOK_DAILY_SQL = f"""
WITH w AS ({_winning_records(NAMED)})
SELECT account_id, adset_id, ad_id, stats_day, country, platform, campaign_id, account_name, adset_name, ad_name,
       campaign_name, try_cast(trim(spend) AS DECIMAL(19,6)) AS spend,
       try_cast(trim(impressions) AS BIGINT) AS impressions,
       {_last('actions', 'video_view')} AS action_video_view,
       {_last('actions', 'mobile_app_install')} AS action_mobile_app_install,
       {_last('actions', 'link_click')} AS action_link_click,
       {_last('unique_actions', 'link_click')} AS uniq_action_link_click
FROM w
"""

REJECTED_CAMPAIGNS_SQL = f"""
WITH w AS ({_winning_records("true")})
SELECT account_id, ad_id, stats_day, country, campaign_id, campaign_name,
       try_cast(trim(spend) AS DECIMAL(19,6)) AS spend, try_cast(trim(impressions) AS BIGINT) AS impressions
FROM w WHERE NOT {NAMED}
"""

AD_DIMENSION_SQL = """
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
r AS (SELECT f.*, ok.fetched_at, CAST(try_strptime(date_start, '%Y-%m-%d') AS DATE) AS stats_day
      FROM fb_insights f JOIN ok USING (fetch_id))
SELECT ad_id, account_id, adset_id, campaign_id, account_name, adset_name, ad_name, campaign_name FROM r
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, fetch_id DESC, stats_day DESC,
                                                       country DESC) = 1
"""

ACTIVE_ACCOUNTS_SQL = """
SELECT account_id, start_date, end_date FROM ad_accounts
WHERE network = 'facebook' AND start_date <= DATE '2024-05-29' AND end_date >= DATE '2024-03-01'
"""
