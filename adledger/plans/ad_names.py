"""History of Facebook ads' names.

The ads table keeps an ad's latest names only.  This job keeps all of them as
validity intervals, built from what successive fetches delivered, so that
spend can be read under the names that were valid on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import parse_iso_date, utc_date
from adledger.plans.facebook import FACEBOOK_DAILY_SQL, facebook_ads
from adledger.sources import load
from adledger.sources.fetches import successful

NAMES = ["account_name", "campaign_name", "adset_name", "ad_name"]


def name_intervals(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per ad and longest stretch of days with the same four names:
    ``ad_id``, ``valid_from``, ``valid_to`` (null: still valid) and the names.

    A name holds from the UTC day of the fetch that delivered it until another
    one is delivered; a fetch without a name changes nothing.  Days before the first
    fetch take the first name.  An ad's intervals neither overlap nor leave gaps.
    Records are first reduced to one row per ad and fetch day, so an ad's window is as long as the calendar.
    """
    rows = records.select("fetch_id", "ad_id", "date_start", *NAMES).join(
        successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    latest = [F.max(F.when(F.col(name).isNotNull(), F.struct("fetched_at", "fetch_id", "date_start", name)))[name].alias(name)
              for name in NAMES]
    daily = rows.groupBy("ad_id", utc_date("fetched_at").alias("day")).agg(
        *latest, F.min(parse_iso_date("date_start")).alias("first_start"))

    by_day = Window.partitionBy("ad_id").orderBy("day")
    before, after = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(0, Window.unboundedFollowing)
    known = daily.select(
        "ad_id", "day", F.min("first_start").over(Window.partitionBy("ad_id")).alias("first_start"),
        F.struct(*[F.coalesce(F.last(name, ignorenulls=True).over(before), F.first(name, ignorenulls=True).over(after)).alias(name)
                   for name in NAMES]).alias("names"))
    changes = known.withColumn("previous", F.lag("names").over(by_day)).where(
        F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("names")))
    start = F.when(F.col("previous").isNull(), F.least("day", "first_start")).otherwise(F.col("day"))
    return changes.select("ad_id", start.alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"), "names.*")


def with_names(daily: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join: each row of ``daily`` (``ad_id``, ``stats_day``, ...) with
    the interval valid on its day.  Rows meet on the ad, then on the day."""
    valid = (F.col("stats_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("stats_day") <= F.col("valid_to")))
    named = daily.alias("d").join(intervals.alias("i"), (F.col("d.ad_id") == F.col("i.ad_id")) & valid)
    return named.select("d.*", *[F.col(f"i.{c}") for c in intervals.columns if c != "ad_id"])


def name_history(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every name interval with the spend of its days."""
    intervals = name_intervals(records, fetches)
    daily = facebook_ads(records, fetches).groupBy("ad_id", "stats_day").agg(F.sum("spend").alias("spend"))
    spent = with_names(daily, intervals).groupBy("ad_id", "valid_from").agg(F.sum("spend").alias("spend"))
    return intervals.join(spent, ["ad_id", "valid_from"], "left").select(
        "ad_id", "valid_from", "valid_to", *NAMES, F.coalesce("spend", F.lit(0)).cast("decimal(19,6)").alias("spend"))


def facebook_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_history(load(spark, data_dir, "fb_insights"), load(spark, data_dir, "report_fetches"))


# Reference SQL (DuckDB) over the input tables as views: names looked up for every single day.

def _valid_name(name: str) -> str:
    delivered = f"FROM r WHERE r.ad_id = d.ad_id AND r.{name} IS NOT NULL"
    newest = f"arg_max({name}, (fetched_at, fetch_id, date_start, {name}))"
    return (f"coalesce((SELECT {newest} {delivered} AND r.fetch_day <= d.day), "
            f"(SELECT {newest} {delivered} AND r.fetch_day = (SELECT min(fetch_day) {delivered}))) AS {name}")


NAME_HISTORY_SQL = f"""
WITH r AS (
  SELECT f.*, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, try_cast(date_start AS DATE) AS start_day
  FROM fb_insights f JOIN report_fetches USING (fetch_id) WHERE http_status = 200
), last_day AS (SELECT greatest(max(fetch_day), max(start_day)) AS day FROM r),
span AS (SELECT ad_id, least(min(fetch_day), min(start_day)) AS first_day FROM r GROUP BY ALL),
days AS (SELECT ad_id, CAST(unnest(generate_series(first_day, last_day.day, INTERVAL 1 DAY)) AS DATE) AS day FROM span, last_day),
named AS (SELECT ad_id, day, {", ".join(map(_valid_name, NAMES))} FROM days d),
marked AS (
  SELECT *, ({", ".join(NAMES)}) IS DISTINCT FROM lag(({", ".join(NAMES)})) OVER a OR row_number() OVER a = 1 AS changed
  FROM named WINDOW a AS (PARTITION BY ad_id ORDER BY day)
), numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY ad_id ORDER BY day) AS stretch FROM marked),
daily AS ({FACEBOOK_DAILY_SQL}),
spent AS (SELECT ad_id, stats_day AS day, sum(spend) AS spend FROM daily GROUP BY ALL)
SELECT ad_id, min(day) AS valid_from,
       CASE WHEN stretch < max(stretch) OVER (PARTITION BY ad_id) THEN max(day) END AS valid_to,
       {", ".join(f"any_value({name}) AS {name}" for name in NAMES)}, CAST(coalesce(sum(spend), 0) AS DECIMAL(19,6)) AS spend
FROM numbered LEFT JOIN spent USING (ad_id, day) GROUP BY ad_id, stretch
"""
