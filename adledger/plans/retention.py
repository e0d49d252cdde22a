"""Tracker retention reports: stored detail, install subtotals, rates, backfill.

Retention reports are requested per app and platform in day windows and are
re-requested every few days while the cohorts mature (day-7, day-14 and
day-30 counts stay 0 until that many days have passed).  For every app,
platform and install day the stored rows come from the latest successful
fetch covering the day; an empty latest fetch clears the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import parse_iso_date
from adledger.operators.subtotals import subtotals_with_detail
from adledger.operators.windows import day_windows
from adledger.sources import load
from adledger.sources.fetches import day_winners, successful

SOURCE = "af_retention"
SCOPE = ["app_id", "platform"]
DIMENSIONS = ["country", "platform", "media_source"]
MEASURES = [
    "installs", "complete_reg_uniq_user", "complete_reg_event_counter",
    "retention_day_1", "retention_day_7", "retention_day_14", "retention_day_30",
]
STORED_COLUMNS = [
    "stats_day", "app_id", "platform", "media_source", "partner", "campaign_name", "country", *MEASURES,
    "fetch_id", "row_no",
]


def retention_rows(report: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored retention detail: rows of each day's winning fetch."""
    ok = successful(fetches, SOURCE).select("fetch_id", *SCOPE, "fetched_at", "from_day", "to_day")
    winners = day_winners(ok, SCOPE)
    rows = report.select(
        "fetch_id", "row_no",
        parse_iso_date("install_time").alias("stats_day"),
        "media_source", "partner", F.col("campaign").alias("campaign_name"), F.col("geo").alias("country"),
        F.col("installs"), F.col("uu_complete_registration").alias("complete_reg_uniq_user"),
        F.col("ec_complete_registration").alias("complete_reg_event_counter"),
        "retention_day_1", "retention_day_7", "retention_day_14", "retention_day_30",
    )
    return rows.join(winners, ["fetch_id", "stats_day"]).select(*STORED_COLUMNS)


def retention_with_subtotals(detail: DataFrame) -> DataFrame:
    """Detail rows (grouping_id 0) plus, per day, install subtotals over the
    seven proper subsets of (country, platform, media_source).

    Subtotals are taken over rows whose three dimensions are set and none is
    ``all`` (any case), so a stored subtotal is never summed again.  A
    rolled-up dimension reads ``all``; grouping_id has bit 4 for country, 2
    for platform and 1 for media source."""
    return subtotals_with_detail(
        detail, day="stats_day", dimensions=DIMENSIONS, measure="installs",
        label="all", order=[
            "stats_day", "country", "platform", "media_source", "grouping_id", "installs", "partner",
            "campaign_name", "app_id", "complete_reg_uniq_user", "complete_reg_event_counter",
            "retention_day_1", "retention_day_7", "retention_day_14", "retention_day_30", "fetch_id", "row_no",
        ],
    )


def rates(detail: DataFrame, as_of: dt.date) -> DataFrame:
    """Day-n retention rates per media source and platform.

    Only install days at least n days before ``as_of`` count toward rate n,
    numerator and denominator alike, so young cohorts do not dilute it."""
    aggs = [F.sum("installs").alias("installs")]
    for n in (1, 7, 14, 30):
        mature = F.col("stats_day") <= F.date_sub(F.lit(as_of), n)
        num = F.sum(F.when(mature, F.col(f"retention_day_{n}")))
        den = F.sum(F.when(mature, F.col("installs")))
        aggs.append(F.when(den != 0, num.cast("double") / den.cast("double")).alias(f"rate_{n}"))
    return detail.groupBy("media_source", "platform").agg(*aggs)


def cohort_backfill(report: DataFrame, fetches: DataFrame, as_of: dt.date, lookback_days: int = 30,
                    window_days: int = 10) -> DataFrame:
    """The retention detail as a trailing reload on ``as_of`` would store it.

    The reload covers ``[as_of - lookback_days, as_of - 1]`` cut into disjoint
    windows of ``window_days``; only fetches made before the end of
    ``as_of`` are known to it."""
    start, end = as_of - dt.timedelta(days=lookback_days), as_of - dt.timedelta(days=1)
    windows = day_windows(report.sparkSession, start, end, window_days)
    cutoff = F.make_timestamp(F.lit(as_of.year), F.lit(as_of.month), F.lit(as_of.day), F.lit(0), F.lit(0),
                              F.lit(0), F.lit("UTC")) + F.expr("INTERVAL 1 DAY")
    known = fetches.where(F.col("fetched_at") < cutoff)
    rows = retention_rows(report, known)
    in_windows = rows.join(
        F.broadcast(windows), (rows.stats_day >= windows.from_day) & (rows.stats_day <= windows.to_day), "left_semi")
    return in_windows.select(
        "stats_day", "app_id", "platform", "media_source", "country", "installs",
        "retention_day_1", "retention_day_7", "retention_day_30", "fetch_id", "row_no",
    )


# Jobs over a data folder ------------------------------------------------------------

DEFAULT_AS_OF = dt.date(2024, 5, 29)


def load_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_rows(load(spark, data_dir, "af_retention_report"), load(spark, data_dir, "report_fetches"))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_with_subtotals(load_retention(spark, data_dir))


def retention_rates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return rates(load_retention(spark, data_dir), as_of)


def retention_cohort_backfill(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return cohort_backfill(load(spark, data_dir, "af_retention_report"), load(spark, data_dir, "report_fetches"), as_of)


# Reference SQL (DuckDB) over the input tables as views.

RETENTION_ROWS_SQL = """
WITH ok AS (
  SELECT fetch_id, app_id, platform, fetched_at, from_day, to_day FROM report_fetches
  WHERE source = 'af_retention' AND http_status = 200
), cov AS (
  SELECT app_id, platform, CAST(unnest(generate_series(from_day, to_day, INTERVAL 1 DAY)) AS DATE) AS stats_day,
         fetch_id, fetched_at FROM ok
), win AS (
  SELECT app_id, platform, stats_day, fetch_id FROM cov
  QUALIFY row_number() OVER (PARTITION BY app_id, platform, stats_day ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT CAST(try_strptime(install_time, '%Y-%m-%d') AS DATE) AS stats_day, win.app_id, win.platform, media_source,
       partner, campaign AS campaign_name, geo AS country, installs,
       uu_complete_registration AS complete_reg_uniq_user, ec_complete_registration AS complete_reg_event_counter,
       retention_day_1, retention_day_7, retention_day_14, retention_day_30, r.fetch_id, row_no
FROM af_retention_report r
JOIN win ON win.fetch_id = r.fetch_id AND win.stats_day = CAST(try_strptime(r.install_time, '%Y-%m-%d') AS DATE)
"""

RETENTION_RATES_SQL = f"""
WITH d AS ({RETENTION_ROWS_SQL})
SELECT media_source, platform, CAST(sum(installs) AS BIGINT) AS installs,
  CAST(sum(retention_day_1) FILTER (WHERE stats_day <= DATE '2024-05-29' - 1) AS DOUBLE)
    / nullif(sum(installs) FILTER (WHERE stats_day <= DATE '2024-05-29' - 1), 0) AS rate_1,
  CAST(sum(retention_day_7) FILTER (WHERE stats_day <= DATE '2024-05-29' - 7) AS DOUBLE)
    / nullif(sum(installs) FILTER (WHERE stats_day <= DATE '2024-05-29' - 7), 0) AS rate_7,
  CAST(sum(retention_day_14) FILTER (WHERE stats_day <= DATE '2024-05-29' - 14) AS DOUBLE)
    / nullif(sum(installs) FILTER (WHERE stats_day <= DATE '2024-05-29' - 14), 0) AS rate_14,
  CAST(sum(retention_day_30) FILTER (WHERE stats_day <= DATE '2024-05-29' - 30) AS DOUBLE)
    / nullif(sum(installs) FILTER (WHERE stats_day <= DATE '2024-05-29' - 30), 0) AS rate_30
FROM d GROUP BY ALL
"""

RETENTION_SUMMARY_SQL = f"""
WITH d AS ({RETENTION_ROWS_SQL}),
e AS (SELECT * FROM d WHERE country IS NOT NULL AND platform IS NOT NULL AND media_source IS NOT NULL
      AND lower(country) <> 'all' AND lower(platform) <> 'all' AND lower(media_source) <> 'all'),
s AS (
  SELECT stats_day, country, platform, media_source, CAST(sum(installs) AS BIGINT) AS installs,
         CAST(grouping(country, platform, media_source) AS INTEGER) AS grouping_id
  FROM e GROUP BY GROUPING SETS ((stats_day, country, platform), (stats_day, country, media_source),
    (stats_day, platform, media_source), (stats_day, country), (stats_day, platform), (stats_day, media_source),
    (stats_day))
)
SELECT stats_day, country, platform, media_source, 0 AS grouping_id, installs, partner, campaign_name, app_id,
       complete_reg_uniq_user, complete_reg_event_counter, retention_day_1, retention_day_7, retention_day_14,
       retention_day_30, fetch_id, row_no FROM d
UNION ALL
SELECT stats_day, CASE WHEN grouping_id & 4 <> 0 THEN 'all' ELSE country END,
       CASE WHEN grouping_id & 2 <> 0 THEN 'all' ELSE platform END,
       CASE WHEN grouping_id & 1 <> 0 THEN 'all' ELSE media_source END,
       grouping_id, installs, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM s
"""

COHORT_BACKFILL_SQL = RETENTION_ROWS_SQL.replace(
    "WHERE source = 'af_retention' AND http_status = 200",
    "WHERE source = 'af_retention' AND http_status = 200 AND fetched_at < TIMESTAMPTZ '2024-05-30 00:00:00+00'",
)
COHORT_BACKFILL_SQL = f"""
WITH d AS ({COHORT_BACKFILL_SQL})
SELECT stats_day, app_id, platform, media_source, country, installs, retention_day_1, retention_day_7,
       retention_day_30, fetch_id, row_no
FROM d WHERE stats_day BETWEEN DATE '2024-04-29' AND DATE '2024-05-28'
"""
