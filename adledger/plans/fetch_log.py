"""The fetch log: current truth per scope, fetch health, restart planning,
raw landing counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import strip_dashes, utc_date
from adledger.operators.windows import check_range, uncovered_ranges
from adledger.sources import load
from adledger.sources.fetches import SCOPE_COLUMNS, is_successful, latest_per_scope, successful

# Report tables landed per fetch, and the fetch sources that fill them.
REPORT_TABLES = {
    "af_ad_report": ["af_ads"],
    "af_retention_report": ["af_retention"],
    "gads_report_lines": ["gads_cost", "gads_conv"],
    "fb_insights": ["fb_insights"],
    "snap_campaigns": ["snap_campaigns"],
    "snap_stats": ["snap_stats"],
}
FRAMED_SOURCES = ("gads_cost", "gads_conv")
FRAME_LINES = 3
RETENTION_WINDOW_DAYS = 10


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Per source and UTC fetch day: requests, failures, empty successes,
    restatements (a successful fetch of a scope that already had one) and
    rows landed by successful fetches.

    The first successful fetch of each scope is a partial aggregate; joining
    it back on the unique fetch id marks every later success as a
    restatement, so a scope fetched very often never gathers in one task."""
    ok = is_successful()
    firsts = (
        fetches.where(ok).groupBy(*SCOPE_COLUMNS)
        .agg(F.min(F.struct("fetched_at", "fetch_id")).alias("f"))
        .select(F.col("f.fetch_id").alias("fetch_id"), F.lit(True).alias("_first"))
    )
    marked = fetches.join(firsts, "fetch_id", "left")
    return marked.groupBy("source", utc_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(ok & (F.col("row_count") == 0), 1)).alias("empty"),
        F.count(F.when(ok & F.col("_first").isNull(), 1)).alias("restated"),
        F.coalesce(F.sum(F.when(ok, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows"),
    )


def failure_recovery(fetches: DataFrame) -> DataFrame:
    """One row per report scope that ever failed: failed fetches, their
    distinct HTTP statuses, the first failure, the first successful fetch
    after it (NULL while the scope is still failing) and the hours between.

    Failures and successes are partial aggregates per scope; the one-row-
    per-scope failure summary meets the successes in a null-safe join on
    the scope, so a scope fetched very often never gathers in one task."""
    ok = is_successful()
    failed = fetches.where(~ok).groupBy(*SCOPE_COLUMNS).agg(
        F.count(F.lit(1)).alias("failures"),
        F.sort_array(F.collect_set("http_status")).alias("status_codes"),
        F.min("fetched_at").alias("first_failed_at"))
    succ = fetches.where(ok).select(*[F.col(c).alias(f"_s_{c}") for c in SCOPE_COLUMNS],
                                    F.col("fetched_at").alias("_ok_at"))
    same_scope = [failed[c].eqNullSafe(succ[f"_s_{c}"]) for c in SCOPE_COLUMNS]
    later = succ["_ok_at"] > failed["first_failed_at"]
    joined = failed.join(succ, [*same_scope, later], "left")
    out = joined.groupBy(*[failed[c] for c in SCOPE_COLUMNS], "failures", "status_codes", "first_failed_at").agg(
        F.min("_ok_at").alias("recovered_at"))
    hours = (F.unix_micros("recovered_at") - F.unix_micros("first_failed_at")) / F.lit(3_600_000_000)
    return out.select(*SCOPE_COLUMNS, "failures", "status_codes", "first_failed_at", "recovered_at",
                      hours.alias("hours_to_recover"))


def planned_requests(spark: SparkSession, fetches: DataFrame, accounts: DataFrame, from_day: dt.date,
                     to_day: dt.date) -> DataFrame:
    """Every request a run over ``[from_day, to_day]`` makes: a Facebook
    insights request per active account and day, a Google cost and a
    conversion request per client account and day, and tracker retention
    requests per app and platform in disjoint 10-day windows."""
    check_range(from_day, to_day)
    days = F.explode(F.sequence(F.lit(from_day), F.lit(to_day)))
    null = F.lit(None).cast("string")
    fb = accounts.where(
        (F.col("network") == "facebook") & (F.col("start_date") <= F.lit(to_day))
        & (F.col("end_date") >= F.lit(from_day))
    ).select(F.lit("fb_insights").alias("source"), null.alias("app_id"), null.alias("platform"), "account_id",
             days.alias("from_day")).withColumn("to_day", F.col("from_day"))
    google = accounts.where((F.col("network") == "google") & ~F.col("is_manager")).select(
        F.explode(F.array(F.lit("gads_cost"), F.lit("gads_conv"))).alias("source"), null.alias("app_id"),
        null.alias("platform"), "account_id", days.alias("from_day")).withColumn("to_day", F.col("from_day"))
    starts = F.explode(F.sequence(F.lit(from_day), F.lit(to_day), F.expr(f"INTERVAL {RETENTION_WINDOW_DAYS} DAYS")))
    apps = fetches.where(F.col("app_id").isNotNull() & F.col("platform").isNotNull()).select(
        "app_id", "platform").distinct()
    retention = apps.select(F.lit("af_retention").alias("source"), "app_id", "platform",
                            null.alias("account_id"), starts.alias("from_day")).withColumn(
        "to_day", F.least(F.date_add("from_day", RETENTION_WINDOW_DAYS - 1), F.lit(to_day)))
    return fb.unionByName(google).unionByName(retention)


def pending_requests(spark: SparkSession, fetches: DataFrame, accounts: DataFrame, from_day: dt.date,
                     to_day: dt.date, force: bool = False) -> DataFrame:
    """Planned requests without a successful fetch of the same source,
    account (or app and platform) and exact day range; all of them with
    ``force``.  Account ids compare without dashes."""
    planned = planned_requests(spark, fetches, accounts, from_day, to_day)
    if force:
        return planned
    done = fetches.where(is_successful()).select(
        "source", F.col("app_id").alias("d_app"), F.col("platform").alias("d_platform"),
        strip_dashes("account_id").alias("d_account"), F.col("from_day").alias("d_from"),
        F.col("to_day").alias("d_to")).distinct()
    cond = (
        (planned.source == done.source)
        & planned.app_id.eqNullSafe(done.d_app)
        & planned.platform.eqNullSafe(done.d_platform)
        & strip_dashes(planned.account_id).eqNullSafe(done.d_account)
        & (planned.from_day == done.d_from)
        & (planned.to_day == done.d_to)
    )
    return planned.join(done, cond, "left_anti")


def landed_counts(spark: SparkSession, fetches: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per successful fetch across the report tables (each copy
    of a repeated row counts); framed Google files count lines minus the
    title, header and totals lines."""
    counts = None
    for df in tables.values():
        c = df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n"))
        counts = c if counts is None else counts.unionByName(c)
    ok = fetches.where(is_successful()).select("fetch_id", "source", utc_date("fetched_at").alias("fetch_day"))
    out = ok.join(counts, "fetch_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    landed = F.when(F.col("source").isin(*FRAMED_SOURCES), F.greatest(n - F.lit(FRAME_LINES), F.lit(0))).otherwise(n)
    return out.select("source", "fetch_day", "fetch_id", landed.cast("bigint").alias("landed_rows"))


def fetch_gaps(accounts: DataFrame, fetches: DataFrame, through_day: dt.date) -> DataFrame:
    """Stretches of each Facebook account's validity, up to ``through_day``,
    that no successful insights request ever asked for.

    A request that brought no rows still covers its days.  An account without
    a start or end date has no validity to cover."""
    validity = accounts.where((F.col("network") == "facebook") & F.col("end_date").isNotNull()).select(
        "account_id", F.col("start_date").alias("from_day"), F.least("end_date", F.lit(through_day)).alias("to_day"))
    gaps = uncovered_ranges(validity, successful(fetches, "fb_insights"), "account_id")
    return gaps.withColumn("days", F.datediff("gap_to", "gap_from") + 1)


# Jobs over a data folder ------------------------------------------------------------

DEFAULT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 5, 29))


def latest_fetch_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_scope(load(spark, data_dir, "report_fetches"))


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_health(load(spark, data_dir, "report_fetches"))


def fetch_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_recovery(load(spark, data_dir, "report_fetches"))


def pending_report_requests(spark: SparkSession, data_dir: str, from_day: dt.date = DEFAULT_RANGE[0],
                            to_day: dt.date = DEFAULT_RANGE[1], force: bool = False) -> DataFrame:
    return pending_requests(spark, load(spark, data_dir, "report_fetches"), load(spark, data_dir, "ad_accounts"),
                            from_day, to_day, force)


def raw_report_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: load(spark, data_dir, name) for name in REPORT_TABLES}
    return landed_counts(spark, load(spark, data_dir, "report_fetches"), tables)


def report_fetch_gaps(spark: SparkSession, data_dir: str, through_day: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    return fetch_gaps(load(spark, data_dir, "ad_accounts"), load(spark, data_dir, "report_fetches"), through_day)


# Reference SQL (DuckDB) over the input tables as views.

FETCH_GAPS_SQL = """
WITH days AS (
  SELECT account_id, CAST(unnest(generate_series(start_date, least(end_date, DATE '2024-05-29'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM ad_accounts WHERE network = 'facebook' AND end_date IS NOT NULL
), missing AS (
  SELECT account_id, day, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS stretch
  FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM report_fetches f WHERE f.source = 'fb_insights' AND f.http_status = 200 AND f.account_id = d.account_id
                                     AND d.day BETWEEN f.from_day AND f.to_day)
)
SELECT account_id, min(day) AS gap_from, max(day) AS gap_to, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY account_id, stretch
"""

LATEST_PER_SCOPE_SQL = """
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY source, app_id, platform, account_id, campaign_id, from_day, to_day)
              AS n_fetches
  FROM report_fetches
)
SELECT source, app_id, platform, account_id, campaign_id, from_day, to_day, fetch_id, fetched_at, row_count,
       n_fetches
FROM s WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY source, app_id, platform, account_id, campaign_id, from_day, to_day
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

FETCH_HEALTH_SQL = """
WITH m AS (
  SELECT *, coalesce(sum(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) OVER (
              PARTITION BY source, app_id, platform, account_id, campaign_id, from_day, to_day
              ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_ok
  FROM report_fetches
)
SELECT source, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND row_count = 0) AS empty,
       count(*) FILTER (WHERE http_status = 200 AND prior_ok > 0) AS restated,
       CAST(coalesce(sum(row_count) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS rows
FROM m GROUP BY ALL
"""

LANDED_COUNTS_SQL = """
WITH c AS (
  SELECT fetch_id, count(*) AS n FROM af_ad_report GROUP BY ALL
  UNION ALL SELECT fetch_id, count(*) FROM af_retention_report GROUP BY ALL
  UNION ALL SELECT fetch_id, count(*) FROM gads_report_lines GROUP BY ALL
  UNION ALL SELECT fetch_id, count(*) FROM fb_insights GROUP BY ALL
  UNION ALL SELECT fetch_id, count(*) FROM snap_campaigns GROUP BY ALL
  UNION ALL SELECT fetch_id, count(*) FROM snap_stats GROUP BY ALL
)
SELECT f.source, CAST(f.fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, f.fetch_id,
       CAST(CASE WHEN f.source IN ('gads_cost', 'gads_conv') THEN greatest(coalesce(c.n, 0) - 3, 0)
                 ELSE coalesce(c.n, 0) END AS BIGINT) AS landed_rows
FROM report_fetches f LEFT JOIN c USING (fetch_id) WHERE f.http_status = 200
"""

PENDING_REQUESTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-05-29', INTERVAL 1 DAY)) AS DATE) AS d),
starts AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-05-29', INTERVAL 10 DAY)) AS DATE) AS d),
planned AS (
  SELECT 'fb_insights' AS source, CAST(NULL AS VARCHAR) AS app_id, CAST(NULL AS VARCHAR) AS platform, account_id,
         d AS from_day, d AS to_day
  FROM ad_accounts, days
  WHERE network = 'facebook' AND start_date <= DATE '2024-05-29' AND end_date >= DATE '2024-03-01'
  UNION ALL
  SELECT s, NULL, NULL, account_id, d, d FROM ad_accounts, days, (VALUES ('gads_cost'), ('gads_conv')) v(s)
  WHERE network = 'google' AND NOT is_manager
  UNION ALL
  SELECT 'af_retention', app_id, platform, NULL, d, least(d + 9, DATE '2024-05-29')
  FROM (SELECT DISTINCT app_id, platform FROM report_fetches WHERE app_id IS NOT NULL AND platform IS NOT NULL), starts
),
done AS (SELECT DISTINCT source, app_id, platform, replace(account_id, '-', '') AS account_id, from_day, to_day
         FROM report_fetches WHERE http_status = 200)
SELECT * FROM planned p WHERE NOT EXISTS (
  SELECT 1 FROM done WHERE done.source = p.source AND done.app_id IS NOT DISTINCT FROM p.app_id
    AND done.platform IS NOT DISTINCT FROM p.platform
    AND done.account_id IS NOT DISTINCT FROM replace(p.account_id, '-', '')
    AND done.from_day = p.from_day AND done.to_day = p.to_day)
"""

_NULL_SAFE_SCOPE = " AND ".join(f"s.{c} IS NOT DISTINCT FROM x.{c}" for c in SCOPE_COLUMNS)

FAILURE_RECOVERY_SQL = f"""
WITH x AS (
  SELECT source, app_id, platform, account_id, campaign_id, from_day, to_day, count(*) AS failures,
         list_sort(list(DISTINCT http_status)) AS status_codes, min(fetched_at) AS first_failed_at
  FROM report_fetches WHERE http_status <> 200 GROUP BY ALL
), r AS (
  SELECT x.*, (SELECT min(s.fetched_at) FROM report_fetches s
               WHERE s.http_status = 200 AND {_NULL_SAFE_SCOPE} AND s.fetched_at > x.first_failed_at) AS recovered_at
  FROM x
)
SELECT *, (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 3600000000.0 AS hours_to_recover FROM r
"""
