"""Google Ads: account discovery, campaign cost and conversion loads.

Reports arrive per manager, account and day as framed CSV files (title,
header, totals).  The cost load takes the latest successful fetch of each
file, binds fields by header name, drops zero-impression rows, derives the
country from the campaign name, then applies two corrections before
writing: the platform from the account mapping and the conversions from the
whitelisted conversion report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import country_from_name, micros_to_currency, parse_report_date, strip_dashes, to_bigint, \
    to_decimal
from adledger.operators.accounts import account_entries, account_links, adjacency, hierarchy, listed_accounts, roots
from adledger.sources import load
from adledger.sources.report_files import data_lines, field, framing

COST_COLUMNS = [
    "stats_day", "mcc", "account_id", "account_name", "campaign_id", "campaign_name", "campaign_state", "budget",
    "impressions", "clicks", "cost", "country", "platform", "conversions",
]
CONVERSION_COLUMNS = [
    "stats_day", "mcc", "campaign_id", "campaign_name", "campaign_state", "account_name", "conversions",
    "conversion_name",
]


def reported_rows(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """All campaign rows of the current cost files, as reported."""
    return data_lines(lines, fetches, "cost").select(
        parse_report_date(field("Day")).alias("stats_day"),
        "mcc", "account_id",
        field("Account").alias("account_name"),
        field("Campaign ID").alias("campaign_id"),
        field("Campaign").alias("campaign_name"),
        field("Campaign state").alias("campaign_state"),
        to_bigint(field("Budget")).alias("budget"),
        to_bigint(field("Impressions")).alias("impressions"),
        to_bigint(field("Clicks")).alias("clicks"),
        micros_to_currency(to_bigint(field("Cost"))).alias("cost"),
    )


def cost_rows(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Campaign rows that were shown at all, with their country, before
    corrections."""
    shown = reported_rows(lines, fetches).where(F.coalesce(F.col("impressions") != 0, F.lit(True)))
    return shown.withColumn("country", country_from_name("campaign_name"))


def conversion_rows(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Conversion report rows; ``' --'`` reads NULL, names keep their case."""
    body = data_lines(lines, fetches, "conv")
    return body.select(
        parse_report_date(field("Day")).alias("stats_day"),
        "mcc", "account_id",
        field("Campaign ID").alias("campaign_id"),
        field("Campaign").alias("campaign_name"),
        field("Campaign state").alias("campaign_state"),
        field("Account").alias("account_name"),
        to_decimal(field("Conversions"), 19, 2).alias("conversions"),
        field("Conversion name").alias("conversion_name"),
    )


def account_platform(cost: DataFrame, accounts: DataFrame) -> DataFrame:
    """Platform correction: ``ios`` when the account maps to ios (any case),
    ``android`` for any other mapping including NULL, NULL when unmapped."""
    mapping = accounts.select(strip_dashes("account_id").alias("_acct"), F.col("platform").alias("_mapped"),
                              F.lit(True).alias("_known"))
    joined = cost.join(mapping, strip_dashes(cost.account_id) == mapping._acct, "left")
    platform = (
        F.when(F.col("_known").isNull(), F.lit(None).cast("string"))
        .when(F.lower(F.col("_mapped")) == "ios", F.lit("ios"))
        .otherwise(F.lit("android"))
    )
    return joined.withColumn("platform", platform).drop("_acct", "_mapped", "_known")


def whitelisted_conversions(conversions: DataFrame, types: DataFrame) -> DataFrame:
    """Sum of whitelisted (``is_cal = 1``) conversions per day and campaign;
    names match ignoring case.  The whitelist joins without a hint: Spark
    broadcasts it when its measured size is under the broadcast threshold
    and shuffles it otherwise."""
    allowed = types.where(F.col("is_cal") == 1).select(F.lower("conversion_name").alias("_name")).distinct()
    matched = conversions.join(allowed, F.lower(conversions.conversion_name) == allowed._name,
                               "left_semi")
    return matched.groupBy("stats_day", "campaign_id").agg(F.sum("conversions").alias("conversions"))


def corrected_cost(cost: DataFrame, conversions: DataFrame, accounts: DataFrame, types: DataFrame) -> DataFrame:
    """Cost rows with the account's platform and the whitelisted conversions
    of their day and campaign."""
    counted = whitelisted_conversions(conversions, types)
    return account_platform(cost, accounts).join(counted, ["stats_day", "campaign_id"], "left").select(
        *[F.col(c).cast("decimal(19,2)") if c == "conversions" else F.col(c) for c in COST_COLUMNS])


def google_cost(lines: DataFrame, fetches: DataFrame, accounts: DataFrame, types: DataFrame) -> DataFrame:
    """The Google cost rows of all current report files, corrected."""
    return corrected_cost(cost_rows(lines, fetches), conversion_rows(lines, fetches), accounts, types)


def budget_utilization(cost: DataFrame) -> DataFrame:
    """Share of the daily budget spent per campaign row."""
    budget = micros_to_currency("budget")
    util = F.when(budget.isNotNull() & F.col("cost").isNotNull() & (budget != 0),
                  F.col("cost").cast("double") / budget.cast("double"))
    return cost.select("stats_day", "mcc", "account_id", "campaign_id", budget.alias("budget"), "cost",
                       util.alias("utilization"))


def client_accounts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Listed accounts that are not manager accounts (ids compared without dashes)."""
    managers = accounts.where((F.col("network") == "google") & F.col("is_manager")).select(
        strip_dashes("account_id").alias("_mgr"))
    listed = listed_accounts(entries)
    return listed.join(managers, listed.account_id == managers._mgr, "left_anti")


def conversion_coverage(conversions: DataFrame, types: DataFrame) -> DataFrame:
    """Conversions per day and reported name with whether the name counts as
    an install (``is_cal = 1``, any case) and whether the lookup lists it at
    all, so new or renamed conversion actions show up before they silently
    drop out of the install count."""
    lookup = types.groupBy(F.lower("conversion_name").alias("_name")).agg(
        F.max(F.col("is_cal") == 1).alias("whitelisted"))
    per_name = conversions.groupBy("stats_day", "conversion_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("conversions").alias("conversions"))
    joined = per_name.join(lookup, F.lower(per_name.conversion_name) == lookup._name, "left")
    return joined.select(
        "stats_day", "conversion_name", "rows", F.col("conversions").cast("decimal(19,2)").alias("conversions"),
        F.col("_name").isNotNull().alias("listed"), F.coalesce("whitelisted", F.lit(False)).alias("whitelisted"))


# Jobs over a data folder ------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "gads_report_lines"), load(spark, data_dir, "report_fetches")


def google_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, fetches = _inputs(spark, data_dir)
    return google_cost(lines, fetches, load(spark, data_dir, "ad_accounts"), load(spark, data_dir, "conversion_types"))


def google_conversions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_rows(*_inputs(spark, data_dir)).select(*CONVERSION_COLUMNS)


def google_conversion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_coverage(conversion_rows(*_inputs(spark, data_dir)), load(spark, data_dir, "conversion_types"))


def google_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return framing(load(spark, data_dir, "gads_report_lines"))


def google_budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_utilization(google_cost_daily(spark, data_dir))


def google_account_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    from adledger.operators.accounts import dedupe_per_root
    return dedupe_per_root(account_entries(load(spark, data_dir, "gads_account_pages")))


def google_account_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency(account_links(load(spark, data_dir, "gads_account_pages")))


def google_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "gads_account_pages")
    return roots(listed_accounts(account_entries(pages)), account_links(pages))


def google_account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "gads_account_pages")
    return hierarchy(listed_accounts(account_entries(pages)), account_links(pages))


def google_client_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "gads_account_pages")
    return client_accounts(account_entries(pages), load(spark, data_dir, "ad_accounts"))


# Reference SQL (DuckDB) over the input tables as views.

_PATH = r"'^([^/]*)/mcc_(fix_)?([^/]+)/([^/]+?)(\.csv)?$'"

REPORT_BODY_SQL = f"""
WITH ok AS (SELECT fetch_id, fetched_at FROM report_fetches WHERE http_status = 200),
files AS (SELECT DISTINCT l.file_path, l.fetch_id, ok.fetched_at FROM gads_report_lines l JOIN ok USING (fetch_id)),
win AS (SELECT file_path, fetch_id FROM files
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, fetch_id DESC) = 1),
lines AS (SELECT l.* FROM gads_report_lines l JOIN win USING (file_path, fetch_id)),
meta AS (SELECT fetch_id, file_path, max(line_no) AS last_line,
                any_value(cells) FILTER (WHERE line_no = 2) AS header FROM lines GROUP BY ALL)
SELECT l.fetch_id, l.file_path, l.line_no, l.cells, m.header,
       CASE WHEN regexp_extract(l.file_path, {_PATH}, 2) = 'fix_' THEN 'conv' ELSE 'cost' END AS kind,
       replace(regexp_extract(l.file_path, {_PATH}, 3), '-', '') AS mcc,
       regexp_extract(l.file_path, {_PATH}, 4) AS account_id
FROM lines l JOIN meta m USING (fetch_id, file_path)
WHERE l.line_no > 2 AND l.line_no < m.last_line
"""


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _day(name: str) -> str:
    c = f"trim({_cell(name)})"
    return (f"CAST(coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%Y/%m/%d'), "
            f"try_strptime({c}, '%Y%m%d'), try_cast({c} AS TIMESTAMP)) AS DATE)")


CONVERSION_ROWS_SQL = f"""
WITH b AS ({REPORT_BODY_SQL})
SELECT {_day('Day')} AS stats_day, mcc, {_cell('Campaign ID')} AS campaign_id, {_cell('Campaign')} AS campaign_name,
       {_cell('Campaign state')} AS campaign_state, {_cell('Account')} AS account_name,
       try_cast(trim({_cell('Conversions')}) AS DECIMAL(19,2)) AS conversions,
       {_cell('Conversion name')} AS conversion_name
FROM b WHERE kind = 'conv'
"""

GOOGLE_COST_SQL = f"""
WITH b AS ({REPORT_BODY_SQL}),
c AS (
  SELECT {_day('Day')} AS stats_day, mcc, account_id, {_cell('Account')} AS account_name,
         {_cell('Campaign ID')} AS campaign_id, {_cell('Campaign')} AS campaign_name,
         {_cell('Campaign state')} AS campaign_state, try_cast(trim({_cell('Budget')}) AS BIGINT) AS budget,
         try_cast(trim({_cell('Impressions')}) AS BIGINT) AS impressions,
         try_cast(trim({_cell('Clicks')}) AS BIGINT) AS clicks,
         CAST(try_cast(trim({_cell('Cost')}) AS BIGINT) / 1000000 AS DECIMAL(19,6)) AS cost
  FROM b WHERE kind = 'cost'
), conv AS ({CONVERSION_ROWS_SQL}),
w AS (SELECT stats_day, campaign_id, sum(conversions) AS conversions FROM conv
      WHERE lower(conversion_name) IN (SELECT lower(conversion_name) FROM conversion_types WHERE is_cal = 1)
      GROUP BY ALL),
acct AS (SELECT replace(account_id, '-', '') AS acct, platform FROM ad_accounts)
SELECT c.stats_day, mcc, c.account_id, account_name, c.campaign_id, campaign_name, campaign_state, budget,
       impressions, clicks, cost, coalesce(string_split(campaign_name, '-')[3], 'UNKNOWN') AS country,
       CASE WHEN acct.acct IS NULL THEN NULL WHEN lower(acct.platform) = 'ios' THEN 'ios' ELSE 'android' END
         AS platform,
       CAST(w.conversions AS DECIMAL(19,2)) AS conversions
FROM c LEFT JOIN acct ON acct.acct = replace(c.account_id, '-', '')
LEFT JOIN w ON w.stats_day = c.stats_day AND w.campaign_id = c.campaign_id
WHERE impressions IS NULL OR impressions <> 0
"""

BUDGET_UTILIZATION_SQL = f"""
WITH c AS ({GOOGLE_COST_SQL})
SELECT stats_day, mcc, account_id, campaign_id, CAST(budget / 1000000 AS DECIMAL(19,6)) AS budget, cost,
       CASE WHEN budget IS NULL OR cost IS NULL OR budget = 0 THEN NULL
            ELSE CAST(cost AS DOUBLE) / (budget / 1000000.0) END AS utilization
FROM c
"""

REPORT_REJECTS_SQL = f"""
SELECT fetch_id, file_path,
       CASE WHEN regexp_extract(file_path, {_PATH}, 2) = 'fix_' THEN 'conv'
            WHEN regexp_matches(file_path, {_PATH}) THEN 'cost' END AS kind,
       count(*) AS total_lines,
       CAST(sum(CASE WHEN regexp_matches(trim(cells[1]), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                      AND try_strptime(trim(cells[1]), '%Y-%m-%d') IS NOT NULL THEN 0 ELSE 1 END) AS BIGINT)
         AS rejected_lines,
       count(*) - CAST(sum(CASE WHEN regexp_matches(trim(cells[1]), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                      AND try_strptime(trim(cells[1]), '%Y-%m-%d') IS NOT NULL THEN 0 ELSE 1 END) AS BIGINT)
         AS data_rows,
       sum(CASE WHEN regexp_matches(trim(cells[1]), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                 AND try_strptime(trim(cells[1]), '%Y-%m-%d') IS NOT NULL THEN 0 ELSE 1 END) = 3 AS framed_ok
FROM gads_report_lines GROUP BY fetch_id, file_path
"""

_ENTRIES_SQL = """
WITH e AS (
  SELECT replace(root_manager_id, '-', '') AS root_manager_id, page_no, page_id, u.pos,
         replace(u.entry.customerId, '-', '') AS account_id, u.entry.name AS name
  FROM gads_account_pages,
       LATERAL (SELECT unnest(entries) AS entry, unnest(generate_series(0, len(entries) - 1)) AS pos) u
)
"""

ACCOUNT_DEDUPE_SQL = _ENTRIES_SQL + """
SELECT root_manager_id, account_id, arg_max(name, [page_no, pos, page_id]) AS name, count(*) AS occurrences
FROM e GROUP BY ALL
"""

_LISTED_SQL = _ENTRIES_SQL + """
, listed AS (SELECT account_id, arg_max(name, [page_no, pos, page_id]) AS name FROM e GROUP BY ALL),
links AS (SELECT DISTINCT replace(l.managerCustomerId, '-', '') AS manager_id,
                 replace(l.clientCustomerId, '-', '') AS client_id
          FROM (SELECT unnest(links) AS l FROM gads_account_pages)
          WHERE l.managerCustomerId IS NOT NULL AND l.clientCustomerId IS NOT NULL)
"""

ACCOUNT_ROOTS_SQL = _LISTED_SQL + """
SELECT account_id, name FROM listed WHERE account_id NOT IN (SELECT client_id FROM links)
"""

CLIENT_ACCOUNTS_SQL = _LISTED_SQL + """
SELECT account_id, name FROM listed
WHERE account_id NOT IN (SELECT replace(account_id, '-', '') FROM ad_accounts WHERE network = 'google' AND is_manager)
"""

ACCOUNT_ADJACENCY_SQL = _LISTED_SQL + """
, ids AS (SELECT manager_id AS account_id FROM links UNION SELECT client_id FROM links)
SELECT account_id,
       coalesce((SELECT list_sort(list(DISTINCT client_id)) FROM links WHERE manager_id = ids.account_id), [])
         AS children,
       coalesce((SELECT list_sort(list(DISTINCT manager_id)) FROM links WHERE client_id = ids.account_id), [])
         AS parents
FROM ids
"""

ACCOUNT_HIERARCHY_SQL = _LISTED_SQL + """
, roots AS (SELECT account_id FROM listed WHERE account_id NOT IN (SELECT client_id FROM links)),
walk AS (
  WITH RECURSIVE w(root_id, account_id, depth, path) AS (
    SELECT account_id, account_id, 0, [account_id] FROM roots
    UNION ALL
    SELECT w.root_id, l.client_id, w.depth + 1, list_append(w.path, l.client_id)
    FROM w JOIN links l ON l.manager_id = w.account_id WHERE NOT list_contains(w.path, l.client_id)
  ) SELECT * FROM w
)
SELECT root_id, walk.account_id, listed.name, CAST(depth AS INTEGER) AS depth, path
FROM walk LEFT JOIN listed USING (account_id)
"""

CONVERSION_COVERAGE_SQL = f"""
WITH c AS ({CONVERSION_ROWS_SQL}),
lookup AS (SELECT lower(conversion_name) AS name, bool_or(is_cal = 1) AS whitelisted FROM conversion_types GROUP BY ALL),
p AS (SELECT stats_day, conversion_name, count(*) AS rows, sum(conversions) AS conversions FROM c GROUP BY ALL)
SELECT stats_day, conversion_name, rows, CAST(conversions AS DECIMAL(19,2)) AS conversions,
       lookup.name IS NOT NULL AS listed, coalesce(lookup.whitelisted, false) AS whitelisted
FROM p LEFT JOIN lookup ON lookup.name = lower(p.conversion_name)
"""
