"""Google spend per manager account with everything below it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import strip_dashes
from adledger.operators.accounts import account_entries, account_links, below_managers, listed_accounts
from adledger.plans.google import COST_COLUMNS, GOOGLE_COST_SQL, google_cost_daily
from adledger.sources import load

DEFAULT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 5, 29))


def spend_below(entries: DataFrame, links: DataFrame, cost: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Per manager, the accounts below it at any depth and the cost of all of
    them and its own in the inclusive day range.

    An account reached over several paths, or reported by several managers, counts once."""
    in_range = cost.where(F.col("stats_day").between(F.lit(from_day), F.lit(to_day)))
    reported = in_range.select(*[c for c in COST_COLUMNS if c != "mcc"]).distinct()
    spent = reported.groupBy(strip_dashes("account_id").alias("account_id")).agg(F.sum("cost").alias("cost"))

    below = below_managers(links)
    own = links.select("manager_id", F.col("manager_id").alias("account_id")).distinct()
    covered = below.unionByName(own).join(spent, "account_id", "left")
    totals = covered.groupBy("manager_id").agg(
        F.count(F.when(F.col("account_id") != F.col("manager_id"), 1)).alias("accounts_below"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(19,6)").alias("cost"))
    names = listed_accounts(entries).select(F.col("account_id").alias("manager_id"), "name")
    return totals.join(names, "manager_id", "left").select("manager_id", "name", "accounts_below", "cost")


def google_manager_spend(spark: SparkSession, data_dir: str, from_day: dt.date = DEFAULT_RANGE[0],
                         to_day: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    pages = load(spark, data_dir, "gads_account_pages")
    return spend_below(account_entries(pages), account_links(pages), google_cost_daily(spark, data_dir), from_day, to_day)


# Reference SQL (DuckDB) over the input tables as views.

MANAGER_SPEND_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT replace(l.managerCustomerId, '-', '') AS manager_id, replace(l.clientCustomerId, '-', '') AS account_id
  FROM (SELECT unnest(links) AS l FROM gads_account_pages)
  WHERE l.managerCustomerId IS NOT NULL AND l.clientCustomerId IS NOT NULL
), covered AS (
  SELECT manager_id, manager_id AS account_id FROM links
  UNION
  SELECT c.manager_id, l.account_id FROM covered c JOIN links l ON l.manager_id = c.account_id
), e AS (
  SELECT page_no, page_id, u.pos, replace(u.entry.customerId, '-', '') AS manager_id, u.entry.name AS name
  FROM gads_account_pages,
       LATERAL (SELECT unnest(entries) AS entry, unnest(generate_series(0, len(entries) - 1)) AS pos) u
), names AS (SELECT manager_id, arg_max(name, [page_no, pos, page_id]) AS name FROM e GROUP BY ALL),
reported AS (SELECT DISTINCT * EXCLUDE (mcc) FROM ({GOOGLE_COST_SQL}) WHERE stats_day BETWEEN '2024-03-01' AND '2024-05-29'),
spent AS (SELECT replace(account_id, '-', '') AS account_id, sum(cost) AS cost FROM reported GROUP BY ALL)
SELECT manager_id, any_value(name) AS name, count(*) - 1 AS accounts_below, CAST(coalesce(sum(cost), 0) AS DECIMAL(19,6)) AS cost
FROM covered LEFT JOIN spent USING (account_id) LEFT JOIN names USING (manager_id) GROUP BY manager_id
"""
