"""Spend of all networks and attributed installs in one table that adds up.

The cross-network fact keeps one row per spend row, so installs repeat on it and
those without spend vanish.  In the ledger every cost and every install counts exactly once:
it can be summed over any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans.attribution import ATTRIBUTION_ADS_SQL, load_attribution_ads
from adledger.plans.jobs import open_table
from adledger.plans.unified import REPORT_DELIVERY_SQL, report_delivery
from adledger.session import run_folder
from adledger.sinks import StoredTable, replace_days

KEY = ["stats_day", "network", "campaign_id"]
MEASURES = {"impressions": "bigint", "clicks": "bigint", "cost": "decimal(19,6)",
            "installs": "bigint", "retention_day_1": "bigint", "revenue": "decimal(19,6)"}
SPEND, INSTALLS = list(MEASURES)[:3], list(MEASURES)[3:]
NO_NETWORK = "other"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items() if m in rows.columns])


def ledger(delivery: DataFrame, attribution: DataFrame) -> DataFrame:
    """One row per day, network and campaign with spend, installs or both.

    A campaign's installs of a day go to the alphabetically first network that it had
    spend on that day, else on any day, else to ``other``; those without a campaign id stay one
    row a day.  Both sides are then simply stacked and summed, so nothing is lost or counted twice."""
    named = delivery.where(F.col("campaign_id").isNotNull())
    that_day = named.groupBy("stats_day", "campaign_id").agg(F.min("network").alias("that_day"))
    any_day = named.groupBy("campaign_id").agg(F.min("network").alias("any_day"))
    groups = _summed(attribution.select("stats_day", "campaign_id", *INSTALLS), "stats_day", "campaign_id")
    placed = groups.join(that_day, ["stats_day", "campaign_id"], "left").join(any_day, "campaign_id", "left").withColumn(
        "network", F.coalesce("that_day", "any_day", F.lit(NO_NETWORK)))
    rows = delivery.select(*KEY, *SPEND).unionByName(placed.select(*KEY, *INSTALLS), allowMissingColumns=True)
    return _summed(rows, *KEY)


def unbalanced_days(stored: DataFrame, delivery: DataFrame, attribution: DataFrame) -> DataFrame:
    """Days on which any measure's total differs from that of its source, with the differences."""
    less = lambda rows, measures: rows.select("stats_day", *[(-F.col(m)).alias(m) for m in measures])
    all_rows = stored.select("stats_day", *MEASURES).unionByName(
        less(delivery, SPEND), allowMissingColumns=True).unionByName(less(attribution, INSTALLS), allowMissingColumns=True)
    differs = F.lit(False)
    for measure in MEASURES:
        differs = differs | (F.col(measure) != 0)
    return _summed(all_rows, "stats_day").where(differs)


def store_ledger(table: StoredTable, delivery: DataFrame, attribution: DataFrame) -> None:
    """Bring the stored ledger up to date, then fail if a day's totals differ from the sources."""
    replace_days(table, ledger(delivery, attribution), whole=True)
    wrong = unbalanced_days(table.read(), delivery, attribution).orderBy("stats_day").limit(5).collect()
    if wrong:
        raise ValueError(f"ledger differs from its sources: {wrong}")


def complete_ad_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery, attribution = report_delivery(spark, data_dir), load_attribution_ads(spark, data_dir)
    table = open_table(spark, "ad_ledger", run_folder(spark, "ledger"), ledger(delivery, attribution))
    store_ledger(table, delivery, attribution)
    return table.read().select(*KEY, *MEASURES)


# Reference SQL (DuckDB) over the input tables as views.

COMPLETE_LEDGER_SQL = f"""
WITH d AS ({REPORT_DELIVERY_SQL}), a AS ({ATTRIBUTION_ADS_SQL}),
g AS (SELECT stats_day, campaign_id, sum(installs) AS installs, sum(retention_day_1) AS retention_day_1, sum(revenue) AS revenue
      FROM a GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY stats_day, campaign_id ORDER BY network) AS place FROM d)
SELECT coalesce(s.stats_day, g.stats_day) AS stats_day,
       coalesce(s.network, (SELECT min(network) FROM d WHERE d.campaign_id = g.campaign_id), 'other') AS network,
       coalesce(s.campaign_id, g.campaign_id) AS campaign_id,
       CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(cost, 0) AS DECIMAL(19,6)) AS cost, CAST(coalesce(installs, 0) AS BIGINT) AS installs,
       CAST(coalesce(retention_day_1, 0) AS BIGINT) AS retention_day_1, CAST(coalesce(revenue, 0) AS DECIMAL(19,6)) AS revenue
FROM s FULL JOIN g ON s.place = 1 AND s.stats_day = g.stats_day AND s.campaign_id = g.campaign_id
"""
