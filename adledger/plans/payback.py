"""How long weekly install cohorts take to earn back what their campaign spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.operators.cohorts import DEVICE, first_installs
from adledger.plans.events import DEVICES_SQL
from adledger.plans.unified import REPORT_DELIVERY_SQL, report_delivery
from adledger.sources import load

MONEY = "decimal(19,6)"


def _week(day: str):
    return F.trunc(day, "week").alias("week")


def payback(delivery: DataFrame, events: DataFrame) -> DataFrame:
    """One row per network, campaign and week (named by its Monday) with cost.

    The cohort are the devices that the campaign brought in that week.
    ``payback_day`` is the first day after install by which their purchases cover the cost;
    ``observed_days`` tells how long the week's last installs have been watched.
    Purchases are summed per device and day, then per cohort and day, before they meet the costs."""
    cost = delivery.groupBy("network", "campaign_id", _week("stats_day")).agg(F.sum("cost").cast(MONEY).alias("cost")).where("cost > 0")
    devices = first_installs(events, ["campaign_id"]).where(F.col("campaign_id").isNotNull())
    cohorts = devices.groupBy("campaign_id", _week("install_day")).agg(F.count(F.lit(1)).alias("devices"))

    value = F.coalesce(F.trim("event_revenue").try_cast(MONEY), F.lit(0).cast(MONEY))
    daily = (events.where(F.col("event_name") == "af_purchase").select(*DEVICE, "event_id", "event_time", value.alias("value"))
             .dropDuplicates(["event_id"]).groupBy(*DEVICE, utc_date("event_time").alias("day")).agg(F.sum("value").alias("value")))
    earned = daily.join(devices, DEVICE).withColumn("offset", F.datediff("day", "install_day")).where("offset >= 0").groupBy(
        "campaign_id", _week("install_day"), "offset").agg(F.sum("value").alias("value"))
    so_far = F.sum("value").over(Window.partitionBy("campaign_id", "week").orderBy("offset"))
    curve = earned.withColumn("so_far", so_far)

    keys = ["network", "campaign_id", "week"]
    covered = cost.join(curve, ["campaign_id", "week"]).groupBy(*keys).agg(
        F.sum("value").alias("revenue"), F.min(F.when(F.col("so_far") >= F.col("cost"), F.col("offset"))).alias("payback_day"))
    last = F.lit(events.agg(F.max(utc_date("event_time"))).first()[0]).cast("date")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    return cost.join(cohorts, ["campaign_id", "week"], "left").join(covered, keys, "left").select(
        *keys, "cost", F.coalesce("devices", F.lit(0)).alias("devices"), revenue.alias("revenue"),
        (revenue.cast("double") / F.col("cost").cast("double")).alias("paid_back"), "payback_day",
        F.greatest(F.coalesce(F.datediff(last, F.date_add("week", 6)), F.lit(0)), F.lit(0)).alias("observed_days"))


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return payback(report_delivery(spark, data_dir), load(spark, data_dir, "af_raw_events"))


# Reference SQL (DuckDB) over the input tables as views.

CAMPAIGN_PAYBACK_SQL = DEVICES_SQL + f"""
, c AS (SELECT network, campaign_id, CAST(date_trunc('week', stats_day) AS DATE) AS week, sum(cost) AS cost
        FROM ({REPORT_DELIVERY_SQL}) GROUP BY ALL HAVING sum(cost) > 0),
cohort AS (SELECT *, CAST(date_trunc('week', install_day) AS DATE) AS week FROM dev),
p AS (SELECT d.campaign_id, d.week, CAST(u.event_time AT TIME ZONE 'UTC' AS DATE) - d.install_day AS n,
             coalesce(try_cast(trim(event_revenue) AS DECIMAL(19,6)), 0) AS value
      FROM cohort d JOIN u ON u.app_id = d.app_id AND u.appsflyer_id = d.appsflyer_id WHERE event_name = 'af_purchase' AND n >= 0),
r AS (SELECT c.*, coalesce(e.revenue, 0) AS revenue, coalesce(k.devices, 0) AS devices
      FROM c LEFT JOIN (SELECT campaign_id, week, sum(value) AS revenue FROM p GROUP BY ALL) e USING (campaign_id, week)
      LEFT JOIN (SELECT campaign_id, week, count(*) AS devices FROM cohort GROUP BY ALL) k USING (campaign_id, week))
SELECT network, campaign_id, week, CAST(cost AS DECIMAL(19,6)) AS cost, devices, CAST(revenue AS DECIMAL(19,6)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(cost AS DOUBLE) AS paid_back,
       CAST((SELECT min(a.n) FROM p a WHERE a.campaign_id = r.campaign_id AND a.week = r.week AND r.cost <= (
               SELECT sum(b.value) FROM p b WHERE b.campaign_id = a.campaign_id AND b.week = a.week AND b.n <= a.n)) AS INTEGER) AS payback_day,
       CAST(greatest((SELECT max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) FROM u) - week - 6, 0) AS INTEGER) AS observed_days
FROM r
"""
