"""Revenue forecast for devices that installed less than a month ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.operators.cohorts import DEVICE, first_installs
from adledger.sources import load

MONEY = "decimal(19,6)"
HORIZON = 30  # last day after install that counts
FIRST_AGE, LAST_AGE = 7, 29


def daily_revenue(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device with its purchase revenue per day after install (0 to
    ``HORIZON``); an event delivered twice counts once."""
    value = F.coalesce(F.trim("event_revenue").try_cast(MONEY), F.lit(0).cast(MONEY))
    purchases = (events.where("event_name = 'af_purchase'").select(*DEVICE, "event_id", "event_time", value.alias("value"))
                 .dropDuplicates(["event_id"]).groupBy(*DEVICE, utc_date("event_time").alias("day")).agg(F.sum("value").alias("value")))
    offsets = purchases.join(devices.select(*DEVICE, "install_day"), DEVICE).withColumn("offset", F.datediff("day", "install_day"))
    per_device = offsets.where(F.col("offset").between(0, HORIZON)).groupBy(*DEVICE).agg(
        F.collect_list(F.struct("offset", "value")).alias("days"))  # 31 entries at most
    return devices.join(per_device, DEVICE, "left").withColumn("days", F.coalesce("days", F.array().cast(f"array<struct<offset:int,value:{MONEY}>>")))


def forecast(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue by day ``HORIZON`` of devices that installed 7 to 29 days
    before ``as_of``, from events received before that day.

    Devices old enough to have their whole month behind them show, for every
    age, how much revenue still came after it as a linear function of the
    revenue up to it; the two coefficients per age come from one aggregate.
    Without such devices the revenue so far is the forecast.
    """
    known = events.where(F.col("received_at") < F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)))
    age = F.datediff(F.lit(as_of), "install_day")
    devices = daily_revenue(known, first_installs(known, ["media_source", "campaign_id"])).withColumn("age", age)
    so_far = F.aggregate("days", F.lit(0).cast("double"), lambda total, d: total + F.when(
        d["offset"] < F.col("age"), d["value"].cast("double")).otherwise(0.0))
    whole = F.aggregate("days", F.lit(0).cast("double"), lambda total, d: total + d["value"].cast("double"))

    complete = devices.where(F.col("age") > HORIZON).select("days", F.explode(F.sequence(F.lit(FIRST_AGE), F.lit(LAST_AGE))).alias("age"))
    growth = complete.select("age", so_far.alias("x"), (whole - so_far).alias("y")).groupBy("age").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    recent = devices.where(F.col("age").between(FIRST_AGE, LAST_AGE)).join(growth, "age", "left")
    later = F.coalesce(F.col("y") + F.col("slope") * (whole - F.col("x")), F.lit(0.0))
    money = F.aggregate("days", F.lit(0).cast(MONEY), lambda total, d: (total + d["value"]).cast(MONEY))
    return recent.select(*DEVICE, "install_day", "media_source", "campaign_id", money.alias("revenue_so_far"),
                         (whole + F.greatest(later, F.lit(0.0))).alias("predicted_revenue_30"))


DEFAULT_AS_OF = dt.date(2024, 4, 29)


def device_revenue_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecast(load(spark, data_dir, "af_raw_events"), as_of)
