"""Retention forecast for cohorts that are too young to show it.

Day-7 and day-30 retention of recent install days is incomplete: the day may
not have come yet, and some events arrive days later.  Older cohorts show how
much was still to come at every age, which completes the young ones (the
chain-ladder idea, with additive factors, as most young cohorts still report zero).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.operators.cohorts import DEVICE, INSTALL, first_installs
from adledger.sources import load

OFFSETS = (7, 30)
OLDEST = 30  # install days that get a forecast, in days before the given day
SETTLED = 7  # days after which late events are taken to have arrived
POOLED_INSTALLS = 200  # weight of all apps' common rate beside an app's own installs


def known_ages(events: DataFrame) -> DataFrame:
    """Devices counted by ``app_id``, ``install_day`` and the cohort's age in days at
    which their install (``known``) and their activity on days 7 and 30
    (``known_7``, ``known_30``; null without) had been received."""
    age = lambda received: F.datediff(utc_date(received), "install_day") + 1
    devices = first_installs(events, ["received_at"]).withColumn("known", age("received_at"))
    active = events.where(F.col("event_name") != INSTALL).groupBy(*DEVICE, utc_date("event_time").alias("day")).agg(
        F.min("received_at").alias("received"))
    offset = F.datediff("day", "install_day")
    flags = active.join(devices.select(*DEVICE, "install_day"), DEVICE).where(offset.isin(*OFFSETS)).groupBy(*DEVICE).agg(
        *[F.min(F.when(offset == n, age("received"))).alias(f"known_{n}") for n in OFFSETS])
    return devices.join(flags, DEVICE, "left").groupBy("app_id", "install_day", "known", *[f"known_{n}" for n in OFFSETS]).agg(
        F.count(F.lit(1)).alias("devices"))


def forecast_retention(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Installs, reported and predicted active devices on days 7 and 30, per app
    and install day from 30 days to 1 day before ``as_of``, from events received before that day.

    To the reported count comes what cohorts with their day behind them still
    gained per install after the same age.  An app's own rate is
    drawn towards that of all apps, the more the fewer installs it has.  Without such
    cohorts the reported count is the forecast."""
    known = events.where(F.col("received_at") < F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)))
    cohorts = known_ages(known).withColumn("cohort_age", F.datediff(F.lit(as_of), "install_day"))

    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("devices"))), F.lit(0))
    recent = cohorts.where(F.col("cohort_age").between(1, OLDEST)).groupBy("app_id", "install_day", F.col("cohort_age").alias("age")).agg(
        F.sum("devices").alias("installs"), *[count(F.col(f"known_{n}").isNotNull()).alias(f"reported_day_{n}") for n in OFFSETS])

    at_age = cohorts.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(OLDEST))))
    gains = []
    for n in OFFSETS:
        complete = F.col("cohort_age") > n + SETTLED
        gains += [count(complete & (F.col(f"known_{n}") > F.col("age"))).alias(f"gained_{n}"),
                  count(complete & (F.col("known") <= F.col("age"))).alias(f"installs_{n}")]
    own = at_age.groupBy("app_id", "age").agg(*gains)
    common = own.groupBy("age").agg(*[F.try_divide(F.sum(f"gained_{n}"), F.sum(f"installs_{n}")).alias(f"rate_{n}") for n in OFFSETS])
    rows = recent.join(own, ["app_id", "age"]).join(common, "age")

    def predicted(n: int):
        rate = (F.col(f"gained_{n}") + POOLED_INSTALLS * F.col(f"rate_{n}")) / (F.col(f"installs_{n}") + POOLED_INSTALLS)
        return (F.col(f"reported_day_{n}") + F.coalesce(rate * F.col("installs"), F.lit(0.0))).alias(f"predicted_day_{n}")

    return rows.select("app_id", "install_day", "installs", *[f"reported_day_{n}" for n in OFFSETS], *map(predicted, OFFSETS))


DEFAULT_AS_OF = dt.date(2024, 4, 29)


def retention_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecast_retention(load(spark, data_dir, "af_raw_events"), as_of)
