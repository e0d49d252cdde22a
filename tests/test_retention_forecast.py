"""The retention forecast against what cohorts really showed later."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from adledger.plans.retention_forecast import DEFAULT_AS_OF, forecast_retention
from adledger.sources import load


def test_only_known_events_count(spark, sf0001):
    events = load(spark, sf0001, "af_raw_events")
    known = events.where(F.col("received_at") < F.lit(dt.datetime(2024, 4, 29, tzinfo=dt.timezone.utc)))
    rows = lambda e: sorted(map(str, forecast_retention(e, DEFAULT_AS_OF).collect()))
    assert rows(events) == rows(known) == rows(events.unionByName(events))


def test_without_older_cohorts_the_reported_count_stands(spark):
    time = lambda d: dt.datetime(2024, 4, d, 5, tzinfo=dt.timezone.utc)
    rows = [("a", "x", i, name, time(d), time(d)) for i, name, d in [(1, "install", 2), (2, "af_app_opened", 9), (3, "install", 20)]]
    events = spark.createDataFrame(rows + [("a", "y", 4, "install", time(2), time(2))],
                                   "app_id string, appsflyer_id string, event_id long, event_name string, event_time timestamp, received_at timestamp")
    assert [r[2:] for r in forecast_retention(events, dt.date(2024, 4, 12)).collect()] == [(2, 1, 0, 1.0, 0.0)]
    assert forecast_retention(events, dt.date(2024, 3, 1)).count() == 0
