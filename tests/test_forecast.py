"""The revenue forecast against what devices really brought."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from adledger.plans.forecast import DEFAULT_AS_OF, forecast
from adledger.sources import load


def test_later_events_change_nothing(spark, sf0001):
    events = load(spark, sf0001, "af_raw_events")
    known = events.where(F.col("received_at") < F.lit(dt.datetime(2024, 4, 29, tzinfo=dt.timezone.utc)))
    rows = lambda e: sorted(map(str, forecast(e, DEFAULT_AS_OF).collect()))
    assert rows(events) == rows(known)
