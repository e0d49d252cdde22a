"""The ledger and the payback of campaigns on small made-up tables."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from adledger.plans.jobs import open_table
from adledger.plans.ledger import ledger, store_ledger
from adledger.plans.payback import payback

DAY = lambda d: dt.date(2024, 3, d)
DELIVERY = "network string, stats_day date, campaign_id string, impressions long, clicks long, cost decimal(19,6)"


@pytest.fixture
def tables(spark):
    delivery = spark.createDataFrame([
        ("google", DAY(1), "a", 10, 1, Decimal(5)), ("facebook", DAY(1), "a", 20, None, Decimal(7)),
        ("google", DAY(2), "a", 30, 3, None), ("snapchat", DAY(1), None, 1, 1, Decimal(1))], DELIVERY)
    installs = spark.createDataFrame([
        (DAY(1), "a", 3, 1, Decimal(2)), (DAY(1), "a", 4, None, None), (DAY(3), "a", 5, 0, None), (DAY(1), "z", 6, 0, None),
        (DAY(1), None, 7, 0, None), (DAY(1), None, 1, 0, None)],
        "stats_day date, campaign_id string, installs long, retention_day_1 long, revenue decimal(19,6)")
    return delivery, installs


def test_every_cost_and_install_once(tables):
    rows = {(r.stats_day.day, r.network, r.campaign_id): tuple(map(int, r[3:])) for r in ledger(*tables).collect()}
    assert rows == {
        (1, "google", "a"): (10, 1, 5, 0, 0, 0), (1, "facebook", "a"): (20, 0, 7, 7, 1, 2), (2, "google", "a"): (30, 3, 0, 0, 0, 0),
        (1, "snapchat", None): (1, 1, 1, 0, 0, 0), (3, "facebook", "a"): (0, 0, 0, 5, 0, 0), (1, "other", "z"): (0, 0, 0, 6, 0, 0),
        (1, "other", None): (0, 0, 0, 8, 0, 0)}


def test_a_difference_fails_the_run(spark, tables, monkeypatch):
    delivery, installs = tables
    table = open_table(spark, "made_up_ledger", tempfile.mkdtemp(), ledger(delivery, installs))
    store_ledger(table, delivery, installs)
    before = sorted(map(str, table.read().collect()))
    store_ledger(table, delivery, installs)
    assert sorted(map(str, table.read().collect())) == before and len(before) == 7
    monkeypatch.setattr("adledger.plans.ledger.ledger", lambda d, a: ledger(d, a).where("network <> 'other'"))
    with pytest.raises(ValueError, match="differs from its sources"):
        store_ledger(table, delivery, installs)


def test_payback_day(spark):
    time = lambda d: dt.datetime(2024, 3, d, 9, tzinfo=dt.timezone.utc)
    delivery = spark.createDataFrame([
        ("google", DAY(4), "a", 1, 1, Decimal(6)), ("google", DAY(10), "a", 1, 1, Decimal(4)),  # one week: Monday the 4th
        ("snapchat", DAY(5), "a", 1, 1, Decimal(99)), ("google", DAY(11), "a", 1, 1, Decimal(1)), ("google", DAY(4), "free", 1, 1, Decimal(0))], DELIVERY)
    rows = [("x", 1, "install", 5, None), ("y", 2, "install", 9, None), ("x", 3, "af_purchase", 5, "4"), ("x", 3, "af_purchase", 5, "4"),
            ("y", 4, "af_purchase", 12, "6.5"), ("y", 5, "af_purchase", 20, "n/a"), ("y", 6, "af_purchase", 8, "50")]
    events = spark.createDataFrame([("app", d, i, n, time(t), v, "a") for d, i, n, t, v in rows],
                                   "app_id string, appsflyer_id string, event_id long, event_name string, event_time timestamp, event_revenue string, campaign_id string")
    found = {(r.network, r.week.day): tuple(r[3:]) for r in payback(delivery, events).collect()}
    assert found == {("google", 4): (10, 2, Decimal("10.5"), 1.05, 3, 10), ("snapchat", 4): (99, 2, Decimal("10.5"), 10.5 / 99, None, 10),
                     ("google", 11): (1, 0, 0, 0.0, None, 3)}
