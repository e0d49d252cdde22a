"""Reports on a few made-up rows, with every expected value worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from adledger.plans.attribution import restatement_drift
from adledger.plans.checks import cost_balance, label_conflicts
from adledger.plans.facebook import facebook_ads, rejected_campaigns
from adledger.plans.fetch_log import fetch_health
from adledger.plans.retention import rates
from adledger.plans.snapchat import snapchat_by_day
from adledger.plans.unified import cost_per_install, reconciliation
from adledger.sources import load

D = Decimal
day = lambda d: dt.date(2024, 3, d)
time = lambda d, h=12: dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def table(spark, sf0001):
    """Rows of an input table; fields not given are null."""
    def make(name, rows):
        schema = load(spark, sf0001, name).schema
        return spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in rows], schema)
    return make


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def spend(spark):
    cost = spark.createDataFrame(
        [(day(1), "c1", D(10), "ios"), (day(1), "c1", D(2), "ios"), (day(1), "c2", D(5), None), (day(2), "c2", D(3), "android")],
        "stats_day date, campaign_id string, cost decimal(19,6), platform string")
    ads = spark.createDataFrame(
        [(day(1), "a1", "c9", "DE", D(4), "android"), (day(1), "a1", "c9", "FR", D(6), "android"), (day(1), "a2", "c9", "DE", None, "other")],
        "stats_day date, ad_id string, campaign_id string, country string, spend decimal(19,6), platform string")
    tracked = spark.createDataFrame(
        [(day(1), "c1", None, "ios", 3, 1), (day(1), "c1", None, "android", 4, 1), (day(2), "c1", None, "ios", 8, 0),
         (day(1), "c9", "a1", "ios", 5, 2), (day(2), "c9", "a1", "android", 1, 0), (day(1), "elsewhere", None, "ios", 99, 0)],
        "stats_day date, campaign_id string, ad_id string, platform string, installs long, retention_day_1 long")
    return cost, ads, tracked


def test_cost_per_install_counts_an_ads_installs_once(spend):
    # Google: 17 for the 7 installs of c1, as c2 has none.  Facebook: two countries, 5 installs.
    assert found(cost_per_install(*spend)) == [
        ("facebook", day(1), D(10), 5, 2.0), ("google", day(1), D(17), 7, 17 / 7), ("google", day(2), D(3), None, None)]


def test_reconciliation_lists_both_sides_left_over(spend):
    assert found(reconciliation(*spend)) == [
        ("facebook", day(1), 2, 1, D(0), 0, 0), ("facebook", day(2), 0, 0, D(0), 1, 1),
        ("google", day(1), 2, 1, D(5), 0, 0), ("google", day(2), 1, 1, D(3), 1, 8)]


def test_label_conflicts(spend):
    # c1: iOS label, 11 iOS and 4 Android installs, no conflict.  c9: Android label with 1 against 5, its other label (iOS) agrees.
    assert found(label_conflicts(*spend)) == [("facebook", "c9", "Android", D(10), 1, 5)]


def test_cost_balance_shows_each_loss_and_doubling(spark):
    rows = lambda values: spark.createDataFrame([("google", day(d), D(c)) for d, c in values], "network string, stats_day date, cost decimal(19,6)")
    fact = spark.createDataFrame([("google", day(1), D(4), "one"), ("google", day(1), D(3), "two"), ("google", day(1), D(1), "none")],
                                 "network string, stats_day date, cost decimal(19,6), account_id string")
    codes = spark.createDataFrame([("one", "x", "m"), ("one", "x", "m"), ("two", "x", "m"), ("two", "y", "m")], "account_id string, code string, media_source string")
    balance = cost_balance(rows([(1, 9), (1, 4), (2, 1)]), rows([(1, 9), (1, 2)]), fact, codes)
    assert found(balance) == [("google", day(1), D(13), D(11), D(8), D(11)), ("google", day(2), D(1), D(0), D(0), D(0))]


def test_restatement_drift(table):
    fetch = lambda i, at, first, last, status=200: {
        "fetch_id": i, "source": "af_ads", "app_id": "app", "platform": "ios", "from_day": day(first), "to_day": day(last),
        "fetched_at": time(at), "http_status": status}
    fetches = table("report_fetches", [fetch(1, 5, 1, 2), fetch(2, 6, 2, 3), fetch(3, 7, 1, 3, 500), fetch(4, 8, 1, 3)])
    row = lambda i, n, d, installs: {"fetch_id": i, "row_no": n, "install_time": d, "installs": installs}
    report = table("af_ad_report", [row(1, 1, "2024-03-01", 5), row(1, 2, "2024/3/2", 7), row(1, 3, "2024-03-02", 1), row(2, 1, "2024-03-02", 6), row(2, 2, "n/a", 50)])
    # Fetch 4 brought no rows and fetch 3 failed; no row is dated the third.
    assert found(restatement_drift(report, fetches)) == [("app", "ios", day(1), 1, 5, 5, 0), ("app", "ios", day(2), 2, 8, 6, -2)]


def test_fetch_health(table):
    fetch = lambda i, at, status, rows, account="a": {
        "fetch_id": i, "source": "s", "account_id": account, "from_day": day(1), "to_day": day(1), "fetched_at": at, "http_status": status, "row_count": rows}
    fetches = table("report_fetches", [
        fetch(1, time(2), 500, None), fetch(2, time(2, 13), 200, 4), fetch(3, time(2, 23), 200, 0, "b"), fetch(4, time(3, 0), 200, 5), fetch(5, time(3), 429, None)])
    assert found(fetch_health(fetches)) == [("s", day(2), 3, 1, 1, 0, 4), ("s", day(3), 2, 1, 0, 1, 5)]


def test_unnamed_facebook_records_leave_earlier_ones_in_place(table):
    fetches = table("report_fetches", [{"fetch_id": i, "fetched_at": time(i), "http_status": 200, "source": "fb_insights"} for i in (1, 2, 3)])
    key = {"account_id": "a", "adset_id": "s", "country": "DE", "date_start": "2024-03-01", "campaign_id": "c"}
    records = table("fb_insights", [
        {**key, "fetch_id": 1, "ad_id": "1", "campaign_name": "x_y", "spend": "5"},
        {**key, "fetch_id": 2, "ad_id": "1", "campaign_name": "plain", "spend": "7"},
        {**key, "fetch_id": 1, "ad_id": "2", "campaign_name": None, "spend": "1"},
        {**key, "fetch_id": 2, "ad_id": "2", "campaign_name": "x_z", "spend": "2"},
        {**key, "fetch_id": 3, "ad_id": "3", "campaign_name": "plain", "spend": "4"}])
    assert [(r.ad_id, r.campaign_name, r.spend) for r in facebook_ads(records, fetches).orderBy("ad_id").collect()] == [
        ("1", "x_y", D(5)), ("2", "x_z", D(2))]
    assert [(r.ad_id, r.spend) for r in rejected_campaigns(records, fetches).orderBy("ad_id").collect()] == [("1", D(7)), ("3", D(4))]


def test_retention_rates_leave_out_young_cohorts(spark):
    rows = [("m", "ios", day(1), 10, 5, 4, 3, 2), ("m", "ios", day(20), 30, 3, 9, 9, 9), (None, "ios", day(31), 4, 1, 1, 1, 1)]
    detail = spark.createDataFrame(rows, "media_source string, platform string, stats_day date, installs long, " + ", ".join(
        f"retention_day_{n} long" for n in (1, 7, 14, 30)))
    assert found(rates(detail, day(31))) == [("m", "ios", 40, 8 / 40, 13 / 40, 3 / 10, 2 / 10), (None, "ios", 4, None, None, None, None)]


def test_snapchat_days(table):
    fetches = table("report_fetches", [{"fetch_id": i, "fetched_at": time(i), "http_status": 200} for i in (1, 2, 3, 4)])
    bucket = lambda d, impressions, swipes, spend, installs: {
        "start_time": f"2024-03-0{d}T00:00:00.000-08:00", "stats": {"impressions": impressions, "swipes": swipes, "spend": spend, "total_installs": installs}}
    response = lambda i, campaign, buckets, status="SUCCESS": {
        "fetch_id": i, "campaign_id": campaign, "request_status": status, "timeseries_stats": [{"timeseries_stat": {"timeseries": buckets}}]}
    stats = table("snap_stats", [
        response(1, "c", [bucket(1, 1000, 10, 2_000_000, 4), bucket(2, 9, 9, 9, 9)]), response(2, "c", [bucket(2, 0, 0, 500_000, 0)]),
        response(3, "c", [bucket(2, 7, 7, 7, 7)], "ERROR"), response(3, "short", [bucket(1, 10, 1, 1_000_000, 1)])])
    listing = lambda i, campaign, name: {"fetch_id": i, "campaign": {"id": campaign, "name": name}}
    listings = table("snap_campaigns", [listing(1, "c", "old"), listing(2, "c", "p_ios_DE_acc_me"), listing(4, "short", "p_ios_DE_acc")])
    columns = ["campaign_id", "day", "spend", "paid_ecpm", "ecpsu", "ecpi", "os", "country", "account_code", "your_code"]
    assert found(snapchat_by_day(stats, listings, fetches).select(*columns)) == [
        ("c", day(1), D(2), 2.0, 0.2, 0.5, "IOS", "DE", "acc", "me"), ("c", day(2), D("0.5"), 0.0, 0.0, 0.0, "IOS", "DE", "acc", "me"),
        ("short", day(1), D(1), 100.0, 1.0, 1.0, *["UNKNOWN"] * 4)]
