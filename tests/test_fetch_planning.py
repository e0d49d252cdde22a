"""Requests still to make, and report rows set aside, by value."""

import datetime as dt

from adledger.plans.attribution import rejected_ad_rows
from adledger.plans.fetch_log import pending_requests
from adledger.sources import load

FETCHES = ("fetch_id long, source string, app_id string, platform string, account_id string, campaign_id string, "
           "from_day date, to_day date, fetched_at timestamp, http_status int, row_count int")


def day(n):
    return dt.date(2024, 3, n)


def fetch(fetch_id, source, app=None, account=None, first=1, last=1, status=200):
    return (fetch_id, source, app, "ios" if app else None, account, None, day(first), day(last),
            dt.datetime(2024, 4, 1, fetch_id), status, 1)


def test_only_missing_requests_are_pending_unless_forced(spark):
    accounts = spark.createDataFrame(
        [("f1", "facebook", False, day(2), day(9)), ("1-2", "google", False, None, None), ("m", "google", True, None, None)],
        "account_id string, network string, is_manager boolean, start_date date, end_date date")
    fetches = spark.createDataFrame([
        fetch(1, "fb_insights", account="f1", first=2, last=2), fetch(2, "fb_insights", account="f1", first=3, last=3, status=500),
        fetch(3, "gads_cost", account="12", first=2, last=2), fetch(4, "af_retention", app="a", first=2, last=3)], FETCHES)
    plan = lambda force: {(r.source, r.account_id or r.app_id, r.from_day.day, r.to_day.day)
                          for r in pending_requests(spark, fetches, accounts, day(2), day(3), force).collect()}
    missing = {("fb_insights", "f1", 3, 3), ("gads_cost", "1-2", 3, 3), ("gads_conv", "1-2", 2, 2), ("gads_conv", "1-2", 3, 3)}
    assert plan(False) == missing
    assert plan(True) == missing | {("fb_insights", "f1", 2, 2), ("gads_cost", "1-2", 2, 2), ("af_retention", "a", 2, 3)}


def test_rows_without_a_valid_day_are_set_aside(spark, sf0001):
    report = load(spark, sf0001, "af_ad_report").limit(4).drop("fetch_id", "row_no", "install_time")
    one = report.limit(1).collect()[0].asDict()
    days = ["2024-03-01", "n/a", "2024/3/5", None]
    rows = [(1, i, d, *one.values()) for i, d in enumerate(days)] + [(2, 0, "n/a", *one.values())]
    schema = "fetch_id long, row_no int, install_time string, " + ", ".join(f"{n} {t}" for n, t in report.dtypes)
    fetches = spark.createDataFrame([fetch(1, "af_ads", app="a", last=2), fetch(2, "af_ads", app="a", status=500)], FETCHES)
    found = {(r.fetch_id, r.row_no, r.status) for r in rejected_ad_rows(spark.createDataFrame(rows, schema), fetches).collect()}
    assert found == {(1, 1, "bad_day"), (1, 2, "out_of_range"), (1, 3, "bad_day")}
