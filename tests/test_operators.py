"""Transforms on small hand-made tables, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from adledger.operators.latest import upsert
from adledger.plans.google import account_platform, whitelisted_conversions
from adledger.plans.facebook import active_accounts
from adledger.plans.retention import retention_with_subtotals
from adledger.plans.unified import facebook_branch, with_account_codes

D = dt.date(2024, 1, 1)


def test_subtotals_levels_sum_to_day_total(spark):
    detail = spark.createDataFrame(
        [(D, "US", "android", "m", 1), (D, "TH", "ios", "m", 2), (D, None, "ios", "m", 9)],
        "stats_day date, country string, platform string, media_source string, installs bigint")
    for c in ["app_id", "partner", "campaign_name"]:
        detail = detail.withColumn(c, F.lit(None).cast("string"))
    for c in ["complete_reg_uniq_user", "complete_reg_event_counter", "retention_day_1", "retention_day_7",
              "retention_day_14", "retention_day_30", "fetch_id"]:
        detail = detail.withColumn(c, F.lit(None).cast("bigint"))
    detail = detail.withColumn("row_no", F.lit(None).cast("int"))
    out = retention_with_subtotals(detail)
    subs = out.where("grouping_id <> 0").collect()
    assert len(subs) == 12
    by_level = {}
    for r in subs:
        by_level.setdefault(r.grouping_id, 0)
        by_level[r.grouping_id] += r.installs
    assert set(by_level.values()) == {3}
    assert out.where("grouping_id = 0").count() == 3


def test_facebook_installs_repeat_per_country(spark):
    ads = spark.createDataFrame(
        [(D, "a1", "US", "android"), (D, "a1", "TH", "android")],
        "stats_day date, ad_id string, country string, platform string")
    for c in ["account_name", "account_id", "campaign_name", "campaign_id", "adset_name", "adset_id", "ad_name"]:
        ads = ads.withColumn(c, F.lit("x"))
    for c in ["impressions", "action_video_view", "action_link_click", "uniq_action_link_click",
              "action_mobile_app_install"]:
        ads = ads.withColumn(c, F.lit(1).cast("bigint"))
    ads = ads.withColumn("spend", F.lit(Decimal("1.0")).cast("decimal(19,6)"))
    by_ad = spark.createDataFrame([(D, "a1", 10, 2)], "stats_day date, ad_id string, af_install bigint, af_day1 bigint")
    rows = facebook_branch(ads, by_ad).collect()
    assert [r.af_install for r in rows] == [10, 10]


def test_account_codes_fan_out(spark):
    spend = spark.createDataFrame([("two",), ("dup",), ("none",)], "account_id string")
    for c in ["stats_day", "account_name", "campaign_name", "campaign_id", "adset_name", "adset_id", "ad_name",
              "ad_id", "platform", "country", "impressions", "views", "clicks", "unique_link_clicks", "conversions",
              "cost", "is_retargeting", "af_install", "af_day1"]:
        spend = spend.withColumn(c, F.lit(None))
    codes = spark.createDataFrame([("two", "c1", "m"), ("two", "c2", "m"), ("dup", "c3", "m"), ("dup", "c3", "m")],
                                  "account_id string, code string, media_source string")
    rows = with_account_codes(spend, codes).collect()
    counts = {}
    for r in rows:
        counts[r.account_id] = counts.get(r.account_id, 0) + 1
    assert counts == {"two": 2, "dup": 1, "none": 1}
    assert [r.code for r in rows if r.account_id == "none"] == [None]


def test_account_platform_mapping(spark):
    cost = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "account_id string")
    accounts = spark.createDataFrame([("1", "IOS"), ("2", "web"), ("3", None)], "account_id string, platform string")
    got = {r.account_id: r.platform for r in account_platform(cost, accounts).collect()}
    assert got == {"1": "ios", "2": "android", "3": "android", "4": None}


def test_whitelisted_conversions(spark):
    conv = spark.createDataFrame(
        [(D, "c", Decimal("3"), "First_Open"), (D, "c", Decimal("4"), "eventlinked"), (D, "c", Decimal("9"), "x"),
         (D, "d", Decimal("5"), "x")],
        "stats_day date, campaign_id string, conversions decimal(19,2), conversion_name string")
    types = spark.createDataFrame([("first_open", 1), ("eventlinked", 1), ("x", 0)], "conversion_name string, is_cal int")
    got = {r.campaign_id: r.conversions for r in whitelisted_conversions(conv, types).collect()}
    assert got == {"c": Decimal("7.00")}


def test_active_accounts_overlap(spark):
    acc = spark.createDataFrame(
        [("a", "facebook", dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
         ("b", "facebook", dt.date(2024, 1, 1), None), ("c", "google", dt.date(2024, 1, 1), dt.date(2024, 1, 30))],
        "account_id string, network string, start_date date, end_date date")
    assert [r.account_id for r in active_accounts(acc, dt.date(2024, 1, 10), dt.date(2024, 1, 12)).collect()] == ["a"]
    assert active_accounts(acc, dt.date(2024, 1, 11), dt.date(2024, 1, 12)).count() == 0


def test_upsert_later_row_wins_and_absent_keys_survive(spark):
    stored = spark.createDataFrame([("k1", 1, 10), ("k2", 1, 20)], "k string, seq int, v int")
    batch = spark.createDataFrame([("k1", 2, 11), ("k1", 3, 12), ("k3", 2, None)], "k string, seq int, v int")
    got = {r.k: r.v for r in upsert(stored, batch, ["k"], F.col("seq")).collect()}
    assert got == {"k1": 12, "k2": 20, "k3": None}


def test_spend_pacing_restarts_each_month(spark):
    from adledger.plans.unified import spend_pacing

    d = dt.date
    rows = [(d(2024, 2, 28), "a", "m", Decimal("10"), 5), (d(2024, 2, 29), "a", "m", Decimal("20"), None),
            (d(2024, 3, 1), "a", "m", Decimal("31"), 7), (d(2024, 3, 1), None, "m", Decimal("1"), 1),
            (d(2024, 3, 2), None, "m", None, 2)]
    by_code = spark.createDataFrame(rows, "stats_day date, code string, media_source string, cost decimal(19,6), "
                                          "impressions bigint")
    got = {(r.stats_day, r.code): (r.cost_mtd, r.impressions_mtd, pytest.approx(r.projected_month_cost))
           for r in spend_pacing(by_code).collect()}
    assert got[(d(2024, 2, 28), "a")] == (Decimal("10"), 5, 10 / 28 * 29)
    assert got[(d(2024, 2, 29), "a")] == (Decimal("30"), 5, 30.0)
    assert got[(d(2024, 3, 1), "a")] == (Decimal("31"), 7, 31 * 31.0)
    assert got[(d(2024, 3, 2), None)] == (Decimal("1"), 3, 1 / 2 * 31)


def test_install_discrepancy_counts_each_key_once(spark):
    from adledger.plans.unified import install_discrepancy

    # Two cost rows of one campaign carry the same corrected conversions;
    # one Facebook ad has two country rows; attribution has one row per key.
    cost = spark.createDataFrame(
        [(D, "c1", Decimal("4.00")), (D, "c1", Decimal("4.00")), (D, "c2", None)],
        "stats_day date, campaign_id string, conversions decimal(19,2)")
    ads = spark.createDataFrame([(D, "a1", 3), (D, "a1", 2), (D, "a2", 0)],
                                "stats_day date, ad_id string, action_mobile_app_install bigint")
    attribution = spark.createDataFrame(
        [(D, "c1", None, 6, 1), (D, None, "a1", 5, 2), (D, "c9", "a9", 7, 0)],
        "stats_day date, campaign_id string, ad_id string, installs bigint, retention_day_1 bigint")
    got = {r.network: r.asDict() for r in install_discrepancy(cost, ads, attribution).collect()}
    assert got["google"]["keys"] == 2 and got["google"]["reported_installs"] == Decimal("4.00")
    assert got["google"]["tracker_installs"] == 6 and got["google"]["tracker_share"] == 1.5
    assert got["facebook"]["keys"] == 2 and got["facebook"]["reported_installs"] == Decimal("5.00")
    assert got["facebook"]["tracker_installs"] == 5 and got["facebook"]["difference"] == Decimal("0.00")
