"""Column functions on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger import functions as fx
from adledger.operators.windows import day_spine, day_windows


def one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_parse_report_date(spark):
    got = one(spark, [("2024/1/5",), ("20240105",), ("2024-01-05 10:00:00",), ("Total",), ("n/a",), (None,)],
              "x string", fx.parse_report_date("x"))
    day = dt.date(2024, 1, 5)
    assert got == [day, day, day, None, None, None]


def test_micros_to_currency_is_exact(spark):
    assert one(spark, [(1234567,), (None,)], "x bigint", fx.micros_to_currency("x")) == [
        __import__("decimal").Decimal("1.234567"), None]


def test_country_from_name(spark):
    got = one(spark, [("a-b-TH-x",), ("a-b",), ("a",), (None,)], "x string", fx.country_from_name("x"))
    assert got == ["TH", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_platform_from_name(spark):
    got = one(spark, [("x_andr",), ("x_IOS_y",), ("x_android",), ("x_",), ("x",), (None,)], "x string",
              fx.platform_from_name("x"))
    assert got == ["android", "ios", "other", "other", "other", "other"]


def test_name_tokens(spark):
    df = spark.createDataFrame([("p_ios_US_42_c7",), ("p_ios_US_42",), (None,)], "x string")
    t = fx.name_tokens("x")
    rows = df.select(t["os"], t["country"], t["account_code"], t["your_code"]).collect()
    assert [tuple(r) for r in rows] == [("IOS", "US", "42", "c7")] + [("UNKNOWN",) * 4] * 2


def test_platform_label_and_country_alias(spark):
    got = one(spark, [("android",), ("ios",), ("other",), (None,)], "x string", fx.platform_label("x"))
    assert got == ["Android", "iOS", "iOS", "iOS"]
    got = one(spark, [("UK",), ("uk",), ("GB",), (None,)], "x string", fx.country_alias("x"))
    assert got == ["GB", "GB", "GB", None]


def test_retargeting_flag(spark):
    got = one(spark, [("A_Retargeting",), ("A",), (None,)], "x string", fx.retargeting_flag("x"))
    assert got == [True, False, False]


def test_last_action_value_takes_last_entry(spark):
    schema = "a array<struct<action_type:string,value:string>>"
    rows = [([("link_click", "3"), ("video_view", "9"), ("link_click", "5")],), (None,), ([],)]
    assert one(spark, rows, schema, fx.last_action_value("a", "link_click")) == [5, 0, 0]


def test_unit_costs(spark):
    df = spark.createDataFrame([(5_000_000, 2000, 4, 0)], "m bigint, i bigint, s bigint, n bigint")
    r = df.select(fx.ecpm("m", "i"), fx.cost_per_unit("m", "s"), fx.cost_per_unit("m", "n")).first()
    assert tuple(r) == (2.5, 1.25, 0.0)


def test_day_start_utc_follows_daylight_saving(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (dt.date(2024, 7, 15),)], "d date")
    rows = df.select(F.unix_seconds(fx.day_start_utc("d", F.lit("America/Los_Angeles")))).collect()
    starts = [dt.datetime.fromtimestamp(r[0], dt.timezone.utc).hour for r in rows]
    assert starts == [8, 7]


def test_windows_cover_range_once(spark):
    w = day_windows(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 26), 10).orderBy("from_day").collect()
    assert [(r.from_day.day, r.to_day.day) for r in w] == [(1, 10), (11, 20), (21, 26)]
    days = day_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 26)).collect()
    covered = sorted((r.from_day + dt.timedelta(days=i)) for r in w for i in range((r.to_day - r.from_day).days + 1))
    assert covered == sorted(r.day for r in days)


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        day_windows(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1), 10)


def test_platform_code_round_trip(spark):
    got = one(spark, [("android",), (" Android ",), ("ios",), ("",), (None,)], "x string", fx.platform_code("x"))
    assert got == [0, 0, 3, 3, 3]
    codes = {"android": 0, "ios": 1}
    got = one(spark, [("iOS",), ("ANDROID",), ("web",)], "x string", fx.platform_code("x", codes))
    assert got == [1, 0, 3]
    back = one(spark, [(0,), (1,), (3,), (None,)], "x int", fx.platform_from_code("x", codes))
    assert back == ["android", "ios", None, None]
