"""Stored-table writes: rerun safety, empty batches, partition isolation."""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from adledger.plans import attribution, facebook, jobs
from adledger.sinks import StoredTable, merge_scope, replace_days
from adledger.sources import load
from tests.compare import normalized

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def table(spark, like, name=None):
    return StoredTable(spark, name or "t_" + uuid.uuid4().hex[:8], tempfile.mkdtemp(prefix="tbl-"), like.schema)


def rows(df):
    return normalized([r.asDict() for r in df.collect()], df.columns)


def test_replace_days_clears_a_day_left_without_rows(spark):
    old = spark.createDataFrame([(1, D1), (2, D2)], "v int, stats_day date")
    t = table(spark, old)
    replace_days(t, old, [D1, D2])
    replace_days(t, old.where("v = 1"), [D1, D2])
    assert [r.v for r in t.read().collect()] == [1]


def files(t):
    return {(r.path, r.at) for r in t.read().select("_metadata.file_path", "_metadata.file_modification_time").distinct().toDF("path", "at").collect()}


def test_equal_days_are_not_written_again(spark):
    schema = "a int, b int, stats_day date"
    old = spark.createDataFrame([(1, None, D1), (1, None, D1), (2, 3, D1), (4, None, D2)], schema)
    t = table(spark, old)
    assert replace_days(t, old, [D1, D2]) == [D1, D2]
    before = files(t)
    assert replace_days(t, old.orderBy(F.desc("a")), [D1, D2]) == [] and files(t) == before
    moved = spark.createDataFrame([(1, None, D1), (1, None, D1), (2, 3, D1), (None, 4, D2)], schema)  # the null changes its column
    assert replace_days(t, moved, [D1, D2]) == [D2] and rows(t.read()) == rows(moved)
    assert len(files(t) & before) == len({f for f in before if D1.isoformat() in f[0]})
    assert replace_days(t, moved.dropDuplicates()) == [D1]  # a copy less
    assert replace_days(t, old.where("a = 4")) == [D2] and t.days([D1]).count() == 2  # the other day stays
    assert replace_days(t, old.where("a = 4"), whole=True) == [D1] and rows(t.read()) == rows(old.where("a = 4"))
    assert replace_days(t, old.limit(0), [D1, D2]) == [D2] and t.read().isEmpty()
    assert replace_days(t, old.limit(0), [D1, D2]) == []


def test_merge_scope_clears_reloaded_platform_day_only(spark):
    stored = spark.createDataFrame([("android", 1, D1), ("ios", 2, D1), ("android", 3, D2)],
                                   "platform string, v int, stats_day date")
    t = table(spark, stored)
    replace_days(t, stored, [D1, D2])
    scope = spark.createDataFrame([("android", D1)], "platform string, stats_day date")
    merge_scope(t, stored.where("false"), scope, ["platform", "stats_day"])
    assert sorted(r.v for r in t.read().collect()) == [2, 3]


def _tables(spark, d):
    ads_like = attribution.load_attribution_ads(spark, d)
    rollup_ad = attribution.rollup(ads_like, "ad_id")
    rollup_c = attribution.rollup(ads_like, "campaign_id")
    return table(spark, ads_like), table(spark, rollup_ad), table(spark, rollup_c)


def test_attribution_load_twice_equals_once_and_matches_report(spark, sf0001):
    report, fetches = load(spark, sf0001, "af_ad_report"), load(spark, sf0001, "report_fetches")
    ads, by_ad, by_c = _tables(spark, sf0001)
    jobs.load_attribution(spark, report, fetches, ads, by_ad, by_c)
    first = rows(ads.read().select(*attribution.STORED_COLUMNS))
    jobs.load_attribution(spark, report, fetches, ads, by_ad, by_c)
    assert rows(ads.read().select(*attribution.STORED_COLUMNS)) == first
    assert first == rows(attribution.load_attribution_ads(spark, sf0001))
    assert rows(by_ad.read().select("stats_day", "ad_id", "af_install", "af_day1")) == rows(
        attribution.attribution_rollup_day_ad(spark, sf0001))


def test_empty_report_leaves_table_unchanged(spark, sf0001):
    report, fetches = load(spark, sf0001, "af_ad_report"), load(spark, sf0001, "report_fetches")
    ads, by_ad, by_c = _tables(spark, sf0001)
    jobs.load_attribution(spark, report, fetches, ads, by_ad, by_c)
    before = rows(ads.read())
    jobs.load_attribution(spark, report.where("false"), fetches, ads, by_ad, by_c)
    assert rows(ads.read()) == before


def test_incremental_facebook_upsert_equals_full_load(spark, sf0001):
    records, fetches = load(spark, sf0001, "fb_insights"), load(spark, sf0001, "report_fetches")
    ids = sorted(r.fetch_id for r in records.select("fetch_id").distinct().collect())
    t = table(spark, facebook.named_winners(records, fetches))
    half = ids[len(ids) // 2]
    jobs.upsert_facebook(spark, records.where(F.col("fetch_id") >= half), fetches, t)
    jobs.upsert_facebook(spark, records.where(F.col("fetch_id") < half), fetches, t)
    jobs.upsert_facebook(spark, records.where(F.col("fetch_id") < half), fetches, t)
    assert rows(jobs.facebook_view(t)) == rows(facebook.facebook_daily(spark, sf0001))
