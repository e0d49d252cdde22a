"""Country split, name history, manager spend and fetch gaps on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal
from adledger.operators.windows import uncovered_ranges
from adledger.plans.ad_names import name_intervals, with_names

DAY = dt.date(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_names_are_valid_from_their_fetch_day(spark):
    fetches = spark.createDataFrame(
        [(i, "fb_insights", dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc), status)
         for i, d, h, status in [(1, 3, 1, 200), (2, 3, 9, 200), (3, 6, 0, 200), (4, 7, 0, 500), (5, 9, 0, 200), (6, 12, 0, 200)]],
        "fetch_id long, source string, fetched_at timestamp, http_status int")
    names = [(1, "old", None), (2, "first", None), (3, None, "x"), (4, "failed", "x"), (5, "second", "x"), (6, "second", "x")]
    records = spark.createDataFrame(
        [(f, "a", "2024-03-02", "acc", campaign, ad, "ad") for f, campaign, ad in names],
        "fetch_id long, ad_id string, date_start string, account_name string, campaign_name string, adset_name string, ad_name string")
    found = name_intervals(records, fetches)
    assert [tuple(r) for r in found.orderBy("valid_from").collect()] == [
        ("a", day(1), day(7), "acc", "first", "x", "ad"), ("a", day(8), None, "acc", "second", "x", "ad")]
    daily = spark.createDataFrame([("a", day(n)) for n in (1, 7, 8, 40)] + [("b", day(1))], "ad_id string, stats_day date")
    joined = with_names(daily, found).orderBy("stats_day").collect()
    assert [r.campaign_name for r in joined] == ["first", "first", "second", "second"]


def test_gaps_equal_a_count_by_day(spark):
    rng = random.Random(9)
    spans, covers, expected = [], [], []
    for key in map(str, range(60)):
        first, last = rng.randint(0, 10), rng.randint(5, 40)
        spans.append((key, day(first), day(last)))
        own = [(a, a + rng.randint(-2, 9)) for a in rng.choices(range(-5, 45), k=rng.randint(0, 6))]
        covers += [(key, day(a), day(b)) for a, b in own] + [(key, None, day(3)), (None, day(0), day(40))]
        missing = [d for d in range(first, last + 1) if not any(a <= d <= b for a, b in own)]
        for d in missing:
            if d - 1 not in missing:
                end = next(e for e in range(d, last + 1) if e + 1 not in missing)
                expected.append((key, day(d), day(end)))
    schema = "k string, from_day date, to_day date"
    found = uncovered_ranges(spark.createDataFrame(spans, schema), spark.createDataFrame(covers, schema), "k")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
