"""The daily refresh against full loads of the fetches known before and after."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from adledger.plans import attribution, facebook, google, refresh, retention, unified
from adledger.sources import load


def contents(inputs, fetches):
    """Each table as one load of ``fetches`` gives it."""
    ads = attribution.attribution_ads(inputs["af_ad_report"], fetches)
    cost = google.google_cost(inputs["gads_report_lines"], fetches, inputs["ad_accounts"], inputs["conversion_types"])
    facebook_ads = facebook.facebook_ads(inputs["fb_insights"], fetches)
    return {
        "attribution_ads_load": ads,
        "attribution_rollup_day_ad": attribution.rollup(ads, "ad_id"),
        "attribution_rollup_day_campaign": attribution.rollup(ads, "campaign_id"),
        "retention_summary": retention.retention_with_subtotals(retention.retention_rows(inputs["af_retention_report"], fetches)),
        "google_cost_daily": cost,
        "google_conversions_daily": google.conversion_rows(inputs["gads_report_lines"], fetches).select(*google.CONVERSION_COLUMNS),
        "facebook_daily": facebook_ads,
        "unified_ad_performance": unified.unified_fact(cost, facebook_ads, ads, inputs["account_codes"]),
    }


def test_changes_equal_the_difference_of_full_loads(spark, sf0001):
    inputs = {n: load(spark, sf0001, n) for n in ("report_fetches", *refresh.REPORTS, *refresh.LOOKUPS)}
    day = refresh.DEFAULT_RUN_DAY
    before = F.col("fetched_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    until = F.col("fetched_at") < F.lit(dt.datetime(day.year, day.month, day.day + 1, tzinfo=dt.timezone.utc))
    old, new = (contents(inputs, inputs["report_fetches"].where(x)) for x in (before, until))
    expected = set()
    for name in old:
        a, b = (Counter((r.stats_day, str(r)) for r in x[name].select(*old[name].columns).collect()) for x in (old, new))
        for d in {d for d, _ in a | b}:
            x, y = ({k: n for k, n in c.items() if k[0] == d} for c in (a, b))
            if x != y:
                expected.add((name, d, sum(y.values()), sum(n for k, n in y.items() if k not in x), sum(n for k, n in x.items() if k not in y)))
    assert {tuple(r) for r in refresh.refresh(spark, inputs, day).collect()} == expected and len(expected) > 8
