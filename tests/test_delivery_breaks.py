"""Levels of delivery: planted jumps, series without one, and all ways to cut short series."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from adledger.plans.delivery_breaks import delivery_breaks, find_breaks, levels
from adledger.plans.unified import report_delivery


def plain_levels(x, shortest):
    """Every way to cut, compared one by one."""
    n = len(x)
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(n) if n > 1 else 0
    best = None
    for count in range(n // shortest or 1):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if count and min(np.diff(edges)) < shortest:
                continue
            total = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * count
            if best is None or total < best[0] - 1e-9:
                best = total, [0, *cuts]
    return best[1]


def test_equals_all_ways_to_cut():
    rng = np.random.default_rng(1)
    several = 0
    for _ in range(300):
        x = rng.normal(size=rng.integers(1, 15)) * 0.4 + np.repeat(rng.integers(0, 3, size=5), 3)[:1]
        x = x + np.where(np.arange(len(x)) >= rng.integers(0, 15), rng.integers(0, 4), 0)
        if rng.random() < 0.2:
            x = np.round(x)  # equal sums
        found = levels(x, 3)
        assert found == plain_levels(x, 3), x
        several += len(found) > 1
    assert several > 50


def test_planted_jumps(spark):
    rng = random.Random(2)
    day = lambda i: dt.date(2024, 3, 1) + dt.timedelta(days=i)
    noisy = lambda level: int(level * rng.uniform(0.8, 1.25))
    rows = [("google", "jump", day(i), noisy(1000 if i < 30 else 9000 if i < 50 else 2000)) for i in range(80)]
    rows += [("google", "steady", day(i), noisy(500)) for i in range(80)] + [("google", "flat", day(i), 70) for i in range(80)]
    rows += [("snapchat", "short", day(2 * i), [None, -5, 900][i % 3]) for i in range(6)]
    found = {}
    for r in find_breaks(spark.createDataFrame(rows, "network string, campaign_id string, stats_day date, impressions long")).collect():
        found.setdefault(r.campaign_id, []).append(r)
    assert [(r.segment, r.from_day, r.to_day, r.days) for r in found["jump"]] == [
        (1, day(0), day(29), 30), (2, day(30), day(49), 20), (3, day(50), day(79), 30)]
    assert found["jump"][0].change is None and abs(found["jump"][1].change - math.log(9)) < 0.2
    assert [len(found[c]) for c in ("steady", "flat", "short")] == [1, 1, 1]
    assert found["short"][0].days == 6 and found["short"][0].to_day == day(10) and math.isclose(found["short"][0].level, math.log(901) / 3)


def test_every_day_lies_in_one_segment(spark, odd):
    assert sum(r.days for r in delivery_breaks(spark, odd).collect()) == report_delivery(spark, odd).count()
