"""Days on which a campaign's delivery jumped to another level and stayed there."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans.unified import report_delivery

SHORTEST = 7  # days of one level
CAUTION = 3.0  # price of a cut, in noise variances times the logarithm of the series' length
SAME = 1e-9  # sums closer than this share of the total count as equal


def levels(x: np.ndarray, shortest: int = SHORTEST, caution: float = CAUTION) -> list[int]:
    """First positions of the segments that fit ``x`` best with a constant level each.

    The squared distances from the levels plus a price per cut are least over
    all ways to cut; of equal ones those with the fewest, then the earliest cuts.  Prefix
    sums give any segment's distances at once, so the search takes the square of the length."""
    n = len(x)
    if n < 2 * shortest:
        return [0]
    x = x - x[0]
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    price = caution * np.square(np.diff(x)).mean() / 2 * math.log(n)
    best = np.full(n + 1, np.inf)
    best[0] = -price  # the first segment needs no cut
    cuts: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        total = best[starts] + price + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        equal = np.flatnonzero(total <= total.min() + SAME * squares[n])
        chosen = min(equal.tolist(), key=lambda start: (len(cuts[start]), [*cuts[start], start]))
        best[end], cuts[end] = total[chosen], [*cuts[chosen], chosen]
    return cuts[n]


def find_breaks(delivery: DataFrame) -> DataFrame:
    """One row per network, campaign and stretch of days on one level of delivery.

    Levels are means of ``ln(1 + impressions)``, so a break is a change by a
    factor.  Days without a row are skipped.  A campaign's series, one number a day, is
    searched in one piece; a campaign without a break has one row."""
    schema = "network string, campaign_id string, segment int, from_day date, to_day date, days int, level double, change double"

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["stats_day", "x"])
        x, days = rows["x"].to_numpy(), rows["stats_day"].to_numpy()
        first = levels(x)
        last = [*first[1:], len(x)]
        means = [x[a:b].mean() for a, b in zip(first, last)]
        return pd.DataFrame({
            "network": rows["network"].iloc[0], "campaign_id": rows["campaign_id"].iloc[0], "segment": range(1, len(first) + 1),
            "from_day": days[first], "to_day": days[np.array(last) - 1], "days": np.subtract(last, first),
            "level": means, "change": [None, *np.diff(means)]})

    shown = F.greatest(F.coalesce("impressions", F.lit(0)), F.lit(0))
    series = delivery.select("network", "campaign_id", "stats_day", F.log1p(shown.cast("double")).alias("x"))
    return series.groupBy("network", "campaign_id").applyInPandas(segments, schema)


def delivery_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_breaks(report_delivery(spark, data_dir))
