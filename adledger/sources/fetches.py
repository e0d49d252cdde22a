"""The fetch log: which report request is the current truth for which days.

Every landed report row carries the ``fetch_id`` of the request that brought
it.  Requests fail and are retried, come back empty, and are repeated days
later with restated values; overlapping ranges (daily loads plus weekly
backfills) cover a day more than once.  The rules here decide, per day, which
fetch wins.  They run on the fetch log only, which is far smaller than the
report rows, and the report rows then meet the winners in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_COLUMNS = ["source", "app_id", "platform", "account_id", "campaign_id", "from_day", "to_day"]
OK_STATUS = 200


def is_successful(status: Column | str = "http_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c == F.lit(OK_STATUS), F.lit(False))


def recency(fetched_at: str = "fetched_at", fetch_id: str = "fetch_id") -> Column:
    """Ordering key of fetches: the greatest ``fetched_at``, then ``fetch_id``, is the latest."""
    return F.struct(F.col(fetched_at).alias("fetched_at"), F.col(fetch_id).alias("fetch_id"))


def successful(fetches: DataFrame, source: str | None = None) -> DataFrame:
    out = fetches.where(is_successful())
    if source is not None:
        out = out.where(F.col("source") == F.lit(source))
    return out


def latest_per_scope(fetches: DataFrame) -> DataFrame:
    """One row per scope (source, app, platform, account, campaign, day range;
    NULLs equal) that has a successful fetch: the latest successful fetch and
    the number of fetches of the scope in any status."""
    ok = is_successful()
    latest = F.max(F.when(ok, F.struct(
        F.col("fetched_at"), F.col("fetch_id"), F.col("row_count"))))
    return (
        fetches.groupBy(*SCOPE_COLUMNS)
        .agg(latest.alias("w"), F.count(F.lit(1)).alias("n_fetches"))
        .where(F.col("w").isNotNull())
        .select(*SCOPE_COLUMNS, "w.fetch_id", "w.fetched_at", "w.row_count", "n_fetches")
    )


def covered_days(fetches: DataFrame) -> DataFrame:
    """One row per fetch and day of its inclusive ``[from_day, to_day]`` range."""
    return fetches.withColumn("stats_day", F.explode(F.sequence(F.col("from_day"), F.col("to_day"))))


def day_winners(fetches: DataFrame, keys: list[str], with_rows: DataFrame | None = None) -> DataFrame:
    """The latest fetch per ``keys`` and covered day.

    ``fetches`` is already restricted to the successful fetches of one
    source.  When ``with_rows`` (a frame of ``fetch_id``) is given, only
    fetches that landed at least one row compete, so an empty response
    changes nothing; otherwise an empty latest fetch wins and clears its days.
    Returns ``keys``, ``stats_day`` and the winning ``fetch_id``.
    """
    f = fetches.select(*keys, "fetch_id", "fetched_at", "from_day", "to_day")
    if with_rows is not None:
        f = f.join(with_rows.select("fetch_id").distinct(), "fetch_id", "left_semi")
    days = covered_days(f)
    return (
        days.groupBy(*keys, "stats_day")
        .agg(F.max(recency()).alias("w"))
        .select(*keys, "stats_day", F.col("w.fetch_id").alias("fetch_id"))
    )
