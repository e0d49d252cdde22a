"""Stored device sketches against exact counts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.plans.active_devices import active_devices, device_sketches, load_summaries, rolling, rolling_active_devices
from adledger.plans.jobs import open_table
from adledger.sources import load
from tests.compare import duckdb_rows

EXACT_SQL = """
WITH a AS (SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, app_id, media_source, appsflyer_id FROM af_raw_events),
s AS (SELECT *, false AS all_sources FROM a UNION SELECT day, app_id, NULL, appsflyer_id, true FROM a),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS on_day FROM a)
SELECT on_day, app_id, media_source, all_sources, count(DISTINCT appsflyer_id) FILTER (WHERE on_day - day < 7), count(DISTINCT appsflyer_id)
FROM d JOIN s ON on_day - day BETWEEN 0 AND 27 GROUP BY ALL
"""


def check(spark, folder):
    exact = {tuple(r[:4]): r[4:] for r in duckdb_rows(folder, EXACT_SQL)[1]}
    rows = rolling_active_devices(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        for found, real in zip(row[4:], exact[tuple(row[:4])]):
            assert abs(found - real) <= 0.05 * real, row
    return rows


def test_within_five_percent(spark, sf001):
    assert len(check(spark, sf001)) > 500


def test_odd_rows(spark, odd):
    check(spark, odd)


def test_any_range_from_summaries_and_reload_of_one_day(spark, sf0001):
    events = load(spark, sf0001, "af_raw_events")
    table = open_table(spark, "sketches", tempfile.mkdtemp(), device_sketches(events))
    load_summaries(table, events.unionByName(events))
    first, last = dt.date(2024, 3, 10), dt.date(2024, 4, 9)
    day = utc_date("event_time")
    exact = {r.app_id: r.n for r in events.where(day.between(first, last)).groupBy("app_id").agg(F.count_distinct("appsflyer_id").alias("n")).collect()}
    found = {r.app_id: r.devices for r in active_devices(table.read().where(F.col("stats_day").between(first, last))).collect()}
    assert found.keys() == exact.keys() and all(abs(found[a] - exact[a]) <= 0.05 * exact[a] for a in exact)

    others = lambda: sorted(map(str, table.read().where(F.col("stats_day") != first).collect()))
    before = others()
    one = events.where(day == first).limit(1)
    load_summaries(table, one, [first])
    assert [r.devices for r in active_devices(table.days([first]), "stats_day").collect()] == [1] and others() == before


def test_no_events(spark, sf0001):
    assert rolling(device_sketches(load(spark, sf0001, "af_raw_events").limit(0))).count() == 0
