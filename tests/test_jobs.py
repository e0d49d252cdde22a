"""Loads into stored tables: reruns, partial reloads and cleared days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger.plans import google, jobs, retention
from adledger.session import run_folder
from adledger.sinks import replace_days, upsert_days
from adledger.sources import load


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def google_tables(spark, sf001):
    names = ("gads_report_lines", "report_fetches", "ad_accounts", "conversion_types")
    return {name: load(spark, sf001, name) for name in names}


def open_google(spark, given, name):
    lines, fetches, accounts, types = given.values()
    folder = run_folder(spark, name)
    cost = jobs.open_table(spark, f"{name}_cost", f"{folder}/cost", google.google_cost(lines, fetches, accounts, types))
    conversions = jobs.open_table(spark, f"{name}_conversions", f"{folder}/conv", google.conversion_rows(lines, fetches))
    return cost, conversions


def test_google_load_of_one_file_leaves_the_rest(spark, google_tables):
    lines, fetches, accounts, types = google_tables.values()
    cost, conversions = open_google(spark, google_tables, "one_file")
    jobs.load_google(spark, lines, fetches, accounts, types, cost, conversions)
    expected = google.google_cost(lines, fetches, accounts, types)
    before = rows(cost.read().select(*expected.columns)), rows(conversions.read())
    assert before[0] == rows(expected) and any(r[-1] is not None for r in before[0])

    path = lines.where("file_path not like '%mcc_fix_%'").agg(F.max("file_path")).first()[0]
    touched = jobs.load_google(spark, lines.where(F.col("file_path") == path), fetches, accounts, types, cost, conversions)
    assert len(touched) == 1
    assert (rows(cost.read().select(*expected.columns)), rows(conversions.read())) == before


def test_late_conversions_correct_stored_costs(spark, google_tables):
    lines, fetches, accounts, types = google_tables.values()
    cost, conversions = open_google(spark, google_tables, "late_conversions")
    late = F.col("file_path").like("%mcc_fix_%")
    jobs.load_google(spark, lines.where(~late), fetches, accounts, types, cost, conversions)
    assert cost.read().where("conversions is not null").isEmpty()
    jobs.load_google(spark, lines.where(late), fetches, accounts, types, cost, conversions)
    expected = google.google_cost(lines, fetches, accounts, types)
    assert rows(cost.read().select(*expected.columns)) == rows(expected)


def test_retention_load_and_reload_that_clears_days(spark, sf001):
    report, fetches = load(spark, sf001, "af_retention_report"), load(spark, sf001, "report_fetches")
    folder = run_folder(spark, "retention-load")
    detail_rows = retention.retention_rows(report, fetches)
    detail = jobs.open_table(spark, "retention_detail", f"{folder}/detail", detail_rows)
    summary = jobs.open_table(spark, "retention_sums", f"{folder}/summary", retention.retention_with_subtotals(detail_rows))
    days = jobs.load_retention(spark, report, fetches, detail, summary)
    assert rows(detail.read().select(*detail_rows.columns)) == rows(detail_rows)
    everything = retention.retention_with_subtotals(detail_rows)
    assert rows(summary.read().select(*everything.columns)) == rows(everything)

    # A later, empty fetch of all apps for the last day (made up for the test).
    last = max(days)
    empty = (fetches.where("source = 'af_retention' and http_status = 200").dropDuplicates(["app_id", "platform"])
             .withColumns({"fetch_id": F.col("fetch_id") + 10**9, "from_day": F.lit(last), "to_day": F.lit(last),
                           "fetched_at": F.lit(dt.datetime(2030, 1, 1)), "row_count": F.lit(0)}))
    jobs.load_retention(spark, report.limit(0), empty, detail, summary)
    assert detail.days([last]).isEmpty() and summary.days([last]).isEmpty()
    assert rows(detail.read().select(*detail_rows.columns)) == rows(detail_rows.where(F.col("stats_day") != last))


def test_fact_range_and_present_days(spark):
    day = lambda d: dt.date(2024, 3, d)
    facts = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, day(3))], "cost int, stats_day date")
    table = jobs.open_table(spark, "fact_range", run_folder(spark, "fact"), facts)
    jobs.replace_fact_range(spark, facts, table, day(1), day(3))
    jobs.replace_fact_range(spark, facts.where("cost = 2"), table, day(2), day(3))
    assert rows(table.read()) == [(1, day(1)), (2, day(2))]
    assert jobs.overwrite_present_days(table, spark.createDataFrame([(9, day(2))], facts.schema)) == [day(2)]
    assert rows(table.read()) == [(1, day(1)), (9, day(2))]
    jobs.replace_fact_range(spark, facts.limit(0), table, day(1), day(3))
    assert table.read().isEmpty()


def test_row_without_a_day_is_an_error(spark):
    facts = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, None)], "cost int, stats_day date")
    table = jobs.open_table(spark, "no_day", run_folder(spark, "no-day"), facts)
    with pytest.raises(Exception, match="row without stats_day"):
        upsert_days(table, facts, ["cost"], F.col("cost"))
    with pytest.raises(Exception, match="row without stats_day"):
        replace_days(table, facts, [dt.date(2024, 3, 1)])
    assert table.read().isEmpty()
