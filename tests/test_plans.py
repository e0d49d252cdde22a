"""Physical plans: the work stays in generated JVM code, filters and column
pruning reach the scans, and the shapes chosen for scale are kept."""

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from adledger.plans import attribution, facebook, google, retention, snapchat, unified
from adledger.plans.reference_sql import JOBS
from adledger.sinks import StoredTable, replace_days

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]
# Stored loads are planned as their transforms; what they return is a table scan.
TRANSFORMS = [
    attribution.load_attribution_ads, attribution.attribution_rollup_day_ad, retention.load_retention,
    retention.retention_summary, retention.retention_cohort_backfill, google.google_cost_daily,
    google.google_conversions_daily, facebook.facebook_daily, snapchat.snapchat_daily, unified.unified_ad_performance,
]
STORING = ("adledger.plans.stored", "adledger.plans.ledger", "adledger.plans.export", "adledger.streaming.jobs", "adledger.streaming.retention")
BATCH_JOBS = [job for job in JOBS.values() if job.__module__ not in STORING] + TRANSFORMS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda job: job.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_subtotals_are_one_expand(spark, sf0001):
    plan = plan_text(retention.retention_summary(spark, sf0001))
    # The formatted plan lists each node once as "(n) Name" in its details.
    assert len([line for line in plan.splitlines() if line.startswith("(") and line.endswith(") Expand")]) == 1


def test_top_k_limits_each_task_before_the_shuffle(spark, sf0001):
    plan = plan_text(attribution.top_campaigns_by_installs(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_days_are_partition_pruned(spark):
    folder = tempfile.mkdtemp(prefix="pruned-")
    rows = spark.createDataFrame([(1, dt.date(2024, 3, d)) for d in (1, 2, 3)], "v int, stats_day date")
    table = StoredTable(spark, "pruned_days", folder, rows.schema)
    replace_days(table, rows, [dt.date(2024, 3, d) for d in (1, 2, 3)])
    picked = table.days([dt.date(2024, 3, 2)])
    plan = plan_text(picked)
    assert "PartitionFilters: [isnotnull(stats_day" in plan
    assert [r.v for r in picked.collect()] == [1]
    assert picked.select(F.col("stats_day")).distinct().count() == 1


def test_report_lines_are_scanned_three_times_at_most(spark, sf0001):
    cost = google.google_cost_daily(spark, sf0001)
    cost.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cost.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert 1 <= sum("FileScan" in line and "line_no" in line for line in final.splitlines()) <= 3
