"""Raw report files read back to the landed tables, and raw landing."""

import csv
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adledger.plans.fetch_log import REPORT_TABLES, raw_report_landing
from adledger.sinks.landing import land_reports
from adledger.sources import files, load
from adledger.sources.schemas import TRACKER_AD_HEADERS
from tests.compare import normalized


def rows(df, cols):
    return normalized([r.asDict(recursive=True) for r in df.select(*cols).collect()], cols)


def test_tracker_csv_binds_by_header_name(spark, sf0001):
    t = pq.read_table(os.path.join(sf0001, "af_ad_report.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="tracker-")
    headers = list(TRACKER_AD_HEADERS)[::-1]  # another column order than the reader's list
    by_fetch = {}
    for rec in t:
        by_fetch.setdefault(rec["fetch_id"], []).append(rec)
    for fetch_id, part in by_fetch.items():
        with open(os.path.join(folder, f"{fetch_id}.csv"), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(headers + ["Extra column"])
            for rec in sorted(part, key=lambda r: r["row_no"]):
                w.writerow(["" if rec[TRACKER_AD_HEADERS[h]] is None else rec[TRACKER_AD_HEADERS[h]]
                            for h in headers] + ["x"])
    got = files.read_tracker_csv(spark, folder, TRACKER_AD_HEADERS).withColumn(
        "fetch_id", F.regexp_extract("file_path", r"(\d+)\.csv$", 1).cast("bigint"))
    cols = ["fetch_id", "row_no", *TRACKER_AD_HEADERS.values()]
    want = load(spark, sf0001, "af_ad_report").select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(load(spark, sf0001, "af_ad_report")
                                                                              .dtypes)[c] == "string"
          else F.col(c) for c in cols])
    assert rows(got, cols) == rows(want, cols)


def test_report_tree_lines(spark, sf0001):
    lines = pq.read_table(os.path.join(sf0001, "gads_report_lines.parquet")).to_pandas()
    latest = lines.groupby("file_path")["fetch_id"].max().reset_index()
    lines = lines.merge(latest, on=["file_path", "fetch_id"])
    root = tempfile.mkdtemp(prefix="gads-")
    for path, part in lines.groupby("file_path"):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, lineterminator="\n")
            for cells in part.sort_values("line_no")["cells"]:
                w.writerow(list(cells))
    got = files.read_report_tree(spark, root)
    want = spark.createDataFrame(lines[["file_path", "line_no", "cells"]].assign(
        cells=lines["cells"].map(list)), "file_path string, line_no int, cells array<string>")
    assert rows(got, ["file_path", "line_no", "cells"]) == rows(want, ["file_path", "line_no", "cells"])


def test_insights_and_snapchat_json(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="json-")
    fb = pq.read_table(os.path.join(sf0001, "fb_insights.parquet")).to_pylist()
    with open(os.path.join(folder, "insights.json"), "w", encoding="utf-8") as fh:
        for rec in fb:
            rec = {k: v for k, v in rec.items() if k != "fetch_id" and v is not None}
            fh.write(json.dumps(rec) + "\n")
    got = files.read_insights_json(spark, os.path.join(folder, "insights.json"))
    want = load(spark, sf0001, "fb_insights")
    cols = ["ad_id", "country", "date_start", "spend", "impressions", "actions", "unique_actions"]
    assert rows(got, cols) == rows(want, cols)

    camps = pq.read_table(os.path.join(sf0001, "snap_campaigns.parquet")).to_pylist()
    with open(os.path.join(folder, "campaigns.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"campaigns": [{"campaign": c["campaign"]} for c in camps]}) + "\n")
    got = files.read_campaign_listings(spark, os.path.join(folder, "campaigns.json"))
    assert rows(got, ["ad_account_id", "campaign"]) == rows(load(spark, sf0001, "snap_campaigns"),
                                                            ["ad_account_id", "campaign"])

    stats = pq.read_table(os.path.join(sf0001, "snap_stats.parquet")).to_pylist()
    with open(os.path.join(folder, "stats.json"), "w", encoding="utf-8") as fh:
        for s in stats:
            fh.write(json.dumps({k: v for k, v in s.items() if k != "fetch_id"}) + "\n")
    got = files.read_stats_responses(spark, os.path.join(folder, "stats.json"))
    cols = ["campaign_id", "start_time", "request_status", "timeseries_stats"]
    assert rows(got, cols) == rows(load(spark, sf0001, "snap_stats"), cols)


def test_landing_twice_lands_each_fetch_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="landing-")
    tables = {name: load(spark, sf0001, name) for name in REPORT_TABLES}
    fetches = load(spark, sf0001, "report_fetches")
    land_reports(spark, tables, fetches, root)
    land_reports(spark, tables, fetches, root)
    counts = {}
    for name in REPORT_TABLES:
        for r in spark.read.parquet(f"{root}/{name}").groupBy("fetch_id").count().collect():
            counts[r.fetch_id] = counts.get(r.fetch_id, 0) + r["count"]
    expected = {r.fetch_id: r.landed_rows for r in raw_report_landing(spark, sf0001).collect()}
    frame = {r.fetch_id for r in fetches.where("source in ('gads_cost', 'gads_conv')").collect()}
    for fid, n in expected.items():
        landed = counts.get(fid, 0) - (3 if fid in frame and counts.get(fid, 0) >= 3 else 0)
        assert landed == n, (fid, landed, n)


def test_line_numbers_across_splits(spark):
    # Files large enough to be read in several splits each: line i holds i.
    root = tempfile.mkdtemp(prefix="gads-split-")
    sizes = {"20240301/mcc_1/11.csv": 6000, "20240301/mcc_1/12.csv": 1, "20240302/mcc_fix_2/21.csv": 3500}
    for path, n in sizes.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.writelines(f"{i},padding-{i:08d}\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = files.read_report_tree(spark, root)
        assert got.rdd.getNumPartitions() > 3
        bad = got.where(F.col("line_no") != F.col("cells")[0].cast("int")).count()
        counts = {r["file_path"]: (r["n"], r["top"]) for r in
                  got.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("top")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bad == 0
    assert counts == {p: (n, n) for p, n in sizes.items()}


def test_paged_fetch_round_trip(spark, sf0001):
    from adledger.sources.paged import fetch_pages, parse_records

    table = load(spark, sf0001, "af_ad_report")
    as_text = table.select("fetch_id", "row_no", F.to_json(F.struct(*table.columns)).alias("j")).collect()
    by_fetch = {}
    for r in sorted(as_text, key=lambda r: (r.fetch_id, r.row_no)):
        by_fetch.setdefault(str(r.fetch_id), []).append(r.j)
    by_fetch["0"] = []  # a request answered by one empty page
    root, size = tempfile.mkdtemp(prefix="pages-"), 7
    for fid, recs in by_fetch.items():
        os.makedirs(os.path.join(root, fid))
        chunks = [recs[i:i + size] for i in range(0, len(recs), size)] or [[]]
        for n, chunk in enumerate(chunks, 1):
            nxt = str(n + 1) if n < len(chunks) else None
            with open(os.path.join(root, fid, f"{n}.json"), "w", encoding="utf-8") as fh:
                json.dump({"records": [json.loads(x) for x in chunk], "next": nxt}, fh)

    def fetch_page(request, token):
        with open(os.path.join(root, request["request_id"], f"{token or '1'}.json"), encoding="utf-8") as fh:
            page = json.load(fh)
        return [json.dumps(x) for x in page["records"]], page["next"]

    requests = spark.createDataFrame([(fid,) for fid in by_fetch], "request_id string")
    fetched = fetch_pages(requests, fetch_page, parallelism=3)
    got = parse_records(fetched, table.schema)
    assert rows(got, table.columns) == rows(table, table.columns)
    # Pages and positions restore each request's record order.
    placed = {(r.request_id, (r.page_no - 1) * size + r.record_no, r.record) for r in fetched.collect()}
    want = {(fid, i, json.dumps(json.loads(x))) for fid, recs in by_fetch.items() for i, x in enumerate(recs, 1)}
    assert placed == want

    def endless(request, token):
        return [], "again"

    try:
        fetch_pages(requests.limit(1), endless).count()
    except Exception as exc:
        assert "repeats" in str(exc)
    else:
        raise AssertionError("a repeating page token must fail the fetch")


def test_tracker_reports_bind_by_their_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Date,Installs,"Ad, name"\n2024-03-01,5,"x, ""y"""\n')
    (tmp_path / "b.csv").write_text("\ufeffAd,Date,Installs\n\nz,2024-03-02,7\n,2024-03-03,\n")
    headers = {"Date": "install_time", "Installs": "installs", "Ad": "ad", "Ad, name": "ad_name"}
    rows = files.read_tracker_csv(spark, str(tmp_path), headers).orderBy("install_time").drop("file_path").collect()
    assert [tuple(r) for r in rows] == [
        (1, "2024-03-01", 5, None, 'x, "y"'), (1, "2024-03-02", 7, "z", None), (2, "2024-03-03", None, None, None)]
