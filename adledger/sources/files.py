"""Readers for report files as vendors deliver them.

* Tracker reports: CSV with a header row; columns bind by header name, so a
  report whose columns come in another order, or with extra columns, reads
  the same.
* Google reports: a folder tree ``<yyyyMMdd>/mcc_<manager>/<account>.csv``
  of framed CSV files (title, header, rows, totals), read as numbered lines
  of cells so that framing can be checked before binding fields.
* Facebook insights and Snapchat responses: JSON under declared schemas.

Every reader keeps the file each row came from (``_metadata.file_path``);
the caller maps files to fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import to_bigint
from adledger.sources.schemas import (COUNT_COLUMNS, FACEBOOK_INSIGHT, SNAPCHAT_CAMPAIGNS_RESPONSE,
                                      SNAPCHAT_STATS_RESPONSE)

# A comma outside double quotes.
CSV_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def with_line_numbers(rows: DataFrame, name: str, file_col: str = "file_path") -> DataFrame:
    """Add ``name``, the 1-based position of each row within its file.

    A scan reads the splits of a file in offset order into ascending
    partitions, and rows keep their order inside a partition.  So a row's
    position is the number of the file's rows in earlier partitions plus its
    rank inside its own partition.  The per-(file, partition) counts are a
    small table; only it is ordered by a window, and the rows meet it in a
    join on (file, partition), so no file has to fit in one task.
    """
    tagged = rows.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    splits = tagged.groupBy(file_col, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(file_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file_col, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_seq") - F.col("_first") + 1
    return (tagged.join(offsets, [file_col, "_part"]).withColumn(name, position.cast("int"))
            .drop("_part", "_seq", "_first", "_before"))


def csv_cells(line: Column) -> Column:
    """The fields of a CSV line; unquoted empty ones are NULL."""
    return F.transform(F.split(line, CSV_FIELD_SPLIT), lambda c: F.when(
        c != "", F.regexp_replace(F.regexp_replace(c, r'^"|"$', ""), '""', '"')))


def read_tracker_csv(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """Tracker CSV reports, each bound by its own file's header.

    Returns ``file_path``, ``row_no`` (data row within the file) and the
    landed column names of ``headers``; counts are bigint, the rest text.
    Files of one folder may order their columns differently.  A header missing from a file reads NULL; blank
    lines do not count."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), "value").where("trim(value) != ''")
    numbered = with_line_numbers(lines, "line_no").withColumn("cells", csv_cells(F.regexp_replace("value", "^\ufeff", "")))
    header = numbered.where("line_no = 1").select("file_path", F.col("cells").alias("header"))
    rows = numbered.where("line_no > 1").join(header, "file_path")
    cols = []
    for name, column in headers.items():
        at = F.array_position("header", F.lit(name))
        value = F.when(at > 0, F.get("cells", (at - 1).cast("int")))
        cols.append((to_bigint(value) if column in COUNT_COLUMNS else value).alias(column))
    return rows.select("file_path", (F.col("line_no") - 1).alias("row_no"), *cols)


def read_report_tree(spark: SparkSession, root: str) -> DataFrame:
    """Google report files under ``root`` as (file_path relative to the
    root, line_no, cells); quoted fields keep their commas."""
    root = root.rstrip("/")
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, r"(\d{8}/mcc_[^/]+/[^/]+)$", 1)
    rows = with_line_numbers(lines.select(rel.alias("file_path"), "value"), "line_no")
    cells = F.transform(csv_cells(F.col("value")), lambda c: F.coalesce(c, F.lit("")))
    return rows.select("file_path", "line_no", cells.alias("cells"))


def read_insights_json(spark: SparkSession, path: str) -> DataFrame:
    """Facebook insight records, one JSON object per line."""
    return spark.read.schema(FACEBOOK_INSIGHT).json(path).withColumn("file_path", F.col("_metadata.file_path"))


def read_campaign_listings(spark: SparkSession, path: str) -> DataFrame:
    """Snapchat campaign listing responses flattened to one campaign per row."""
    resp = spark.read.schema(SNAPCHAT_CAMPAIGNS_RESPONSE).json(path)
    return resp.select(F.col("_metadata.file_path").alias("file_path"),
                       F.explode("campaigns").alias("c")).select(
        "file_path", F.col("c.campaign.ad_account_id").alias("ad_account_id"), F.col("c.campaign").alias("campaign"))


def read_stats_responses(spark: SparkSession, path: str) -> DataFrame:
    """Snapchat stats responses, one JSON object per line."""
    return spark.read.schema(SNAPCHAT_STATS_RESPONSE).json(path).withColumn(
        "file_path", F.col("_metadata.file_path"))
