"""Google report files landed as lines of cells.

A report file sits at ``yyyyMMdd/mcc_<manager>/<account>.csv`` (campaign
cost) or ``yyyyMMdd/mcc_fix_<manager>/<account>.csv`` (conversions).  Line 1
is a title, line 2 the header and the last line a ``Total`` row; fields of a
data line bind to the header by name, so a file whose columns come in
another order still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions import strip_dashes
from adledger.sources.fetches import recency, successful

PATH_PATTERN = r"^([^/]*)/mcc_(fix_)?([^/]+)/([^/]+?)(\.csv)?$"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def path_fields(path: Column | str = "file_path") -> dict[str, Column]:
    """Folder day, report kind (``cost``/``conv``), manager (dashes removed)
    and account (the file name's stem) of a report file path."""
    p = F.col(path) if isinstance(path, str) else path
    return {
        "kind": F.when(F.regexp_extract(p, PATH_PATTERN, 2) == "fix_", F.lit("conv"))
        .when(p.rlike(PATH_PATTERN), F.lit("cost")),
        "mcc": strip_dashes(F.regexp_extract(p, PATH_PATTERN, 3)),
        "account_id": F.regexp_extract(p, PATH_PATTERN, 4),
    }


def framing(lines: DataFrame) -> DataFrame:
    """Per fetch and file: total lines, lines whose first cell is not a
    ``yyyy-MM-dd`` day (title, header, totals, stray text) and data rows."""
    first = F.get(F.col("cells"), 0)
    is_day = F.coalesce(F.trim(first).rlike(DAY_PATTERN) & F.try_to_date(F.trim(first), "yyyy-MM-dd").isNotNull(),
                        F.lit(False))
    out = lines.groupBy("fetch_id", "file_path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum(F.when(is_day, 0).otherwise(1)).cast("bigint").alias("rejected_lines"),
    )
    return out.select(
        "fetch_id", "file_path", path_fields()["kind"].alias("kind"), "total_lines", "rejected_lines",
        (F.col("total_lines") - F.col("rejected_lines")).alias("data_rows"),
        (F.col("rejected_lines") == 3).alias("framed_ok"),
    )


def data_lines(lines: DataFrame, fetches: DataFrame, kind: str) -> DataFrame:
    """Data lines of one report kind, from the latest successful fetch of
    every file path, with the header of their file.

    One aggregate over all lines finds each fetched file's header and last
    line and then, on one row per file, the fetch that counts; the lines meet it in one join.
    Title, header and totals (lines 1, 2 and the last) are dropped.  The
    kind is chosen after the join, so a plan that reads both kinds shares the
    scan and the shuffle between them.
    """
    files = lines.groupBy("fetch_id", "file_path").agg(
        F.max("line_no").alias("last_line"),
        F.any_value(F.when(F.col("line_no") == 2, F.col("cells")), ignoreNulls=True).alias("header"),
    ).join(successful(fetches).select("fetch_id", "fetched_at"), "fetch_id")
    pf = path_fields()
    current = files.groupBy("file_path").agg(F.max_by(
        F.struct("fetch_id", "last_line", "header", *[c.alias(n) for n, c in pf.items()]), recency()).alias("file"))
    body = lines.where(F.col("line_no") > 2).join(current, "file_path")
    return body.where(
        (F.col("fetch_id") == F.col("file.fetch_id")) & (F.col("line_no") < F.col("file.last_line"))
        & (F.col("file.kind") == kind)
    ).select("fetch_id", "file_path", "line_no", "cells", "file.header", "file.mcc", "file.account_id")


def field(name: str) -> Column:
    """The cell under header ``name`` of a data line (NULL when absent)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))
