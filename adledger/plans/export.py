r"""Snapchat daily export: tab-separated text, then a staged reload.

The daily rows are written as UTF-8 text, one folder per day, headerless and
unquoted, in a fixed 22-field order.  Inside a field, backslash, tab and line
breaks are written as ``\\``, ``\t``, ``\n`` and ``\r``, and NULL as ``\N``,
so every value reads back as it was.  Doubles are written in their shortest exact
form.  The reload recreates a staging table from the text and overwrites
the stored daily table's partitions of the loaded days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adledger.plans.snapchat import DAILY_COLUMNS, EXPORT_FIELDS, snapchat_daily
from adledger.session import run_folder
from adledger.sinks import by_partition

EXPORT_RESULT = ["day", "campaign_id", "ad_account_id", "paid_impressions", "total_installs", "orig_spend",
                 "swipe_ups", "spend", "paid_ecpm", "ecpsu", "ecpi"]
NULL_FIELD = r"\N"
# Signs that would end a field or line, and how they are written.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def export_schema(daily: DataFrame) -> StructType:
    """The 22 exported fields in export order, typed as in the daily rows."""
    types = {f.name: f.dataType for f in daily.schema.fields}
    return StructType([StructField(n, types[n], True) for n in EXPORT_FIELDS])


def escaped(value: Column) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for sign, written in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(written))
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`: between written backslashes, each escape stands
    for its sign."""

    def signs(part: Column) -> Column:
        for sign, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(sign))
        return part

    return F.when(text != NULL_FIELD, F.array_join(F.transform(F.split(text, r"\\\\"), signs), "\\"))


def write_tsv(daily: DataFrame, path: str) -> None:
    """Headerless, unquoted tab-separated text partitioned by day."""
    lines = daily.select(F.concat_ws("\t", *[escaped(F.col(c)) for c in EXPORT_FIELDS]).alias("value"), "day")
    by_partition(lines, "day").write.mode("errorifexists").partitionBy("day").text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the exported text back under the 22-field schema plus ``day``; a
    line with another number of fields fails the read."""
    lines = spark.read.schema("value string, day date").option("lineSep", "\n").text(path)
    parts = F.split("value", "\t")
    wrong = F.raise_error(F.concat(F.lit("wrong number of fields: "), F.col("value"))).cast("array<string>")
    cells = lines.select("day", F.when(F.size(parts) == len(schema), parts).otherwise(wrong).alias("cells"))
    return cells.select(*[unescaped(F.col("cells")[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)], "day")


def export_and_reload(spark: SparkSession, daily: DataFrame, folder: str) -> DataFrame:
    """Write ``daily`` as text under ``folder`` and return the staging table
    read back from it."""
    write_tsv(daily, folder)
    return read_tsv(spark, folder, export_schema(daily)).select(*DAILY_COLUMNS)


def snapchat_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Snapchat daily rows, load them into a stored table through
    the staging text, and return what is stored."""
    from adledger.plans.jobs import open_table, overwrite_present_days

    daily = snapchat_daily(spark, data_dir)
    folder = run_folder(spark, "snapchat-export")
    staged = export_and_reload(spark, daily, f"{folder}/text")
    table = open_table(spark, "snapchat_daily", f"{folder}/table", staged, "day")
    overwrite_present_days(table, staged)
    return table.read().select(*EXPORT_RESULT)


# Reference SQL (DuckDB): the reloaded text holds exactly the daily rows.

def _export_sql() -> str:
    from adledger.plans.snapchat import SNAPCHAT_DAILY_SQL

    return f"WITH d AS ({SNAPCHAT_DAILY_SQL}) SELECT {', '.join(EXPORT_RESULT)} FROM d"


SNAPCHAT_EXPORT_SQL = _export_sql()
