"""Raw landing: keep every report row as delivered, by source and fetch day.

Landed rows are the replay source when a normalisation rule changes.  A
fetch lands once: rows of fetches already present in the landing table are
not written again, so rerunning a landing after a partial failure only adds
what is missing.  Each table lands in one append job, whose commit makes its
files visible all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import utc_date
from adledger.sinks.tables import by_partition
from adledger.sources.fetches import successful


def land_table(spark: SparkSession, rows: DataFrame, fetches: DataFrame, target: str) -> DataFrame:
    """Append the rows of successful, not yet landed fetches to ``target``
    partitioned by source and fetch day.  Returns the rows written."""
    ok = successful(fetches).select("fetch_id", "source", utc_date("fetched_at").alias("fetch_day"))
    tagged = rows.join(ok, "fetch_id")
    # An empty append creates the landing table on first use and leaves it as it is otherwise.
    tagged.where(F.lit(False)).write.mode("append").partitionBy("source", "fetch_day").parquet(target)
    landed = spark.read.schema(tagged.schema).parquet(target).select("fetch_id").distinct()
    new = tagged.join(landed, "fetch_id", "left_anti")
    by_partition(new, "source", "fetch_day").write.mode("append").partitionBy("source", "fetch_day").parquet(target)
    return new


def land_reports(spark: SparkSession, tables: dict[str, DataFrame], fetches: DataFrame, root: str) -> None:
    """Land every report table under ``root/<table name>``."""
    for name, rows in tables.items():
        land_table(spark, rows, fetches, f"{root.rstrip('/')}/{name}")
