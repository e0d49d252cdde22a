"""Stored tables partitioned by day, and the writes that keep reruns safe.

Parquet has no UPDATE, DELETE or MERGE, so every mutation is written as a
pure function of (stored rows of the affected days, new rows) whose result
overwrites exactly those day partitions.  Partitions outside the affected days are never read or
written.  Days that the table does not hold yet are written at once.  Otherwise the result
is first staged in the shared checkpoint folder, as it may read what it replaces, and compared with
the stored days by a digest: only days whose content differs are written.
A day that ends up with no rows is cleared with a static
``INSERT OVERWRITE ... PARTITION`` of zero rows, because a dynamic
overwrite leaves partitions it writes no rows to untouched.

Loading the same batch twice gives the same table: every write replaces
whole partitions with a result computed from the batch and what the
partition held outside the batch's scope.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adledger.operators.latest import latest_by
from adledger.session import run_folder


def by_partition(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without this every task writes a file into every day it holds, so a
    write makes tasks x days small files.  The rebalance hint shuffles rows
    by partition value and lets adaptive execution merge small days and split a day
    that is too large for one task, so a hot day never lands in one writer.
    """
    return rows.hint("rebalance", *partition_cols)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class StoredTable:
    """A parquet table at ``location`` registered in the session catalog as
    ``name`` and partitioned by ``partition_col`` (a date column)."""

    def __init__(self, spark: SparkSession, name: str, location: str, schema: StructType,
                 partition_col: str = "stats_day"):
        self.spark, self.name, self.location = spark, name, location.rstrip("/")
        self.partition_col = partition_col
        data = [f for f in schema.fields if f.name != partition_col]
        part = [f for f in schema.fields if f.name == partition_col]
        if len(part) != 1:
            raise ValueError(f"schema has no partition column {partition_col!r}")
        self.columns = [f.name for f in data] + [partition_col]
        self.schema = StructType(data + part)
        # An empty append creates the location if it is new and leaves an
        # existing table as it is.
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy(partition_col).parquet(self.location)
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_quote(partition_col)}) LOCATION '{self.location}'"
        )
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def days(self, days: Sequence[dt.date]) -> DataFrame:
        """Stored rows of the given days only (partition pruned)."""
        return self.read().where(F.col(self.partition_col).isin(list(days)) if days else F.lit(False))

    def held_days(self) -> set[dt.date]:
        """Days that have a partition, from the catalog alone."""
        names = [r.partition.partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {_quote(self.name)}").collect()]
        return {dt.date.fromisoformat(name) for name in names}

    def typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _insert(self, rows: DataFrame) -> None:
        """Overwrite the partitions ``rows`` has rows for, and no others; new ones enter the catalog."""
        by_partition(self.typed(rows), self.partition_col).write.insertInto(_quote(self.name), overwrite=True)

    def _clear(self, day: dt.date) -> None:
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
            for f in self.schema.fields if f.name != self.partition_col)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {_quote(self.name)} PARTITION ({_quote(self.partition_col)} = "
            f"DATE'{day.isoformat()}') SELECT {nulls} WHERE false")


def _stage(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a fresh folder under the shared checkpoint root and
    read them back, cutting the lineage to the table about to be
    overwritten.  Content without any row reads back as such."""
    path = run_folder(table.spark, "stage")
    by_partition(table.typed(rows), table.partition_col).write.mode("errorifexists").partitionBy(table.partition_col).parquet(path)
    return table.spark.read.schema(table.schema).parquet(path)


def affected_days(scope: DataFrame, partition_col: str = "stats_day") -> list[dt.date]:
    """Distinct days of a frame; bounded by the calendar, not the data.

    A row without a day is an error: no partition could hold it, and leaving
    it out would lose it silently.  Set such rows aside first."""
    days = [r[0] for r in scope.select(partition_col).distinct().collect()]
    if None in days:
        raise ValueError(f"row without {partition_col}")
    return days


def day_digests(rows: DataFrame, day: str) -> dict[dt.date, tuple]:
    """Per day, the number of rows and the sum of their hashes: equal for equal
    rows in any order.  Hashes skip nulls, so where they stand is hashed too."""
    row = F.xxhash64(*[c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]).cast("decimal(38,0)")
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(day).agg(F.count(F.lit(1)), F.sum(row)).collect()}


def replace_days(table: StoredTable, rows: DataFrame, days: Sequence[dt.date] | None = None, whole: bool = False) -> list[dt.date]:
    """Make ``rows`` the whole content of the given day partitions; without ``days``, of
    those that it has rows for or, with ``whole``, of the table.
    Rows of other days are ignored; a row without a day is an error.
    Days whose stored content is equal are not written.  Returns the days that were."""
    if days is not None and not days:
        return []
    day, message = F.col(table.partition_col), f"row without {table.partition_col}"
    rows = rows.select(*table.columns)
    if days is not None:
        rows = rows.where(day.isin(list(set(days))) | day.isNull())
    held = table.held_days() if days is None else table.held_days() & set(days)
    if not held:
        before = table.held_days()
        table._insert(rows.withColumn(table.partition_col, F.when(day.isNull(), F.raise_error(F.lit(message))).otherwise(day)))
        return sorted(table.held_days() - before)
    staged = _stage(table, rows)
    new = day_digests(staged, table.partition_col)
    if None in new:
        raise ValueError(message)
    keeps_others = days is None and not whole
    old = day_digests(table.days(held & new.keys() if keeps_others else held), table.partition_col)
    changed = [d for d in new if new[d] != old.get(d)]
    if changed:
        table._insert(staged.where(day.isin(changed)))
    emptied = [d for d in old if d not in new]
    for d in emptied:
        table._clear(d)
    return sorted(changed + emptied)


def merge_scope(table: StoredTable, new_rows: DataFrame, scope: DataFrame, scope_keys: Sequence[str]) -> None:
    """Replace the stored rows inside ``scope`` (rows of ``scope_keys``, the
    day among them) with ``new_rows``; stored rows of the same days outside
    the scope stay.  A scope key with no new rows is cleared."""
    days = affected_days(scope, table.partition_col)
    if not days:
        return
    stored = table.days(days)
    keep = stored.join(scope.select(*scope_keys).distinct(), list(scope_keys), "left_anti")
    replace_days(table, keep.unionByName(new_rows.select(*table.columns)), days)


def upsert_days(table: StoredTable, new_rows: DataFrame, keys: Sequence[str], order: Column) -> None:
    """Insert new keys and overwrite existing ones with the later row by
    ``order``; stored keys absent from the batch survive."""
    days = affected_days(new_rows, table.partition_col)
    if not days:
        return
    merged = latest_by(table.days(days).unionByName(new_rows.select(*table.columns)), keys, order)
    replace_days(table, merged, days)
