"""Input tables.

Every input is one parquet table per name inside a data folder.  Readers
return plain DataFrames so that Catalyst prunes columns and pushes filters
into the parquet scan; nothing here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS: dict[tuple[str, str], StructType] = {}


def table_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of the parquet table at ``path``, inferred once per
    application.

    Inferring a parquet schema runs a Spark job over file footers; an input
    table read by many jobs of one application pays it only the first time.
    Only the schema is kept: every read still lists the files afresh, and
    parquet binds columns by name, so a table rewritten with the same
    columns reads its new content.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return _SCHEMAS[key]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    path = table_path(data_dir, name)
    return spark.read.schema(table_schema(spark, path)).parquet(path)


def stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table, on any file system Spark reads.

    A file stream source watches a folder.  A table stored as a folder is
    watched itself; for a table stored as one file, its parent folder is,
    with a filter that keeps this file.  Spark lists the table's files to
    tell the two apart.  A table without any file is an error.  The schema is taken from the
    table as it stands, as streaming sources do not infer one.
    """
    path = table_path(data_dir, name)
    schema = table_schema(spark, path)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"no data files in {path}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) > 1 or not files[0].endswith(f"/{name}.parquet"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
