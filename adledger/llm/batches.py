"""Run a Python function over small slices of a DataFrame's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.session import run_folder

Columns = dict[str, list]


def map_slices(rows: DataFrame, function: Callable[[Columns], Columns], schema: str, slice_rows: int = 256) -> DataFrame:
    """Apply ``function`` to slices of ``slice_rows`` rows inside each task.

    ``function`` gets and returns a dict of column name to list of values.
    Slices keep a Python worker's memory at a few hundred texts however
    large the partition and its Arrow batches are.
    """
    target = to_arrow(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                made = function({n: part.column(n).to_pylist() for n in part.schema.names})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in target], schema=target)

    return rows.mapInArrow(run, schema)


def to_arrow(rows: DataFrame, schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema string."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def stored(rows: DataFrame, purpose: str, compression: str = "snappy", **options: str) -> DataFrame:
    """Write ``rows`` to a fresh table in the shared checkpoint folder and
    read them back: later steps neither repeat the work nor depend on the
    executors that did it."""
    spark = rows.sparkSession
    path = run_folder(spark, purpose)
    rows.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
