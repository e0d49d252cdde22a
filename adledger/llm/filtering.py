"""Keep the documents that a classifier accepts, with all their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from adledger.llm import quality, toxicity


def with_value(docs: DataFrame, maker: Callable[[], Callable[[str], object]], kind: str) -> DataFrame:
    """``row``, all columns of a document, and ``value``, made from its text.

    ``maker`` runs once per task and returns the function of a text.  The
    columns stay in Arrow form and cannot clash with those added later.
    """
    schema = StructType([StructField("row", docs.schema), *StructType.fromDDL(f"value {kind}")])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = maker()
        for batch in batches:
            row = batch.column("row")
            made = [make(text.as_py() or "") for text in row.field("text")]
            yield pa.RecordBatch.from_arrays([row.cast(target.field("row").type), pa.array(made, target.field("value").type)], schema=target)

    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema)


def of_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """``docs`` whose quality score is at least ``threshold``."""
    used = np.flatnonzero(weights)
    values = weights[used]

    def maker():
        full = np.zeros(quality.BUCKETS + 1, np.float32)
        full[used] = values
        return lambda text: quality.score(full, text)

    return with_value(docs, maker, "double").where(F.col("value") >= threshold).select("row.*")


def not_toxic(docs: DataFrame, model: toxicity.ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` whose toxicity score is below ``threshold``.  A model that has only
    seen toxic texts cannot tell clean ones apart; it is an error."""
    if model.trees is None:
        if model.base_rate >= threshold:
            raise ValueError("the toxicity labels hold no clean text to learn from")
        return docs
    lexicon = model.lexicon
    rows = with_value(docs, lambda: toxicity.Featurizer(lexicon), "array<double>").withColumnRenamed("value", "features")
    return model.calibrated(rows).where(F.col("score") < threshold).select("row.*")
