import numpy as np
from pyspark.sql import functions as F

from adledger.llm import inner_products
from adledger.llm.inner_products import TopK, integer_vectors, top_inner_products


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 7)
    monkeypatch.setattr(inner_products, "FILE_VECTORS", 90)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(700, 40)) * rng.lognormal(size=(700, 1)) @ np.diag(np.linspace(1, 0.05, 40))
    data[100:400] = data[100]  # many equal vectors: ties go to the smaller id
    ids = np.arange(700)
    ids[600:] = ids[:100]  # a hundred ids name two vectors each, two of them queries
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, data)]
    rows += [(1000, None, ""), (1002, [float("nan")] * 40, ""), (1003, [None] * 40, ""), (1004, [float("inf")], ""), (None, [1.0], "")]
    frame = spark.createDataFrame(rows + [(999, [], "")], "vec_id long, embedding array<double>, score string")
    found = top_inner_products(integer_vectors(frame, 256), F.col("vec_id") % 50 == 0, 5).collect()
    whole = np.vstack([np.floor(256 * data).astype(np.int64), np.zeros(40, np.int64)])
    ids = np.append(ids, 999)
    expected = []
    for row in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[row]
        order = [i for i in np.lexsort((ids, -scores)) if i != row][:5]
        expected += [(int(ids[row]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected) and len(expected) == 70


def test_search_ends_at_vectors_that_are_too_short():
    data = np.array([[9, 0], [0, 5]])
    top = TopK(np.array([0, 1]), data, np.eye(2), 1)
    assert top.add(20.0, np.array([7, 8]), np.array([70, 80]), np.array([[16, 12], [16, 5]]))
    assert top.open_queries(16.1).tolist() == [0, 1] and top.open_queries(15.9).tolist() == [1] and top.open_queries(11.9).tolist() == []
    assert not top.add(11.0, np.array([9]), np.array([90]), np.array([[11, 0]]))
    assert [x.tolist() for x in top.best] == [[0, 1], [144, 60], [70, 70]]


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, -0.5]), (1, [0.25, 0.0])], "vec_id long, embedding array<float>")
    vectors = integer_vectors(frame, 4)
    assert [tuple(r) for r in top_inner_products(vectors, F.lit(True), 5).orderBy("query_id").collect()] == [(0, 1, 1, 4), (1, 1, 0, 4)]
    assert top_inner_products(vectors.limit(0), F.lit(True), 5).count() == 0
