import math

import numpy as np
import pytest

from adledger.llm import whitening
from adledger.llm.whitening import principal_components, whiten


def products_of(c):
    def passed(v, p):
        w = c @ v
        return w.T @ w, (c @ p).T @ w, c.T @ w
    return passed


@pytest.mark.parametrize("shape", ["growing", "equal", "low rank", "decaying", "flat", "one column"])
def test_components_equal_a_full_decomposition(shape):
    rng = np.random.default_rng(4)
    c = {"growing": rng.normal(size=(900, 40)) * np.linspace(1, 3, 40), "equal": np.vstack([np.eye(30) * 5] * 9),
         "low rank": rng.normal(size=(200, 3)) @ rng.normal(size=(3, 40)), "decaying": rng.normal(size=(900, 90)) * 0.8 ** np.arange(90),
         "flat": np.zeros((9, 4)), "one column": rng.normal(size=(20, 1))}[shape]
    c = c - c.mean(axis=0)
    axes, sizes = principal_components(products_of(c), c.shape[1], 8)
    exact = np.linalg.svd(c, compute_uv=False)
    assert len(sizes) == min(8, int((exact > 1e-9).sum()))
    assert np.allclose(sizes, exact[:len(sizes)], rtol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(sizes)), atol=1e-13)
    assert np.allclose(c.T @ (c @ axes), axes * sizes ** 2, atol=1e-11 * max(1, exact[0] ** 2))


def test_equals_the_covariance_matrix_and_exact_integers(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 12)) * np.linspace(0.2, 1, 12)
    data[200:] = data[200]  # a third of all rows are copies
    rows = [(i if i % 7 else None, v.tolist(), "clash") for i, v in enumerate(data)]
    rows += [(900, None, ""), (901, [math.nan] * 12, ""), (902, [None] * 12, ""), (903, [math.inf] * 12, ""), (904, [], ""), (905, [1.0], "")]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")).collect()
    data = np.vstack([data, np.zeros(12), np.eye(12)[0]])  # shorter vectors end in zeros
    x = np.floor(1024 * data).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == n * 8 and {r.n for r in found} == {n} and {r.vec_id for r in found} == {i for i in range(300) if i % 7} | {None, 904, 905}
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    by_id = {(r.vec_id, r.component): r for r in found if r.vec_id is not None}
    for component in range(1, 9):
        value, vector = values[-component], vectors[:, -component]
        expected = centred @ vector / math.sqrt(value)
        ids = [i for i in range(300) if i % 7]
        got = np.array([by_id[i, component].whitened for i in ids])
        sign = np.sign(got[0] * expected[ids[0]])
        assert np.allclose(got, sign * expected[ids], atol=1e-9)
        assert math.isclose(by_id[1, component].explained, value / values.sum(), rel_tol=1e-10)
    for i in (1, 250):
        assert int(by_id[i, 3].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert 0 <= found[0].identity_error < 1e-9


def test_deviation_beyond_64_bits():
    assert whitening._squares(np.array([[3 * 10 ** 12, -1], [0, 2]])) == [9 * 10 ** 24 + 1, 4]


def test_no_variance_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(frame).count() == 0
    assert whiten(frame.limit(0)).count() == 0
    assert whiten(frame).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
