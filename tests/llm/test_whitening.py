import numpy as np
import pytest

from apothecary.llm import whitening


def fitted(spark, rows, components):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, Whitened string")
    model = whitening.fit(table, components=components)
    return model, {r.vec_id: r for r in whitening.whiten(table, model).collect()}


def test_equals_a_full_decomposition(spark):
    """More dimensions than the block holds, so that the filter has to work."""
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((700, 40)) * np.linspace(0.5, 3, 40)).astype("float32")
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] * 40]
    model, got = fitted(spark, rows + [(1000 + i, v, None) for i, v in enumerate(odd)], 6)
    assert set(got) == set(range(700))
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    mine = np.array([got[i].whitened for i in range(700)])
    assert np.allclose(mine * np.sign((mine * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.eigenvalues / model.trace, values / np.trace(covariance), rtol=1e-12)
    assert model.identity_error < 1e-10
    apart = [int(((700 * row - x.sum(axis=0)) ** 2).sum()) for row in x]
    assert [int(got[i].deviation) for i in range(700)] == apart


def test_few_equal_and_no_vectors(spark):
    model, got = fitted(spark, [(i, v, "") for i, v in enumerate([[1.0, 2.0], [3.0, 4.0], [3.0, 4.0]])], 2)
    assert len(model.eigenvalues) == 1 and [len(r.whitened) for r in got.values()] == [1, 1, 1]
    model, got = fitted(spark, [(i, [1.0, 2.0], "") for i in range(3)], 2)
    assert [(r.whitened, int(r.deviation)) for r in got.values()] == [([], 0)] * 3
    assert fitted(spark, [(1, None, "")], 2) == (None, {})
    assert fitted(spark, [], 2) == (None, {})
    with pytest.raises(ValueError, match="length"):
        fitted(spark, [(1, [1.0], ""), (2, [1.0, 2.0], "")], 2)
