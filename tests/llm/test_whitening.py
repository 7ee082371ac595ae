"""Whitened vectors against numpy, on small made-up vectors."""

import numpy as np
import pytest

from paymart.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, whitened string").drop("whitened")


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 16)  # several blocks of rows and of columns
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(150, 20)) * np.arange(1, 21) + 1000).tolist()
    odd = [None, [], [1.0], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    found = whitening.whiten(_frame(spark, vectors + odd + vectors[:3]).repartition(4), components=5)
    x = np.array(vectors + vectors[:3])
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    rows = sorted(found.rows.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == [*range(150), 156, 157, 158]
    assert np.abs(np.array([r.whitened for r in rows])) == pytest.approx(np.abs(want), abs=1e-9)
    assert found.explained == pytest.approx((variances[:-6:-1] / variances.sum()).tolist())
    assert found.count == 153 and found.sums == pytest.approx(x.sum(0).tolist()) and found.identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 4, 0), ([[1.0, 2.0], [3.0, 4.0]], 1)])
def test_vectors_without_variance(spark, vectors, components):
    found = whitening.whiten(_frame(spark, vectors))
    assert [len(r.whitened) for r in found.rows.collect()] == [components] * sum(v is not None for v in vectors)
    assert len(found.explained) == components
