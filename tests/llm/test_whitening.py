"""Whitened vectors against a dense eigenvalue solver."""

import numpy as np
import pytest

from tickforge.llm import whitening


def run(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    return whitening.whiten(frame, **options).toPandas()


def dense(vectors, scale=1024):
    x = np.floor(scale * np.array(vectors))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], centred @ axes[:, ::-1]


@pytest.mark.parametrize("width", [3, 12, 40])
def test_components_match_a_dense_solver(spark, width):
    rng = np.random.default_rng(width)
    good = rng.standard_normal((300, width)) * np.linspace(1, 3, width)
    good[50:150] = good[0]
    odd = [None, [], [1.0], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    found = run(spark, [*enumerate(good.tolist()), *((1000 + i, v) for i, v in enumerate(odd))])
    x, values, projected = dense(good)
    k = min(8, width)
    assert len(found) == 300 * k and set(found.vec_id) == set(range(300)) and set(found.n) == {300}
    found = found.sort_values(["vec_id", "component"])
    got, want = found.whitened.to_numpy().reshape(-1, k), projected[:, :k] / np.sqrt(values[:k])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(found.explained[:k], values[:k] / values.sum(), rtol=1e-10) and found.identity_error.max() < 1e-10
    exact = ((300 * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    assert (found.deviation.to_numpy()[::k] == exact).all()


def test_repeated_variances_and_flat_directions(spark):
    corners = [[a, b, c, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    found = run(spark, list(enumerate(corners)), scale=1)
    flat = found[found.component == 4]
    assert flat.whitened.isna().all() and found[found.component < 4].whitened.notna().all()
    assert found.identity_error.max() < 1e-10 and np.allclose(found[found.vec_id == 0].explained, [1 / 3] * 3 + [0])


def test_equal_vectors_and_empty_tables(spark):
    same = run(spark, [(i, [1.0, 2.0]) for i in range(3)])
    assert len(same) == 6 and same.whitened.isna().all() and (same.deviation == 0).all()
    assert len(run(spark, [])) == 0 and len(run(spark, [(1, None)])) == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    found = run(spark, [(i, [1e9 * i, 0.0]) for i in range(4)])
    assert found.deviation.isna().all() and found.identity_error.max() < 1e-10
