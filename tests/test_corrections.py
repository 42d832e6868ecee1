"""Gaps, zeros, reruns and penalties: cases where a shortcut would change the result."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.operators.ewm import ewm_mean_std
from tickforge.operators.graph import connected_components
from tickforge.operators.neighbors import knn_join
from tickforge.plans import bars, evaluation, learning, listings, market, ticks


def _returns(spark, symbol_values):
    day = dt.date(2020, 1, 1)
    rows = [(s, day + dt.timedelta(days=i), v, 1.0) for s, values in symbol_values.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, daily_return double, filled_close double")


def test_average_repeats_after_any_gap(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (5_000, None), (100_000, None), (100_001, 7.0)], "p long, x double")
    got = ewm_mean_std(df, "x", "p", 1.0, "e").orderBy("p").collect()
    assert got[2]["e_mean"] == pytest.approx(5 / 3) and got[3]["e_mean"] == pytest.approx(5 / 3)
    assert got[2]["e_std"] == pytest.approx(got[1]["e_std"]) and got[3]["e_std"] == pytest.approx(got[1]["e_std"])
    assert got[4]["e_mean"] == pytest.approx(7.0)


def test_trade_without_price_hours_later_keeps_the_average(spark):
    t = dt.datetime(2020, 1, 2, 9)
    trades = spark.createDataFrame([(1, "A", t, 5.0), (2, "A", t + dt.timedelta(hours=9), None)],
                                   "trade_id long, symbol string, trade_ts timestamp, price double")
    assert [r["decay_price"] for r in ticks.time_decay_average(trades).orderBy("trade_id").collect()] == [5.0, 5.0]


def test_correlation_holds_after_the_index_has_ended(spark):
    wave = [math.sin(i) for i in range(3000)]
    df = _returns(spark, {"IDX": wave[:50], "A": wave})
    got = market.ewm_stats(df, "IDX").filter("symbol = 'A'").orderBy("trade_date").collect()
    assert got[49]["ewm_corr"] == pytest.approx(1.0) and got[2999]["ewm_corr"] == pytest.approx(1.0)


def test_drawdown_of_a_worthless_series_is_null(spark):
    got = market.drawdowns(_returns(spark, {"A": [None, -1.0, 0.5]})).orderBy("trade_date").collect()
    assert [r["drawdown"] for r in got] == [None, None, None]


def test_skew_of_constant_volume_is_zero(spark):
    day = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("A", day + dt.timedelta(days=i), 100) for i in range(12)],
                                 "symbol string, trade_date date, volume long")
    got = [r["skew"] for r in market.rolling_volume(rows).orderBy("trade_date").collect()]
    assert got == [None] * 9 + [0.0] * 3


def test_rebuild_drops_months_that_are_gone(spark, tmp_path):
    row = "symbol string, trade_date date, open double, high double, low double, close double, volume long, source_file string"
    two = spark.createDataFrame([("A", dt.date(2020, m, 1), 1.0, 1.0, 1.0, 1.0, 1, "f") for m in (1, 2)], row)
    path = str(tmp_path / "bars")
    bars.write_bars(two, path, rebuild=True)
    bars.write_bars(two.filter("month(trade_date) = 2"), path)
    assert spark.read.parquet(path).count() == 2
    bars.write_bars(two.filter("month(trade_date) = 2"), path, rebuild=True)
    assert spark.read.parquet(path).count() == 1


def test_poisson_gradient_is_zero_at_the_result(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    y = rng.poisson(np.exp(1 + 0.5 * x[:, 0] - 0.2 * x[:, 1])).astype(float)
    rows = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    beta = np.array([r["coef"] for r in learning.count_regression(rows, "y", ["a", "b"], alpha=0.3).collect()])
    full = np.column_stack([np.ones(400), x])
    gradient = full.T @ (np.exp(full @ beta) - y) / 400 + 0.3 * np.array([0, beta[1], beta[2]])
    assert np.abs(gradient).max() < 1e-8
    assert learning.count_regression(rows.withColumn("y", F.lit(0.0)), "y", ["a", "b"]).count() == 0


def test_huber_penalty_counts_once(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300) * 0.1
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "a double, y double")
    got = {r["term"]: r["coef"] for r in learning.robust_regression(rows, "y", ["a"], alpha=50.0).collect()}
    scale, b, c = got["scale"], got["a"], got["intercept"]
    r = (y - c - b * x) / scale
    slope = np.where(np.abs(r) < 1.35, 2 * r, 2 * 1.35 * np.sign(r))
    # half of the scaled loss plus half of the penalty is stationary in the slope
    assert abs(-(slope * x).sum() / 2 + 50.0 * b) < 0.05 * 50.0 * abs(b)


def test_agreement_counts_pairs(spark):
    # pairs together in both: {1,2}; in a alone: {1,2},{1,3},{2,3}; in b alone: {1,2},{3,4}
    rows = spark.createDataFrame([("x", "p"), ("x", "p"), ("x", "q"), ("y", "q")], "a string, b string")
    assert learning.agreement(rows, "a", "b").first()["fowlkes_mallows"] == pytest.approx(1 / math.sqrt(3 * 2))


def test_covariance_moves_to_the_sphere_by_its_error(spark):
    x = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]])
    rows = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    got = {(r["i"], r["j"]): r["value"] for r in evaluation.shrunk_covariance(rows, ["a", "b"]).collect()
           if r["method"] == "ledoit_wolf"}
    cov = np.diag([0.5, 2.0])
    error = np.mean([np.square(np.outer(r, r) - cov).sum() for r in x]) / 4
    weight = min(1, error / np.square(cov - 1.25 * np.eye(2)).sum())
    want = weight * 1.25 * np.eye(2) + (1 - weight) * cov
    assert np.allclose([[got[i, j] for j in (0, 1)] for i in (0, 1)], want)


def test_neighbours_of_an_outlier_are_exact(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(size=(200, 3)), [[1e4, -1e4, 1e4]]])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id long, a double, b double, c double")
    got = knn_join(df, df.withColumnRenamed("id", "nb"), "id", "nb", ["a", "b", "c"], 5, exclude_self=True)
    found = {}
    for r in got.orderBy("id", "position").collect():
        found.setdefault(r["id"], []).append(r["nb"])
    for i in (0, 7, 200):
        far = np.sqrt(np.square(pts - pts[i]).sum(1))
        far[i] = np.inf
        assert found[i] == np.argsort(far)[:5].tolist()


def test_long_chains_and_stars_form_components(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (2000, 2001), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {got[i] for i in range(301)} == {0} and {got[1000 + i] for i in range(200)} == {1000} and got[2001] == 2000
    assert len(got) == 301 + 200 + 2


def test_null_differs_from_a_value_in_a_screen(spark):
    rows = spark.createDataFrame([("Energy",), ("Finance",), (None,)], "sector string")
    keep = rows.filter(listings.two_valued(spark, "sector != 'Energy' AND 'a != b' = 'a != b'")).collect()
    assert [r["sector"] for r in keep] == ["Finance", None]
