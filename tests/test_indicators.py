"""Indicators, bar versions, party distances, penalties and cluster quality against direct computations."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_same, run_sql
from tickforge.operators.graph import hops_from
from tickforge.plans import bars, counterparties, indicators, penalties

ROW = "symbol string, trade_date date, landed_at timestamp, line_no long, source_file string, open double, high double, low double, close double, volume long"


def average(x, alpha):
    y = [x[0]]
    for v in x[1:]:
        y.append((1 - alpha) * y[-1] + alpha * v)
    return np.array(y)


def test_indicators_match_a_plain_loop(spark, small_root):
    found = indicators.technical_indicators(spark, small_root).toPandas().sort_values(["symbol", "trade_date"])
    source = bars.load_bars(spark, small_root).toPandas().dropna(subset=["high", "low", "close"]).sort_values(["symbol", "trade_date"])
    assert len(found) == len(source)
    for symbol, g in source.groupby("symbol"):
        got, close = found[found.symbol == symbol], g.close.to_numpy()
        macd = average(close, 2 / 13) - average(close, 2 / 27)
        reach = np.maximum(g.high - g.low, 0 * close + (g.high - g.low))
        if len(g) > 1:
            change, before = np.diff(close), close[:-1]
            gain, loss = average(np.maximum(change, 0), 1 / 14), average(np.maximum(-change, 0), 1 / 14)
            with np.errstate(invalid="ignore"):
                assert np.allclose(got.rsi[1:], 100 * gain / (gain + loss), equal_nan=True)
            reach = np.append(reach.to_numpy()[:1], np.max([(g.high - g.low)[1:], abs(g.high[1:] - before), abs(g.low[1:] - before)], axis=0))
        assert np.isnan(got.rsi.iloc[0])
        assert np.allclose(got.macd, macd, atol=1e-9) and np.allclose(got.macd_signal, average(macd, 2 / 10), atol=1e-9)
        assert np.allclose(got.atr, average(np.asarray(reach), 1 / 14), atol=1e-9)


def test_bar_versions_match_sql_and_a_return_starts_one(spark, root):
    assert_same(indicators.bars_revision_history(spark, root).toPandas(), run_sql(root, indicators.BARS_REVISION_HISTORY_SQL),
                ["symbol", "trade_date", "version"])
    rows = [("A", "2020-01-02", f"2020-01-0{d} 00:00:00", i, "f", 1.0, 1.0, 1.0, c, None)
            for i, (d, c) in enumerate([(3, 1.0), (4, 1.0), (5, 2.0), (5, None), (6, None), (7, 1.0)])]
    text = ROW.replace("date,", "string,", 1).replace("timestamp", "string")
    lines = spark.createDataFrame(rows, text).selectExpr("* EXCEPT (trade_date, landed_at)", "date(trade_date) trade_date", "timestamp(landed_at) landed_at")
    found = [(r["version"], r["close"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
             for r in indicators.bar_versions(lines).orderBy("version").collect()]
    assert found == [(1, 1.0, 3, 5), (2, None, 5, 7), (3, 1.0, 7, None)]


def test_hops_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(12)] + [(0, 12), (50, 51), (3, 3), (None, 1)]
    found = {r["node"]: r["hops"] for r in hops_from(spark.createDataFrame(edges, "a long, b long"),
                                                    spark.createDataFrame([(0,)], "node long")).collect()}
    assert found == {i: min(i, 13 - i) for i in range(13)}


def test_parties_match_a_plain_search(spark, small_root):
    found = counterparties.counterparty_hops(spark, small_root).collect()
    beside = defaultdict(set)
    for c, s in duckdb.sql(f"SELECT o_custkey, l_suppkey FROM '{small_root}/orders.parquet' JOIN '{small_root}/lineitem.parquet' "
                           "ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL").fetchall():
        beside["customer", c].add(("supplier", s))
        beside["supplier", s].add(("customer", c))
    start = min(p for p in beside if p[0] == "supplier")
    hops, newest = {start: 0}, [start]
    for p in newest:
        for q in beside[p] - hops.keys():
            hops[q] = hops[p] + 1
            newest.append(q)
    assert {(r["side"], r["party_key"]): (r["partners"], r["hops"]) for r in found} == {p: (len(q), hops.get(p)) for p, q in beside.items()}


def test_penalised_fits_meet_the_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 4))
    x[:, 1] = x[:, 0] + 0.001 * x[:, 1]
    x[:, 3] = 7.0
    y = x[:, 0] * 0.02 + 0.01 * x[:, 2] + 0.01 * rng.standard_normal(400) + 1
    rows = spark.createDataFrame([(i < 300, float(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))],
                                 "train boolean, y double, a double, b double, c double, d double")
    found = penalties.penalised_fits(rows, "y", ["a", "b", "c", "d"]).toPandas()
    m, s = x[:300].mean(axis=0), x[:300].std(axis=0)
    z = (x - m) / np.where(s > 1e-9, s, np.inf)
    errors = {}
    for (penalty, strength), g in found.groupby(["penalty", "strength"]):
        coef = g.set_index("term").coef
        b, q = coef[["a", "b", "c", "d"]].to_numpy(), penalties.PENALTIES[penalty]
        rest = y[:300] - coef["intercept"] - z[:300] @ b
        slope = z[:300].T @ rest / 300 - strength * (1 - q) * b
        assert b[3] == 0 and abs(rest.mean()) < 1e-12
        assert np.allclose(slope[b != 0], strength * q * np.sign(b[b != 0]), atol=1e-11) and (abs(slope) <= strength * q + 1e-11).all()
        errors[penalty, strength] = np.mean((y[300:] - coef["intercept"] - z[300:] @ b) ** 2)
        assert np.allclose(g.holdout_mse, errors[penalty, strength], rtol=1e-9)
    chosen = found[found.best]
    assert len(chosen) == 5 and len(errors) == 12 and np.isclose(chosen.holdout_mse.iloc[0], min(errors.values()))


def test_return_regression_runs_on_bars(spark, small_root):
    found = penalties.penalised_return_regression(spark, small_root).toPandas()
    assert len(found) == 3 * 4 * 7 and found.best.sum() == 7 and found.holdout_mse.notna().all()
