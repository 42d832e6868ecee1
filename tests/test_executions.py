"""Two-sided as-of joins, the consolidated quote, evenly spaced prices and user measures, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, run_sql
from tickforge.operators.asof import rows_around
from tickforge.operators.measures import WORST_DRAWDOWN, Measure, latest, over_frames
from tickforge.plans import executions, listings, returns, ticks

DAY = dt.datetime(2020, 7, 29)


@pytest.mark.parametrize("later", [1, 40])
def test_rows_around_match_a_search_of_all_rows(spark, later):
    rng = random.Random(2)
    right = [(rng.choice("AB"), DAY + dt.timedelta(minutes=rng.choice([0, 1, 50, 4000, 9000]) + rng.randrange(9)), i)
             for i in range(80)]
    left = [(i, rng.choice("ABC"), DAY + dt.timedelta(minutes=rng.randrange(-50, 12_000))) for i in range(200)]
    left += [(200 + i, s, t) for i, (s, t, _) in enumerate(right[:20])] + [(900, None, DAY), (901, "A", None)]
    found = rows_around(spark.createDataFrame(left, "id long, s string, at timestamp"),
                        spark.createDataFrame([*right, (None, DAY, 1), ("A", None, 1)], "s string, t timestamp, v long"),
                        ["s"], "at", "t", ["v"], ["v"], later_us=later * 60_000_000).collect()
    assert len(found) == len(left)
    for r in found:
        own = [(t, v) for s, t, v in right if r["at"] and s == r["s"]]
        before = max(((t, v) for t, v in own if t <= r["at"]), default=None)
        first = min((t for t, _ in own if t >= r["at"]), default=None)
        after = max(((t, v) for t, v in own if t == first), default=None)
        assert (r["before"] and tuple(r["before"])) == before and (r["after"] and tuple(r["after"])) == after
        first = min((t for t, _ in own if t >= r["at"] + dt.timedelta(minutes=later)), default=None)
        assert (r["later"] and tuple(r["later"])) == max(((t, v) for t, v in own if t == first), default=None)


def test_no_frame_of_the_rows_around_is_read_anew_for_every_row(spark):
    rows = spark.createDataFrame([("A", DAY, 1)], "s string, t timestamp, v long")
    plan = rows_around(rows, rows, ["s"], "t", "t", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_rolling_volume_is_made_of_running_sums(spark):
    """Made-up trades, some exactly five minutes apart; no frame may slide, as its rows are summed anew each time."""
    rng = random.Random(4)
    trades = [(i, rng.choice("AB"), DAY + dt.timedelta(seconds=30 * rng.randrange(60)), rng.choice([None, 1.5, 2.0]), rng.randrange(4))
              for i in range(150)]
    found = ticks.rolling_tick_volume(spark.createDataFrame(trades, "trade_id long, symbol string, trade_ts timestamp, price double, size long"))
    assert "specifiedwindowframe(rangeframe, -" not in found._jdf.queryExecution().executedPlan().toString().lower()
    assert found.count() == len(trades)
    for r in found.collect():
        near = [t for t in trades if t[1] == r["symbol"] and dt.timedelta(0) <= r["trade_ts"] - t[2] < dt.timedelta(minutes=5)]
        sized = [(p * n, n) for *_, p, n in near if p is not None and n > 0]
        assert (r["volume_5m"], r["trades_5m"]) == (sum(t[4] for t in near), len(near))
        assert r["vwap_5m"] == (pytest.approx(sum(v for v, _ in sized) / sum(n for _, n in sized)) if sized else None)


@pytest.mark.parametrize("query, sql, key", [
    (executions.trade_markouts, executions.TRADE_MARKOUTS_SQL, ["trade_id"]),
    (executions.consolidated_best_quote, executions.CONSOLIDATED_BEST_QUOTE_SQL, ["symbol", "quote_ts"]),
    (listings.stock_screen_null_semantics, listings.STOCK_SCREEN_NULL_SEMANTICS_SQL, ["symbol"])])
def test_queries_match_sql(spark, root, query, sql, key):
    assert_same(query(spark, root).toPandas(), run_sql(root, sql), key)


def test_quotes_of_venues_stand_until_replaced_or_withdrawn(spark):
    at = [DAY + dt.timedelta(hours=h) for h in (1, 2, 2, 3, 5, 23, 25)]
    rows = [(1, "A", at[0], "X", 10.0, 11.0, 1, 2), (2, "A", at[1], "Y", 10.0, 10.5, 5, None), (3, "A", at[2], "Y", 10.0, 12.0, 7, 1),
            (4, "A", at[3], "X", 0.0, float("nan"), 1, 1), (5, "A", at[4], "Y", None, None, 1, 1), (6, "A", at[5], None, 9.0, 8.0, 1, 1),
            (7, "A", at[6], "Y", 0.0, 3.0, 1, 4)]
    quotes = spark.createDataFrame(rows, "quote_id long, symbol string, quote_ts timestamp, venue string, bid double, "
                                         "ask double, bid_size long, ask_size long")
    found = [tuple(r)[2:] for r in executions.best_quotes(quotes.union(quotes)).orderBy("quote_ts").collect()]
    assert found == [(10.0, 1, 11.0, 2, False), (10.0, 8, 11.0, 2, False), (10.0, 7, 12.0, 1, False),
                     (None, None, None, None, None), (9.0, 1, 8.0, 1, True), (None, None, 3.0, 4, None)]


def test_volatility_reads_straight_lines_between_trades(spark, small_root):
    trades = ticks.regular_session_filter(spark, small_root)
    found = executions.realized_volatility(trades).toPandas().set_index(["symbol", "local_date"])
    t = trades.toPandas().query("price > 0 and size > 0").sort_values(["local_ts", "trade_id"])
    t["local_date"] = t.local_ts.dt.date
    paths = {}
    for key, g in t.groupby(["symbol", "local_date"]):
        g = g.drop_duplicates("local_ts", keep="last")
        seconds = (g.local_ts - g.local_ts.dt.normalize()).dt.total_seconds()
        paths[key] = np.interp(34200 + 300 * np.arange(79), seconds, g.price)
    assert set(paths) == set(found.index)
    for (symbol, day), p in paths.items():
        r, m = np.diff(np.log(p)), np.diff(np.log(paths.get(("XQZ", day), np.ones(79))))
        row, scale = found.loc[(symbol, day)], np.sqrt((r @ r) * (m @ m))
        assert np.allclose([row.open_price, row.realized_vol], [p[0], np.sqrt(r @ r)], atol=1e-12)
        assert np.isclose(row.index_corr, r @ m / scale, atol=1e-9) if scale else np.isnan(row.index_corr)


def worst(r):
    w = np.cumprod(1 + r[~np.isnan(r)])
    return (w / np.maximum.accumulate(np.maximum(w, 1)) - 1).min() if len(w) else np.nan


def test_measures_over_frames_match_each_frame(spark, small_root):
    rng = np.random.default_rng(4)
    r = np.where(rng.random(200) < 0.2, np.nan, rng.normal(0, 0.1, 200))
    r[[50, 120]] = -1.0
    first = np.maximum(np.arange(200) - rng.integers(0, 90, 200), 0)
    assert np.allclose(over_frames(r, first, WORST_DRAWDOWN), [worst(r[a:i + 1]) for i, a in enumerate(first)], equal_nan=True)
    assert np.isclose(over_frames(np.array([0.1, -0.5, 0.2]), np.zeros(3, int), WORST_DRAWDOWN)[-1], -0.5)
    found = returns.custom_risk_measure(spark, small_root).toPandas().sort_values(["symbol", "trade_date"])
    source = returns.daily_returns(spark, small_root).toPandas().sort_values(["symbol", "trade_date"])
    for symbol, g in list(source.groupby("symbol"))[:40]:
        got, r = found[found.symbol == symbol], g.daily_return.to_numpy(float)
        months = [str(d)[:7] for d in g.trade_date]
        assert np.allclose(got.trailing_value, [worst(r[max(0, i - 59):i + 1]) for i in range(len(r))], equal_nan=True)
        assert np.allclose(got.month_value, [worst(r[months.index(m):i + 1]) for i, m in enumerate(months)], equal_nan=True)
        assert np.allclose(got.year_value, [worst(r[[m[:4] for m in months].index(m[:4]):i + 1]) for i, m in enumerate(months)],
                           equal_nan=True)


def test_another_measure_can_be_passed_in(spark, small_root):
    total = Measure(lambda r: (r,), lambda a, b: (a[0] + b[0],), lambda s: s[0])
    found = returns.custom_risk_measure(spark, small_root, total, {"last_two": latest(2)})
    assert found.columns == ["symbol", "trade_date", "last_two"]
    assert np.isclose(over_frames(np.array([1.0, 2.0, np.nan, 4.0]), latest(2)(range(4)), total), [1, 3, 2, 4]).all()


@pytest.mark.parametrize("condition, ids", [
    ("x + 1 != 2", [2, 3, 4]), ("y / x != 3", [2, 3, 4]), ("abs(y) != 3", [2, 3, 4]), ("x != -1", [1, 2, 3, 4]),
    ("x != y", [1, 2, 3, 4]), ("x IN (1, 5)", [1]), ("x NOT IN (1, 5)", [2, 3, 4]), ("NOT (x < 5)", [2, 3, 4]),
    ("x BETWEEN 1 AND 5", [1]), ("x NOT BETWEEN 1 AND 5", [2, 3, 4]), ("s != 'it''s != x' AND x = 1", [1]),
    ("s LIKE 'a%' OR x = 7", [1, 2]), ("CASE WHEN x != 1 THEN y IS NULL ELSE true END", [1, 3, 4]),
    ("NOT (s LIKE 'a%')", [2, 3, 4]), ("x <=> NULL", [3, 4]), ("y > 2.5", [1, 2]), ("x = y", [])])
def test_conditions_never_see_nulls(spark, condition, ids):
    rows = spark.createDataFrame([(1, 1, 3.0, "a b"), (2, 7, 4.0, None), (3, None, None, None), (4, None, None, "b")],
                                 "id int, x int, y double, s string")
    assert [r["id"] for r in rows.filter(listings.two_valued(spark, condition)).orderBy("id").collect()] == ids
    assert rows.filter(~F.coalesce(listings.two_valued(spark, condition), F.lit(False))).count() == 4 - len(ids)
