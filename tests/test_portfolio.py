"""The simulated portfolio, forecast power and file deliveries on rows made up for the tests, against plain loops."""

import datetime as dt
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from tickforge.plans.deliveries import check_deliveries
from tickforge.plans.portfolio import forecast_power, simulate
from tickforge.plans.signals import CONTINUOUS, SIGNALS

DAY = dt.date(2020, 3, 2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = []
    for d in range(12):
        for s in "ABCDEF":
            if rng.random() < 0.8:  # days without a row, and from day 8 on days without any holding
                found.append({"symbol": s, "trade_date": DAY + dt.timedelta(days=d), "daily_return": rng.choice([-0.1, 0.0, 0.02, 0.3]),
                              **{c: round(rng.gauss(0, 1), 1) for c in CONTINUOUS},
                              **{c: float(rng.choice([-1, 0, 1] if d < 8 else [-1, 0])) for c in SIGNALS}, "fast_vol": 1.0})
    return pd.DataFrame(found)


def test_portfolio_pays_for_every_change_of_weight(spark, rows):
    weights, equity, market, top = {}, 1.0, 1.0, 1.0
    got = simulate(spark.createDataFrame(rows)).orderBy("trade_date").collect()
    assert [r.trade_date for r in got] == sorted(set(rows.trade_date)) and any(r.holdings == 0 for r in got)
    for r, (_, day) in zip(got, rows.groupby("trade_date")):
        held = day[day.crossover_signal == 1]
        now = {s: 1 / len(held) for s in held.symbol}
        turnover = sum(abs(now.get(s, 0) - weights.get(s, 0)) for s in {*now, *weights})
        gross = held.daily_return.mean() if len(held) else 0.0
        weights, equity, market = now, equity * (1 + gross - 0.001 * turnover), market * (1 + day.daily_return.mean())
        top = max(top, equity)
        assert list(r)[1:] == pytest.approx([len(held), gross, turnover, gross - 0.001 * turnover, equity, equity / top - 1, market])


def test_forecast_power_is_a_daily_rank_correlation(spark, rows):
    got = {r.feature: r for r in forecast_power(spark.createDataFrame(rows)).collect()}
    ordered = rows.sort_values("trade_date")
    ordered["after"] = ordered.groupby("symbol").daily_return.shift(-1)
    assert len(got) == 17 and tuple(got["fast_vol"])[1:] == (0, None, None, None)
    for name in ("fast_close", "bollinger_signal"):
        daily = [np.corrcoef(d[name].rank(), d.after.rank())[0, 1] for _, d in ordered.dropna().groupby("trade_date")
                 if d[name].nunique() > 1 and d.after.nunique() > 1]
        mean, std = statistics.mean(daily), statistics.stdev(daily)
        assert list(got[name])[1:] == pytest.approx([len(daily), mean, std, mean / (std / len(daily) ** 0.5)])


def test_missing_unexpected_and_torn_files(spark):
    at = dt.datetime(2020, 3, 2, 22)

    def line(day, number, symbol="A", landed=at, price="1.0"):
        return (f"eod_{day}.csv", number, symbol, "2020-03-02", price, "1", "1", "1", "5", landed)

    later = at + dt.timedelta(days=1)
    lines = [line("20200302", 1, "Symbol"), line("20200302", 2), line("20200302", 3, price="broken"),
             line("20200302", 2, landed=later), line("20200303", 1, "Symbol"), line("20200303", 4), line("20200303", 4),
             line("20200304", 1, "Symbol"), line("20200307", 2), line("20201399", 1), ("notes.txt", 1, *line("", 1)[2:])]
    days = [(dt.date(2020, 3, d),) for d in (2, 3, 4, 5)]
    got = check_deliveries(spark.createDataFrame(lines, "source_file string, line_no long, symbol string, trade_date string, "
                                                        "open string, high string, low string, close string, volume string, "
                                                        "landed_at timestamp"), spark.createDataFrame(days, "cal_date date"))
    assert {r.file_date.day: tuple(r)[1:] for r in got.collect()} == {
        2: (2, at, 3, 1, 0, "ok"), 3: (1, at, 2, 0, 2, "incomplete"), 4: (1, at, 0, 0, 0, "incomplete"),
        5: (0, None, 0, 0, 0, "missing"), 7: (1, at, 1, 0, 0, "unexpected")}
