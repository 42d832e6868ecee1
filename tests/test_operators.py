"""Operators against golden values and brute-force versions on small rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators.asof import asof_join
from tickforge.operators.ewm import decayed_sums, ewm_mean_std, halflife_from
from tickforge.operators.ordinal import cumulative_sums, global_sequence, previous_in_group, rank_in_group
from tickforge.operators.quantiles import RULES, group_quantiles


def _series(spark, values, key="k"):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, pos long, x double")


def _ewm(spark, values, h):
    out = ewm_mean_std(_series(spark, values), "x", "pos", h, "e", ["key"]).orderBy("pos").toPandas()
    return out


def test_ewm_mean_golden_com(spark):
    got = _ewm(spark, [0, 1, 2, None, 4], halflife_from(com=0.5))["e_mean"].tolist()
    assert got == pytest.approx([0, 0.75, 1.615385, 1.615385, 3.670213], abs=1e-6)


def test_ewm_mean_golden_alpha(spark):
    got = _ewm(spark, [1, 2, 3], halflife_from(alpha=0.5))["e_mean"].tolist()
    assert got == pytest.approx([1, 1.666667, 2.428571], abs=1e-6)


def test_ewm_time_decay_golden(spark):
    days = [1, 3, 10, 15, 17]
    vals = [0.0, 1.0, 2.0, None, 4.0]
    rows = [("k", d * 86400 * 1_000_000, v) for d, v in zip(days, vals)]
    df = spark.createDataFrame(rows, "key string, t long, x double")
    h = 4 * 86400 * 1_000_000.0
    specs = [("w", F.when(F.col("x").isNotNull(), 1.0).otherwise(0.0), h), ("wx", F.coalesce("x", F.lit(0.0)), h)]
    out = decayed_sums(df, "t", specs, ["key"]).orderBy("t").toPandas()
    assert (out["wx"] / out["w"]).tolist() == pytest.approx([0, 0.585786, 1.523889, 1.523889, 3.233686], abs=1e-6)


def _brute_ewm(values, h):
    means, stds = [], []
    for i in range(len(values)):
        w = np.array([2 ** (-(i - k) / h) if values[k] is not None else 0.0 for k in range(i + 1)])
        x = np.array([values[k] if values[k] is not None else 0.0 for k in range(i + 1)])
        s0, s1, s2, sw = w.sum(), (w * x).sum(), (w * x * x).sum(), (w * w).sum()
        n = sum(1 for k in range(i + 1) if values[k] is not None)
        means.append(s1 / s0 if s0 > 0 else None)
        den = s0 * s0 - sw
        if n >= 2 and den > 0:
            stds.append(math.sqrt(max(0.0, (s2 / s0 - (s1 / s0) ** 2) * s0 * s0 / den)))
        else:
            stds.append(None)
    return means, stds


@pytest.mark.parametrize("h", [1.0, 3.0, 10.0])
def test_blocked_ewm_matches_brute_force(spark, h):
    rnd = random.Random(7)
    # long enough to span several blocks; isolated nulls, a leading null and a constant stretch
    values = [None] + [rnd.gauss(0, 1) if rnd.random() > 0.05 else None for _ in range(1200)] + [2.0] * 30
    got = _ewm(spark, values, h)
    means, stds = _brute_ewm(values, h)
    for a, b in zip(got["e_mean"].tolist(), means):
        assert (b is None and (a is None or math.isnan(a))) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
    for a, b in zip(got["e_std"].tolist(), stds):
        assert (b is None and (a is None or math.isnan(a))) or a == pytest.approx(b, rel=1e-7, abs=1e-9)


def test_blocked_ewm_global_sequence_is_partitioned(spark):
    values = [float(i % 7) for i in range(2000)]
    df = _series(spark, values)
    out = ewm_mean_std(df, "x", "pos", 10.0, "e")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    means, _ = _brute_ewm(values, 10.0)
    got = out.orderBy("pos").toPandas()["e_mean"].tolist()
    assert got == pytest.approx(means, rel=1e-9)


def test_global_sequence_orders_by_group_then_key(spark):
    rows = [(d, s) for d in (3, 1, 2) for s in ("b", "a", "c")]
    df = spark.createDataFrame(rows, "d int, s string")
    out = global_sequence(df, "d", ["s"]).orderBy("seq").toPandas()
    assert list(zip(out.d, out.s)) == sorted(rows)
    assert out.seq.tolist() == list(range(9))


def _hot_key_frame(spark):
    rnd = random.Random(3)
    # one key holds about a third of the rows, as a busy ticker would
    rows = [("HOT" if rnd.random() < 0.35 else f"K{rnd.randrange(20)}", rnd.randrange(10_000), rnd.random())
            for _ in range(5000)]
    return rows, spark.createDataFrame(rows, "g string, t long, v double")


def test_rank_previous_and_cumulative_match_pandas(spark):
    rows, df = _hot_key_frame(spark)
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t", "v"]).reset_index(drop=True)
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    pdf["prev_v"] = pdf.groupby("g")["v"].shift(1)
    pdf["cum_v"] = pdf.groupby("g")["v"].cumsum()
    ranked = rank_in_group(df, ["g"], ["t", "v"]).toPandas().sort_values(["g", "t", "v"]).reset_index(drop=True)
    assert ranked["rank"].tolist() == pdf["rank"].tolist()
    prev = previous_in_group(df, ["g"], ["t", "v"], ["v"]).toPandas().sort_values(["g", "t", "v"])
    a, b = prev["prev_v"].tolist(), pdf["prev_v"].tolist()
    assert all((math.isnan(y) and (x is None or math.isnan(x))) or x == y for x, y in zip(a, b))
    cum = cumulative_sums(df, ["g"], ["t", "v"], ["v"]).toPandas().sort_values(["g", "t", "v"])
    assert cum["cum_v"].tolist() == pytest.approx(pdf["cum_v"].tolist(), rel=1e-9)


def test_group_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    rows = [(f"g{i % 3}", rnd.choice([rnd.gauss(0, 1), 1.0, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = (0.05, 0.25, 0.5, 0.75, 0.95)
    got = group_quantiles(df, ["g"], "x", qs, RULES).toPandas().set_index("g")
    methods = {"linear": "linear", "lower": "lower", "higher": "higher", "nearest": "nearest",
               "midpoint": "midpoint"}
    for g, part in pd.DataFrame(rows, columns=["g", "x"]).dropna().groupby("g"):
        for k, q in enumerate(qs):
            for rule in RULES:
                expect = np.quantile(part["x"].to_numpy(), q, method=methods[rule])
                assert got.loc[g, f"{rule}_{k}"] == pytest.approx(expect, rel=1e-12, abs=1e-12)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2020, 7, 27, 13, 30)
    quotes = [(i, rnd.choice("AB"), base + dt.timedelta(microseconds=rnd.randrange(60_000_000)), float(i))
              for i in range(300)]
    quotes.append((999, "A", quotes[0][2], 999.0))   # same time as another quote: the larger id wins
    trades = [(j, rnd.choice("AB"), base + dt.timedelta(microseconds=rnd.randrange(60_000_000))) for j in range(300)]
    q = spark.createDataFrame(quotes, "quote_id long, symbol string, quote_ts timestamp, bid double")
    t = spark.createDataFrame(trades, "trade_id long, symbol string, trade_ts timestamp")
    got = asof_join(t, q, ["symbol"], "trade_ts", "quote_ts", 5_000_000, ["quote_id"], ["quote_id"], "m")
    got = {r["trade_id"]: (r["m"]["quote_id"] if r["m"] else None) for r in got.collect()}
    for tid, sym, ts in trades:
        cands = [(qt, qid) for qid, s, qt, _ in quotes if s == sym and qt <= ts and (ts - qt).total_seconds() <= 5]
        expect = max(cands)[1] if cands else None
        assert got[tid] == expect


def test_halflife_parameters():
    assert halflife_from(halflife=3) == 3
    assert halflife_from(alpha=1.0) == 0.0
    assert 1 - 2 ** (-1 / halflife_from(span=20)) == pytest.approx(2 / 21)
    with pytest.raises(ValueError):
        halflife_from(com=1, span=2)


def test_one_long_sequence_is_not_dealt_to_one_task(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n, value in zip(names, ("-1", "false")):
            spark.conf.set(n, value)
        found = decayed_sums(spark.range(4000), "id", [("s", F.lit(1.0), 1.0)], count_valid=("n", F.lit(True)))
        sizes = [r["rows"] for r in found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), F.sum("n")).collect()]
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
    assert sum(sizes) == 4000 and max(sizes) < 2000
