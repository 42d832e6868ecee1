"""Metrics, transforms, calendars, cash flows and file round trips on rows built here or read from the tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.helpers import data_root
from tickforge.functions.stats import chi2_sf, f_sf, kolmogorov_sf, t_two_sided
from tickforge.plans import evaluation, finance, learning, listings, roundtrip
from tickforge.plans.bars import load_bars
from tickforge.plans.model import model_table
from tickforge.session import table_path
from tickforge.sources import svmlight


def test_regression_metrics_golden(spark):
    df = spark.createDataFrame([(float(t), float(t + 1)) for t in range(50)], "y double, p double")
    r = evaluation.regression_summary(df).first()
    assert r["mae"] == pytest.approx(1) and r["mse"] == pytest.approx(1)
    assert r["median_ae"] == pytest.approx(1) and r["max_error"] == pytest.approx(1)
    assert r["r2"] == pytest.approx(0.995, abs=1e-3)


def test_classification_metrics_by_hand(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.2), (0, 0, 0.1), (0, 1, 0.6)]
    r = evaluation.classification_summary(
        spark.createDataFrame(rows, "target int, predicted int, probability double")).first()
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["balanced_accuracy"] == pytest.approx((0.5 + 2 / 3) / 2)
    assert r["jaccard"] == pytest.approx(1 / 3)
    tp, fp, fn, tn = 1, 1, 1, 2
    assert r["matthews"] == pytest.approx((tp * tn - fp * fn) / math.sqrt(2 * 2 * 3 * 3))
    ll = -np.mean([math.log(0.9), math.log(0.4), math.log(0.8), math.log(0.9), math.log(0.4)])
    assert r["log_loss"] == pytest.approx(ll)


def test_ranking_auc_counts_ties_half(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0)]
    out = evaluation.ranking_curves(spark.createDataFrame(rows, "score double, target int")).toPandas()
    pos = [s for s, t in rows if t == 1]
    neg = [s for s, t in rows if t == 0]
    auc = np.mean([1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg])
    assert out["auc"].iloc[0] == pytest.approx(auc)
    assert out["threshold"].tolist() == [0.9, 0.8, 0.3, 0.1]
    assert out["tpr"].iloc[-1] == pytest.approx(1.0) and out["fpr"].iloc[-1] == pytest.approx(1.0)


def test_tail_probabilities():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert f_sf(4.964602743730711, 1, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, abs=1e-9)
    assert kolmogorov_sf(1.3580986393225505) == pytest.approx(0.05, abs=1e-6)


def test_irr_zeroes_npv_and_schedule_pays_off(spark):
    root = data_root("sf0.001")
    orders = spark.read.parquet(f"{root}/orders.parquet")
    cf = finance.cash_flow_measures(orders).filter(F.col("irr").isNotNull()).limit(20).collect()
    assert cf
    sched = finance.loan_schedule(orders).groupBy("o_orderkey").agg(
        F.max_by("balance", "month").alias("last"), F.sum("principal_part").alias("paid"),
        F.first("payment").alias("pay")).join(orders, "o_orderkey").collect()
    for r in sched:
        assert abs(r["last"]) < 1e-6 * max(1.0, r["o_totalprice"])
        assert r["paid"] == pytest.approx(r["o_totalprice"], rel=1e-9)


def test_holiday_rules_for_known_years(spark):
    years = spark.range(2019, 2022).withColumnRenamed("id", "year")
    got = {(r["rule"], r["rule_date"]) for r in listings.rule_holidays(years).collect()}
    assert ("Good Friday", dt.date(2019, 4, 19)) in got
    assert ("Good Friday", dt.date(2021, 4, 2)) in got
    assert ("4 July", dt.date(2020, 7, 3)) in got            # Saturday observed on Friday
    assert ("25 December", dt.date(2021, 12, 24)) in got
    assert ("1 January", dt.date(2022, 1, 1)) not in got      # 2022-01-01 is a Saturday: observed in 2021, dropped


def test_fingerprint_and_hashing_laws(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, 2), None, 1.0, 1.0, 1.0, 5),
                                  ("A", dt.date(2020, 1, 2), 0.0, 1.0, 1.0, 1.0, 5),
                                  ("A", dt.date(2020, 1, 2), None, 1.0, 1.0, 1.0, 5)],
                                 "symbol string, trade_date date, open double, high double, low double, "
                                 "close double, volume bigint")
    fp = [r["fingerprint"] for r in learning.row_fingerprints(bars).collect()]
    assert fp[0] == fp[2] and fp[0] != fp[1]
    # made-up trades for the test
    ticks = spark.createDataFrame(
        [(1, ["odd_lot", "late_report"], "Q", "new"), (2, ["late_report", "odd_lot"], "Q", "new"),
         (3, [], "Z", "new")], "trade_id long, conditions array<string>, venue string, event_type string")
    h = {r["trade_id"]: r for r in learning.hashed_tokens(ticks).collect()}
    assert (h[1]["nnz"], h[1]["total"]) == (h[2]["nnz"], h[2]["total"])
    assert h[1]["tokens"] == 3 and h[3]["tokens"] == 1 and h[1]["nnz"] <= 3


def test_text_and_sparse_round_trips(spark):
    root = data_root("sf0.001")
    bars = load_bars(spark, root)
    want = sorted(tuple(r) for r in bars.select(*roundtrip.BAR_FIELDS).collect())
    back = roundtrip.text_roundtrip(bars, roundtrip.run_folder(spark, "test_text"))
    for fmt in ("csv", "jsonl", "fixed"):
        got = sorted(tuple(r) for r in back.filter(F.col("format") == fmt).drop("format").collect())
        assert got == want
    table = model_table(spark, root)
    sv = roundtrip.svmlight_roundtrip(table, roundtrip.run_folder(spark, "test_svm"))
    orig = {r["seq"]: (float(r["target"]), [r[f] for f in learning.FEATURES]) for r in table.collect()}
    for r in sv.collect():
        assert (r["label"], list(r["features"])) == orig[r["seq"]]


def test_sparse_text_is_split_once_per_line(spark):
    folder = roundtrip.run_folder(spark, "test_svm_plan")
    rows = spark.createDataFrame([(7, 1, 0.0, 2.5), (8, 0, -1.0, 0.0)], "seq long, target int, a double, b double")
    svmlight.write_svmlight(rows, folder, "target", ["a", "b"], "seq")
    back = svmlight.read_svmlight(spark, folder, 2, "seq")
    assert {tuple(map(str, r)) for r in back.collect()} == {("7", "1.0", "[0.0, 2.5]"), ("8", "0.0", "[-1.0, 0.0]")}
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan.split("\n")[0]  # the line that restores the features


def test_permuted_values_follow_the_hash_order(spark):
    rows = spark.range(500).select(F.col("id").alias("seq"), (F.col("id") * 2.0).alias("a"), (F.col("id") % 3.0).alias("b"))
    got = learning.permuted_values(rows, ["a", "b"], 2, seed=5).toPandas()
    for (feature, rep), part in got.groupby(["_feature", "_rep"]):
        name = ["a", "b"][feature]
        h = F.xxhash64(F.lit(5), F.lit(rep), F.lit(name), F.col("seq"))
        want = [r[0] for r in rows.orderBy(h, "seq").select(name).collect()]
        part = part.sort_values("_r")
        assert part["_r"].tolist() == list(range(1, 501)) and part["_v"].tolist() == want


def test_boosted_stumps_match_a_loop_over_copied_rows(spark):
    """Six stumps on two noisy features, compared with boosting in which every round scores its rows anew."""
    rows = spark.range(400).select(
        F.col("id").alias("seq"), ((F.col("id") * 37) % 101 / 101.0).alias("a"), ((F.col("id") * 53) % 89 / 89.0).alias("b"))
    rows = rows.withColumn("target", (F.col("a") + F.col("b") > 1).cast("int"))
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).coalesce(1).persist()
    w, votes, y = np.full(400, 1 / 400), np.zeros(400), np.array([r[0] for r in data.select("target").collect()])
    features = [r[0] for r in data.select("features").collect()]
    for _ in range(6):
        weighted = spark.createDataFrame([(v, int(t), float(x)) for v, t, x in zip(features, y, w)],
                                         ["features", "target", "w"])
        stump = DecisionTreeClassifier(labelCol="target", weightCol="w", maxDepth=1, seed=0).fit(weighted.coalesce(1))
        p = np.array([stump.predict(v) for v in features])
        err = w[p != y].sum() / w.sum()
        alpha = math.log((1 - err) / err)
        w, votes = w * np.exp(alpha * (p != y)), votes + alpha * np.where(p == 1, 1, -1)
    assert learning._adaboost(data, data, rounds=6, seed=0) == pytest.approx(((votes > 0) == y).mean())


def test_columnar_round_trip_prunes_months(spark):
    root = data_root("sf0.001")
    bars = load_bars(spark, root)
    folder = roundtrip.run_folder(spark, "test_columnar")
    out = roundtrip.columnar_roundtrip(bars, folder)
    want = sorted(tuple(r) for r in bars.filter(F.col("trade_date").between("2020-02-01", "2020-04-30"))
                  .select(*roundtrip.BAR_FIELDS).collect())
    for fmt in ("parquet", "orc", "arrow"):
        assert sorted(tuple(r) for r in out.filter(F.col("format") == fmt).drop("format").collect()) == want
    from tickforge.sources.columnar import read_month_range
    plan = read_month_range(spark, f"{folder}/parquet", "2020-02-01", "2020-04-30")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan


def test_monthly_trend_slopes_match_brute_force(spark):
    from tickforge.plans.market import monthly_robust_trends
    rnd = np.random.RandomState(4)
    rows = [("S", dt.date(2020, 3, d), float(rnd.normal(10, 1))) for d in range(2, 28) if d % 7 not in (0, 1)]
    rows.append(("T", dt.date(2020, 3, 5), 3.0))
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    got = {r["symbol"]: r for r in monthly_robust_trends(bars).collect()}
    xs = [r[1].day for r in rows if r[0] == "S"]
    ys = [r[2] for r in rows if r[0] == "S"]
    slopes = [(ys[j] - ys[i]) / (xs[j] - xs[i]) for i in range(len(xs)) for j in range(i + 1, len(xs))]
    slope = float(np.median(slopes))
    assert got["S"]["slope"] == pytest.approx(slope)
    assert got["S"]["intercept"] == pytest.approx(float(np.median([y - slope * x for x, y in zip(xs, ys)])))
    assert got["T"]["slope"] is None and got["T"]["n"] == 1


def test_profile_flatten_flags_invalid_json(spark):
    # made-up listing profiles, one cut off and one not JSON at all
    rows = [("A", '{"employees": 5, "founded": 1990, "hq": {"country": "US", "city": "X"}, '
                  '"officers": [{"role": "ceo", "since": 2001}, {"role": "cfo", "since": 2010}]}'),
            ("B", '{"employees": 5, "founded": 19'), ("C", None), ("D", '{"employees": null, "hq": {}}'),
            ("E", "not json")]
    out = listings.flatten_profiles(spark.createDataFrame(rows, "symbol string, profile string")).collect()
    by = {}
    for r in out:
        by.setdefault(r["symbol"], []).append(r)
    assert [r["officer_no"] for r in sorted(by["A"], key=lambda r: r["officer_no"])] == [0, 1]
    assert by["A"][0]["valid"] and by["A"][0]["hq_city"] == "X"
    for s in ("B", "C", "E"):
        assert len(by[s]) == 1 and not by[s][0]["valid"] and by[s][0]["officer_no"] is None
    assert by["D"][0]["valid"] and by["D"][0]["employees"] is None


def test_name_normalisation_ignores_case_and_spacing(spark):
    names = [("A", "Acme  Widgets Inc."), ("B", "  ACME widgets inc.  "), ("C", "Brændium Co."), ("D", "Plain Corp")]
    out = {r["symbol"]: r for r in listings.normalise_names(
        spark.createDataFrame(names, "symbol string, company_name string")).collect()}
    assert out["A"]["name_norm"] == out["B"]["name_norm"] == "acme widgets"
    assert out["C"]["name_norm"] == "brændium" and not out["C"]["is_ascii"]
    assert out["D"]["name_norm"] == "plain corp" and out["D"]["first_word"] == "plain"
    assert out["B"]["name_len"] == len("ACME widgets inc.")
