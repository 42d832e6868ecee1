"""The price pipeline on hand-made files, including odd lines, and against worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.plans import bars as bars_plan, learning, model
from tickforge.plans.model import (DIGEST_HEADER, accuracy_report, digest, fixed_split, ordered_split,
                                   with_label)
from tickforge.plans.returns import daily_returns_from_bars
from tickforge.sources.tables import PRICE_LINE_SCHEMA, read_price_csv

SAMPLE = """Symbol,Date,Open,High,Low,Close,Volume
AAA,2020-01-02,10,10,10,10,100
BBB,2020-01-02,4,4,4,4,100
Symbol,Date,Open,High,Low,Close,Volume
AAA,2020-01-03,10,12.5,10,12.5,100
BBB,2020-01-03,4,4,4,,0
Symbol,Date,Open,High,Low,Close,Volume
AAA,2020-01-06,12.5,12.5,10,10,100
BBB,2020-01-06,4,5,4,5,100
"""


def _returns_by_key(df):
    return {(r["symbol"], str(r["trade_date"])): r["daily_return"] for r in df.collect()}


def test_sample_file_returns_and_labels(spark, tmp_path):
    (tmp_path / "sample.csv").write_text(SAMPLE)
    lines = read_price_csv(spark, str(tmp_path / "sample.csv"))
    rets = daily_returns_from_bars(bars_plan.bars_from_lines(lines))
    got = _returns_by_key(rets)
    assert got[("AAA", "2020-01-03")] == pytest.approx(0.25)
    assert got[("AAA", "2020-01-06")] == pytest.approx(-0.2)
    assert got[("BBB", "2020-01-03")] == pytest.approx(0.0)
    assert got[("BBB", "2020-01-06")] == pytest.approx(0.25)
    labels = {(r["symbol"], str(r["trade_date"])): r["target"] for r in with_label(rets).collect()}
    assert labels == {("AAA", "2020-01-03"): 1, ("AAA", "2020-01-06"): 0,
                      ("BBB", "2020-01-03"): 0, ("BBB", "2020-01-06"): 1}


def _lines(spark, rows):
    t0 = dt.datetime(2020, 1, 10, 22, 0)
    full = [(f, n, s, d, o, o, o, c, v, t0 + dt.timedelta(hours=h)) for f, n, s, d, o, c, v, h in rows]
    return spark.createDataFrame(full, PRICE_LINE_SCHEMA)


def test_validation_reasons_tokens_and_latest_delivery(spark):
    rows = [
        ("a.csv", 1, "Symbol", "Date", "Open", "Close", "Volume", 0),
        ("a.csv", 2, "NA", "2020-01-02", "1,234.50", " 1,234.50", "100", 0),   # 'NA' is a ticker
        ("a.csv", 3, "XX ", "2020-01-02", "N/A", "n.a.", "-", 0),               # tokens are missing values
        ("a.csv", 4, "YY", "2020-01-02", "#VALUE!", "1", "1", 0),              # junk number
        ("a.csv", 5, "  ", "2020-01-02", "1", "1", "1", 0),                    # empty ticker
        ("a.csv", 6, "ZZ", "2020-13-02", "1", "1", "1", 0),                    # impossible date
        ("a.csv", 7, "VV", "2020-01-02", "1", "1", "1.5", 0),                  # volume must be an integer
        ("b.csv", 2, "NA", "2020-01-02", "2", "2", "200", 1),                  # later delivery wins
        ("b.csv", 3, "XX", "2020-01-02", "3", None, None, 1),                  # a later null stays null
    ]
    validated = bars_plan.validate_lines(_lines(spark, rows))
    reasons = {r["line_no"]: r["reason"] for r in validated.filter("source_file = 'a.csv'").collect()}
    assert reasons == {2: None, 3: None, 4: "number", 5: "symbol", 6: "date", 7: "number"}
    bars = {r["symbol"]: r for r in bars_plan.consolidate(bars_plan.accepted_lines(validated)).collect()}
    assert bars["NA"]["close"] == 2.0 and bars["NA"]["source_file"] == "b.csv"
    assert bars["XX"]["close"] is None and bars["XX"]["open"] == 3.0
    patch = {r["symbol"]: r for r in bars_plan.correction_patch(bars_plan.accepted_lines(validated)).collect()}
    assert patch["NA"]["open"] == 2.0 and patch["NA"]["revisions"] == 1
    assert patch["XX"]["close"] is None and patch["XX"]["open"] == 3.0
    first = {r["symbol"]: r for r in bars_plan.accepted_lines(validated).filter("source_file = 'a.csv'").collect()}
    assert first["NA"]["open"] == 1234.5


def test_pct_change_golden_with_gap_and_zero_close(spark):
    days = [dt.date(2020, 1, d) for d in range(1, 9)]
    closes = [1.0, 1.5, None, 2.5, 3.0, 0.0, 0.0, 4.0]
    bars = spark.createDataFrame([("S", d, c) for d, c in zip(days, closes)],
                                 "symbol string, trade_date date, close double")
    got = {r["trade_date"].day: r["daily_return"] for r in daily_returns_from_bars(bars).collect()}
    assert got[2] == pytest.approx(0.5)
    assert got[3] == pytest.approx(0.0)
    assert got[4] == pytest.approx(2.5 / 1.5 - 1)
    assert got[5] == pytest.approx(0.2)
    assert got[6] == pytest.approx(-1.0)
    assert 7 not in got            # 0/0 is dropped
    assert got[8] is None          # a change from 0 keeps the row with a null return


def test_ordered_split_uses_double_floor(spark):
    df = spark.createDataFrame([(f"S{i % 3}", dt.date(2020, 1, 1 + i // 3), i) for i in range(90)],
                               "symbol string, trade_date date, seq long")
    out = ordered_split(df, 0.7)
    assert out.filter("split = 'train'").count() == 62
    fixed = fixed_split(df, 10)
    assert fixed.count() == 89 and fixed.filter("split = 'train'").count() == 10
    assert fixed_split(df, 500).filter("split = 'test'").count() == 0


def test_digest_message_and_empty_picks(spark):
    run = spark.createDataFrame([(dt.date(2020, 7, 31),)], "run_date date")
    picks = spark.createDataFrame([("B",), ("A.B",), ("A",)], "symbol string")
    row = digest(picks, run).first()
    assert row["message"] == DIGEST_HEADER + "A: 1\nA.B: 1\nB: 1\n" and row["pick_count"] == 3
    none = digest(spark.createDataFrame([], "symbol string"), run).first()
    assert none["message"] == DIGEST_HEADER and none["pick_count"] == 0


def test_accuracy_report_counts(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "target int, predicted int")
    rep = {r["class"]: r for r in accuracy_report(df).collect()}
    assert rep[1]["tp"] == 1 and rep[1]["fp"] == 1 and rep[1]["fn"] == 1 and rep[1]["support"] == 2
    assert rep[0]["precision"] == pytest.approx(2 / 3) and rep[0]["accuracy"] == pytest.approx(0.6)
    only0 = {r["class"]: r for r in accuracy_report(spark.createDataFrame([(0, 0)], "target int, predicted int")).collect()}
    assert only0[1]["support"] == 0 and only0[1]["precision"] is None


def test_folds_train_on_earlier_dates_in_no_more_partitions_than_they_fill(spark):
    """Twelve made-up days of ten tickers, two days to a block."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        sizes = [model.stable_layout(spark.range(100), "id", rows).rdd.getNumPartitions() for rows in (100, 1_000_000, 10_000_000)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes == [8, 20, 40]
    table = spark.range(120).select(
        F.concat(F.lit("S"), F.col("id") % 10).alias("symbol"), F.expr("date_add(DATE'2020-01-01', int(id div 10))").alias("trade_date"),
        F.col("id").alias("seq"), *[(F.col("id") % (i + 2)).cast("double").alias(f) for i, f in enumerate(model.FEATURES)],
        (F.col("id") % 2).cast("int").alias("target"))
    found = learning.walk_forward(table, depths=(1,), trees=(1, 2)).collect()
    assert [(r["ts_fold"], r["trees"], r["train_rows"], r["test_rows"]) for r in found] == [
        (k, t, 20 * k, 20) for k in range(1, 6) for t in (1, 2)]
    assert all(0 <= r["accuracy"] <= 1 for r in found) and sum(r["best"] for r in found) == 5
