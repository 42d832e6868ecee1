"""Frame operators against the fixture goldens."""

import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators import windows


def _series(spark, values):
    return spark.createDataFrame([("k", i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "key string, i long, x double")


def test_time_frames_with_each_closed_rule(spark):
    base = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([("k", base + dt.timedelta(seconds=s), 1.0) for s in (1, 2, 3, 4, 6)],
                               "key string, ts timestamp, x double")
    expect = {"right": [1, 2, 2, 2, 1], "both": [1, 2, 3, 3, 2], "left": [None, 1, 2, 2, 1],
              "neither": [None, 1, 1, 1, None]}
    for closed, want in expect.items():
        got = windows.rolling_time(df, "x", "ts", 2, "sum", closed, ["key"], "s").orderBy("ts").collect()
        assert [r["s"] for r in got] == want, closed


def test_row_frames_forward_count_and_min_periods(spark):
    fwd = windows.rolling_rows(_series(spark, [0, 1, 2, None, 4]), "x", ["i"], 2, "sum", 1, True, ["key"], "s")
    assert [r["s"] for r in fwd.orderBy("i").collect()] == [1, 3, 2, 4, 4]
    cnt = windows.rolling_rows(_series(spark, [1, 2, 3, None, 4, 5, 6]), "x", ["i"], 3, "count", partition_by=["key"],
                               name="c")
    assert [r["c"] for r in cnt.orderBy("i").collect()] == [1, 2, 3, 2, 2, 2, 3]
    one_null = _series(spark, [None])
    zero = windows.rolling_rows(one_null, "x", ["i"], 1, "sum", 0, partition_by=["key"], name="s").first()["s"]
    one = windows.rolling_rows(one_null, "x", ["i"], 1, "sum", 1, partition_by=["key"], name="s").first()["s"]
    assert zero == 0.0 and one is None


def test_first_last_skip_missing_and_ranks(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, 2.0), (2, 0, 3.0), (2, 1, None)], "k long, t long, v double")
    got = {r["k"]: (r["first"], r["last"]) for r in windows.first_last(df, ["k"], "v", "t").collect()}
    assert got == {1: (1.0, 2.0), 2: (3.0, 3.0)}
    vals = spark.createDataFrame([(i, float(v)) for i, v in enumerate([2, 2, 8, 2, 6])], "i long, v double")
    r = windows.ranks(vals, "v", tie_breaker=["i"]).orderBy("i").collect()
    assert [x["rank_avg"] for x in r] == [2, 2, 5, 2, 4]
    assert [x["rank_min"] for x in r] == [1, 1, 5, 1, 4]
    assert [x["rank_max"] for x in r] == [3, 3, 5, 3, 4]
    assert [x["rank_first"] for x in r] == [1, 2, 5, 3, 4]
    assert [x["rank_dense"] for x in r] == [1, 1, 3, 1, 2]
    ff = windows.forward_fill(_series(spark, [1, None, None, None, 5]), "x", ["i"], 2, ["key"]).orderBy("i")
    assert [x["x"] for x in ff.collect()] == [1.0, 1.0, 1.0, None, 5.0]


def test_trading_day_offsets_and_dst_gap(spark):
    from tickforge.functions.calendar import add_trading_days, in_dst_gap
    from tickforge.plans.listings import trading_days
    # made-up calendar rows: one exchange closed on 2020-07-03
    hol = spark.createDataFrame([(dt.date(2020, 7, 3), "EXA", "Independence Day", "closed", None)],
                                "holiday_date date, exchange string, holiday_name string, session string, "
                                "early_close_local string")
    days = trading_days(hol, "2020-06-29", "2020-07-10")
    dates = spark.createDataFrame([(dt.date(2020, 7, 2),), (dt.date(2020, 7, 4),)], "d date")
    got = {r["d"]: r["shifted"] for r in add_trading_days(dates, "d", 1, days, "EXA").collect()}
    assert got[dt.date(2020, 7, 2)] == dt.date(2020, 7, 6)      # skips the holiday and the weekend
    assert got[dt.date(2020, 7, 4)] == dt.date(2020, 7, 6)      # Saturday counts from Thursday
    t = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30),), (dt.datetime(2020, 3, 8, 3, 30),)],
                              "ts timestamp_ntz")
    flags = [r["g"] for r in t.select(in_dst_gap(F.col("ts"), "America/New_York").alias("g")).orderBy("ts").collect()]
    assert flags == [True, False]
