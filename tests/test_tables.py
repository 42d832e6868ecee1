"""General table operators on small rows built here."""

import pytest
from pyspark.sql import functions as F

from tickforge.operators import tables


def test_merge_ordered_forward_fill_golden(spark):
    left = spark.createDataFrame([("g", "a", 1), ("g", "c", 2), ("g", "e", 3)], "g string, key string, lvalue long")
    right = spark.createDataFrame([("g", "b", 1), ("g", "c", 2), ("g", "d", 3), ("g", "f", 4)],
                                  "g string, key string, rvalue long")
    out = tables.merge_ordered(left, right, "key", ["g"]).orderBy("key").collect()
    assert [r["lvalue"] for r in out] == [1, 1, 2, 2, 3, 3]
    assert [r["rvalue"] for r in out] == [None, 1, 2, 3, 3, 4]


def test_null_keys_match_each_other(spark):
    a = spark.createDataFrame([(None, "x", 1.0), (2024, "p", 2.0)], "year long, panel string, data double")
    b = spark.createDataFrame([(None, "x", 10.0), (2024, "q", 20.0)], "year long, panel string, data double")
    out = tables.merge_null_safe(a, b, ["year", "panel"], "inner").collect()
    assert len(out) == 1 and out[0]["year"] is None and out[0]["data_x"] == 1.0 and out[0]["data_y"] == 10.0
    full = tables.merge_null_safe(a, b, ["year", "panel"], "full").collect()
    assert len(full) == 3


def test_combine_first_and_compare(spark):
    p = spark.createDataFrame([(1, None, 5.0), (2, 3.0, None)], "k long, a double, b double")
    f = spark.createDataFrame([(1, 7.0, 8.0), (3, 1.0, 1.0)], "k long, a double, b double")
    out = {r["k"]: (r["a"], r["b"]) for r in tables.combine_first(p, f, ["k"]).collect()}
    assert out == {1: (7.0, 5.0), 2: (3.0, None), 3: (1.0, 1.0)}
    diff = {(r["k"], r["column"]) for r in tables.compare_cells(p, f, ["k"]).collect()}
    assert (1, "a") in diff and (1, "b") in diff and (2, "a") in diff and (3, "a") in diff


def test_interval_join_matches_brute_force(spark):
    pts = [(i, v / 10) for i, v in enumerate(range(0, 100, 3))]
    ivs = [(0, 0.0, 1.5), (1, 1.5, 2.0), (2, 2.0, 9.5), (3, 4.0, 4.3)]
    p = spark.createDataFrame(pts, "pid long, x double")
    iv = spark.createDataFrame(ivs, "iid long, lo double, hi double")
    got = {(r["pid"], r["iid"]) for r in tables.interval_join(p, iv, "x", "lo", "hi", 0.5).collect()}
    want = {(pid, iid) for pid, x in pts for iid, lo, hi in ivs if lo < x <= hi}
    assert got == want


def test_pivot_unique_rejects_duplicates(spark):
    df = spark.createDataFrame([("r1", "c1", 1.0), ("r1", "c2", 2.0), ("r2", "c1", 3.0)], "i string, c string, v double")
    out = {r["i"]: (r["c1"], r["c2"]) for r in tables.pivot_unique(df, ["i"], "c", "v", ["c1", "c2"]).collect()}
    assert out == {"r1": (1.0, 2.0), "r2": (3.0, None)}
    dup = df.unionByName(spark.createDataFrame([("r1", "c1", 9.0)], "i string, c string, v double"))
    with pytest.raises(Exception):
        tables.pivot_unique(dup, ["i"], "c", "v", ["c1", "c2"]).collect()


def test_wide_to_long_sets_and_floor_arithmetic(spark):
    wide = spark.createDataFrame([(1, 1.0, 2.0, 10.0, 20.0)], "id long, A1 double, A2 double, B1 double, B2 double")
    long = {r["j"]: (r["A"], r["B"]) for r in tables.wide_to_long(wide, ["A", "B"], ["id"], ["1", "2"]).collect()}
    assert long == {"1": (1.0, 10.0), "2": (2.0, 20.0)}
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "x long")
    b = spark.createDataFrame([(2,), (4,)], "x long")
    assert sorted(r[0] for r in tables.union_distinct(a, b).collect()) == [1, 2, 3, 4]
    assert sorted(r[0] for r in tables.intersection(a, b).collect()) == [2]
    assert sorted(r[0] for r in tables.set_difference(a, b).collect()) == [1, 3]
    assert sorted(r[0] for r in tables.symmetric_difference(a, b).collect()) == [1, 3, 4]
    nums = spark.createDataFrame([(-7.0, 3.0), (7.0, -3.0), (1.0, 0.0)], "a double, b double")
    got = nums.select(tables.floor_div("a", "b").alias("q"), tables.floor_mod(F.col("a"), F.col("b")).alias("m")).collect()
    assert (got[0]["q"], got[0]["m"]) == (-3, 2.0) and (got[1]["q"], got[1]["m"]) == (-3, -2.0)
    assert got[2]["q"] is None


def test_dedupe_keep_rules(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 1, 30)], "k string, t long, v long")
    first = {r["k"]: r["v"] for r in tables.dedupe_by_key(df, ["k"], ["t"], "first").collect()}
    last = {r["k"]: r["v"] for r in tables.dedupe_by_key(df, ["k"], ["t"], "last").collect()}
    none = {r["k"] for r in tables.dedupe_by_key(df, ["k"], ["t"], "none").collect()}
    assert first == {"a": 10, "b": 30} and last == {"a": 20, "b": 30} and none == {"b"}
