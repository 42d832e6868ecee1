"""Exact neighbour and radius joins against brute force on points built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickforge.operators.neighbors import knn_join, radius_pairs
from tickforge.plans.neighbors import Z, dbscan


def _points(n=300, seed=1):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i < n // 3:      # a dense clump
            p = [rnd.gauss(0, 0.05) for _ in range(3)]
        elif i < n - 5:
            p = [rnd.gauss(0, 1) for _ in range(3)]
        else:               # far outliers that need wide rings
            p = [rnd.choice([-1, 1]) * (8 + rnd.random()) for _ in range(3)]
        pts.append((f"S{i:04d}", *p))
    return pts


def _dist(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a[1:], b[1:])))


def test_knn_join_matches_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "symbol string, z_mean_ret double, z_std_ret double, z_log_volume double")
    got = knn_join(df, df.withColumnRenamed("symbol", "nb"), "symbol", "nb", Z, 5, exclude_self=True).collect()
    by = {}
    for r in got:
        by.setdefault(r["symbol"], []).append((r["position"], r["nb"], r["distance"]))
    assert len(by) == len(pts)
    for p in pts:
        want = sorted(((_dist(p, q), q[0]) for q in pts if q[0] != p[0]))[:5]
        have = sorted(by[p[0]])
        assert [h[1] for h in have] == [w[1] for w in want]
        assert [h[2] for h in have] == pytest.approx([w[0] for w in want], rel=1e-12)


def test_radius_pairs_and_dbscan_match_brute_force(spark):
    pts = _points(200, seed=2)
    df = spark.createDataFrame(pts, "symbol string, z_mean_ret double, z_std_ret double, z_log_volume double")
    got = {(r["a"], r["b"]) for r in radius_pairs(df, "symbol", Z, 0.5).collect()}
    want = {(p[0], q[0]) for p in pts for q in pts if _dist(p, q) <= 0.5}
    assert got == want
    out = {r["symbol"]: (r["core"], r["cluster"]) for r in dbscan(df).collect()}
    neigh = {p[0]: [q[0] for q in pts if _dist(p, q) <= 0.5] for p in pts}
    core = {s for s, ns in neigh.items() if len(ns) >= 5}
    assert {s for s, (c, _) in out.items() if c} == core
    for s in core:          # core points within eps share a cluster
        for t in neigh[s]:
            if t in core:
                assert out[s][1] == out[t][1]
    for s, (c, cl) in out.items():
        if not c:
            near_core = [t for t in neigh[s] if t in core]
            assert (cl == -1) == (not near_core)
