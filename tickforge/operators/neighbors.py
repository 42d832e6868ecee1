"""Exact nearest-neighbour and radius joins for low-dimensional points.

Points are placed in grid cells of side ``c``. A query looks at its own cell
and those next to it; any point outside them is farther than ``c``. If a
query's k-th candidate distance is within that bound the answer is exact; the
other queries, such as outliers, are retried on a grid of twice the side until
all have their answer. Candidate pairs therefore come only from nearby cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.session import cut_lineage


def _cells(dims: Sequence[str], size: float) -> list[Column]:
    return [F.floor(F.col(d) / F.lit(size)).cast("long") for d in dims]


def _offsets(d: int, r: int) -> list[tuple[int, ...]]:
    return list(itertools.product(range(-r, r + 1), repeat=d))


def cell_size(points: DataFrame, dims: Sequence[str], per_cell: float) -> float:
    """A side length giving about ``per_cell`` points per cell where most points lie.

    The extent of each dimension is taken between its 10 % and 90 % quantiles,
    so a few outliers do not stretch the cells.
    """
    st = points.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(d, [0.1, 0.9]).alias(f"q{i}")
                                                    for i, d in enumerate(dims)],
                    *[(F.max(d) - F.min(d)).alias(f"all{i}") for i, d in enumerate(dims)]).first()
    n = max(st["n"] or 1, 1)
    middle = [(st[f"q{i}"][1] - st[f"q{i}"][0]) / 0.8 if st[f"q{i}"] else 0.0 for i in range(len(dims))]
    spans = [m or st[f"all{i}"] or 1e-12 for i, m in enumerate(middle)]
    return max((math.prod(spans) * per_cell / n) ** (1.0 / len(dims)), max(spans) * 1e-9)


def _distance(dims: Sequence[str]) -> Column:
    return F.sqrt(sum((F.col(f"q_{d}") - F.col(f"p_{d}")) ** 2 for d in dims))


def knn_join(queries: DataFrame, points: DataFrame, q_id: str, p_id: str, dims: Sequence[str], k: int,
             exclude_self: bool = False, size: float | None = None) -> DataFrame:
    """For each query the ``k`` nearest points, ties by point id: ``(q_id, position, p_id, distance)``.

    With ``exclude_self`` a point with the query's id is skipped. A query
    with fewer than ``k`` points in total gets all of them.
    """
    d = len(dims)
    size = size or cell_size(points, dims, per_cell=max(k, 4) / 3 ** d * 2)
    n_points = points.count()
    pending = queries.select(F.col(q_id).alias("_qid"), *[F.col(c).alias(f"q_{c}") for c in dims])
    done = None
    offs = _offsets(d, 1)
    while True:
        pts = points.select(F.col(p_id).alias("_pid"), *[F.col(c).alias(f"p_{c}") for c in dims],
                            *[c.alias(f"_c{i}") for i, c in enumerate(_cells(dims, size))])
        cell_cols = _cells([f"q_{c}" for c in dims], size)
        shifts = F.array(*[F.array(*[F.lit(o[i]) for i in range(d)]) for o in offs])
        probe = pending.select("*", F.explode(shifts).alias("_o"))
        probe = probe.select("*", *[(cell_cols[i] + F.col("_o")[i]).alias(f"_c{i}") for i in range(d)]).drop("_o")
        cand = probe.join(pts, [f"_c{i}" for i in range(d)])
        if exclude_self:
            cand = cand.filter(F.col("_qid") != F.col("_pid"))
        cand = cand.select("_qid", "_pid", _distance(dims).alias("distance"))
        w = Window.partitionBy("_qid").orderBy("distance", "_pid")
        top = cand.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
        top = cut_lineage(top)
        stats = top.groupBy("_qid").agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_kd"))
        target = min(k, n_points - (1 if exclude_self else 0))
        ok = stats.filter((F.col("_n") >= F.lit(target)) & (F.col("_kd") <= F.lit(size))).select("_qid")
        final = top.join(ok, "_qid", "left_semi")
        done = final if done is None else done.unionByName(final)
        pending = cut_lineage(pending.join(ok, "_qid", "left_anti"))
        if pending.isEmpty() or target <= 0:
            break
        size *= 2
    return done.select(F.col("_qid").alias(q_id), "position", F.col("_pid").alias(p_id), "distance")


def radius_pairs(points: DataFrame, p_id: str, dims: Sequence[str], eps: float) -> DataFrame:
    """All ordered pairs ``(a, b)`` with distance at most ``eps``, each point paired with itself too.

    Cells of side ``eps`` make neighbours lie in adjacent cells only.
    """
    d = len(dims)
    pts = points.select(F.col(p_id).alias("_pid"), *[F.col(c).alias(f"p_{c}") for c in dims],
                        *[c.alias(f"_c{i}") for i, c in enumerate(_cells(dims, eps))])
    q = pts.select(F.col("_pid").alias("_qid"), *[F.col(f"p_{c}").alias(f"q_{c}") for c in dims],
                   *[F.col(f"_c{i}") for i in range(d)])
    shifts = F.array(*[F.array(*[F.lit(o[i]) for i in range(d)]) for o in _offsets(d, 1)])
    probe = q.select("*", F.explode(shifts).alias("_o"))
    probe = probe.select("_qid", *[f"q_{c}" for c in dims],
                         *[(F.col(f"_c{i}") + F.col("_o")[i]).alias(f"_c{i}") for i in range(d)])
    cand = probe.join(pts, [f"_c{i}" for i in range(d)]).select("_qid", "_pid", _distance(dims).alias("distance"))
    return cand.filter(F.col("distance") <= F.lit(eps)).select(
        F.col("_qid").alias("a"), F.col("_pid").alias("b"), "distance")
