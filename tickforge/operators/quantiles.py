"""Exact quantiles from order statistics.

``p = q * (n - 1)`` with ``i = floor(p)`` and ``j = ceil(p)`` picks two order
statistics; the five usual rules combine them:

* linear: ``x_i + (p - i) * (x_j - x_i)``
* lower: ``x_i``; higher: ``x_j``; midpoint: ``(x_i + x_j) / 2``
* nearest: ``x_i`` below .5, ``x_j`` above, and the even index at exactly .5

Per group, rows are numbered by value inside the group; the whole-table form
numbers rows by a range-partitioned sort, so no single task sees every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.ordinal import rank_in_group

RULES = ("linear", "lower", "higher", "nearest", "midpoint")


def _rule(rule: str, p: Column, i: Column, j: Column, xi: Column, xj: Column) -> Column:
    if rule == "linear":
        return xi + (p - i) * (xj - xi)
    if rule == "lower":
        return xi
    if rule == "higher":
        return xj
    if rule == "midpoint":
        return (xi + xj) / 2.0
    if rule == "nearest":
        frac = p - i
        even = F.when(i % 2 == 0, xi).otherwise(xj)
        return F.when(frac < 0.5, xi).when(frac > 0.5, xj).otherwise(even)
    raise ValueError(rule)


def group_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, qs: Sequence[float],
                    rules: Sequence[str] = ("linear",), skew_safe: bool = False) -> DataFrame:
    """One row per group with ``n`` and a column ``{rule}_{k}`` for the k-th ``q``.

    Nulls are ignored. With ``skew_safe`` the per-group numbering uses
    range partitions, for groups that may not fit one task.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*group_cols, value)
    if skew_safe or not group_cols:
        ranked = rank_in_group(vals.withColumn("_all", F.lit(0)), ["_all", *group_cols], [value], "_r")
        ranked = ranked.drop("_all")
    else:
        w = Window.partitionBy(*group_cols).orderBy(value)
        ranked = vals.withColumn("_r", F.row_number().over(w))
    ranked = ranked.withColumn("_r", F.col("_r") - 1)
    counts = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")) if group_cols else \
        ranked.agg(F.count(F.lit(1)).alias("n"))
    if group_cols:
        joined = ranked.join(counts, list(group_cols))
    else:
        n_all = counts.first()["n"]
        joined = ranked.withColumn("n", F.lit(n_all).cast("long"))
    aggs = []
    for k, q in enumerate(qs):
        p = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        aggs += [F.max(F.when(F.col("_r") == F.floor(p), F.col(value))).alias(f"_xi{k}"),
                 F.max(F.when(F.col("_r") == F.ceil(p), F.col(value))).alias(f"_xj{k}")]
    grouped = (joined.groupBy(*group_cols, "n") if group_cols else joined.groupBy("n")).agg(*aggs)
    out = grouped
    for k, q in enumerate(qs):
        p = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        i, j = F.floor(p), F.ceil(p)
        for rule in rules:
            out = out.withColumn(f"{rule}_{k}", _rule(rule, p, i, j, F.col(f"_xi{k}"), F.col(f"_xj{k}")))
    return out.drop(*[c for c in out.columns if c.startswith("_x")])


def table_quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> list[float | None]:
    """Linear-interpolated quantiles of a whole column, as Python numbers."""
    row = group_quantiles(df, [], value, qs).first()
    if row is None:
        return [None] * len(qs)
    return [row[f"linear_{k}"] for k in range(len(qs))]
