"""General table operators: null-safe and ordered merges, patching, cell comparison,
interval joins, reshaping, set operations, floor arithmetic and keyed dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                    suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join where missing keys match each other; shared non-key columns get suffixes."""
    lk = {c: f"_l_{c}" for c in on}
    rk = {c: f"_r_{c}" for c in on}
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lsel = left.select(*[F.col(c).alias(lk[c]) if c in lk else F.col(c).alias(c + suffixes[0]) if c in shared
                         else F.col(c) for c in left.columns])
    rsel = right.select(*[F.col(c).alias(rk[c]) if c in rk else F.col(c).alias(c + suffixes[1]) if c in shared
                          else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = F.col(lk[c]).eqNullSafe(F.col(rk[c]))
        cond = term if cond is None else cond & term
    joined = lsel.join(rsel, cond, how)
    keys = [F.coalesce(F.col(lk[c]), F.col(rk[c])).alias(c) if how in ("full", "outer", "right")
            else F.col(lk[c]).alias(c) for c in on]
    rest = [c for c in joined.columns if c not in lk.values() and c not in rk.values()]
    return joined.select(*keys, *rest)


def merge_ordered(left: DataFrame, right: DataFrame, on: str, by: Sequence[str],
                  fill: bool = True) -> DataFrame:
    """Full outer join on ``on`` within each ``by`` group, sorted, with values carried forward."""
    keys = [*by, on]
    joined = left.join(right, keys, "full")
    if not fill:
        return joined
    w = Window.partitionBy(*by).orderBy(on).rowsBetween(Window.unboundedPreceding, 0)
    values = [c for c in joined.columns if c not in keys]
    return joined.select(*keys, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in values])


def combine_first(primary: DataFrame, fallback: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of both tables by key; each column takes the primary value, else the fallback's."""
    cols = [c for c in primary.columns if c not in key]
    extra = [c for c in fallback.columns if c not in key and c not in cols]
    p = primary.select(*key, *[F.col(c).alias(f"_p_{c}") for c in cols])
    f = fallback.select(*key, *[F.col(c).alias(f"_f_{c}") for c in cols if c in fallback.columns],
                        *[F.col(c) for c in extra])
    j = p.join(f, list(key), "full")
    out = [F.coalesce(F.col(f"_p_{c}"), F.col(f"_f_{c}")).alias(c) if c in fallback.columns
           else F.col(f"_p_{c}").alias(c) for c in cols]
    return j.select(*key, *out, *extra)


def compare_cells(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per (key, column) whose values differ (null differs from any value), as text."""
    cols = [c for c in left.columns if c not in key and c in right.columns]
    l = left.select(*key, *[F.col(c).cast("string").alias(c) for c in cols])
    r = right.select(*key, *[F.col(c).cast("string").alias(c) for c in cols])
    lu = l.unpivot(list(key), cols, "column", "self")
    ru = r.unpivot(list(key), cols, "column", "other")
    both = lu.join(ru, [*key, "column"], "full")
    return both.filter(~F.col("self").eqNullSafe(F.col("other")))


def interval_join(points: DataFrame, intervals: DataFrame, value: str, lo: str, hi: str,
                  width: float, closed: str = "right") -> DataFrame:
    """Points joined to the intervals containing them, via buckets of ``width``.

    Each interval is repeated for the buckets it spans (its length over
    ``width``, plus one), so candidates are equi-joined by bucket and then
    checked against the bounds; no pair of far-apart rows is formed.
    """
    ib = intervals.select("*", F.explode(F.sequence(F.floor(F.col(lo) / width).cast("long"),
                                                    F.floor(F.col(hi) / width).cast("long"))).alias("_b"))
    pb = points.withColumn("_b", F.floor(F.col(value) / width).cast("long"))
    v = F.col(value)
    inside = {"right": (v > F.col(lo)) & (v <= F.col(hi)), "left": (v >= F.col(lo)) & (v < F.col(hi)),
              "both": (v >= F.col(lo)) & (v <= F.col(hi)), "neither": (v > F.col(lo)) & (v < F.col(hi))}[closed]
    return pb.join(ib, "_b").filter(inside).drop("_b")


def pivot_unique(df: DataFrame, index: Sequence[str], columns: str, values: str,
                 levels: Sequence | None = None) -> DataFrame:
    """Long to wide; a repeated (index, column) pair is an error, as in a strict pivot."""
    counts = df.groupBy(*index, columns).agg(F.count(F.lit(1)).alias("_n"))
    checked = df.join(counts, [*index, columns]).withColumn(
        "_ok", F.assert_true(F.col("_n") == 1, F.lit("duplicate entries for a pivot cell")))
    g = checked.filter(F.col("_ok").isNull()).groupBy(*index)
    g = g.pivot(columns, list(levels)) if levels is not None else g.pivot(columns)
    return g.agg(F.first(values))


def wide_to_long(df: DataFrame, stubs: Sequence[str], index: Sequence[str], suffixes: Sequence[str],
                 j: str = "j", sep: str = "") -> DataFrame:
    """Unpivot column families ``<stub><sep><suffix>`` together into one row per suffix."""
    rows = [F.struct(F.lit(s).alias(j), *[F.col(f"{stub}{sep}{s}").alias(stub) for stub in stubs])
            for s in suffixes]
    return df.select(*index, F.inline(F.array(*rows)))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.distinct().exceptAll(b.distinct())


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return set_difference(a, b).unionByName(set_difference(b, a))


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def floor_div(a: Column, b: Column) -> Column:
    """Division rounded down; null when dividing by zero."""
    return F.floor(F.try_divide(a, b))


def floor_mod(a: Column, b: Column) -> Column:
    """``a - b * floor(a / b)``: the remainder takes the divisor's sign."""
    return a - b * floor_div(a, b)


def dedupe_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], keep: str = "first") -> DataFrame:
    """Keep the first or last row of each key in ``order``, or only keys that occur once (``none``)."""
    if keep == "none":
        once = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).drop("_n")
        return df.join(once, list(key), "left_semi")
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if keep == "last":
        cols = [c.desc() for c in cols]
    w = Window.partitionBy(*key).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
