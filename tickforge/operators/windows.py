"""Row and time frames over keyed series: time-based frames with closed ends, forward
frames, minimum-period gates, limited forward fill and null-skipping first and last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
_AGGS = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count}


def time_frame(partition_by: Sequence[str], ts: str, seconds: float, closed: str = "right"):
    """A range frame over ``unix_micros(ts)``: ``right`` is (t - d, t], ``left`` [t - d, t),
    ``both`` [t - d, t] and ``neither`` (t - d, t). Rows at the same time share a frame."""
    d = int(round(seconds * US))
    bounds = {"right": (-(d - 1), 0), "left": (-d, -1), "both": (-d, 0), "neither": (-(d - 1), -1)}[closed]
    return Window.partitionBy(*partition_by).orderBy(F.unix_micros(F.col(ts))).rangeBetween(*bounds)


def rolling_time(df: DataFrame, value: str, ts: str, seconds: float, how: str = "sum",
                 closed: str = "right", partition_by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Aggregate ``value`` over a time frame; an empty frame gives null."""
    w = time_frame(partition_by, ts, seconds, closed)
    agg = _AGGS[how](F.col(value)).over(w)
    if how != "count":
        agg = F.when(F.count(F.col(value)).over(w) > 0, agg)
    return df.withColumn(name or f"{value}_{how}", agg)


def rolling_rows(df: DataFrame, value: str, order: Sequence[str], size: int, how: str = "sum",
                 min_periods: int | None = None, forward: bool = False, partition_by: Sequence[str] = (),
                 name: str | None = None) -> DataFrame:
    """Aggregate over the last ``size`` rows (or the next ones with ``forward``); fewer than
    ``min_periods`` non-null values (default ``size``) give null."""
    base = Window.partitionBy(*partition_by).orderBy(*order)
    w = base.rowsBetween(0, size - 1) if forward else base.rowsBetween(-(size - 1), 0)
    need = size if min_periods is None else min_periods
    n = F.count(F.col(value)).over(w)
    agg = _AGGS[how](F.col(value)).over(w)
    if how == "sum" and need == 0:
        agg = F.coalesce(agg, F.lit(0.0))
    out = agg if how == "count" else F.when(n >= need, agg)
    return df.withColumn(name or f"{value}_{how}", out)


def forward_fill(df: DataFrame, value: str, order: Sequence[str], limit: int | None = None,
                 partition_by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Carry the last non-null value forward, across at most ``limit`` rows when given."""
    base = Window.partitionBy(*partition_by).orderBy(*order)
    w = base.rowsBetween(Window.unboundedPreceding if limit is None else -limit, 0)
    return df.withColumn(name or value, F.last(F.col(value), ignorenulls=True).over(w))


def first_last(df: DataFrame, key: Sequence[str], value: str, order: str) -> DataFrame:
    """Per key, the first and last non-null ``value`` in ``order`` (missing values skipped)."""
    ok = F.when(F.col(value).isNotNull(), F.col(order))
    return df.groupBy(*key).agg(F.min_by(value, ok).alias("first"), F.max_by(value, ok).alias("last"))


def ranks(df: DataFrame, value: str, partition_by: Sequence[str] = (), tie_breaker: Sequence[str] = ()) -> DataFrame:
    """Average, min, max, first and dense ranks (1-based, ascending) and the percentile rank."""
    w = Window.partitionBy(*partition_by).orderBy(value)
    ties = Window.partitionBy(*partition_by, value)
    first = Window.partitionBy(*partition_by).orderBy(value, *tie_breaker)
    out = (df.withColumn("rank_min", F.rank().over(w)).withColumn("_t", F.count(F.lit(1)).over(ties))
             .withColumn("rank_dense", F.dense_rank().over(w)).withColumn("rank_first", F.row_number().over(first))
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*partition_by))))
    out = (out.withColumn("rank_max", F.col("rank_min") + F.col("_t") - 1)
              .withColumn("rank_avg", (F.col("rank_min") + F.col("rank_max")) / 2.0))
    return out.withColumn("pct", F.col("rank_avg") / F.col("_n")).drop("_t", "_n")
