"""As-of joins: attach to each left row the latest right row at or before it.

With a tolerance ``d`` the time axis is cut into buckets of width ``d``. A
match lies either in the left row's own bucket (found by a window over that
bucket) or is the last right row of the previous bucket (one row per bucket,
from an aggregate). Older rows are more than ``d`` away. Every window is
partitioned by ``(keys, bucket)``, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.session import cut_lineage


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              tolerance_us: int, right_cols: Sequence[str], right_order: Sequence[str] = (),
              name: str = "match") -> DataFrame:
    """Add struct ``name`` holding ``right_cols`` of the matching right row, or null.

    The match has the same ``by`` values and the largest ``(right_time,
    *right_order)`` with ``right_time`` at or before ``left_time`` and no more
    than ``tolerance_us`` microseconds earlier.
    """
    width = int(tolerance_us)
    keys = list(by)
    rt = F.col(right_time)
    rsel = right.select(*keys, rt.alias("_t"), *[F.col(c) for c in right_order],
                        F.struct(rt.alias(right_time), *[F.col(c) for c in right_cols]).alias("_r"))
    rsel = rsel.withColumn("_b", F.floor(F.unix_micros(F.col("_t")) / width).cast("long"))
    order = F.struct(F.col("_t"), *[F.col(c) for c in right_order])
    tails = (rsel.groupBy(*keys, "_b").agg(F.max_by("_r", order).alias("_prev"))
             .withColumn("_b", F.col("_b") + 1))
    lt = F.col(left_time)
    lrows = left.select(*keys, lt.alias("_t"), F.lit(1).alias("_kind"),
                        F.struct(*[F.col(c) for c in left.columns]).alias("_lrow"),
                        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_order],
                        F.lit(None).cast(rsel.schema["_r"].dataType).alias("_r"))
    lrows = lrows.withColumn("_b", F.floor(F.unix_micros(F.col("_t")) / width).cast("long"))
    lrow_type = lrows.schema["_lrow"].dataType
    rrows = rsel.select(*keys, "_t", F.lit(0).alias("_kind"), F.lit(None).cast(lrow_type).alias("_lrow"),
                        *right_order, "_r", "_b")
    both = lrows.unionByName(rrows)
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", *right_order)
         .rowsBetween(Window.unboundedPreceding, 0))
    found = (both.withColumn("_in", F.last("_r", ignorenulls=True).over(w))
             .filter(F.col("_kind") == 1).join(tails, [*keys, "_b"], "left"))
    cand = F.coalesce(F.col("_in"), F.col("_prev"))
    ok = cand.isNotNull() & (F.unix_micros(F.col("_t")) - F.unix_micros(cand[right_time]) <= width)
    return found.select("_lrow.*", F.when(ok, cand).alias(name))


def rows_around(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
                right_cols: Sequence[str], right_order: Sequence[str] = (), bucket_us: int = 900_000_000,
                later_us: int = 0) -> DataFrame:
    """Add structs ``before`` and ``after``: the right rows next to each left row in time, however far.

    ``before`` is the latest right row at or before ``left_time``, ``after``
    the first one at or after it; each holds ``right_time`` and ``right_cols``
    and is null where there is none. With ``later_us``, ``later`` is the first
    one at or after that many microseconds past ``left_time``. Of right rows at
    one time the largest by ``right_order`` counts. Rows with a null key or time
    match nothing.

    Time is cut into buckets. Each bucket is searched by its own window and
    knows the last right row before it and the first one after it, which are
    found in a table of one row per key and bucket. So no busy key is held by
    one task, and distance in time costs nothing. Right rows within ``later_us``
    of a bucket's end belong to it too. Both sides are written as stage tables,
    as the windows and the table of buckets read them.
    """
    keys = [*by, "_b"]

    def bucket(t: Column) -> Column:
        return F.floor(t / F.lit(int(bucket_us)))

    def micros(name: str) -> Column:
        return F.unix_micros(F.col(name).cast("timestamp")).alias("_t")

    row = F.struct(F.col(right_time), *[F.col(c) for c in right_cols])
    order = F.struct(*[F.col(c) for c in right_order]) if right_order else F.lit(0)
    points = cut_lineage(right.dropna(subset=[*by, right_time]).groupBy(*by, micros(right_time)).agg(F.max_by(row, order).alias("_r")))
    asked = cut_lineage(left.select(*by, micros(left_time), F.struct(*left.columns).alias("_left"))).withColumn("_b", bucket(F.col("_t")))
    own, reached = bucket(F.col("_t")), bucket(F.col("_t") - F.lit(int(later_us)))

    outline = asked.select(*keys).distinct()
    for name, end, pick in (("_last", own, F.max_by), ("_first", reached, F.min_by)):
        outline = outline.unionByName(points.groupBy(*by, end.alias("_b")).agg(pick("_r", "_t").alias(name)), allowMissingColumns=True)
    outline = outline.groupBy(*keys).agg(*[F.first(end, ignorenulls=True).alias(end) for end in ("_first", "_last")])
    # All frames grow from their window's start, so each row is read once; one that shrinks is read anew for every row.
    outline = outline.select(*keys, *[F.last(end, ignorenulls=True).over(
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)).alias(name)
        for name, end, order in (("_earlier", "_last", F.asc("_b")), ("_beyond", "_first", F.desc("_b")))])

    both = asked.unionByName(points.withColumn("_b", F.explode(F.sequence(reached, own))), allowMissingColumns=True)
    frames = {"before": (F.asc("_t"), 0, "_earlier"), "after": (F.desc("_t"), 0, "_beyond")}
    if later_us:
        frames["later"] = (F.desc("_t"), -int(later_us), "_beyond")
    nearest = {name: F.last("_r", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, end))
        for name, (order, end, _) in frames.items()}
    found = both.withColumns(nearest).filter(F.col("_left").isNotNull()).join(outline, keys, "left")
    return found.select("_left.*", *[F.coalesce(name, rest).alias(name) for name, (*_, rest) in frames.items()])
