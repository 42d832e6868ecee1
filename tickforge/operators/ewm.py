"""Exponentially weighted windows as blocked running sums.

Spark has no exponential window. The decayed sum
``D(i) = sum_k 2^(-(p_i - p_k)/h) * e_k`` over the rows ``k`` at or before
``i`` is computed without a sequential scan:

1. Cut positions into blocks of ``B`` units. Inside a block the weight
   ``g = 2^((p - block_end)/h)`` lies in ``(2^(-B/h), 1]``, so plain running
   sums of ``g * e`` neither overflow nor underflow.
2. The block totals, which are the decayed sums at the blocks' ends, are a
   small table. From it, each block gets the decayed total of the last block
   with contributions and the one before; what lies further back weighs less
   than ``2^-64`` of that.

Averages and deviations are ratios of such sums, so the age that all rows of a
sum share cancels out. The age of the last contributing block is therefore
limited to 64 half-lives: after a pause of any length the sums stay above zero
and a row without a value repeats the last average, while rows with a value of
their own outweigh what is older by ``2^64``.

Every step is a window or aggregate partitioned by ``(keys, block)``, so one
long series is processed by many tasks. Positions may be row numbers or times
(for decay by elapsed time); ties are ordered by ``order_by``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGE = 300.0    # largest block length in half-lives (two blocks and the oldest age stay normal doubles)
OLDEST = 64.0        # age in half-lives from which a pause counts no further
MIN_RANGE = 32.0     # smallest block length in half-lives (two blocks of carry reach 2^-64)


def _groups(halflives: Sequence[float]) -> list[list[float]]:
    """Split half-lives into groups that can share one block size."""
    groups: list[list[float]] = []
    for h in sorted(set(halflives)):
        if groups and MIN_RANGE * h <= MAX_RANGE * groups[-1][0]:
            groups[-1].append(h)
        else:
            groups.append([h])
    return groups


def decayed_sums(df: DataFrame, position: str, specs: Sequence[tuple],
                 partition_by: Sequence[str] = (), order_by: Sequence[str] = (),
                 count_valid: tuple[str, Column] | None = None) -> DataFrame:
    """Add one column per ``(name, expr, halflife)``: the decayed sum of ``expr``.

    A fourth element ``power`` raises the weights to that power.

    ``expr`` should be 0 (not null) where a row contributes nothing. Rows with
    equal position are ordered by ``order_by``; a row includes the rows before
    it in that order and itself. ``count_valid = (name, condition)`` also adds
    the number of rows meeting the condition at or before each row, capped at
    2 (enough to tell "no value", "one value" and "a deviation exists"); it is
    exact from the first two qualifying positions of each key.

    The windowed rows are materialised once per block size, because the block
    totals are joined back to them.
    """
    from tickforge.session import cut_lineage

    keys = list(partition_by)
    out = df
    if not keys:
        out = out.withColumn("_ewm_key", F.lit(0))
        keys = ["_ewm_key"]
    tie = [position, *order_by]
    base_cols = out.columns
    powers = {spec[0]: spec[3] if len(spec) > 3 else 1 for spec in specs}
    specs = [(name, expr, h / powers[name]) for name, expr, h, *_ in specs]
    for gi, group in enumerate(_groups([h for _, _, h in specs])):
        block = float(math.ceil(MIN_RANGE * group[-1]))
        members = [(n, e, h) for n, e, h in specs if h in group]
        bcol, ocol = f"_blk{gi}", f"_off{gi}"
        blk = F.floor(F.col(position) / F.lit(block)).cast("long")
        out = out.select("*", blk.alias(bcol))
        out = out.select("*", (F.col(position) - F.col(bcol) * F.lit(block)).cast("double").alias(ocol))
        counting = count_valid is not None and gi == 0
        extra = [count_valid[1].alias("_cv")] if counting else []
        out = out.select("*", *extra, *[
            (F.coalesce(e.cast("double"), F.lit(0.0))
             * F.pow(F.lit(2.0), (F.col(ocol) - F.lit(block)) / F.lit(h))).alias(f"_e_{n}")
            for n, e, h in members])
        w = (Window.partitionBy(*keys, bcol).orderBy(*tie)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = cut_lineage(out.select("*", *[F.sum(f"_e_{n}").over(w).alias(f"_run_{n}") for n, _, _ in members]))
        used = F.max(F.greatest(*[(F.col(f"_e_{n}") != 0).cast("int") for n, _, _ in members], F.lit(0)))
        totals = out.groupBy(*keys, bcol).agg(used.alias("_used"),
                                              *[F.sum(f"_e_{n}").alias(f"_t_{n}") for n, _, _ in members])
        earlier = (Window.partitionBy(*keys).orderBy(bcol)
                   .rowsBetween(Window.unboundedPreceding, -1))
        state = F.struct(F.col(bcol).alias("b"), *[F.col(f"_t_{n}").alias(n) for n, _, _ in members])
        last = totals.withColumn("_before", F.last(F.when(F.col("_used") == 1, state), True).over(earlier))

        def aged(blocks: Column, name: str, h: float) -> Column:
            halflives = F.least(blocks * F.lit(block / h), F.lit(OLDEST * powers[name]))
            return F.pow(F.lit(2.0), -halflives)

        both = last.withColumn("_both", F.when(F.col("_used") == 1, F.struct(F.col(bcol).alias("b"), *[
            (F.col(f"_t_{n}") + F.coalesce(F.col("_before")[n] * aged(F.col(bcol) - F.col("_before")["b"], n, h), F.lit(0.0)))
            .alias(n) for n, _, h in members])))
        carry = both.withColumn("_from", F.last("_both", True).over(earlier)).select(*keys, bcol, *[
            (F.col("_from")[n] * aged(F.col(bcol) - 1 - F.col("_from")["b"], n, h)).alias(f"_c_{n}")
            for n, _, h in members])
        joined = out.join(carry, [*keys, bcol], "left")
        if counting:
            order = F.struct(*[F.col(c) for c in tie])
            # One row without keys: broadcast, or the join deals the whole sequence to one task.
            small = F.broadcast if not partition_by else lambda rows: rows
            p1 = small(out.groupBy(*keys).agg(F.min(F.when(F.col("_cv"), order)).alias("_p1")))
            p2 = (out.join(p1, keys).groupBy(*keys)
                  .agg(F.min(F.when(F.col("_cv") & (order > F.col("_p1")), order)).alias("_p2")))
            joined = joined.join(small(p1.join(p2, keys)), keys, "left")
            count_col = (F.when(F.col("_p1").isNotNull() & (order >= F.col("_p1")), 1).otherwise(0)
                         + F.when(F.col("_p2").isNotNull() & (order >= F.col("_p2")), 1).otherwise(0))
        values = []
        for name, _, h in members:
            g_row = F.pow(F.lit(2.0), (F.col(ocol) - F.lit(block)) / F.lit(h))
            decay = F.pow(F.lit(2.0), -F.col(ocol) / F.lit(h))
            values.append((F.col(f"_run_{name}") / g_row + decay * F.coalesce(F.col(f"_c_{name}"), F.lit(0.0)))
                          .alias(name))
        if counting:
            values.append(count_col.alias(count_valid[0]))
        keep = [c for c in base_cols if c not in {n for n, _, _ in members}]
        out = joined.select(*keep, *values)
        base_cols = out.columns
    if "_ewm_key" in out.columns:
        out = out.drop("_ewm_key")
    return out


def halflife_from(com: float | None = None, span: float | None = None,
                  halflife: float | None = None, alpha: float | None = None) -> float:
    """Half-life in rows for exactly one of the usual decay parameters.

    alpha = 1/(1+com) = 2/(span+1) = 1 - 2^(-1/halflife). ``alpha = 1`` gives
    half-life 0, meaning only the current row counts.
    """
    given = [v is not None for v in (com, span, halflife, alpha)]
    if sum(given) != 1:
        raise ValueError("give exactly one of com, span, halflife, alpha")
    if halflife is not None:
        if halflife <= 0:
            raise ValueError("halflife must be positive")
        return float(halflife)
    if com is not None:
        if com < 0:
            raise ValueError("com must be non-negative")
        alpha = 1.0 / (1.0 + com)
    elif span is not None:
        if span < 1:
            raise ValueError("span must be at least 1")
        alpha = 2.0 / (span + 1.0)
    assert alpha is not None
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    if alpha == 1:
        return 0.0
    return -1.0 / math.log2(1.0 - alpha)


def ewm_mean_std(df: DataFrame, value: str, position: str, halflife: float, prefix: str,
                 partition_by: Sequence[str] = (), order_by: Sequence[str] = (),
                 with_std: bool = True) -> DataFrame:
    """Add ``{prefix}_mean`` and ``{prefix}_std`` (bias-corrected) of ``value``.

    Null values get no weight but still age. The deviation is null with fewer
    than two values and 0 when rounding makes the variance negative.
    """
    x = F.col(value)
    v = F.when(x.isNotNull(), 1.0).otherwise(0.0)
    if halflife == 0:
        out = df.withColumn(f"{prefix}_mean", x)
        return out.withColumn(f"{prefix}_std", F.lit(None).cast("double")) if with_std else out
    specs = [(f"_{prefix}_s0", v, halflife), (f"_{prefix}_s1", F.coalesce(x, F.lit(0.0)), halflife)]
    if with_std:
        specs += [(f"_{prefix}_s2", F.coalesce(x * x, F.lit(0.0)), halflife),
                  (f"_{prefix}_sw", v, halflife, 2)]
    out = decayed_sums(df, position, specs, partition_by, order_by,
                       count_valid=(f"_{prefix}_n", x.isNotNull()) if with_std else None)
    s0, s1 = F.col(f"_{prefix}_s0"), F.col(f"_{prefix}_s1")
    mean = F.try_divide(s1, s0)
    out = out.withColumn(f"{prefix}_mean", mean)
    if with_std:
        s2, sw = F.col(f"_{prefix}_s2"), F.col(f"_{prefix}_sw")
        den = s0 * s0 - sw
        var = F.try_divide((F.try_divide(s2, s0) - F.pow(f"{prefix}_mean", F.lit(2))) * (s0 * s0), den)
        std = F.when((F.col(f"_{prefix}_n") >= 2) & (den > 0), F.sqrt(F.greatest(var, F.lit(0.0))))
        out = out.withColumn(f"{prefix}_std", std).drop(f"_{prefix}_s2", f"_{prefix}_sw", f"_{prefix}_n")
    return out.drop(f"_{prefix}_s0", f"_{prefix}_s1")


def ewm_corr(df: DataFrame, x: str, y: str, position: str, halflife: float, name: str,
             partition_by: Sequence[str] = (), order_by: Sequence[str] = ()) -> DataFrame:
    """Add the exponentially weighted correlation of ``x`` and ``y`` over rows where both exist."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    v = F.when(both, 1.0).otherwise(0.0)
    xs = F.when(both, F.col(x)).otherwise(0.0)
    ys = F.when(both, F.col(y)).otherwise(0.0)
    p = f"_{name}"
    specs = [(f"{p}_w", v, halflife), (f"{p}_x", xs, halflife), (f"{p}_y", ys, halflife),
             (f"{p}_xx", xs * xs, halflife), (f"{p}_yy", ys * ys, halflife), (f"{p}_xy", xs * ys, halflife)]
    out = decayed_sums(df, position, specs, partition_by, order_by, count_valid=(f"{p}_n", both))
    w = F.col(f"{p}_w")
    mx, my, xy, xx, yy = (F.try_divide(F.col(f"{p}_{c}"), w) for c in ("x", "y", "xy", "xx", "yy"))
    vx, vy = xx - mx * mx, yy - my * my
    corr = F.when((F.col(f"{p}_n") >= 2) & (vx > 0) & (vy > 0), F.try_divide(xy - mx * my, F.sqrt(vx * vy)))
    out = out.withColumn(name, corr)
    return out.drop(*[c for c in out.columns if c.startswith(p + "_")])


def recursive_averages(df: DataFrame, position: str, specs: Sequence[tuple], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add one column per ``(name, expr, alpha, start)``: ``y = (1 - alpha) * y_before + alpha * x``, from ``y = x`` at ``start``.

    This is the exponential average without adjustment for the short history,
    in which the first value keeps the weight of all rows that it stands for.
    Unrolled, it is a decayed sum whose first term is divided by alpha, so it
    is computed in blocks like the others. Rows before position ``start`` get
    null. ``expr`` must not be null from there on.
    """
    at = F.col(position)
    sums = [(name, F.when(at > start, expr).when(at == start, expr / alpha).otherwise(0.0), halflife_from(alpha=alpha))
            for name, expr, alpha, start in specs]
    out = decayed_sums(df, position, sums, partition_by)
    return out.withColumns({name: F.when(at >= start, F.col(name) * alpha) for name, _, alpha, start in specs})
