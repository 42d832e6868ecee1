"""Distributed row positions.

A global ``row_number()`` without ``partitionBy`` runs in one task. These
helpers number rows in a total order by counting rows per coarse group (for
example per trade date), taking a running sum over that small table and adding
a row number inside each group, so every heavy step stays partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def group_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Rows before each group value in sorted order, as a small local table.

    The per-group counts (one row per distinct value, such as one per trading
    day) are gathered on the driver, summed in order and returned as a local
    relation that joins back by broadcast.
    """
    counts = sorted(df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n")).collect(),
                    key=lambda r: (r[0] is not None, r[0]))
    rows, total = [], 0
    for value, n in counts:
        rows.append((value, total))
        total += n
    field = df.schema[group_col]
    schema = T.StructType([T.StructField(group_col, field.dataType), T.StructField("_offset", T.LongType())])
    return df.sparkSession.createDataFrame(rows, schema)


def global_sequence(df: DataFrame, group_col: str, order_within: Sequence[str | Column],
                    name: str = "seq") -> DataFrame:
    """Add a 0-based position in ``(group_col, *order_within)`` order.

    ``group_col`` must split the rows into groups small enough for one task
    each (trade dates do): a row number runs inside each group and adds the
    group's offset.
    """
    offsets = group_offsets(df, group_col)
    within = Window.partitionBy(group_col).orderBy(*_cols(order_within))
    numbered = df.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets), group_col)
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_offset", "_rn"))


def position_in_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                      name: str = "pos") -> DataFrame:
    """0-based row position within each group."""
    w = Window.partitionBy(*partition_by).orderBy(*_cols(order_by))
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def _range_sorted(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]) -> DataFrame:
    """Rows range-partitioned on ``(group, order)`` with their partition id, materialised once.

    The pieces and the table of piece sizes are both read from this one
    copy; recomputing the range partitioning could sample different
    boundaries when the input's row order differs between evaluations.
    """
    from tickforge.session import cut_lineage

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c) for c in group_cols], *_cols(order_cols)]
    return cut_lineage(df.repartitionByRange(parts, *keys).withColumn("_pid", F.spark_partition_id()))


def rank_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                  name: str = "rank") -> DataFrame:
    """1-based row number within each group, safe when one group holds much of the data.

    Rows are range-partitioned on ``(group, order)``, so a hot group spreads
    over several partitions. Rows are numbered inside each (partition, group)
    piece and shifted by the sizes of the group's pieces in earlier
    partitions, taken from a table with one row per piece.
    """
    ranged = _range_sorted(df, group_cols, order_cols)
    piece = ["_pid", *group_cols]
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*piece).orderBy(*_cols(order_cols))))
    sizes = numbered.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*piece, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, piece)
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_pid", "_rn", "_off"))


def previous_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      value_cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """The previous row's ``value_cols`` within each group in ``order_cols`` order.

    Like ``lag`` over ``Window.partitionBy(group)``, but a hot group is split
    over range partitions; a piece's first row takes its predecessor from the
    last row of the group's piece in an earlier partition.
    """
    ranged = _range_sorted(df, group_cols, order_cols)
    piece = ["_pid", *group_cols]
    w = Window.partitionBy(*piece).orderBy(*[F.col(c) for c in order_cols])
    out = ranged.withColumn("_rn", F.row_number().over(w))
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    order = F.struct(*[F.col(c) for c in order_cols])
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order)
    tails = out.groupBy(*piece).agg(last.alias("_last"))
    prior = Window.partitionBy(*group_cols).orderBy("_pid")
    carried = tails.select(*piece, F.lag("_last").over(prior).alias("_carry"))
    out = out.join(carried, piece, "left")
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_pid", "_rn", "_carry")


def cumulative_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    value_cols: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Running sums of ``value_cols`` in ``order_cols`` order within each group (whole table if none).

    As in :func:`rank_in_group`, rows are range-partitioned so a long series
    is summed by many tasks; each piece adds the totals of the group's pieces
    in earlier partitions.
    """
    groups = list(group_cols) or ["_all"]
    src = df if group_cols else df.withColumn("_all", F.lit(0))
    ranged = _range_sorted(src, groups, order_cols)
    piece = ["_pid", *groups]
    w = (Window.partitionBy(*piece).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, 0))
    out = ranged
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(w))
    totals = out.groupBy(*piece).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*piece, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in value_cols])
    out = out.join(offsets, piece)
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"{prefix}{c}") + F.col(f"_o_{c}")).drop(f"_o_{c}")
    out = out.drop("_pid")
    return out.drop("_all") if not group_cols else out
