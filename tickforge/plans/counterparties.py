"""How far a failing supplier's trouble could spread among trading parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.graph import hops_from
from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table


def partner_hops(orders: DataFrame, lines: DataFrame, supplier: int | None = None) -> DataFrame:
    """Each party's number of partners and its distance from a supplier (by default the smallest number).

    A customer and a supplier are partners if the supplier has a line in one
    of the customer's orders. ``hops`` is null for parties that no chain of
    partnerships connects with the supplier.
    """
    def party(side: str, key: str):
        return F.struct(F.lit(side).alias("side"), F.col(key).cast("long").alias("party_key"))

    pairs = (orders.select(F.col("o_orderkey").alias("key"), "o_custkey")
             .join(lines.select(F.col("l_orderkey").alias("key"), "l_suppkey"), "key")
             .dropna().select("o_custkey", "l_suppkey").distinct())
    pairs = cut_lineage(pairs.select(party("customer", "o_custkey").alias("a"), party("supplier", "l_suppkey").alias("b")))
    first = pairs.select(F.col("b").alias("node"))
    if supplier is None:
        start = first.agg(F.min("node").alias("node"))
    else:
        start = first.filter(F.col("node.party_key") == supplier).distinct()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
    return ends.join(hops_from(pairs, start), "node", "left").select("node.*", "partners", "hops")


def counterparty_hops(spark: SparkSession, root: str) -> DataFrame:
    return partner_hops(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))
