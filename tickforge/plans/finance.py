"""Cash-flow measures over the orders table: NPV and IRR per customer, instalment schedules per order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.tables import read_table


def _irr(times: np.ndarray, flows: np.ndarray, tol: float = 1e-13) -> float | None:
    """Rate r > -1 with sum(flow / (1 + r)^t) = 0, by bisection on x = ln(1 + r).

    The bracket starts at |x| <= 0.5 and widens until the sign changes.
    """
    def npv(x: float) -> float:
        with np.errstate(over="ignore", invalid="ignore"):
            return float(np.sum(flows * np.exp(-x * times)))
    lo, hi = -0.5, 0.5
    f_lo, f_hi = npv(lo), npv(hi)
    while f_lo * f_hi > 0 and hi - lo < 64:
        lo, hi = lo * 2, hi * 2
        f_lo, f_hi = npv(lo), npv(hi)
    if not (math.isfinite(f_lo) and math.isfinite(f_hi)) or f_lo * f_hi > 0:
        return None
    for _ in range(300):
        mid = (lo + hi) / 2
        f_mid = npv(mid)
        if f_mid == 0 or hi - lo < tol:
            break
        if (f_mid > 0) == (f_lo > 0):
            lo, f_lo = mid, f_mid
        else:
            hi = mid
    return math.expm1((lo + hi) / 2)


def _cash_flow_measures(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for key, times, flows in zip(pdf["o_custkey"], pdf["t"], pdf["flow"]):
        t = np.asarray(times, dtype=float)
        f = np.asarray(flows, dtype=float)
        out.append((key, _irr(t, f)))
    return pd.DataFrame(out, columns=["o_custkey", "irr"])


def cash_flow_measures(orders: DataFrame, rate: float = 0.01, payoff: float = 1.1) -> DataFrame:
    """Monthly flows per customer (spend as outflow, ``payoff`` times the total a month after the last order).

    NPV is an aggregate of discounted flows; the IRR is solved per customer
    over its monthly flows, which number one per month of its history.
    """
    o = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
                      & F.col("o_totalprice").isNotNull())
    mi = F.year("o_orderdate") * 12 + F.month("o_orderdate")
    o = o.withColumn("_mi", mi)
    first = o.groupBy("o_custkey").agg(F.min("_mi").alias("_m0"))
    monthly = (o.join(first, "o_custkey").groupBy("o_custkey", (F.col("_mi") - F.col("_m0")).alias("t"))
               .agg((-F.sum("o_totalprice")).alias("flow")))
    last = monthly.groupBy("o_custkey").agg((F.max("t") + 1).alias("t"),
                                            (-F.lit(payoff) * F.sum("flow")).alias("flow"))
    flows = monthly.unionByName(last)
    per = flows.groupBy("o_custkey").agg(
        F.max("t").cast("int").alias("months"),
        F.sum(F.col("flow") / F.pow(F.lit(1.0 + rate), F.col("t"))).alias("npv"),
        F.sort_array(F.collect_list(F.struct("t", "flow"))).alias("_f"))
    arrays = per.select("o_custkey", F.col("_f.t").alias("t"), F.col("_f.flow").alias("flow"))
    irr = arrays.mapInPandas(lambda it: (_cash_flow_measures(p) for p in it),
                             "o_custkey bigint, irr double")
    return per.select("o_custkey", "months", "npv").join(irr, "o_custkey")


def order_cash_flow_measures(spark: SparkSession, root: str) -> DataFrame:
    return cash_flow_measures(read_table(spark, root, "orders"))


def loan_schedule(orders: DataFrame, rate: float = 0.01, months: int = 12) -> DataFrame:
    """Level-payment schedule per order: payment, interest, principal part and balance each month.

    The balance is carried month by month inside one array fold per order,
    the same recurrence a ledger applies.
    """
    o = orders.filter(F.col("o_totalprice").isNotNull())
    r, n = float(rate), int(months)
    p = F.col("o_totalprice")
    payment = p * F.lit(r) / F.lit(1 - (1 + r) ** (-n))
    rows = o.select("o_orderkey", p.alias("_p"), payment.alias("payment"))
    entry = "struct<month:int,interest:double,principal_part:double,balance:double>"
    init = F.struct(F.col("_p").alias("bal"), F.array().cast(f"array<{entry}>").alias("rows"))

    def step(acc, m):
        interest = acc["bal"] * F.lit(r)
        part = F.col("payment") - interest
        bal = acc["bal"] - part
        row = F.struct(m.alias("month"), interest.alias("interest"), part.alias("principal_part"),
                       bal.alias("balance"))
        return F.struct(bal.alias("bal"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    sched = F.aggregate(F.sequence(F.lit(1), F.lit(n)), init, step)["rows"]
    return rows.select("o_orderkey", "payment", F.inline(sched)).select(
        "o_orderkey", "month", "payment", "interest", "principal_part", "balance")


def order_loan_schedule(spark: SparkSession, root: str) -> DataFrame:
    return loan_schedule(read_table(spark, root, "orders"))


ORDER_LOAN_SCHEDULE_SQL = """WITH RECURSIVE o AS (
  SELECT o_orderkey, o_totalprice AS p, o_totalprice * 0.01 / (1 - pow(1.01, -12)) AS payment
  FROM orders WHERE o_totalprice IS NOT NULL),
s(o_orderkey, month, payment, interest, principal_part, balance) AS (
  SELECT o_orderkey, 1, payment, p * 0.01, payment - p * 0.01, p - (payment - p * 0.01) FROM o
  UNION ALL
  SELECT o_orderkey, month + 1, payment, balance * 0.01, payment - balance * 0.01, balance - (payment - balance * 0.01)
  FROM s WHERE month < 12)
SELECT o_orderkey, CAST(month AS INTEGER) AS month, payment, interest, principal_part, balance FROM s"""

ORDER_CASH_FLOW_NPV_SQL = """WITH o AS (SELECT o_custkey, o_totalprice, year(o_orderdate) * 12 + month(o_orderdate) AS mi
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL),
m AS (SELECT o_custkey, mi - min(mi) OVER (PARTITION BY o_custkey) AS t, o_totalprice FROM o),
f AS (SELECT o_custkey, t, -sum(o_totalprice) AS flow FROM m GROUP BY 1, 2),
l AS (SELECT o_custkey, max(t) + 1 AS t, -1.1 * sum(flow) AS flow FROM f GROUP BY 1),
a AS (SELECT * FROM f UNION ALL SELECT * FROM l)
SELECT o_custkey, CAST(max(t) AS INTEGER) AS months, sum(flow / pow(1.01, t)) AS npv FROM a GROUP BY o_custkey"""
