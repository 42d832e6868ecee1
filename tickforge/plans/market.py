"""Market analytics over bars and daily returns: breadth, moments, ranks, windows, calendars."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.ewm import decayed_sums, halflife_from
from tickforge.operators.ordinal import position_in_group
from tickforge.operators.quantiles import RULES, group_quantiles, table_quantiles
from tickforge.plans.bars import load_bars
from tickforge.plans.returns import RETURNS_SQL, daily_returns_from_bars

INDEX_SYMBOL = "XQZ"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bars = load_bars(spark, root)
    return bars, daily_returns_from_bars(bars)


def _valid(returns: DataFrame) -> DataFrame:
    return returns.filter(F.col("daily_return").isNotNull())


# ---------------------------------------------------------------- daily summaries

def market_breadth(returns: DataFrame, bars: DataFrame) -> DataFrame:
    """Per day: tickers, advancers, decliners, unchanged, total volume and return extremes."""
    r = F.col("daily_return")
    joined = returns.join(bars.select("symbol", "trade_date", "volume"), ["symbol", "trade_date"], "left")
    return joined.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(r > 0, 1)).alias("advancers"),
        F.count(F.when(r < 0, 1)).alias("decliners"),
        F.count(F.when(r == 0, 1)).alias("unchanged"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("total_volume"),
        F.avg(r).alias("mean_return"), F.max(r).alias("max_return"), F.min(r).alias("min_return"))


def daily_market_breadth(spark: SparkSession, root: str) -> DataFrame:
    bars, returns = _inputs(spark, root)
    return market_breadth(returns, bars)


DAILY_MARKET_BREADTH_SQL = f"""WITH {RETURNS_SQL}
SELECT r.trade_date, count(*) AS symbols,
       count(*) FILTER (WHERE daily_return > 0) AS advancers,
       count(*) FILTER (WHERE daily_return < 0) AS decliners,
       count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       CAST(coalesce(sum(b.volume), 0) AS BIGINT) AS total_volume,
       avg(daily_return) AS mean_return, max(daily_return) AS max_return, min(daily_return) AS min_return
FROM returns r LEFT JOIN bars b USING (symbol, trade_date) GROUP BY r.trade_date"""


def weekday_profile(returns: DataFrame) -> DataFrame:
    """Mean return and share of up days per (weekday, month); Monday is 0."""
    r = F.col("daily_return")
    return (_valid(returns)
            .groupBy(F.weekday("trade_date").alias("weekday"), F.month("trade_date").alias("month_of_year"))
            .agg(F.first(F.date_format("trade_date", "EEEE")).alias("day_name"),
                 F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_return"),
                 F.avg(F.when(r > 0, 1.0).otherwise(0.0)).alias("up_share"))
            .select("weekday", "month_of_year", "day_name", "n", "mean_return", "up_share"))


def weekday_return_profile(spark: SparkSession, root: str) -> DataFrame:
    return weekday_profile(_inputs(spark, root)[1])


WEEKDAY_RETURN_PROFILE_SQL = f"""WITH {RETURNS_SQL}
SELECT CAST(isodow(trade_date) - 1 AS INTEGER) AS weekday, CAST(month(trade_date) AS INTEGER) AS month_of_year,
       any_value(dayname(trade_date)) AS day_name, count(*) AS n, avg(daily_return) AS mean_return,
       avg(CASE WHEN daily_return > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM returns WHERE daily_return IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- per-symbol statistics

def moments(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """n, mean, std, sem, mean absolute deviation, bias-corrected skewness and excess kurtosis.

    Central moments are taken around the group mean (two passes), which keeps
    them accurate when the mean is large against the spread.
    """
    x = F.col(value)
    vals = df.filter(x.isNotNull()).select(*group_cols, value)
    means = vals.groupBy(*group_cols).agg(F.avg(x).alias("_mean"))
    d = x - F.col("_mean")
    agg = (vals.join(means, group_cols).groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n"), F.first("_mean").alias("mean"),
                F.avg(F.abs(d)).alias("mad"), F.avg(d * d).alias("_m2"),
                F.avg(d * d * d).alias("_m3"), F.avg(d * d * d * d).alias("_m4")))
    n = F.col("n").cast("double")
    m2, m3, m4 = F.col("_m2"), F.col("_m3"), F.col("_m4")
    std = F.when(F.col("n") >= 2, F.sqrt(m2 * n / (n - 1)))
    skew = (F.when(F.col("n") < 3, None).when(m2 == 0, 0.0)
            .otherwise(F.sqrt(n * (n - 1)) / (n - 2) * m3 / F.pow(m2, 1.5)))
    kurt = (F.when(F.col("n") < 4, None).when(m2 == 0, 0.0)
            .otherwise((n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * m4 / (m2 * m2) - 3 * (n - 1))))
    return agg.select(*group_cols, "n", "mean", std.alias("std"), (std / F.sqrt(n)).alias("sem"), "mad",
                      skew.alias("skew"), kurt.alias("kurt"))


def return_moments_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return moments(_inputs(spark, root)[1], ["symbol"], "daily_return")


RETURN_MOMENTS_BY_SYMBOL_SQL = f"""WITH {RETURNS_SQL},
v AS (SELECT symbol, daily_return AS x FROM returns WHERE daily_return IS NOT NULL),
m AS (SELECT symbol, avg(x) AS mean FROM v GROUP BY symbol),
c AS (SELECT v.symbol, count(*) AS n, any_value(m.mean) AS mean, avg(abs(x - m.mean)) AS mad,
             avg(pow(x - m.mean, 2)) AS m2, avg(pow(x - m.mean, 3)) AS m3, avg(pow(x - m.mean, 4)) AS m4
      FROM v JOIN m USING (symbol) GROUP BY v.symbol)
SELECT symbol, n, mean, CASE WHEN n >= 2 THEN sqrt(m2 * n / (n - 1)) END AS std,
       CASE WHEN n >= 2 THEN sqrt(m2 * n / (n - 1)) / sqrt(n) END AS sem, mad,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE sqrt(n * (n - 1.0)) / (n - 2) * m3 / pow(m2, 1.5) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE (n - 1.0) / ((n - 2.0) * (n - 3.0)) * ((n + 1.0) * m4 / (m2 * m2) - 3.0 * (n - 1)) END AS kurt
FROM c"""

QUANTILE_LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


def exact_quantiles_long(df: DataFrame, group_cols: list[str], value: str,
                         qs: tuple[float, ...] = QUANTILE_LEVELS) -> DataFrame:
    """One row per (group, q) with the five interpolation rules."""
    wide = group_quantiles(df, group_cols, value, qs, RULES)
    rows = [F.struct(F.lit(float(q)).alias("q"), *[F.col(f"{r}_{k}").alias(r) for r in RULES])
            for k, q in enumerate(qs)]
    return wide.select(*group_cols, F.inline(F.array(*rows)))


def exact_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return exact_quantiles_long(_inputs(spark, root)[1], ["symbol"], "daily_return")


EXACT_RETURN_QUANTILES_SQL = f"""WITH {RETURNS_SQL},
v AS (SELECT symbol, daily_return AS x,
             row_number() OVER (PARTITION BY symbol ORDER BY daily_return) - 1 AS r,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM returns WHERE daily_return IS NOT NULL),
qs AS (SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS q),
pos AS (SELECT DISTINCT symbol, n, q, q * (n - 1) AS p FROM v, qs),
pick AS (SELECT pos.symbol, q, p, floor(p) AS i,
                max(CASE WHEN v.r = floor(p) THEN x END) AS xi, max(CASE WHEN v.r = ceil(p) THEN x END) AS xj
         FROM pos JOIN v USING (symbol) GROUP BY pos.symbol, q, p)
SELECT symbol, CAST(q AS DOUBLE) AS q, xi + (p - i) * (xj - xi) AS linear, xi AS lower, xj AS higher,
       CASE WHEN p - i < 0.5 THEN xi WHEN p - i > 0.5 THEN xj WHEN i % 2 = 0 THEN xi ELSE xj END AS nearest,
       (xi + xj) / 2 AS midpoint
FROM pick"""


def first_last_valid(bars: DataFrame, nth: int = 10) -> DataFrame:
    """First and last non-null close with their dates, the n-th bar's close and the date of the top close."""
    c, d = F.col("close"), F.col("trade_date")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ranked = bars.withColumn("_rn", F.row_number().over(w))
    day = F.datediff(d, F.lit("1970-01-01"))
    return ranked.groupBy("symbol").agg(
        F.min(F.when(c.isNotNull(), d)).alias("first_date"),
        F.min_by(c, F.when(c.isNotNull(), d)).alias("first_close"),
        F.max(F.when(c.isNotNull(), d)).alias("last_date"),
        F.max_by(c, F.when(c.isNotNull(), d)).alias("last_close"),
        F.max(F.when(F.col("_rn") == nth, c)).alias("nth_close"),
        F.max_by(d, F.when(c.isNotNull(), F.struct(c, -day))).alias("max_close_date"))


def first_last_valid_close(spark: SparkSession, root: str) -> DataFrame:
    return first_last_valid(load_bars(spark, root))


FIRST_LAST_VALID_CLOSE_SQL = f"""WITH {RETURNS_SQL},
rb AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM bars)
SELECT symbol,
  min(trade_date) FILTER (WHERE close IS NOT NULL) AS first_date,
  arg_min(close, trade_date) FILTER (WHERE close IS NOT NULL) AS first_close,
  max(trade_date) FILTER (WHERE close IS NOT NULL) AS last_date,
  arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS last_close,
  max(CASE WHEN rn = 10 THEN close END) AS nth_close,
  arg_max(trade_date, struct_pack(c := close, d := -(trade_date - DATE '1970-01-01')))
    FILTER (WHERE close IS NOT NULL) AS max_close_date
FROM rb GROUP BY symbol"""


def autocorrelation(returns: DataFrame, lags: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Pearson correlation of each return with the one ``k`` rows earlier, per symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    x = F.col("daily_return")
    parts = []
    for k in lags:
        y = F.lag(x, k).over(w)
        pairs = returns.select("symbol", x.alias("x"), y.alias("y"))
        both = F.col("x").isNotNull() & F.col("y").isNotNull()
        xm, ym = F.when(both, F.col("x")), F.when(both, F.col("y"))
        agg = pairs.groupBy("symbol").agg(F.count(F.when(both, 1)).alias("pairs"),
                                          F.covar_samp(xm, ym).alias("_c"), F.var_samp(xm).alias("_vx"),
                                          F.var_samp(ym).alias("_vy"))
        corr = F.when((F.col("pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                      F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy")))
        parts.append(agg.select("symbol", F.lit(k).alias("lag"), "pairs", corr.alias("autocorr")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def return_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return autocorrelation(_inputs(spark, root)[1])


RETURN_AUTOCORRELATION_SQL = f"""WITH {RETURNS_SQL},
l AS (SELECT symbol, daily_return AS x,
             lag(daily_return, 1) OVER (PARTITION BY symbol ORDER BY trade_date) AS y1,
             lag(daily_return, 5) OVER (PARTITION BY symbol ORDER BY trade_date) AS y5 FROM returns),
p AS (SELECT symbol, 1 AS lag, x, y1 AS y FROM l UNION ALL SELECT symbol, 5, x, y5 FROM l),
a AS (SELECT symbol, lag, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
             covar_samp(x, y) AS c,
             var_samp(CASE WHEN y IS NOT NULL THEN x END) AS vx, var_samp(CASE WHEN x IS NOT NULL THEN y END) AS vy
      FROM p GROUP BY symbol, lag)
SELECT symbol, CAST(lag AS INTEGER) AS lag, pairs,
       CASE WHEN pairs >= 3 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS autocorr FROM a"""


def robust_averages(returns: DataFrame, bars: DataFrame) -> DataFrame:
    """Geometric growth, harmonic mean price, 10% trimmed mean, IQR and latest z-score per symbol."""
    x = F.col("daily_return")
    vals = _valid(returns)
    w = Window.partitionBy("symbol").orderBy("daily_return")
    wn = Window.partitionBy("symbol")
    ranked = vals.withColumn("_r", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(wn))
    k = F.floor(F.col("_n") * 0.1)
    trimmed = F.avg(F.when((F.col("_r") >= k) & (F.col("_r") < F.col("_n") - k), x))
    base = ranked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.min(1 + x) > 0, F.exp(F.avg(F.log(F.greatest(1 + x, F.lit(1e-300))))) - 1).alias("gmean_growth"),
        trimmed.alias("trim_mean"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"),
        F.max_by(x, F.col("trade_date")).alias("_last"))
    q = group_quantiles(vals, ["symbol"], "daily_return", (0.25, 0.75))
    q = q.select("symbol", (F.col("linear_1") - F.col("linear_0")).alias("iqr"))
    hm = (bars.filter(F.col("close") > 0).groupBy("symbol")
          .agg((F.count(F.lit(1)) / F.sum(1.0 / F.col("close"))).alias("hmean_price")))
    z = F.when(F.col("_sd") > 0, (F.col("_last") - F.col("_mean")) / F.col("_sd"))
    return (base.join(q, "symbol").join(hm, "symbol", "left")
            .select("symbol", "n", "gmean_growth", "hmean_price", "trim_mean", "iqr", z.alias("last_z")))


def robust_average_returns(spark: SparkSession, root: str) -> DataFrame:
    bars, returns = _inputs(spark, root)
    return robust_averages(returns, bars)


# ---------------------------------------------------------------- cross-sectional

def cross_section_rank(returns: DataFrame) -> DataFrame:
    """Ranks of each day's returns under every tie rule, and the percentile rank."""
    vals = _valid(returns)
    day = Window.partitionBy("trade_date")
    asc = day.orderBy("daily_return")
    ties = Window.partitionBy("trade_date", "daily_return")
    first = day.orderBy("daily_return", "symbol")
    out = (vals.withColumn("rank_min", F.rank().over(asc).cast("int"))
               .withColumn("_t", F.count(F.lit(1)).over(ties))
               .withColumn("rank_dense", F.dense_rank().over(asc).cast("int"))
               .withColumn("rank_first", F.row_number().over(first).cast("int"))
               .withColumn("_n", F.count(F.lit(1)).over(day)))
    out = (out.withColumn("rank_max", (F.col("rank_min") + F.col("_t") - 1).cast("int"))
              .withColumn("rank_avg", (F.col("rank_min") + F.col("rank_max")) / 2.0))
    return out.select("symbol", "trade_date", "rank_avg", "rank_min", "rank_max", "rank_first", "rank_dense",
                      (F.col("rank_avg") / F.col("_n")).alias("pct"),
                      (F.col("rank_first") - 1).cast("int").alias("row_no"))


def cross_section_return_rank(spark: SparkSession, root: str) -> DataFrame:
    return cross_section_rank(_inputs(spark, root)[1])


CROSS_SECTION_RETURN_RANK_SQL = f"""WITH {RETURNS_SQL},
r AS (SELECT symbol, trade_date,
        CAST(rank() OVER (PARTITION BY trade_date ORDER BY daily_return) AS INTEGER) AS rank_min,
        CAST(rank() OVER (PARTITION BY trade_date ORDER BY daily_return)
             + count(*) OVER (PARTITION BY trade_date, daily_return) - 1 AS INTEGER) AS rank_max,
        CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return, symbol) AS INTEGER) AS rank_first,
        CAST(dense_rank() OVER (PARTITION BY trade_date ORDER BY daily_return) AS INTEGER) AS rank_dense,
        count(*) OVER (PARTITION BY trade_date) AS n
      FROM returns WHERE daily_return IS NOT NULL)
SELECT symbol, trade_date, (rank_min + rank_max) / 2.0 AS rank_avg, rank_min, rank_max, rank_first, rank_dense,
       (rank_min + rank_max) / 2.0 / n AS pct, CAST(rank_first - 1 AS INTEGER) AS row_no FROM r"""


def demeaned(returns: DataFrame) -> DataFrame:
    """Each return minus its symbol's mean and minus its day's mean."""
    x = F.col("daily_return")
    out = (returns.withColumn("symbol_mean", F.avg(x).over(Window.partitionBy("symbol")))
                  .withColumn("day_mean", F.avg(x).over(Window.partitionBy("trade_date")))
                  .withColumn("day_count", F.count(x).over(Window.partitionBy("trade_date"))))
    return out.select("symbol", "trade_date", "symbol_mean", "day_mean", "day_count",
                      (x - F.col("symbol_mean")).alias("demeaned"), (x - F.col("day_mean")).alias("excess"))


def group_demeaned_returns(spark: SparkSession, root: str) -> DataFrame:
    return demeaned(_inputs(spark, root)[1])


GROUP_DEMEANED_RETURNS_SQL = f"""WITH {RETURNS_SQL},
g AS (SELECT symbol, trade_date, daily_return,
        avg(daily_return) OVER (PARTITION BY symbol) AS symbol_mean,
        avg(daily_return) OVER (PARTITION BY trade_date) AS day_mean,
        count(daily_return) OVER (PARTITION BY trade_date) AS day_count FROM returns)
SELECT symbol, trade_date, symbol_mean, day_mean, day_count, daily_return - symbol_mean AS demeaned,
       daily_return - day_mean AS excess FROM g"""


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The k largest and smallest returns per day, ties at the boundary kept."""
    vals = _valid(returns)
    parts = []
    for name, order in (("gainers", F.col("daily_return").desc()), ("losers", F.col("daily_return").asc())):
        w = Window.partitionBy("trade_date").orderBy(order)
        pos = Window.partitionBy("trade_date").orderBy(order, F.col("symbol"))
        parts.append(vals.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") <= k)
                     .select(F.lit(name).alias("list"), "trade_date", "symbol", "daily_return",
                             F.row_number().over(pos).cast("int").alias("position")))
    return parts[0].unionByName(parts[1])


def top_movers_by_day(spark: SparkSession, root: str) -> DataFrame:
    return top_movers(_inputs(spark, root)[1])


TOP_MOVERS_BY_DAY_SQL = f"""WITH {RETURNS_SQL},
v AS (SELECT * FROM returns WHERE daily_return IS NOT NULL),
g AS (SELECT 'gainers' AS list, trade_date, symbol, daily_return,
        rank() OVER (PARTITION BY trade_date ORDER BY daily_return DESC) AS rk,
        CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, symbol) AS INTEGER) AS position
      FROM v),
l AS (SELECT 'losers' AS list, trade_date, symbol, daily_return,
        rank() OVER (PARTITION BY trade_date ORDER BY daily_return ASC) AS rk,
        CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol) AS INTEGER) AS position
      FROM v)
SELECT list, trade_date, symbol, daily_return, position FROM g WHERE rk <= 5
UNION ALL SELECT list, trade_date, symbol, daily_return, position FROM l WHERE rk <= 5"""


def winsorize(returns: DataFrame, lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    """Clip each return to its day's ``lo_q`` and ``hi_q`` quantiles (linear interpolation)."""
    vals = _valid(returns)
    q = group_quantiles(vals, ["trade_date"], "daily_return", (lo_q, hi_q))
    q = q.select("trade_date", F.col("linear_0").alias("lo"), F.col("linear_1").alias("hi"))
    x = F.col("daily_return")
    return (vals.join(q, "trade_date")
            .select("symbol", "trade_date", "daily_return", "lo", "hi",
                    F.when(x < F.col("lo"), F.col("lo")).when(x > F.col("hi"), F.col("hi"))
                    .otherwise(x).alias("clipped")))


def return_winsorize(spark: SparkSession, root: str) -> DataFrame:
    return winsorize(_inputs(spark, root)[1])


RETURN_WINSORIZE_SQL = f"""WITH {RETURNS_SQL},
v AS (SELECT symbol, trade_date, daily_return AS x,
        row_number() OVER (PARTITION BY trade_date ORDER BY daily_return) - 1 AS r,
        count(*) OVER (PARTITION BY trade_date) AS n FROM returns WHERE daily_return IS NOT NULL),
q AS (SELECT trade_date,
        max(CASE WHEN r = floor(0.01 * (n - 1)) THEN x END) AS a_i, max(CASE WHEN r = ceil(0.01 * (n - 1)) THEN x END) AS a_j,
        max(CASE WHEN r = floor(0.99 * (n - 1)) THEN x END) AS b_i, max(CASE WHEN r = ceil(0.99 * (n - 1)) THEN x END) AS b_j,
        any_value(n) AS n FROM v GROUP BY trade_date),
b AS (SELECT trade_date,
        a_i + (0.01 * (n - 1) - floor(0.01 * (n - 1))) * (a_j - a_i) AS lo,
        b_i + (0.99 * (n - 1) - floor(0.99 * (n - 1))) * (b_j - b_i) AS hi FROM q)
SELECT symbol, trade_date, x AS daily_return, lo, hi,
       CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END AS clipped FROM v JOIN b USING (trade_date)"""


def approx_quantiles(returns: DataFrame, qs: tuple[float, ...] = (0.01, 0.5, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Per-day approximate quantiles; rank error is at most 1/accuracy of the day's count."""
    vals = _valid(returns)
    agg = vals.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", list(qs), accuracy).alias("_v"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("_v")[k].alias("value")) for k, q in enumerate(qs)]
    return agg.select("trade_date", "n", F.inline(F.array(*rows))).select("trade_date", "q", "n", "value")


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_inputs(spark, root)[1])


# ---------------------------------------------------------------- per-symbol windows

def drawdowns(returns: DataFrame) -> DataFrame:
    """Close change, running wealth from compounded returns, running peak and drawdown.

    A series whose wealth is 0 from its first return on has no peak to fall from; its drawdown is null.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    r = F.col("daily_return")
    out = (returns.withColumn("close_diff", F.col("filled_close") - F.lag("filled_close").over(w))
                  .withColumn("wealth", F.when(r.isNotNull(), F.product(1 + r).over(run))))
    out = out.withColumn("peak", F.max("wealth").over(run))
    return out.select("symbol", "trade_date", "close_diff", "wealth", "peak",
                      (F.try_divide("wealth", "peak") - 1).alias("drawdown"))


def drawdown_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return drawdowns(_inputs(spark, root)[1])


DRAWDOWN_BY_SYMBOL_SQL = f"""WITH {RETURNS_SQL},
w AS (SELECT symbol, trade_date, daily_return,
        filled_close - lag(filled_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS close_diff,
        product(1 + daily_return) OVER (PARTITION BY symbol ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw
      FROM returns),
x AS (SELECT *, CASE WHEN daily_return IS NOT NULL THEN cw END AS wealth FROM w),
y AS (SELECT *, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM x)
SELECT symbol, trade_date, close_diff, wealth, peak, wealth / peak - 1 AS drawdown FROM y"""


def forward_windows(returns: DataFrame, horizon: int = 5) -> DataFrame:
    """Compound return over the next ``horizon`` rows and the maximum close over this and the next rows."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ahead = w.rowsBetween(1, horizon)
    r = F.col("daily_return")
    fwd = F.when(F.count(r).over(ahead) == horizon, F.product(1 + r).over(ahead) - 1)
    return returns.select("symbol", "trade_date", fwd.alias("fwd_return_5"),
                          F.max("filled_close").over(w.rowsBetween(0, horizon - 1)).alias("fwd_max_close"))


def forward_window_returns(spark: SparkSession, root: str) -> DataFrame:
    return forward_windows(_inputs(spark, root)[1])


FORWARD_WINDOW_RETURNS_SQL = f"""WITH {RETURNS_SQL}
SELECT symbol, trade_date,
  CASE WHEN count(daily_return) OVER f = 5 THEN product(1 + daily_return) OVER f - 1 END AS fwd_return_5,
  max(filled_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    AS fwd_max_close
FROM returns WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)"""

TRIANGLE_5 = (1.0, 2.0, 3.0, 2.0, 1.0)                           # oldest to newest
GAUSS_7 = tuple(math.exp(-j * j / 8.0) for j in range(-3, 4))     # exp(-j^2 / 8), j = -3..3
SAVGOL_7 = (-2.0, 3.0, 6.0, 7.0, 6.0, 3.0, -2.0)                  # quadratic fit at the centre, / 21


def weighted_averages(returns: DataFrame, value: str = "filled_close") -> DataFrame:
    """Triangular (5 rows) and Gaussian (7 rows) trailing means and a centred Savitzky-Golay smooth."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    x = F.col(value)

    def trailing(weights):
        n = len(weights)
        terms = [F.lit(wt) * F.lag(x, n - 1 - k).over(w) for k, wt in enumerate(weights)]
        return sum(terms[1:], terms[0]) / F.lit(sum(weights))

    sg = [F.lit(wt) * (F.lag(x, 3 - k).over(w) if k < 3 else F.lead(x, k - 3).over(w) if k > 3 else x)
          for k, wt in enumerate(SAVGOL_7)]
    return returns.select("symbol", "trade_date", trailing(TRIANGLE_5).alias("tri_5"),
                          trailing(GAUSS_7).alias("gauss_7"),
                          (sum(sg[1:], sg[0]) / F.lit(21.0)).alias("savgol_7"))


def weighted_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return weighted_averages(_inputs(spark, root)[1])


def _wma_sql() -> str:
    x = "filled_close"
    tri = " + ".join(f"{wt} * lag({x}, {4 - k}) OVER w" for k, wt in enumerate(TRIANGLE_5))
    gau = " + ".join(f"{wt!r} * lag({x}, {6 - k}) OVER w" for k, wt in enumerate(GAUSS_7))
    sg = " + ".join(f"{wt} * " + (f"lag({x}, {3 - k}) OVER w" if k < 3 else f"lead({x}, {k - 3}) OVER w"
                                  if k > 3 else x) for k, wt in enumerate(SAVGOL_7))
    return f"""WITH {RETURNS_SQL}
SELECT symbol, trade_date, ({tri}) / {sum(TRIANGLE_5)} AS tri_5, ({gau}) / {sum(GAUSS_7)!r} AS gauss_7,
       ({sg}) / 21.0 AS savgol_7
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""


WEIGHTED_MOVING_AVERAGES_SQL = _wma_sql()


def expanding_stats(returns: DataFrame) -> DataFrame:
    """Count, mean, std, min, max and median of returns from each symbol's first row up to each row."""
    run = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("daily_return")
    cnt = F.count(x).over(run)
    return returns.select(
        "symbol", "trade_date", cnt.alias("count"),
        F.avg(x).over(run).alias("mean"),
        F.when(cnt >= 2, F.stddev_samp(x).over(run)).alias("std"),
        F.min(x).over(run).alias("min"), F.max(x).over(run).alias("max"),
        F.percentile(x, 0.5).over(run).alias("median"))


def expanding_return_stats(spark: SparkSession, root: str) -> DataFrame:
    return expanding_stats(_inputs(spark, root)[1])


EXPANDING_RETURN_STATS_SQL = f"""WITH {RETURNS_SQL}
SELECT symbol, trade_date, count(daily_return) OVER run AS count, avg(daily_return) OVER run AS mean,
  CASE WHEN count(daily_return) OVER run >= 2 THEN stddev_samp(daily_return) OVER run END AS std,
  min(daily_return) OVER run AS min, max(daily_return) OVER run AS max,
  quantile_cont(daily_return, 0.5) OVER run AS median
FROM returns WINDOW run AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def rolling_volume(bars: DataFrame, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Trailing ``window``-bar volume count, mean, median, 90th percentile, std and skew."""
    frame = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(window - 1), 0)
    v = F.col("volume").cast("double")
    cnt = F.count(v).over(frame)
    ok = cnt >= min_periods
    n = cnt.cast("double")
    var_pop = F.var_pop(v).over(frame)
    adjusted = F.skewness(v).over(frame) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    skew = F.when(ok & (cnt >= 3), F.when(var_pop > 0, adjusted).otherwise(0.0))
    return bars.select("symbol", "trade_date", cnt.cast("int").alias("count"),
                       F.when(ok, F.avg(v).over(frame)).alias("mean"),
                       F.when(ok, F.percentile(v, 0.5).over(frame)).alias("median"),
                       F.when(ok, F.percentile(v, 0.9).over(frame)).alias("p90"),
                       F.when(ok, F.stddev_samp(v).over(frame)).alias("std"),
                       skew.alias("skew"))


def rolling_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    return rolling_volume(load_bars(spark, root))


def beta_to_index(returns: DataFrame, index_symbol: str = INDEX_SYMBOL, window: int = 60,
                  min_pairs: int = 20) -> DataFrame:
    """Rolling covariance, correlation and beta of each symbol's returns against the index's."""
    idx = returns.filter(F.col("symbol") == index_symbol).select(
        "trade_date", F.col("daily_return").alias("_y"))
    frame = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(window - 1), 0)
    paired = returns.join(idx, "trade_date", "left")
    both = F.col("daily_return").isNotNull() & F.col("_y").isNotNull()
    x, y = F.when(both, F.col("daily_return")), F.when(both, F.col("_y"))
    pairs = F.count(F.when(both, 1)).over(frame)
    cov = F.covar_samp(x, y).over(frame)
    vx, vy = F.var_samp(x).over(frame), F.var_samp(y).over(frame)
    ok = pairs >= min_pairs
    return paired.select(
        "symbol", "trade_date", pairs.cast("int").alias("pairs"),
        F.when(ok, cov).alias("cov"),
        F.when(ok & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy)).alias("corr"),
        F.when(ok & (vy > 0), cov / vy).alias("beta"))


def rolling_beta_to_index(spark: SparkSession, root: str) -> DataFrame:
    return beta_to_index(_inputs(spark, root)[1])


ROLLING_BETA_TO_INDEX_SQL = f"""WITH {RETURNS_SQL},
idx AS (SELECT trade_date, daily_return AS y FROM returns WHERE symbol = 'XQZ'),
p AS (SELECT r.symbol, r.trade_date,
        CASE WHEN r.daily_return IS NOT NULL AND i.y IS NOT NULL THEN r.daily_return END AS x,
        CASE WHEN r.daily_return IS NOT NULL AND i.y IS NOT NULL THEN i.y END AS y
      FROM returns r LEFT JOIN idx i USING (trade_date)),
s AS (SELECT symbol, trade_date, CAST(count(x) OVER f AS INTEGER) AS pairs, covar_samp(x, y) OVER f AS c,
        var_samp(x) OVER f AS vx, var_samp(y) OVER f AS vy
      FROM p WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date, pairs, CASE WHEN pairs >= 20 THEN c END AS cov,
       CASE WHEN pairs >= 20 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr,
       CASE WHEN pairs >= 20 AND vy > 0 THEN c / vy END AS beta FROM s"""


def ewm_stats(returns: DataFrame, index_symbol: str = INDEX_SYMBOL, com: float | None = None,
              span: float | None = 20.0, halflife: float | None = None,
              alpha: float | None = None) -> DataFrame:
    """Exponentially weighted mean, std and correlation with the index, per symbol, in one block pass."""
    if com is not None or halflife is not None or alpha is not None:
        span = None
    h = halflife_from(com=com, span=span, halflife=halflife, alpha=alpha)
    idx = returns.filter(F.col("symbol") == index_symbol).select(
        "trade_date", F.col("daily_return").alias("_y"))
    df = position_in_group(returns.join(idx, "trade_date", "left"), ["symbol"], ["trade_date"], "_pos")
    if h == 0:
        return df.select("symbol", "trade_date", F.col("daily_return").alias("ewm_mean"),
                         F.lit(None).cast("double").alias("ewm_std"), F.lit(None).cast("double").alias("ewm_corr"))
    x, y = F.col("daily_return"), F.col("_y")
    v = F.when(x.isNotNull(), 1.0).otherwise(0.0)
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x).otherwise(0.0), F.when(both, y).otherwise(0.0)
    x0 = F.coalesce(x, F.lit(0.0))
    specs = [("_s0", v, h), ("_s1", x0, h), ("_s2", x0 * x0, h), ("_sw", v, h, 2),
             ("_b0", F.when(both, 1.0).otherwise(0.0), h), ("_bx", xb, h), ("_by", yb, h),
             ("_bxx", xb * xb, h), ("_byy", yb * yb, h), ("_bxy", xb * yb, h)]
    out = decayed_sums(df, "_pos", specs, ["symbol"], count_valid=("_n", x.isNotNull()))
    both_n = Window.partitionBy("symbol").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_nb", F.sum(F.when(both, 1).otherwise(0)).over(both_n))
    s0, s1, s2, sw = (F.col(c) for c in ("_s0", "_s1", "_s2", "_sw"))
    mean = F.try_divide(s1, s0)
    den = s0 * s0 - sw
    std = F.when((F.col("_n") >= 2) & (den > 0), F.sqrt(F.greatest(
        F.try_divide((F.try_divide(s2, s0) - mean * mean) * s0 * s0, den), F.lit(0.0))))
    mx, my, xy, xx, yy = (F.try_divide(c, "_b0") for c in ("_bx", "_by", "_bxy", "_bxx", "_byy"))
    cxx, cyy = xx - mx * mx, yy - my * my
    corr = F.when((F.col("_nb") >= 2) & (cxx > 0) & (cyy > 0), F.try_divide(xy - mx * my, F.sqrt(cxx * cyy)))
    # rows without a pair, as after the index has ended, keep the weights' proportions and so the last correlation
    held = F.last(F.when(both, F.struct(corr.alias("c"))), ignorenulls=True).over(both_n)["c"]
    return out.select("symbol", "trade_date", mean.alias("ewm_mean"), std.alias("ewm_std"), held.alias("ewm_corr"))


def ewm_stats_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return ewm_stats(_inputs(spark, root)[1])


def _ewm_sql(h: float) -> str:
    wt = f"pow(2.0, -(a.pos - b.pos) / {h!r})"
    wt2 = f"pow(2.0, -2.0 * (a.pos - b.pos) / {h!r})"
    both = "(b.x IS NOT NULL AND b.y IS NOT NULL)"
    return f"""WITH {RETURNS_SQL},
idx AS (SELECT trade_date, daily_return AS y FROM returns WHERE symbol = 'XQZ'),
p AS (SELECT r.symbol, r.trade_date, r.daily_return AS x, i.y,
        row_number() OVER (PARTITION BY r.symbol ORDER BY r.trade_date) - 1 AS pos
      FROM returns r LEFT JOIN idx i USING (trade_date)),
s AS (SELECT a.symbol, a.trade_date,
        sum(CASE WHEN b.x IS NOT NULL THEN {wt} ELSE 0 END) AS w0, sum(coalesce(b.x, 0) * {wt}) AS w1,
        sum(coalesce(b.x * b.x, 0) * {wt}) AS w2, sum(CASE WHEN b.x IS NOT NULL THEN {wt2} ELSE 0 END) AS ww,
        count(b.x) AS n,
        sum(CASE WHEN {both} THEN {wt} ELSE 0 END) AS v0, sum(CASE WHEN {both} THEN b.x * {wt} ELSE 0 END) AS vx,
        sum(CASE WHEN {both} THEN b.y * {wt} ELSE 0 END) AS vy, sum(CASE WHEN {both} THEN b.x * b.x * {wt} ELSE 0 END) AS vxx,
        sum(CASE WHEN {both} THEN b.y * b.y * {wt} ELSE 0 END) AS vyy, sum(CASE WHEN {both} THEN b.x * b.y * {wt} ELSE 0 END) AS vxy,
        count(*) FILTER (WHERE {both}) AS nb
      FROM p a JOIN p b ON b.symbol = a.symbol AND b.pos <= a.pos GROUP BY a.symbol, a.trade_date),
t AS (SELECT *, CASE WHEN w0 > 0 THEN w1 / w0 END AS ewm_mean,
        vxy / v0 - (vx / v0) * (vy / v0) AS cxy, vxx / v0 - (vx / v0) * (vx / v0) AS cxx,
        vyy / v0 - (vy / v0) * (vy / v0) AS cyy FROM s)
SELECT symbol, trade_date, ewm_mean,
  CASE WHEN n >= 2 AND w0 * w0 - ww > 0 THEN sqrt(greatest(0.0, (w2 / w0 - ewm_mean * ewm_mean) * w0 * w0 / (w0 * w0 - ww))) END AS ewm_std,
  CASE WHEN nb >= 2 AND cxx > 0 AND cyy > 0 THEN cxy / sqrt(cxx * cyy) END AS ewm_corr
FROM t"""


EWM_STATS_BY_SYMBOL_SQL = _ewm_sql(halflife_from(span=20.0))


def softmax_weights(features: DataFrame) -> DataFrame:
    """Per-day weights proportional to exp(fast_close / slow_vol), computed relative to the day's maximum."""
    s = F.col("fast_close") / F.col("slow_vol")
    kept = features.filter(F.col("slow_vol") > 0).select("symbol", "trade_date", s.alias("score"))
    day = Window.partitionBy("trade_date")
    out = kept.withColumn("_m", F.max("score").over(day))
    out = out.withColumn("_z", F.sum(F.exp(F.col("score") - F.col("_m"))).over(day))
    return out.select("symbol", "trade_date", "score",
                      (F.exp(F.col("score") - F.col("_m")) / F.col("_z")).alias("weight"),
                      (F.col("score") - F.col("_m") - F.log(F.col("_z"))).alias("log_weight"))


def daily_softmax_weights(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.plans.signals import signal_features_by_symbol
    return softmax_weights(signal_features_by_symbol(spark, root))


def backtest(features: DataFrame) -> DataFrame:
    """Next-row returns of crossover picks against all rows, per day and overall."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    rows = (features.withColumn("next_return", F.lead("daily_return").over(w))
            .withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull())
            .filter(F.col("_has_next")))
    pick = F.col("crossover_signal") == 1
    agg = rows.rollup("trade_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(pick, 1)).alias("picks"),
        F.avg(F.when(pick, F.col("next_return"))).alias("pick_return"),
        F.avg("next_return").alias("market_return"), F.grouping("trade_date").alias("_g"))
    return agg.select("trade_date", "rows", "picks", "pick_return", "market_return",
                      (F.col("pick_return") - F.col("market_return")).alias("excess"))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.plans.signals import signal_features_by_symbol
    return backtest(signal_features_by_symbol(spark, root))


def trend_lines(bars: DataFrame) -> DataFrame:
    """OLS of ln(close) on bar number per symbol, with r² and the slope's standard error."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pts = (bars.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
           .filter(F.col("close") > 0).withColumn("_y", F.log("close")))
    agg = pts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"), F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_syy("_y", "_x").alias("_syy"), F.regr_sxy("_y", "_x").alias("_sxy"))
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 3) & (F.col("_syy") > 0)
    sse = F.greatest(F.col("_syy") - F.col("slope") * F.col("_sxy"), F.lit(0.0))
    return agg.select(
        "symbol", "n", F.when(F.col("n") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("n") >= 2, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
        F.when(ok, F.sqrt(sse / (n - 2) / F.col("_sxx"))).alias("stderr"))


def price_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    return trend_lines(load_bars(spark, root))


SPECTRUM_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("n", T.LongType()),
                                T.StructField("peak_k", T.IntegerType()), T.StructField("period", T.DoubleType()),
                                T.StructField("share", T.DoubleType())])


def _spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    x = pdf["daily_return"].fillna(0.0).to_numpy(dtype=float)
    n = len(x)
    x = x - x.mean()
    power = np.abs(np.fft.rfft(x)[1:n // 2 + 1]) ** 2
    k = int(np.argmax(power)) + 1
    total = float(power.sum())
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "n": [n], "peak_k": [k], "period": [n / k],
                         "share": [float(power[k - 1]) / total if total > 0 else None]})


def spectrum_period(returns: DataFrame, min_rows: int = 32) -> DataFrame:
    """Dominant cycle of each symbol's returns from its discrete Fourier spectrum.

    Each symbol's daily series (one value per trading day, so bounded by the
    calendar) is transformed by an FFT inside its group.
    """
    counts = returns.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    eligible = returns.join(counts.filter(F.col("_n") >= min_rows), "symbol", "left_semi")
    return (eligible.select("symbol", "trade_date", "daily_return").groupBy("symbol")
            .applyInPandas(_spectrum, SPECTRUM_SCHEMA))


def return_spectrum_period(spark: SparkSession, root: str) -> DataFrame:
    return spectrum_period(_inputs(spark, root)[1])


TREND_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("month", T.DateType()),
                             T.StructField("n", T.LongType()), T.StructField("slope", T.DoubleType()),
                             T.StructField("intercept", T.DoubleType())])


def _median_slopes(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    i, j = np.triu_indices(len(x), k=1)
    dx = x[j] - x[i]
    keep = dx != 0
    slope = intercept = None
    if keep.any():
        slope = float(np.median((y[j] - y[i])[keep] / dx[keep]))
        intercept = float(np.median(y - slope * x))
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "month": [pdf["month"].iloc[0]], "n": [len(x)],
                         "slope": [slope], "intercept": [intercept]})


def monthly_robust_trends(bars: DataFrame) -> DataFrame:
    """Median of pairwise slopes of close against day of month, per ticker and calendar month.

    A group is one ticker's bars in one month, at most one per calendar day,
    so the pairwise slopes of a group (at most 465) are computed inside its
    task.
    """
    pts = bars.filter(F.col("close").isNotNull()).select(
        "symbol", F.trunc("trade_date", "month").alias("month"),
        F.dayofmonth("trade_date").cast("double").alias("x"), F.col("close").alias("y"))
    return pts.groupBy("symbol", "month").applyInPandas(_median_slopes, TREND_SCHEMA)


def robust_trend_slopes(spark: SparkSession, root: str) -> DataFrame:
    return monthly_robust_trends(load_bars(spark, root))
