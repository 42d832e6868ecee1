"""Daily returns per ticker after carrying the last known close forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.measures import WORST_DRAWDOWN, Frame, Measure, latest, rolling_measure, to_date
from tickforge.plans.bars import load_bars

RISK_FRAMES = {"month_value": to_date("M"), "year_value": to_date("Y"), "trailing_value": latest(60)}


def daily_returns_from_bars(bars: DataFrame) -> DataFrame:
    """``daily_return = filled_close / previous filled_close - 1`` per symbol by date.

    A missing close is filled from the latest earlier close, so its return is
    0. The first row of a symbol, a row whose previous filled close is null and
    a 0/0 change are dropped; a change from 0 keeps the row with a null return.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = bars.select("symbol", "trade_date", filled.alias("filled_close"))
    df = df.withColumn("_prev", F.lag("filled_close").over(w))
    fc, prev = F.col("filled_close"), F.col("_prev")
    df = df.filter(prev.isNotNull() & ~((fc == 0) & (prev == 0)))
    ret = F.when(prev != 0, fc / prev - F.lit(1.0))
    return df.select("symbol", "trade_date", "filled_close", ret.alias("daily_return"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns_from_bars(load_bars(spark, root))


def custom_risk_measure(spark: SparkSession, root: str, measure: Measure = WORST_DRAWDOWN,
                        frames: dict[str, Frame] = RISK_FRAMES) -> DataFrame:
    """A risk measure of each ticker's returns over month to date, year to date and the latest 60 rows.

    Any measure and frames may be passed in (see :mod:`tickforge.operators.measures`).
    """
    return rolling_measure(daily_returns(spark, root), "symbol", "trade_date", "daily_return", frames, measure)


# Daily returns (DuckDB) over the consolidated bars CTE ``bars``.
RETURNS_CTE_SQL = """
filled AS (
  SELECT symbol, trade_date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_close
  FROM bars
),
lagged AS (
  SELECT *, lag(filled_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM filled
),
returns AS (
  SELECT symbol, trade_date, filled_close,
         CASE WHEN prev_close <> 0 THEN filled_close / prev_close - 1 END AS daily_return
  FROM lagged
  WHERE prev_close IS NOT NULL AND NOT (filled_close = 0 AND prev_close = 0)
)"""


def _returns_sql() -> str:
    from tickforge.plans.bars import BARS_SQL
    return f"{BARS_SQL},{RETURNS_CTE_SQL}"


# Bars and daily returns CTEs (DuckDB), the base of the return-based DuckDB queries.
RETURNS_SQL = _returns_sql()

DAILY_RETURNS_SQL = f"WITH {RETURNS_SQL} SELECT * FROM returns"
