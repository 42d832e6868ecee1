"""What the signals would have earned: a simulated portfolio with costs, and each feature's forecast power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.plans.signals import CONTINUOUS, SIGNAL_FEATURES_BY_SYMBOL_SQL, SIGNALS, signal_features_by_symbol
from tickforge.session import cut_lineage


def simulate(features: DataFrame, cost: float = 0.001) -> DataFrame:
    """Hold all tickers with a positive crossover signal in equal weights, day by day, paying ``cost`` per turnover.

    With equal weights, turnover follows from three counts: tickers held today,
    held on the day before, and held on both. So only counts and sums per day
    are shuffled, and the running products go over one row per trading day.
    """
    dates = features.select("trade_date").distinct()
    dates = dates.withColumn("_before", F.lag("trade_date").over(Window.orderBy("trade_date")))
    held = F.col("crossover_signal") == 1
    own = Window.partitionBy("symbol").orderBy("trade_date")
    rows = features.select("trade_date", "daily_return", held.alias("_held"),
                           F.lag(F.when(held, F.col("trade_date"))).over(own).alias("_last_held"))
    days = (rows.join(F.broadcast(dates), "trade_date").groupBy("trade_date").agg(  # one row per trading day
        F.count_if("_held").alias("holdings"), F.avg(F.when(F.col("_held"), F.col("daily_return"))).alias("_gain"),
        F.count_if(F.col("_held") & (F.col("_last_held") == F.col("_before"))).alias("_kept"),
        F.avg("daily_return").alias("_market")))
    day = Window.orderBy("trade_date")
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    now, kept = F.col("holdings"), F.col("_kept")
    before = F.coalesce(F.lag("holdings").over(day), F.lit(0))
    weight, weight_before = (F.coalesce(F.try_divide(F.lit(1.0), n), F.lit(0.0)) for n in (now, before))
    days = (days.withColumn("gross_return", F.coalesce("_gain", F.lit(0.0)))
            .withColumn("turnover", kept * F.abs(weight - weight_before) + (now - kept) * weight
                        + (before - kept) * weight_before)
            .withColumn("net_return", F.col("gross_return") - cost * F.col("turnover"))
            .withColumn("equity", F.product(1 + F.col("net_return")).over(so_far))
            .withColumn("market_equity", F.product(1 + F.col("_market")).over(so_far)))
    top = F.greatest(F.max("equity").over(so_far), F.lit(1.0))
    return days.select("trade_date", "holdings", "gross_return", "turnover", "net_return", "equity",
                       (F.col("equity") / top - 1).alias("drawdown"), "market_equity")


def signal_portfolio_simulation(spark: SparkSession, root: str) -> DataFrame:
    return simulate(cut_lineage(signal_features_by_symbol(spark, root)))


def forecast_power(features: DataFrame) -> DataFrame:
    """Per feature, the rank correlation with the ticker's next return on each day: mean, deviation and t value.

    Days on which the feature or the next return has one value only don't count.
    """
    names = [*CONTINUOUS, *SIGNALS]
    after = F.lead("daily_return").over(Window.partitionBy("symbol").orderBy("trade_date"))
    rows = features.withColumn("_next", F.round(after, 8)).filter(F.col("_next").isNotNull())
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.round(n, 8).alias("_value")) for n in names])
    rows = rows.select("trade_date", "_next", F.inline(pairs))

    def ranked(value: str):
        group = ["feature", "trade_date"]
        return (F.rank().over(Window.partitionBy(*group).orderBy(value))
                + (F.count(F.lit(1)).over(Window.partitionBy(*group, value)) - 1) / 2)

    daily = (rows.select("feature", "trade_date", ranked("_value").alias("_x"), ranked("_next").alias("_y"))
             .groupBy("feature", "trade_date")
             .agg(F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y")).alias("_corr"))
             .filter(F.col("_corr").isNotNull()))
    found = daily.groupBy("feature").agg(F.count(F.lit(1)).alias("days"), F.avg("_corr").alias("mean_corr"),
                                         F.stddev_samp("_corr").alias("std_corr"))
    every = features.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    steady = F.when(F.col("std_corr") >= 1e-12, F.col("mean_corr") / (F.col("std_corr") / F.sqrt("days")))
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("days", F.lit(0)).alias("days"), "mean_corr", "std_corr", steady.alias("t_stat"))


def signal_forecast_power(spark: SparkSession, root: str) -> DataFrame:
    return forecast_power(signal_features_by_symbol(spark, root))


# The simulated portfolio from each ticker's weight on each day (DuckDB).
SIGNAL_PORTFOLIO_SIMULATION_SQL = f"""
WITH feats AS MATERIALIZED ({SIGNAL_FEATURES_BY_SYMBOL_SQL}),
dates AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS d, holdings, gross, market FROM (
  SELECT trade_date, count(*) FILTER (WHERE crossover_signal = 1) AS holdings,
         coalesce(avg(daily_return) FILTER (WHERE crossover_signal = 1), 0) AS gross, avg(daily_return) AS market
  FROM feats GROUP BY trade_date)),
weights AS (SELECT d, symbol, 1.0 / holdings AS w FROM feats JOIN dates USING (trade_date) WHERE crossover_signal = 1),
moves AS (SELECT coalesce(a.d, b.d + 1) AS d, sum(abs(coalesce(a.w, 0) - coalesce(b.w, 0))) AS turnover
          FROM weights a FULL JOIN weights b ON a.symbol = b.symbol AND a.d = b.d + 1 GROUP BY 1),
net AS (SELECT *, coalesce(turnover, 0) AS t, gross - 0.001 * coalesce(turnover, 0) AS net FROM dates LEFT JOIN moves USING (d)),
grown AS (SELECT *, product(1 + net) OVER (ORDER BY d) AS equity, product(1 + market) OVER (ORDER BY d) AS market_equity FROM net)
SELECT trade_date, holdings, gross AS gross_return, t AS turnover, net AS net_return, equity,
       equity / greatest(1, max(equity) OVER (ORDER BY d)) - 1 AS drawdown, market_equity FROM grown"""

# Daily rank correlations of each feature with the next return (DuckDB).
SIGNAL_FORECAST_POWER_SQL = f"""
WITH feats AS MATERIALIZED ({SIGNAL_FEATURES_BY_SYMBOL_SQL}),
following AS (SELECT *, round(lead(daily_return) OVER (PARTITION BY symbol ORDER BY trade_date), 8) AS y FROM feats),
long AS (UNPIVOT (SELECT trade_date, y, {", ".join([*CONTINUOUS, *SIGNALS])} FROM following WHERE y IS NOT NULL)
         ON {", ".join([*CONTINUOUS, *SIGNALS])} INTO NAME feature VALUE x),
ranked AS (SELECT feature, trade_date,
    rank() OVER (PARTITION BY feature, trade_date ORDER BY round(x, 8))
      + (count(*) OVER (PARTITION BY feature, trade_date, round(x, 8)) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY feature, trade_date ORDER BY y)
      + (count(*) OVER (PARTITION BY feature, trade_date, y) - 1) / 2.0 AS ry FROM long),
daily AS (SELECT feature, trade_date, corr(rx, ry) AS c FROM ranked GROUP BY 1, 2
          HAVING min(rx) < max(rx) AND min(ry) < max(ry))
SELECT feature, count(*) AS days, avg(c) AS mean_corr, stddev_samp(c) AS std_corr,
       avg(c) / (stddev_samp(c) / sqrt(count(*))) AS t_stat FROM daily GROUP BY feature"""
