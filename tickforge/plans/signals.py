"""The 17 trading-signal features over daily returns.

Two presets share one implementation:

* ``as_written``: one sequence of all tickers' returns in (trade_date, symbol)
  order, kept for compatibility with results computed over that mixed sequence.
* ``by_symbol``: every average, band and lag runs inside one ticker's history.

Fast and slow averages and volatilities are exponentially weighted with
half-lives of 1 and 10 rows; the Bollinger bands are the mean plus and minus
one sample deviation of the last 20 returns. The three ``*_signal`` columns
are lagged by one row, then rows with any missing value are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.compare import greater, indicator
from tickforge.operators.ewm import decayed_sums
from tickforge.operators.frames import drop_halo, with_halo
from tickforge.operators.ordinal import global_sequence, position_in_group
from tickforge.plans.returns import daily_returns
from tickforge.session import cut_lineage

CONTINUOUS = ["fast_close", "slow_close", "fast_vol", "slow_vol", "bollinger_mid_band",
              "bollinger_std", "bollinger_upper_band", "bollinger_lower_band"]
SIGNALS = ["crossover_long", "crossover_short", "crossover_signal",
           "vol_trend_long", "vol_trend_short", "vol_trend_signal",
           "bollinger_long", "bollinger_short", "bollinger_signal"]
AS_WRITTEN_COLUMNS = ["symbol", "trade_date", "seq", "daily_return",
                      "fast_close", "slow_close", "crossover_long", "crossover_short", "crossover_signal",
                      "fast_vol", "slow_vol", "vol_trend_long", "vol_trend_short", "vol_trend_signal",
                      "bollinger_mid_band", "bollinger_std", "bollinger_upper_band", "bollinger_lower_band",
                      "bollinger_long", "bollinger_short", "bollinger_signal"]
BY_SYMBOL_COLUMNS = ["symbol", "trade_date", "seq", "daily_return",
                     "fast_close", "slow_close", "crossover_signal", "fast_vol", "slow_vol",
                     "vol_trend_signal", "bollinger_mid_band", "bollinger_std",
                     "bollinger_upper_band", "bollinger_lower_band", "bollinger_signal",
                     "crossover_long", "crossover_short", "vol_trend_long", "vol_trend_short",
                     "bollinger_long", "bollinger_short"]
TIE_TOLERANCE = 1e-9
CHUNK_ROWS = 8192


def with_sequence(returns: DataFrame) -> DataFrame:
    """Add ``seq``, the 0-based position in (trade_date, symbol) order."""
    return global_sequence(returns, "trade_date", ["symbol"], "seq")


def ewm_features(df: DataFrame, value: str, position: str, partition_by: list[str],
                 fast: float, slow: float) -> DataFrame:
    """Fast and slow exponentially weighted means and deviations in one pass."""
    x = F.col(value)
    v = F.when(x.isNotNull(), 1.0).otherwise(0.0)
    x0 = F.coalesce(x, F.lit(0.0))
    specs = []
    for tag, h in (("fast", fast), ("slow", slow)):
        specs += [(f"_{tag}_s0", v, h), (f"_{tag}_s1", x0, h), (f"_{tag}_s2", x0 * x0, h),
                  (f"_{tag}_sw", v, h, 2)]
    out = decayed_sums(df, position, specs, partition_by, count_valid=("_nvalid", x.isNotNull()))
    for tag in ("fast", "slow"):
        s0, s1, s2, sw = (F.col(f"_{tag}_{s}") for s in ("s0", "s1", "s2", "sw"))
        mean = F.try_divide(s1, s0)
        den = s0 * s0 - sw
        var = F.try_divide((F.try_divide(s2, s0) - mean * mean) * (s0 * s0), den)
        std = F.when((F.col("_nvalid") >= 2) & (den > 0), F.sqrt(F.greatest(var, F.lit(0.0))))
        out = out.withColumn(f"{tag}_close", mean).withColumn(f"{tag}_vol", std)
    return out.drop("_nvalid", *[f"_{t}_{s}" for t in ("fast", "slow") for s in ("s0", "s1", "s2", "sw")])


def band_and_signal_columns(df: DataFrame, window_keys: list[str], order_col: str,
                            band_window: int) -> DataFrame:
    """Bollinger bands, the raw signals and the one-row lag of the ``*_signal`` columns."""
    w = Window.partitionBy(*window_keys).orderBy(order_col)
    frame = w.rowsBetween(-(band_window - 1), 0)
    r = F.col("daily_return")
    full = F.count(r).over(frame) == band_window
    out = (df.withColumn("bollinger_mid_band", F.when(full, F.avg(r).over(frame)))
             .withColumn("bollinger_std", F.when(full, F.stddev_samp(r).over(frame))))
    out = (out.withColumn("bollinger_upper_band", F.col("bollinger_mid_band") + F.col("bollinger_std"))
              .withColumn("bollinger_lower_band", F.col("bollinger_mid_band") - F.col("bollinger_std")))
    fc, sc, fv, sv = (F.col(c) for c in ("fast_close", "slow_close", "fast_vol", "slow_vol"))
    lo, up = F.col("bollinger_lower_band"), F.col("bollinger_upper_band")
    out = out.select(
        "*",
        indicator(greater(fc, sc, TIE_TOLERANCE), 1.0).alias("crossover_long"),
        indicator(greater(sc, fc, TIE_TOLERANCE), -1.0).alias("crossover_short"),
        indicator(greater(sv, fv, TIE_TOLERANCE), 1.0).alias("vol_trend_long"),
        indicator(greater(fv, sv, TIE_TOLERANCE), -1.0).alias("vol_trend_short"),
        indicator(greater(lo, r, TIE_TOLERANCE), 1.0).alias("bollinger_long"),
        indicator(greater(r, up, TIE_TOLERANCE), -1.0).alias("bollinger_short"))
    for name in ("crossover", "vol_trend", "bollinger"):
        raw = F.col(f"{name}_long") + F.col(f"{name}_short")
        out = out.withColumn(f"{name}_signal", F.lag(raw, 1).over(w))
    return out


def signal_features_from_returns(returns: DataFrame, preset: str = "as_written",
                                 fast_halflife: float = 1.0, slow_halflife: float = 10.0,
                                 band_window: int = 20) -> DataFrame:
    """The 17 features for ``preset`` ``as_written`` or ``by_symbol``.

    The returns and the finished features are written as stage tables: the
    sequence numbering and the block sums both read the returns, and every
    model step (scaling, split, fit, scoring) reads the features.
    """
    seqd = with_sequence(cut_lineage(returns))
    if preset == "as_written":
        feats = ewm_features(seqd, "daily_return", "seq", [], fast_halflife, slow_halflife)
        haloed = with_halo(feats, "seq", CHUNK_ROWS, band_window)
        out = drop_halo(band_and_signal_columns(haloed, ["_chunk"], "seq", band_window))
        columns = AS_WRITTEN_COLUMNS
    elif preset == "by_symbol":
        posd = position_in_group(seqd, ["symbol"], ["trade_date"], "_pos")
        feats = ewm_features(posd, "daily_return", "_pos", ["symbol"], fast_halflife, slow_halflife)
        out = band_and_signal_columns(feats, ["symbol"], "_pos", band_window).drop("_pos")
        columns = BY_SYMBOL_COLUMNS
    else:
        raise ValueError(f"unknown preset {preset!r}")
    return cut_lineage(out.na.drop(subset=["daily_return", *CONTINUOUS, *SIGNALS]).select(*columns))


def signal_features_as_written(spark: SparkSession, root: str) -> DataFrame:
    return signal_features_from_returns(daily_returns(spark, root), "as_written")


def signal_features_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return signal_features_from_returns(daily_returns(spark, root), "by_symbol")


def latest_buy_signals_from_returns(returns: DataFrame, fast_halflife: float = 1.0,
                                    slow_halflife: float = 10.0, rel_tol: float = 1e-12) -> DataFrame:
    """Symbols whose fast average is above the slow one on the latest date of the returns."""
    posd = position_in_group(returns, ["symbol"], ["trade_date"], "_pos")
    specs = []
    for tag, h in (("fast", fast_halflife), ("slow", slow_halflife)):
        x = F.col("daily_return")
        specs += [(f"_{tag}_s0", F.when(x.isNotNull(), 1.0).otherwise(0.0), h),
                  (f"_{tag}_s1", F.coalesce(x, F.lit(0.0)), h)]
    feats = decayed_sums(posd, "_pos", specs, ["symbol"])
    feats = (feats.withColumn("fast_close", F.when(F.col("_fast_s0") > 0, F.col("_fast_s1") / F.col("_fast_s0")))
                  .withColumn("slow_close", F.when(F.col("_slow_s0") > 0, F.col("_slow_s1") / F.col("_slow_s0"))))
    latest = returns.agg(F.max("trade_date").alias("trade_date"))
    return (feats.join(latest, "trade_date")
            .filter(greater(F.col("fast_close"), F.col("slow_close"), rel_tol))
            .select("symbol", "trade_date", "fast_close", "slow_close"))


def latest_buy_signals(spark: SparkSession, root: str) -> DataFrame:
    return latest_buy_signals_from_returns(daily_returns(spark, root))


def _signal_sql(by_symbol: bool, fast: float = 1.0, slow: float = 10.0, reach: int = 1500) -> str:
    """Signal features in DuckDB from the definition: a weighted self-join over the last rows."""
    from tickforge.plans.returns import RETURNS_SQL

    part = "PARTITION BY symbol" if by_symbol else ""
    same = "b.symbol = a.symbol AND" if by_symbol else ""
    pos = "pos" if by_symbol else "seq"
    sums = []
    for tag, h in (("f", fast), ("s", slow)):
        wt = f"pow(2.0, -(a.{pos} - b.{pos}) / {h})"
        wt2 = f"pow(2.0, -2.0 * (a.{pos} - b.{pos}) / {h})"
        sums += [f"sum(CASE WHEN b.daily_return IS NOT NULL THEN {wt} ELSE 0 END) AS {tag}0",
                 f"sum(coalesce(b.daily_return, 0) * {wt}) AS {tag}1",
                 f"sum(coalesce(b.daily_return * b.daily_return, 0) * {wt}) AS {tag}2",
                 f"sum(CASE WHEN b.daily_return IS NOT NULL THEN {wt2} ELSE 0 END) AS {tag}w"]
    gt = "CASE WHEN ({a}) - ({b}) > 1e-9 * greatest(abs({a}), abs({b})) THEN {v} ELSE 0.0 END"

    def vol(t: str) -> str:
        return (f"CASE WHEN n >= 2 AND {t}0 * {t}0 - {t}w > 0 THEN sqrt(greatest(0.0, "
                f"({t}2 / {t}0 - ({t}1 / {t}0) * ({t}1 / {t}0)) * {t}0 * {t}0 / ({t}0 * {t}0 - {t}w))) END")

    cols = ", ".join(AS_WRITTEN_COLUMNS if not by_symbol else BY_SYMBOL_COLUMNS)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in ["daily_return", *CONTINUOUS, *SIGNALS])
    return f"""WITH {RETURNS_SQL},
seqd AS (
  SELECT *, row_number() OVER (ORDER BY trade_date, symbol) - 1 AS seq,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS pos
  FROM returns
),
ew AS (
  SELECT a.seq, {", ".join(sums)}, count(b.daily_return) AS n
  FROM seqd a JOIN seqd b ON {same} b.{pos} BETWEEN a.{pos} - {reach} AND a.{pos}
  GROUP BY a.seq
),
feat AS (
  SELECT s.*, f1 / f0 AS fast_close, s1 / s0 AS slow_close, {vol('f')} AS fast_vol, {vol('s')} AS slow_vol
  FROM seqd s JOIN ew USING (seq)
),
band AS (
  SELECT *,
    CASE WHEN count(daily_return) OVER w20 = 20 THEN avg(daily_return) OVER w20 END AS bollinger_mid_band,
    CASE WHEN count(daily_return) OVER w20 = 20 THEN stddev_samp(daily_return) OVER w20 END AS bollinger_std
  FROM feat WINDOW w20 AS ({part} ORDER BY {pos} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
bands AS (
  SELECT *, bollinger_mid_band + bollinger_std AS bollinger_upper_band,
         bollinger_mid_band - bollinger_std AS bollinger_lower_band FROM band
),
raw AS (
  SELECT *,
    {gt.format(a='fast_close', b='slow_close', v='1.0')} AS crossover_long,
    {gt.format(a='slow_close', b='fast_close', v='-1.0')} AS crossover_short,
    {gt.format(a='slow_vol', b='fast_vol', v='1.0')} AS vol_trend_long,
    {gt.format(a='fast_vol', b='slow_vol', v='-1.0')} AS vol_trend_short,
    {gt.format(a='bollinger_lower_band', b='daily_return', v='1.0')} AS bollinger_long,
    {gt.format(a='daily_return', b='bollinger_upper_band', v='-1.0')} AS bollinger_short
  FROM bands
),
sig_lagged AS (
  SELECT *,
    lag(crossover_long + crossover_short) OVER w AS crossover_signal,
    lag(vol_trend_long + vol_trend_short) OVER w AS vol_trend_signal,
    lag(bollinger_long + bollinger_short) OVER w AS bollinger_signal
  FROM raw WINDOW w AS ({part} ORDER BY {pos})
)
SELECT {cols} FROM sig_lagged WHERE {not_null}"""


# Signal features over the mixed date-ordered sequence of all tickers (DuckDB).
SIGNAL_FEATURES_AS_WRITTEN_SQL = _signal_sql(by_symbol=False)
# Signal features within each ticker's own history (DuckDB).
SIGNAL_FEATURES_BY_SYMBOL_SQL = _signal_sql(by_symbol=True)

# Latest-day buy crossovers (DuckDB), per-symbol averages without any row dropped.
LATEST_BUY_SIGNALS_SQL = """WITH {returns},
seqd AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS pos FROM returns),
ew AS (
  SELECT a.symbol, a.trade_date,
    sum(coalesce(b.daily_return, 0) * pow(2.0, -(a.pos - b.pos) / 1.0))
      / sum(CASE WHEN b.daily_return IS NOT NULL THEN pow(2.0, -(a.pos - b.pos) / 1.0) ELSE 0 END) AS fast_close,
    sum(coalesce(b.daily_return, 0) * pow(2.0, -(a.pos - b.pos) / 10.0))
      / sum(CASE WHEN b.daily_return IS NOT NULL THEN pow(2.0, -(a.pos - b.pos) / 10.0) ELSE 0 END) AS slow_close
  FROM seqd a JOIN seqd b ON b.symbol = a.symbol AND b.pos <= a.pos
  GROUP BY a.symbol, a.trade_date
)
SELECT symbol, trade_date, fast_close, slow_close FROM ew
WHERE trade_date = (SELECT max(trade_date) FROM returns)
  AND fast_close - slow_close > 1e-12 * greatest(abs(fast_close), abs(slow_close))"""


def _latest_sql() -> str:
    from tickforge.plans.returns import RETURNS_SQL
    return LATEST_BUY_SIGNALS_SQL.replace("{returns}", RETURNS_SQL)


LATEST_BUY_SIGNALS_SQL = _latest_sql()
