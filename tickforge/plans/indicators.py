"""Chart indicators of each ticker and the history of its revised bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.ewm import recursive_averages
from tickforge.operators.ordinal import position_in_group
from tickforge.plans.bars import PRICE_FIELDS, VALIDATED_LINES_SQL, accepted_lines, load_bars, validate_lines
from tickforge.session import table_path
from tickforge.sources.tables import read_price_lines


def chart_indicators(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, smooth: int = 14) -> DataFrame:
    """MACD with its signal line, relative strength index and average true range per ticker and day.

    Bars without high, low or close take no part. All averages are recursive
    and start at the first value. ``rsi`` is null until the close first changes.
    """
    rows = position_in_group(bars.dropna(subset=["high", "low", "close"]), ["symbol"], ["trade_date"], "_at")
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("_at"))
    rows = rows.select("symbol", "trade_date", "_at", "high", "low", "close", before.alias("_before"))
    change = F.coalesce(F.col("close") - F.col("_before"), F.lit(0.0))
    reach = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("_before")), F.abs(F.col("low") - F.col("_before")))
    found = recursive_averages(rows, "_at", [
        ("_fast", F.col("close"), 2 / (fast + 1), 0), ("_slow", F.col("close"), 2 / (slow + 1), 0),
        ("_gain", F.greatest(change, F.lit(0.0)), 1 / smooth, 1), ("_loss", F.greatest(-change, F.lit(0.0)), 1 / smooth, 1),
        ("atr", reach, 1 / smooth, 0)], ["symbol"])
    found = found.select("symbol", "trade_date", "_at", (F.col("_fast") - F.col("_slow")).alias("macd"),
                         F.when(F.col("_gain") + F.col("_loss") > 0, 100 * F.col("_gain") / (F.col("_gain") + F.col("_loss"))).alias("rsi"), "atr")
    found = recursive_averages(found, "_at", [("macd_signal", F.col("macd"), 2 / (signal + 1), 0)], ["symbol"])
    return found.select("symbol", "trade_date", "macd", "macd_signal", "rsi", "atr")


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return chart_indicators(load_bars(spark, root))


def bar_versions(accepted: DataFrame) -> DataFrame:
    """Every version of each daily bar with the time span in which it was the known one.

    A delivery with other values than the one before it starts a version, also
    when it returns to older values; equal values start none. Of deliveries at
    one time the last line counts. The current version has no ``valid_to``.
    """
    fields = [*PRICE_FIELDS, "volume"]
    landed = accepted.groupBy("symbol", "trade_date", "landed_at").agg(
        F.max_by(F.struct(*fields), F.struct("line_no", "source_file")).alias("_bar"))
    along = Window.partitionBy("symbol", "trade_date").orderBy("landed_at")
    starts = landed.withColumn("_before", F.lag("_bar").over(along)).filter(~F.col("_bar").eqNullSafe(F.col("_before")))
    return starts.select("symbol", "trade_date", F.row_number().over(along).alias("version"), "_bar.*",
                         F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(along).alias("valid_to"))


def bars_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the versions of all bars as the table ``bar_versions`` and return it."""
    path = table_path(spark, "bar_versions")
    bar_versions(accepted_lines(validate_lines(read_price_lines(spark, root)))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BARS_REVISION_HISTORY_SQL = f"""WITH {VALIDATED_LINES_SQL},
d AS (SELECT * FROM validated WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, landed_at ORDER BY line_no DESC, source_file DESC) = 1),
c AS (SELECT *, lag(struct_pack(o := open, h := high, l := low, c := close, v := volume)) OVER w AS prev,
        row_number() OVER w AS n FROM d WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY landed_at)),
s AS (SELECT * FROM c WHERE n = 1 OR open IS DISTINCT FROM prev.o OR high IS DISTINCT FROM prev.h OR low IS DISTINCT FROM prev.l
        OR close IS DISTINCT FROM prev.c OR volume IS DISTINCT FROM prev.v)
SELECT symbol, trade_date, (row_number() OVER w)::INTEGER AS version, open, high, low, close, volume, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to FROM s WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY landed_at)"""
