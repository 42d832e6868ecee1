"""What the market did around each trade: markouts, the consolidated quote and realized volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.asof import rows_around
from tickforge.plans.ticks import clean_trades, regular_session_filter
from tickforge.sources.tables import read_table

INDEX_SYMBOL = "XQZ"


def number(name: str) -> Column:
    """A column whose NaN counts as null."""
    return F.when(~F.isnan(name), F.col(name))


# ---------------------------------------------------------------- markouts

def markouts(trades: DataFrame, quotes: DataFrame, seconds: int = 60) -> DataFrame:
    """Each trade's mid price before it, nearest to it and ``seconds`` after it, and its markout in basis points.

    ``mid_before`` and ``mid_nearest`` may be of any age; ``mid_after`` is the
    first mid from then on, on the trade's UTC date. A trade above
    ``mid_before`` counts as bought, one below it as sold.
    """
    # One quote counts per time, so repeated deliveries need no removal of their own.
    q = (quotes.withColumns({"bid": number("bid"), "ask": number("ask")})
         .filter("bid > 0 AND bid <= ask").select("symbol", "quote_ts", "quote_id", ((F.col("bid") + F.col("ask")) / 2).alias("mid")))
    t = trades.select("trade_id", "symbol", "trade_ts", number("price").alias("price"))
    near = rows_around(t, q, ["symbol"], "trade_ts", "quote_ts", ["mid"], ["quote_id"], later_us=seconds * 1_000_000)
    at = F.unix_micros("trade_ts")
    closer = F.unix_micros("after.quote_ts") - at < at - F.unix_micros("before.quote_ts")
    same_day = F.to_date("later.quote_ts") == F.to_date("trade_ts")
    found = near.select(*t.columns, F.col("before.mid").alias("mid_before"),
                        F.when(closer | F.col("before").isNull(), F.col("after.mid")).otherwise(F.col("before.mid")).alias("mid_nearest"),
                        F.when(same_day, F.col("later.mid")).alias("mid_after"))
    side = F.signum(F.col("price") - F.col("mid_before"))
    return found.withColumn("markout_bps", side * (F.col("mid_after") / F.col("mid_before") - 1) * 10000)


def trade_markouts(spark: SparkSession, root: str) -> DataFrame:
    return markouts(clean_trades(spark, root), read_table(spark, root, "quote_ticks"))


TRADE_MARKOUTS_SQL = """WITH ev AS (SELECT DISTINCT * FROM trade_ticks),
fixes AS (SELECT ref_trade_id AS trade_id, arg_max(struct_pack(p := price), struct_pack(r := received_ts, i := trade_id)) AS f
          FROM ev WHERE event_type = 'correct' GROUP BY ref_trade_id),
t AS (SELECT trade_id, symbol, trade_ts, CASE WHEN f IS NULL THEN price ELSE f.p END AS price
      FROM ev LEFT JOIN fixes USING (trade_id) WHERE event_type = 'new'
      AND trade_id NOT IN (SELECT ref_trade_id FROM ev WHERE event_type = 'cancel' AND ref_trade_id IS NOT NULL)),
q AS (SELECT symbol, quote_ts, arg_max((bid + ask) / 2, quote_id) AS mid FROM quote_ticks
      WHERE bid > 0 AND ask IS NOT NULL AND bid <= ask GROUP BY symbol, quote_ts),
b AS (SELECT t.*, q.quote_ts AS before_ts, q.mid AS mid_before FROM t ASOF LEFT JOIN q
      ON t.symbol = q.symbol AND t.trade_ts >= q.quote_ts),
n AS (SELECT b.*, q.quote_ts AS after_ts, q.mid AS next_mid FROM b ASOF LEFT JOIN q
      ON b.symbol = q.symbol AND b.trade_ts <= q.quote_ts),
m AS (SELECT n.*, CASE WHEN q.quote_ts::DATE = trade_ts::DATE THEN q.mid END AS mid_after
      FROM (SELECT *, trade_ts + INTERVAL 60 SECOND AS due FROM n) n ASOF LEFT JOIN q
      ON n.symbol = q.symbol AND n.due <= q.quote_ts)
SELECT trade_id, symbol, trade_ts, price, mid_before,
  CASE WHEN before_ts IS NULL OR after_ts - trade_ts < trade_ts - before_ts THEN next_mid ELSE mid_before END AS mid_nearest,
  mid_after, sign(price - mid_before) * (mid_after / mid_before - 1) * 10000 AS markout_bps
FROM m"""


# ---------------------------------------------------------------- consolidated quote

def best_quotes(quotes: DataFrame, bucket_minutes: int = 30) -> DataFrame:
    """The best bid and offer over all venues at each time at which a symbol is quoted.

    A venue's latest quote of the day stands until its next one, which
    replaces both sides. Bids and asks that are null, NaN or not positive
    don't count. Time is cut into buckets; each opens with the quotes that
    stand at its start, so a busy symbol's day is shared by many tasks. There
    is one column per venue inside, as venues are few.
    """
    venues = [r[0] for r in quotes.select("venue").distinct().collect()]
    side = {s: F.when(number(s) > 0, F.struct(F.col(s).alias("price"), F.coalesce(f"{s}_size", F.lit(0)).alias("size")))
            for s in ("bid", "ask")}
    last = (quotes.withColumn("_q", F.struct(side["bid"].alias("bid"), side["ask"].alias("ask")))
            .groupBy("symbol", "venue", "quote_ts").agg(F.max_by("_q", "quote_id").alias("_q")))
    bucket = F.floor(F.unix_micros("quote_ts") / F.lit(bucket_minutes * 60_000_000))
    last = last.withColumns({"_day": F.to_date("quote_ts"), "_b": bucket})
    closing = last.groupBy("symbol", "_day", "_b", "venue").agg(F.max_by("_q", "quote_ts").alias("_q"))
    buckets = last.select("symbol", "_day", "_b").distinct()
    earlier = Window.partitionBy("symbol", "_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    standing = closing.groupBy("symbol", "_day", "_b").agg(
        *[F.max(F.when(F.col("venue").eqNullSafe(F.lit(v)), F.col("_q"))).alias(f"_v{i}") for i, v in enumerate(venues)])
    opening = buckets.join(standing, ["symbol", "_day", "_b"]).select(
        "symbol", "_day", "_b", *[F.last(f"_v{i}", ignorenulls=True).over(earlier).alias(f"_o{i}") for i in range(len(venues))])
    at_once = last.groupBy("symbol", "_day", "_b", "quote_ts").agg(
        *[F.max(F.when(F.col("venue").eqNullSafe(F.lit(v)), F.col("_q"))).alias(f"_v{i}") for i, v in enumerate(venues)])
    so_far = Window.partitionBy("symbol", "_day", "_b").orderBy("quote_ts").rowsBetween(Window.unboundedPreceding, 0)
    now = at_once.select("symbol", "_day", "_b", "quote_ts", *[
        F.last(f"_v{i}", ignorenulls=True).over(so_far).alias(f"_v{i}") for i in range(len(venues))])
    now = now.join(opening, ["symbol", "_day", "_b"]).select("symbol", "quote_ts", F.array(
        *[F.coalesce(f"_v{i}", f"_o{i}") for i in range(len(venues))]).alias("_all"))

    def best(name: str, pick) -> list[Column]:
        price = pick(F.transform("_all", lambda q: q[name]["price"]))
        size = F.aggregate("_all", F.lit(0).cast("long"), lambda s, q: s + F.when(
            q[name]["price"] == price, q[name]["size"]).otherwise(0))
        return [price.alias(f"best_{name}"), F.when(price.isNotNull(), size).alias(f"best_{name}_size")]

    return (now.select("symbol", "quote_ts", *best("bid", F.array_max), *best("ask", F.array_min))
            .withColumn("crossed", F.col("best_bid") > F.col("best_ask")))


def consolidated_best_quote(spark: SparkSession, root: str) -> DataFrame:
    return best_quotes(read_table(spark, root, "quote_ticks"))


CONSOLIDATED_BEST_QUOTE_SQL = """WITH q AS (
  SELECT symbol, venue, quote_ts, arg_max(struct_pack(bid := CASE WHEN bid > 0 THEN bid END, bs := bid_size,
    ask := CASE WHEN ask > 0 THEN ask END, s := ask_size), quote_id) AS q FROM quote_ticks GROUP BY ALL),
t AS (SELECT DISTINCT symbol, quote_ts FROM q),
s AS (SELECT t.symbol, t.quote_ts, v.venue, q.q FROM t CROSS JOIN (SELECT DISTINCT venue FROM q) v
      ASOF JOIN q ON t.symbol = q.symbol AND v.venue = q.venue AND t.quote_ts >= q.quote_ts
      WHERE q.quote_ts::DATE = t.quote_ts::DATE),
b AS (SELECT symbol, quote_ts, max(q.bid) AS best_bid, min(q.ask) AS best_ask FROM s GROUP BY ALL)
SELECT symbol, quote_ts, best_bid, (sum(q.bs) FILTER (q.bid = best_bid))::BIGINT AS best_bid_size,
       best_ask, (sum(q.s) FILTER (q.ask = best_ask))::BIGINT AS best_ask_size, best_bid > best_ask AS crossed
FROM s JOIN b USING (symbol, quote_ts) GROUP BY symbol, quote_ts, best_bid, best_ask"""


# ---------------------------------------------------------------- realized volatility

def realized_volatility(session_trades: DataFrame, index_symbol: str = INDEX_SYMBOL, step_minutes: int = 5) -> DataFrame:
    """Opening price, realized volatility and correlation with the index fund per symbol and local date.

    Prices are read every ``step_minutes`` from 09:30 to 16:00 on the straight
    lines between trades; before the first and after the last trade their
    price holds. Volatility is the root of the summed squared log returns.
    """
    trades = session_trades.filter("price > 0 AND price < double('inf') AND size > 0").select(
        "symbol", F.to_date("local_ts").alias("local_date"), F.col("local_ts").cast("timestamp").alias("_at"), "trade_id", "price")
    times = F.sequence(F.to_timestamp(F.col("local_date")) + F.expr("INTERVAL '09:30' HOUR TO MINUTE"),
                       F.to_timestamp(F.col("local_date")) + F.expr("INTERVAL '16:00' HOUR TO MINUTE"),
                       F.make_dt_interval(mins=F.lit(step_minutes)))
    grid = trades.select("symbol", "local_date").distinct().select("*", F.posexplode(times).alias("step", "_time"))
    near = rows_around(grid, trades, ["symbol", "local_date"], "_time", "_at", ["price"], ["trade_id"])
    t0, t1, t = (F.unix_micros(c) for c in ("before._at", "after._at", "_time"))
    p0, p1 = F.col("before.price"), F.col("after.price")
    path = near.select("symbol", "local_date", "step", F.when(F.col("before").isNull(), p1).when(
        F.col("after").isNull() | (t0 == t1), p0).otherwise(p0 + (p1 - p0) * ((t - t0) / (t1 - t0))).alias("price"))
    before = F.lag("price").over(Window.partitionBy("symbol", "local_date").orderBy("step"))
    steps = path.withColumn("r", F.log(F.col("price") / before))
    index = steps.filter(F.col("symbol") == index_symbol).select("local_date", "step", F.col("r").alias("m"))
    sums = steps.join(index, ["local_date", "step"], "left").groupBy("symbol", "local_date").agg(
        F.min_by("price", "step").alias("open_price"), F.sum(F.col("r") * F.col("r")).alias("rr"),
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("r") * F.col("m")).alias("rm"))
    both = F.sqrt(F.col("rr")) * F.sqrt(F.col("mm"))
    return sums.select("symbol", "local_date", "open_price", F.sqrt("rr").alias("realized_vol"),
                       F.when(both > 0, F.col("rm") / both).alias("index_corr"))


def intraday_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return realized_volatility(regular_session_filter(spark, root))
