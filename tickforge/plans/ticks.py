"""Trade and quote ticks: cleaning, bars, as-of quotes, time windows and liquidity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.asof import asof_join
from tickforge.operators.ewm import decayed_sums
from tickforge.operators.ordinal import previous_in_group, rank_in_group
from tickforge.operators.quantiles import group_quantiles
from tickforge.plans.bars import load_bars
from tickforge.sources.tables import read_table

US = 1_000_000
SESSION_ZONE = "America/New_York"


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_ticks")


def distinct_events(df: DataFrame, key: str) -> DataFrame:
    """One row per event id; repeated deliveries are identical copies."""
    return df.dropDuplicates([key])


# ---------------------------------------------------------------- clean trades

def merge_corrections(ticks: DataFrame) -> DataFrame:
    """One row per trade: repeats dropped, cancelled trades removed, corrections applied.

    A correction's price and size replace the trade's; with several, the one
    received last (then the larger event id) wins. Events that refer to no
    trade are ignored.
    """
    trades = distinct_events(ticks.filter(F.col("event_type") == "new"), "trade_id")
    # Repeated deliveries of a cancel or a correction change nothing.
    cancels = (ticks.filter(F.col("event_type") == "cancel").select(F.col("ref_trade_id").alias("trade_id"))
               .distinct())
    fixes = (ticks.filter(F.col("event_type") == "correct").groupBy("ref_trade_id")
             .agg(F.max_by(F.struct("price", "size"), F.struct("received_ts", "trade_id")).alias("_fix"))
             .withColumnRenamed("ref_trade_id", "trade_id"))
    live = trades.join(cancels, "trade_id", "left_anti").join(fixes, "trade_id", "left")
    fixed = F.col("_fix").isNotNull()
    return live.select("trade_id", "symbol", "trade_ts",
                       F.when(fixed, F.col("_fix.price")).otherwise(F.col("price")).alias("price"),
                       F.when(fixed, F.col("_fix.size")).otherwise(F.col("size")).alias("size"),
                       "venue", F.when(fixed, "corrected").otherwise("new").alias("status"))


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return merge_corrections(_trades(spark, root))


def trade_corrections_merge(spark: SparkSession, root: str) -> DataFrame:
    return clean_trades(spark, root)


TRADE_CORRECTIONS_MERGE_SQL = """WITH ev AS (SELECT DISTINCT * FROM trade_ticks),
cancels AS (SELECT DISTINCT ref_trade_id AS trade_id FROM ev WHERE event_type = 'cancel'),
fixes AS (SELECT ref_trade_id AS trade_id, arg_max(price, struct_pack(r := received_ts, i := trade_id)) AS fprice,
                 arg_max(size, struct_pack(r := received_ts, i := trade_id)) AS fsize
          FROM ev WHERE event_type = 'correct' GROUP BY ref_trade_id)
SELECT t.trade_id, t.symbol, t.trade_ts,
       CASE WHEN f.trade_id IS NOT NULL THEN f.fprice ELSE t.price END AS price,
       CASE WHEN f.trade_id IS NOT NULL THEN f.fsize ELSE t.size END AS size, t.venue,
       CASE WHEN f.trade_id IS NOT NULL THEN 'corrected' ELSE 'new' END AS status
FROM ev t LEFT JOIN fixes f USING (trade_id)
WHERE t.event_type = 'new' AND t.trade_id NOT IN (SELECT trade_id FROM cancels WHERE trade_id IS NOT NULL)"""


def dedupe_keep(df: DataFrame, key: str, keep: str) -> DataFrame:
    """``first`` or ``last`` keeps one row per key (copies are identical); ``none`` keeps unrepeated keys."""
    if keep in ("first", "last"):
        return df.dropDuplicates([key])
    if keep == "none":
        once = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select(key)
        return df.join(once, key, "left_semi")
    raise ValueError(f"keep must be first, last or none, not {keep!r}")


def tick_dedupe(spark: SparkSession, root: str) -> DataFrame:
    quotes = _quotes(spark, root)
    cols = ["quote_id", "symbol", "quote_ts", "bid", "ask", "bid_size", "ask_size", "venue"]
    first = dedupe_keep(quotes, "quote_id", "first").select(F.lit("first").alias("keep"), *cols)
    none = dedupe_keep(quotes, "quote_id", "none").select(F.lit("none").alias("keep"), *cols)
    return first.unionByName(none)


TICK_DEDUPE_SQL = """SELECT 'first' AS keep, * FROM (SELECT DISTINCT * FROM quote_ticks)
UNION ALL
SELECT 'none' AS keep, * FROM quote_ticks WHERE quote_id IN (
  SELECT quote_id FROM quote_ticks GROUP BY quote_id HAVING count(*) = 1)"""


# ---------------------------------------------------------------- bars and counts

def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLC, volume, count and VWAP per symbol from priced trades of positive size."""
    ok = trades.filter(F.col("price").isNotNull() & (F.col("size") > 0))
    order = F.struct("trade_ts", "trade_id")
    return (ok.groupBy("symbol", F.date_trunc("minute", "trade_ts").alias("bar_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("size").cast("long").alias("volume"), F.count(F.lit(1)).alias("trades"),
                 (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap")))


def minute_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    return minute_bars(clean_trades(spark, root))


MINUTE_TRADE_BARS_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL})
SELECT symbol, date_trunc('minute', trade_ts) AS bar_start,
       arg_min(price, struct_pack(a := trade_ts, b := trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(a := trade_ts, b := trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS trades, sum(price * size) / sum(size) AS vwap
FROM t WHERE price IS NOT NULL AND size > 0 GROUP BY 1, 2"""


def venue_shares(trades: DataFrame) -> DataFrame:
    """Trades, shares, distinct symbols and share of trades per (day, venue), plus all-day rows."""
    day = F.to_date("trade_ts").alias("trade_day")
    per_day = trades.groupBy(day, "venue").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").cast("long").alias("shares"),
        F.countDistinct("symbol").alias("symbols"))
    per_day = per_day.withColumn(
        "share_of_trades", F.col("trades") / F.sum("trades").over(Window.partitionBy("trade_day")))
    overall = trades.groupBy("venue").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").cast("long").alias("shares"),
        F.countDistinct("symbol").alias("symbols"))
    overall = overall.select(F.lit(None).cast("date").alias("trade_day"), "*").withColumn(
        "share_of_trades", F.col("trades") / F.sum("trades").over(Window.partitionBy()))
    cols = ["trade_day", "venue", "trades", "shares", "symbols", "share_of_trades"]
    return per_day.select(*cols).unionByName(overall.select(*cols))


def venue_share_counts(spark: SparkSession, root: str) -> DataFrame:
    return venue_shares(clean_trades(spark, root))


VENUE_SHARE_COUNTS_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL}),
d AS (SELECT CAST(trade_ts AS DATE) AS trade_day, venue, count(*) AS trades, CAST(sum(size) AS BIGINT) AS shares,
             count(DISTINCT symbol) AS symbols FROM t GROUP BY 1, 2),
o AS (SELECT CAST(NULL AS DATE) AS trade_day, venue, count(*) AS trades, CAST(sum(size) AS BIGINT) AS shares,
             count(DISTINCT symbol) AS symbols FROM t GROUP BY venue)
SELECT *, trades / sum(trades) OVER (PARTITION BY trade_day) AS share_of_trades FROM d
UNION ALL SELECT *, trades / sum(trades) OVER () AS share_of_trades FROM o"""


def condition_counts(ticks: DataFrame) -> DataFrame:
    """Trades, shares and distinct symbols per condition flag; an empty list counts under null."""
    new = distinct_events(ticks, "trade_id").filter(F.col("event_type") == "new")
    flags = new.select("symbol", "size", F.posexplode_outer("conditions").alias("position", "condition"))
    return flags.groupBy("condition").agg(F.count(F.lit(1)).alias("trades"),
                                          F.sum("size").cast("long").alias("shares"),
                                          F.countDistinct("symbol").alias("symbols"))


def trade_condition_explode(spark: SparkSession, root: str) -> DataFrame:
    return condition_counts(_trades(spark, root))


TRADE_CONDITION_EXPLODE_SQL = """WITH n AS (SELECT DISTINCT * FROM trade_ticks WHERE event_type = 'new'),
f AS (SELECT symbol, size, unnest(CASE WHEN len(conditions) = 0 THEN [NULL] ELSE conditions END) AS condition FROM n)
SELECT condition, count(*) AS trades, CAST(sum(size) AS BIGINT) AS shares, count(DISTINCT symbol) AS symbols
FROM f GROUP BY condition"""


def stratified_sample(trades: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The same fraction of every symbol's trades, chosen by a seeded hash of the trade id.

    The hash order is ranked inside each symbol with range partitions, so a
    symbol holding much of the feed is numbered by many tasks.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("trade_id").cast("string"))), 1, 16),
               16, 10).cast("decimal(20,0)")
    ranked = rank_in_group(trades.withColumn("_h", h), ["symbol"], ["_h", "trade_id"], "_rank")
    sizes = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    keep = F.ceil(F.lit(float(fraction)) * F.col("_n"))
    return (ranked.join(sizes, "symbol").filter(F.col("_rank") <= keep)
            .select("trade_id", "symbol", "trade_ts", "price", "size"))


def stratified_tick_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(clean_trades(spark, root))


STRATIFIED_TICK_SAMPLE_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL}),
h AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(trade_id AS VARCHAR)), 1, 16)) AS UBIGINT) AS hv FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hv, trade_id) AS rk,
             count(*) OVER (PARTITION BY symbol) AS n FROM h)
SELECT trade_id, symbol, trade_ts, price, size FROM r WHERE rk <= ceil(0.01 * n)"""


def approx_distinct_by_venue(ticks: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct symbols and sizes per (venue, day); small groups are counted exactly.

    HyperLogLog sketches merge map-side; groups whose estimate is under
    ``exact_below`` are recounted exactly over just their rows.
    """
    new = distinct_events(ticks, "trade_id").filter(F.col("event_type") == "new")
    new = new.withColumn("day", F.to_date("trade_ts"))
    est = new.groupBy("venue", "day").agg(F.count(F.lit(1)).alias("trades"),
                                          F.approx_count_distinct("symbol", rsd).alias("_s"),
                                          F.approx_count_distinct("size", rsd).alias("_z"))
    small = est.filter((F.col("_s") < exact_below) | (F.col("_z") < exact_below)).select("venue", "day")
    exact = (new.join(small, ["venue", "day"], "left_semi").groupBy("venue", "day")
             .agg(F.countDistinct("symbol").alias("_es"), F.countDistinct("size").alias("_ez")))
    out = est.join(exact, ["venue", "day"], "left")
    return out.select("venue", "day", "trades",
                      F.when(F.col("_s") < exact_below, F.col("_es")).otherwise(F.col("_s")).alias("symbols"),
                      F.when(F.col("_z") < exact_below, F.col("_ez")).otherwise(F.col("_z")).alias("sizes"))


def approx_distinct_symbols_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_by_venue(_trades(spark, root))


# ---------------------------------------------------------------- quotes

def spread_metrics(quotes: DataFrame) -> DataFrame:
    """Mid, spread in basis points (half-even to 2 places), size imbalance and crossed flag per quote."""
    q = distinct_events(quotes, "quote_id")
    mid = F.when(F.col("ask").isNotNull(), (F.col("bid") + F.col("ask")) / 2)
    total = F.col("bid_size") + F.col("ask_size")
    return q.select("quote_id", "symbol", mid.alias("mid"),
                    F.when(mid != 0, F.bround((F.col("ask") - F.col("bid")) / mid * 10000, 2)).alias("spread_bps"),
                    F.when(total != 0, (F.col("bid_size") - F.col("ask_size")) / total).alias("imbalance"),
                    (F.col("bid") > F.col("ask")).alias("crossed"))


def quote_spread_metrics(spark: SparkSession, root: str) -> DataFrame:
    return spread_metrics(_quotes(spark, root))


QUOTE_SPREAD_METRICS_SQL = """WITH q AS (SELECT DISTINCT * FROM quote_ticks),
m AS (SELECT *, CASE WHEN ask IS NOT NULL THEN (bid + ask) / 2 END AS mid FROM q)
SELECT quote_id, symbol, mid,
  CASE WHEN mid <> 0 THEN round_even((ask - bid) / mid * 10000, 2) END AS spread_bps,
  CASE WHEN bid_size + ask_size <> 0 THEN (bid_size - ask_size) / (bid_size + ask_size) END AS imbalance,
  bid > ask AS crossed
FROM m"""


def valid_quotes(quotes: DataFrame) -> DataFrame:
    return distinct_events(quotes, "quote_id").filter(
        (F.col("bid") > 0) & F.col("ask").isNotNull() & (F.col("bid") <= F.col("ask")))


def quote_asof(trades: DataFrame, quotes: DataFrame, tolerance_s: float = 5.0) -> DataFrame:
    """Each trade with the prevailing quote (at most ``tolerance_s`` old) and the trade's side."""
    q = distinct_events(quotes, "quote_id")
    joined = asof_join(trades, q, ["symbol"], "trade_ts", "quote_ts", int(tolerance_s * US),
                       ["quote_id", "bid", "ask"], ["quote_id"], "_q")
    p, bid, ask = F.col("price"), F.col("_q.bid"), F.col("_q.ask")
    side = (F.when(p.isNull() | bid.isNull() | ask.isNull(), None)
            .when(p >= ask, "buy").when(p <= bid, "sell").otherwise("mid"))
    return joined.select("trade_id", "symbol", "trade_ts", "price", F.col("_q.quote_id").alias("quote_id"),
                         bid.alias("bid"), ask.alias("ask"), side.alias("side"), "size")


def trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    return quote_asof(clean_trades(spark, root), _quotes(spark, root)).drop("size")


TRADE_QUOTE_ASOF_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL}),
q AS (SELECT DISTINCT * FROM quote_ticks),
c AS (SELECT t.trade_id, arg_max(struct_pack(quote_id := q.quote_id, bid := q.bid, ask := q.ask),
                                 struct_pack(a := q.quote_ts, b := q.quote_id)) AS m
      FROM t JOIN q ON q.symbol = t.symbol AND q.quote_ts <= t.trade_ts
                   AND q.quote_ts >= t.trade_ts - INTERVAL 5 SECOND
      GROUP BY t.trade_id)
SELECT t.trade_id, t.symbol, t.trade_ts, t.price, c.m.quote_id AS quote_id, c.m.bid AS bid, c.m.ask AS ask,
  CASE WHEN t.price IS NULL OR c.m.bid IS NULL OR c.m.ask IS NULL THEN NULL
       WHEN t.price >= c.m.ask THEN 'buy' WHEN t.price <= c.m.bid THEN 'sell' ELSE 'mid' END AS side
FROM t LEFT JOIN c USING (trade_id)"""


def snapshot_grid(quotes: DataFrame, start: str = "13:30", end: str = "20:00") -> DataFrame:
    """Last valid quote at or before every whole minute of the session, per symbol and day.

    Valid quotes are reduced to the last one per (symbol, day, grid minute)
    with an aggregate; a forward fill then runs over each symbol-day's few
    hundred grid minutes.
    """
    days = distinct_events(quotes, "quote_id").select("symbol", F.to_date("quote_ts").alias("_day")).distinct()
    first = F.to_timestamp(F.concat(F.col("_day").cast("string"), F.lit(f" {start}:00")))
    last = F.to_timestamp(F.concat(F.col("_day").cast("string"), F.lit(f" {end}:00")))
    grid = days.select("symbol", "_day", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE")))
                       .alias("snap_ts"))
    v = valid_quotes(quotes).withColumn("_day", F.to_date("quote_ts"))
    open_ts = F.to_timestamp(F.concat(F.col("_day").cast("string"), F.lit(f" {start}:00")))
    up = F.timestamp_seconds(F.ceil(F.unix_micros("quote_ts") / (60 * US)) * 60)
    v = v.withColumn("snap_ts", F.greatest(up, open_ts))
    per_min = v.groupBy("symbol", "_day", "snap_ts").agg(
        F.max_by(F.struct("bid", "ask"), F.struct("quote_ts", "quote_id")).alias("_q"))
    w = (Window.partitionBy("symbol", "_day").orderBy("snap_ts")
         .rowsBetween(Window.unboundedPreceding, 0))
    filled = (grid.join(per_min, ["symbol", "_day", "snap_ts"], "left")
              .withColumn("_q", F.last("_q", ignorenulls=True).over(w)))
    return filled.select("symbol", "snap_ts", F.col("_q.bid").alias("bid"), F.col("_q.ask").alias("ask"),
                         ((F.col("_q.bid") + F.col("_q.ask")) / 2).alias("mid"))


def quote_snapshot_grid(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_grid(_quotes(spark, root))


QUOTE_SNAPSHOT_GRID_SQL = """WITH q AS (SELECT DISTINCT * FROM quote_ticks),
v AS (SELECT * FROM q WHERE bid > 0 AND ask IS NOT NULL AND bid <= ask),
d AS (SELECT DISTINCT symbol, CAST(quote_ts AS DATE) AS day FROM q),
g AS (SELECT symbol, day, unnest(generate_series(CAST(day AS TIMESTAMPTZ) + INTERVAL '13 hours 30 minutes',
                                                  CAST(day AS TIMESTAMPTZ) + INTERVAL '20 hours', INTERVAL 1 MINUTE)) AS snap_ts FROM d),
m AS (SELECT g.symbol, g.snap_ts, arg_max(struct_pack(bid := v.bid, ask := v.ask), struct_pack(a := v.quote_ts, b := v.quote_id)) AS s
      FROM g JOIN v ON v.symbol = g.symbol AND CAST(v.quote_ts AS DATE) = g.day AND v.quote_ts <= g.snap_ts
      GROUP BY g.symbol, g.snap_ts)
SELECT g.symbol, g.snap_ts, m.s.bid AS bid, m.s.ask AS ask, (m.s.bid + m.s.ask) / 2 AS mid
FROM g LEFT JOIN m USING (symbol, snap_ts)"""


# ---------------------------------------------------------------- time windows over ticks

def rolling_tick_volume(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Shares, trade count and VWAP of the symbol's trades in ``(t - minutes, t]`` for every trade.

    Time is cut into buckets of ``minutes``. A frame is the start of its
    trade's bucket and the end of the bucket before, which is copied into the
    next. Both are running sums, so the work per trade doesn't grow with the
    number of trades in a frame.
    """
    span = minutes * 60 * US
    ok = F.col("price").isNotNull() & (F.col("size") > 0)
    own = trades.select("trade_id", "symbol", "trade_ts", F.unix_micros("trade_ts").alias("_us"), F.lit(False).alias("_copy"),
                        "size", F.lit(1).alias("_one"), F.when(ok, F.col("price") * F.col("size")).alias("_pv"),
                        F.when(ok, F.col("size")).alias("_sv"))
    copies = own.filter("_us IS NOT NULL").withColumns({"_us": F.col("_us") + span, "_copy": F.lit(True)})
    both = own.unionByName(copies).withColumn("_b", F.floor(F.col("_us") / span))
    bucket = Window.partitionBy("symbol", "_b")
    start = bucket.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = bucket.orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -1)

    def framed(value: str) -> Column:
        here = F.sum(F.when(~F.col("_copy"), F.col(value))).over(start)
        earlier = F.sum(F.when(F.col("_copy"), F.col(value))).over(end)
        return F.coalesce(here + earlier, here, earlier)

    sv = framed("_sv")
    out = both.select("trade_id", "symbol", "trade_ts", "_copy", framed("size").cast("long").alias("volume_5m"),
                      framed("_one").alias("trades_5m"), F.when(sv > 0, framed("_pv") / sv).alias("vwap_5m"))
    return out.filter(~F.col("_copy")).drop("_copy")


def tick_rolling_volume(spark: SparkSession, root: str) -> DataFrame:
    return rolling_tick_volume(clean_trades(spark, root))


TICK_ROLLING_VOLUME_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL})
SELECT trade_id, symbol, trade_ts,
  CAST(sum(size) OVER f AS BIGINT) AS volume_5m, count(*) OVER f AS trades_5m,
  sum(CASE WHEN price IS NOT NULL AND size > 0 THEN price * size END) OVER f
    / nullif(sum(CASE WHEN price IS NOT NULL AND size > 0 THEN size END) OVER f, 0) AS vwap_5m
FROM t WINDOW f AS (PARTITION BY symbol ORDER BY epoch_us(trade_ts) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)"""


def time_decay_average(trades: DataFrame, halflife_s: float = 30.0) -> DataFrame:
    """Price averaged with weight ``2^(-elapsed / halflife)`` over the symbol's earlier trades that day."""
    t = trades.withColumn("_us", F.unix_micros("trade_ts")).withColumn("_day", F.to_date("trade_ts"))
    has = F.col("price").isNotNull()
    specs = [("_w", F.when(has, 1.0).otherwise(0.0), halflife_s * US),
             ("_wp", F.when(has, F.col("price")).otherwise(0.0), halflife_s * US)]
    out = decayed_sums(t, "_us", specs, ["symbol", "_day"], ["trade_id"])
    return out.select("trade_id", "symbol", "trade_ts",
                      F.try_divide("_wp", "_w").alias("decay_price"))


def tick_time_decay_average(spark: SparkSession, root: str) -> DataFrame:
    return time_decay_average(clean_trades(spark, root))


TICK_TIME_DECAY_AVERAGE_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL}),
s AS (SELECT a.trade_id,
        sum(CASE WHEN b.price IS NOT NULL THEN pow(2.0, -(epoch_us(a.trade_ts) - epoch_us(b.trade_ts)) / 30000000.0) ELSE 0 END) AS w,
        sum(CASE WHEN b.price IS NOT NULL THEN b.price * pow(2.0, -(epoch_us(a.trade_ts) - epoch_us(b.trade_ts)) / 30000000.0) ELSE 0 END) AS wp
      FROM t a JOIN t b ON b.symbol = a.symbol AND CAST(b.trade_ts AS DATE) = CAST(a.trade_ts AS DATE)
        AND (b.trade_ts < a.trade_ts OR (b.trade_ts = a.trade_ts AND b.trade_id <= a.trade_id))
        AND b.trade_ts >= a.trade_ts - INTERVAL 3 HOUR
      GROUP BY a.trade_id)
SELECT t.trade_id, t.symbol, t.trade_ts, CASE WHEN w > 0 THEN wp / w END AS decay_price FROM t JOIN s USING (trade_id)"""


def twap(trades: DataFrame) -> DataFrame:
    """Time-weighted average price per symbol and day by the trapezoid rule over the price path."""
    t = (trades.filter(F.col("price").isNotNull())
         .withColumn("day", F.to_date("trade_ts")).withColumn("_s", F.unix_micros("trade_ts") / US))
    prev = previous_in_group(t, ["symbol", "day"], ["trade_ts", "trade_id"], ["_s", "price"], "_p")
    piece = F.when(F.col("_p_s").isNotNull(),
                   (F.col("_s") - F.col("_p_s")) * (F.col("price") + F.col("_pprice")) / 2).otherwise(0.0)
    agg = prev.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(piece).alias("area"),
        (F.max("_s") - F.min("_s")).alias("span"),
        F.max_by("price", F.struct("trade_ts", "trade_id")).alias("_last"))
    return agg.select("symbol", "day", "trades", "area", "span",
                      F.when(F.col("span") > 0, F.col("area") / F.col("span")).otherwise(F.col("_last")).alias("twap"))


def time_weighted_average_price(spark: SparkSession, root: str) -> DataFrame:
    return twap(clean_trades(spark, root))


def tick_closes(trades: DataFrame, cutoff: str = "20:00:00") -> DataFrame:
    """Last priced trade before ``cutoff`` UTC per symbol and UTC date."""
    ok = trades.filter(F.col("price").isNotNull() & (F.date_format("trade_ts", "HH:mm:ss.SSSSSS") < cutoff))
    return ok.groupBy("symbol", F.to_date("trade_ts").alias("trade_date")).agg(
        F.max_by("price", F.struct("trade_ts", "trade_id")).alias("tick_close"))


def close_differences(bars: DataFrame, trades: DataFrame, rel_tol: float = 0.005) -> DataFrame:
    """File closes against tick closes on the tick days, keeping pairs that differ."""
    ticks = tick_closes(trades)
    days = ticks.select("trade_date").distinct()
    files = bars.join(F.broadcast(days), "trade_date", "left_semi").select(
        "symbol", "trade_date", F.col("close").alias("file_close"))
    both = files.join(ticks, ["symbol", "trade_date"], "full")
    f, t = F.col("file_close"), F.col("tick_close")
    differ = ((f.isNull() != t.isNull())
              | (f.isNotNull() & t.isNotNull()
                 & F.when(t == 0, f != 0).otherwise(F.abs(f - t) / F.abs(t) > rel_tol)))
    return both.filter(differ).select("symbol", "trade_date", "file_close", "tick_close", (f - t).alias("diff"))


def daily_vs_tick_close_compare(spark: SparkSession, root: str) -> DataFrame:
    return close_differences(load_bars(spark, root), clean_trades(spark, root))


def sampling_steps(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Minimum, median (lower middle) and maximum gap between observations per symbol and source."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    daily = bars.select("symbol", F.datediff("trade_date", F.lag("trade_date").over(w)).cast("long").alias("gap"))
    stamps = trades.select("symbol", F.unix_micros("trade_ts").alias("_us")).distinct()
    prev = previous_in_group(stamps, ["symbol"], ["_us"], ["_us"], "_p")
    ticks = prev.select("symbol", (F.col("_us") - F.col("_p_us")).alias("gap"))
    parts = []
    for source, gaps, counts, skew in (("daily", daily, bars.groupBy("symbol").count(), False),
                                       ("ticks", ticks, stamps.groupBy("symbol").count(), True)):
        stats = gaps.groupBy("symbol").agg(F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))
        med = group_quantiles(gaps, ["symbol"], "gap", (0.5,), ("lower",), skew_safe=skew)
        parts.append(counts.withColumnRenamed("count", "observations").join(stats, "symbol", "left")
                     .join(med.select("symbol", F.col("lower_0").alias("median_gap")), "symbol", "left")
                     .select(F.lit(source).alias("source"), "symbol", "observations", "min_gap",
                             F.col("median_gap").cast("long").alias("median_gap"), "max_gap",
                             (F.col("min_gap") == F.col("max_gap")).alias("regular")))
    return parts[0].unionByName(parts[1])


def sampling_step_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return sampling_steps(load_bars(spark, root), clean_trades(spark, root))


# ---------------------------------------------------------------- exchange session

def local_session(trades: DataFrame, listings: DataFrame, holidays: DataFrame,
                  zone: str = SESSION_ZONE, open_at: str = "09:30", close_at: str = "16:00",
                  default_exchange: str = "EXA") -> DataFrame:
    """Trades in the regular session of their listing's exchange, with local wall-clock time.

    The session is ``[open_at, close_at)`` local time, ending at the early
    close on early-close days, on weekdays the exchange is not closed. The
    holiday table holds one row per exchange and day, so it joins by
    broadcast when small.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("trade_ts").cast("timestamp_ntz"))
    t = (trades.withColumn("local_ts", local).withColumn("_ld", F.to_date("local_ts"))
         .join(listings.select("symbol", "exchange"), "symbol", "left")
         .withColumn("exchange", F.coalesce("exchange", F.lit(default_exchange))))
    cal = holidays.select("exchange", F.col("holiday_date").alias("_ld"), "session",
                          F.coalesce("early_close_local", F.lit("13:00")).alias("_early"))
    closed = cal.filter(F.col("session") == "closed").select("exchange", "_ld")
    early = cal.filter(F.col("session") == "early_close").select("exchange", "_ld", "_early").dropDuplicates(
        ["exchange", "_ld"])
    t = t.join(closed, ["exchange", "_ld"], "left_anti").join(early, ["exchange", "_ld"], "left")
    tod = F.date_format("local_ts", "HH:mm:ss.SSSSSS")
    end = F.concat(F.coalesce(F.col("_early"), F.lit(close_at)), F.lit(":00"))
    keep = (F.weekday("_ld") < 5) & (tod >= F.lit(f"{open_at}:00")) & (tod < end)
    return t.filter(keep).drop("_ld", "_early", "exchange")


def regular_session_filter(spark: SparkSession, root: str) -> DataFrame:
    return local_session(clean_trades(spark, root), read_table(spark, root, "listings"),
                         read_table(spark, root, "market_holidays")).select(
        "trade_id", "symbol", "local_ts", "price", "size")


REGULAR_SESSION_FILTER_SQL = f"""WITH t AS ({TRADE_CORRECTIONS_MERGE_SQL}),
l AS (SELECT t.*, timezone('America/New_York', t.trade_ts) AS local_ts, coalesce(li.exchange, 'EXA') AS exchange
      FROM t LEFT JOIN listings li USING (symbol))
SELECT trade_id, symbol, local_ts, price, size FROM l
WHERE isodow(CAST(local_ts AS DATE)) <= 5
  AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.exchange = l.exchange
                  AND h.holiday_date = CAST(local_ts AS DATE) AND h.session = 'closed')
  AND strftime(local_ts, '%H:%M:%S.%f') >= '09:30:00'
  AND strftime(local_ts, '%H:%M:%S.%f') < coalesce((SELECT any_value(coalesce(early_close_local, '13:00')) FROM market_holidays h
      WHERE h.exchange = l.exchange AND h.holiday_date = CAST(local_ts AS DATE) AND h.session = 'early_close'), '16:00') || ':00'"""


def liquidity_report(session_trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol and local day: trades, volume, VWAP, quoted and effective spread, buy share."""
    ok = session_trades.filter(F.col("price").isNotNull() & (F.col("size") > 0))
    q = quote_asof(ok.select("trade_id", "symbol", "trade_ts", "price", "size"), quotes)
    rows = ok.select("trade_id", "local_ts").join(q, "trade_id")
    bid, ask, p, s = F.col("bid"), F.col("ask"), F.col("price"), F.col("size")
    valid = (bid > 0) & ask.isNotNull() & (bid <= ask)
    mid = (bid + ask) / 2
    agg = rows.groupBy("symbol", F.to_date("local_ts").alias("local_date")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum(s).cast("long").alias("volume"),
        (F.sum(p * s) / F.sum(s)).alias("vwap"),
        F.avg(F.when(valid, (ask - bid) / mid * 10000)).alias("quoted_bps"),
        F.avg(F.when(valid, 2 * F.abs(p - mid) / mid * 10000)).alias("effective_bps"),
        (F.sum(F.when(F.col("side") == "buy", s).otherwise(0)) / F.sum(s)).alias("buy_share"))
    return agg


def tick_liquidity_report(spark: SparkSession, root: str) -> DataFrame:
    session = local_session(clean_trades(spark, root), read_table(spark, root, "listings"),
                            read_table(spark, root, "market_holidays"))
    return liquidity_report(session, _quotes(spark, root))
