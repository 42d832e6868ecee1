"""Listings, sectors and exchange calendars, and the joins of bars to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.calendar import nth_weekday, observed, with_western_easter
from tickforge.plans.bars import BARS_SQL, load_bars
from tickforge.sources.tables import read_table

# Sector categories in code order 0-10; anything else is 'Unknown' with code 11.
SECTOR_CATEGORIES = ("Technology", "Health Care", "Finance", "Consumer Services", "Capital Goods",
                     "Energy", "Basic Industries", "Public Utilities", "Transportation",
                     "Consumer Durables", "Miscellaneous")
UNKNOWN_SECTOR = "Unknown"
# Security types and exchanges that get indicator columns, in output order.
SECURITY_TYPES = ("common", "etf", "adr", "warrant", "unit", "preferred", "right")
EXCHANGES = ("EXA", "EXB", "EXC")
# Trailing legal forms removed from normalised company names.
LEGAL_SUFFIXES = (" inc.", " inc", " corp.", " ltd.", " plc", " n.v.", " s.a.", " co.")
DEFAULT_EXCHANGE = "EXA"
CALENDAR_START, CALENDAR_END = "2019-07-01", "2020-07-31"


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_holidays")


# ---------------------------------------------------------------- listing attributes

def sector_norm(sector: Column) -> Column:
    """The sector category, matched after trimming and ignoring case, or 'Unknown'."""
    key = F.lower(F.trim(sector))
    out = F.lit(UNKNOWN_SECTOR)
    for name in reversed(SECTOR_CATEGORIES):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def sector_code(norm: Column) -> Column:
    out = F.lit(len(SECTOR_CATEGORIES))
    for code, name in reversed(list(enumerate(SECTOR_CATEGORIES))):
        out = F.when(norm == name, F.lit(code)).otherwise(out)
    return out.cast("int")


def recode_sectors(listings: DataFrame) -> DataFrame:
    norm = sector_norm(F.col("sector"))
    return listings.select("symbol", norm.alias("sector_norm"), sector_code(norm).alias("sector_code"))


def sector_recode(spark: SparkSession, root: str) -> DataFrame:
    return recode_sectors(_listings(spark, root))


def _sector_sql() -> str:
    cases = " ".join(f"WHEN lower(trim(sector)) = '{n.lower()}' THEN '{n}'" for n in SECTOR_CATEGORIES)
    codes = " ".join(f"WHEN sector_norm = '{n}' THEN {i}" for i, n in enumerate(SECTOR_CATEGORIES))
    return f"""sectors AS (
  SELECT symbol, sector_norm, CAST(CASE {codes} ELSE {len(SECTOR_CATEGORIES)} END AS INTEGER) AS sector_code
  FROM (SELECT symbol, CASE {cases} ELSE '{UNKNOWN_SECTOR}' END AS sector_norm FROM listings)
)"""


# Listing sectors mapped to the fixed category list (DuckDB CTE ``sectors``).
SECTORS_SQL = _sector_sql()
SECTOR_RECODE_SQL = f"WITH {SECTORS_SQL} SELECT * FROM sectors"


def type_dummies(listings: DataFrame) -> DataFrame:
    cols = [F.when(F.col("security_type") == v, 1).otherwise(0).alias(f"is_{v}") for v in SECURITY_TYPES]
    cols += [F.when(F.col("exchange") == v, 1).otherwise(0).alias(f"ex_{v}") for v in EXCHANGES]
    return listings.select("symbol", *cols)


def security_type_dummies(spark: SparkSession, root: str) -> DataFrame:
    return type_dummies(_listings(spark, root))


SECURITY_TYPE_DUMMIES_SQL = "SELECT symbol, " + ", ".join(
    [f"CAST(security_type = '{v}' AS INTEGER) AS is_{v}" for v in SECURITY_TYPES]
    + [f"CAST(exchange = '{v}' AS INTEGER) AS ex_{v}" for v in EXCHANGES]) + " FROM listings"


def normalise_names(listings: DataFrame) -> DataFrame:
    """Names for matching: spaces collapsed, trimmed, lower-cased and one legal suffix removed."""
    collapsed = F.lower(F.trim(F.regexp_replace(F.col("company_name"), r"\s+", " ")))
    pattern = "(" + "|".join(s.replace(".", r"\.") for s in LEGAL_SUFFIXES) + ")$"
    norm = F.regexp_replace(collapsed, pattern, "")
    return listings.select("symbol", norm.alias("name_norm"),
                           F.length(F.trim(F.col("company_name"))).cast("int").alias("name_len"),
                           F.substring_index(norm, " ", 1).alias("first_word"),
                           (~F.col("company_name").rlike("[^\\x00-\\x7F]")).alias("is_ascii"))


def company_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalise_names(_listings(spark, root))


PROFILE_SCHEMA = T.StructType([
    T.StructField("employees", T.LongType()), T.StructField("founded", T.IntegerType()),
    T.StructField("hq", T.StructType([T.StructField("country", T.StringType()),
                                      T.StructField("city", T.StringType())])),
    T.StructField("fiscal_year_end", T.StringType()),
    T.StructField("officers", T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                                        T.StructField("since", T.IntegerType())]))),
    T.StructField("_corrupt", T.StringType()),
])


def flatten_profiles(listings: DataFrame) -> DataFrame:
    """Profile JSON as columns, one row per officer; null or invalid text gives ``valid`` false."""
    parsed = F.from_json(F.col("profile"), PROFILE_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    df = listings.select("symbol", parsed.alias("p"))
    valid = F.col("p").isNotNull() & F.col("p._corrupt").isNull()
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))

    def field(c):
        return F.when(F.col("valid"), c)

    base = df.select("symbol", "valid", field(F.col("p.employees")).alias("employees"),
                     field(F.col("p.founded")).alias("founded"), field(F.col("p.hq.country")).alias("hq_country"),
                     field(F.col("p.hq.city")).alias("hq_city"),
                     field(F.col("p.fiscal_year_end")).alias("fiscal_year_end"),
                     field(F.col("p.officers")).alias("_officers"))
    out = base.select("*", F.posexplode_outer("_officers").alias("officer_no", "_o"))
    return out.select("symbol", F.col("officer_no").cast("int").alias("officer_no"), "valid", "employees",
                      "founded", "hq_country", "hq_city", "fiscal_year_end",
                      F.col("_o.role").alias("officer_role"), F.col("_o.since").alias("officer_since"))


def listing_profile_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_profiles(_listings(spark, root))


# ---------------------------------------------------------------- bars against listings

def attach_listings(bars: DataFrame, listings: DataFrame) -> DataFrame:
    return bars.join(listings.select("symbol", "exchange", "security_type", "sector"), "symbol", "left").select(
        "symbol", "trade_date", "close", "volume", "exchange", "security_type", "sector")


def bars_listing_join(spark: SparkSession, root: str) -> DataFrame:
    return attach_listings(load_bars(spark, root), _listings(spark, root))


BARS_LISTING_JOIN_SQL = f"""WITH {BARS_SQL}
SELECT b.symbol, b.trade_date, b.close, b.volume, l.exchange, l.security_type, l.sector
FROM bars b LEFT JOIN listings l USING (symbol)"""


def coverage_gaps(bars: DataFrame, ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Traded tickers without a listing and listed tickers never seen in bars or trades."""
    in_bars = bars.select("symbol").distinct().withColumn("in_bars", F.lit(True))
    in_trades = ticks.select("symbol").distinct().withColumn("in_trades", F.lit(True))
    seen = in_bars.join(in_trades, "symbol", "full").na.fill(False, ["in_bars", "in_trades"])
    listed = listings.select("symbol")
    unlisted = seen.join(listed, "symbol", "left_anti").select(
        "symbol", F.lit("unlisted").alias("kind"), "in_bars", "in_trades")
    silent = listed.join(seen, "symbol", "left_anti").select(
        "symbol", F.lit("silent").alias("kind"), F.lit(False).alias("in_bars"), F.lit(False).alias("in_trades"))
    return unlisted.unionByName(silent)


def unlisted_and_silent_symbols(spark: SparkSession, root: str) -> DataFrame:
    return coverage_gaps(load_bars(spark, root), read_table(spark, root, "trade_ticks"), _listings(spark, root))


UNLISTED_AND_SILENT_SYMBOLS_SQL = f"""WITH {BARS_SQL},
sb AS (SELECT DISTINCT symbol FROM bars), st AS (SELECT DISTINCT symbol FROM trade_ticks),
seen AS (SELECT coalesce(sb.symbol, st.symbol) AS symbol, sb.symbol IS NOT NULL AS in_bars,
                st.symbol IS NOT NULL AS in_trades FROM sb FULL JOIN st USING (symbol))
SELECT symbol, 'unlisted' AS kind, in_bars, in_trades FROM seen WHERE symbol NOT IN (SELECT symbol FROM listings)
UNION ALL
SELECT symbol, 'silent', false, false FROM listings WHERE symbol NOT IN (SELECT symbol FROM seen)"""


def outside_listing_life(bars: DataFrame, listings: DataFrame) -> DataFrame:
    life = listings.select("symbol", "listed_on", "delisted_on")
    d = F.col("trade_date")
    reason = (F.when(d < F.col("listed_on"), "before")
              .when(F.col("delisted_on").isNotNull() & (d >= F.col("delisted_on")), "after"))
    return (bars.join(life, "symbol").withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("symbol", "trade_date", "listed_on", "delisted_on", "reason"))


def bars_outside_listing_life(spark: SparkSession, root: str) -> DataFrame:
    return outside_listing_life(load_bars(spark, root), _listings(spark, root))


BARS_OUTSIDE_LISTING_LIFE_SQL = f"""WITH {BARS_SQL}
SELECT * FROM (SELECT b.symbol, b.trade_date, l.listed_on, l.delisted_on,
  CASE WHEN b.trade_date < l.listed_on THEN 'before'
       WHEN l.delisted_on IS NOT NULL AND b.trade_date >= l.delisted_on THEN 'after' END AS reason
  FROM bars b JOIN listings l USING (symbol)) WHERE reason IS NOT NULL"""

DEFAULT_SCREEN = ("close BETWEEN 5 AND 500 AND dollar_volume > 1000000 "
                  "AND security_type IN ('common', 'adr')")


#: Names that Spark's parser gives to comparisons.
COMPARISONS = ("EqualTo", "LessThan", "LessThanOrEqual", "GreaterThan", "GreaterThanOrEqual", "In")


def two_valued(spark: SparkSession, condition: str) -> Column:
    """An SQL condition in which nothing is null: a comparison with a null is false, and ``!=`` and ``NOT IN`` true.

    Spark's parser turns ``a != b`` into ``NOT (a = b)``. So it is enough that
    every comparison, and whatever else AND, OR and NOT connect, is false
    instead of null. This holds for any condition, also inside functions.
    """
    parse = spark._jsparkSession.sessionState().sqlParser().parseExpression

    def children(node) -> list:
        held = node.children()
        return [held.apply(i) for i in range(held.size())]

    def sequence(items: list):
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asScala(items).toSeq()

    def known(node):
        return spark._jvm.org.apache.spark.sql.catalyst.expressions.Coalesce(sequence([node, parse("false")]))

    def rewrite(node):
        inner, name = [rewrite(child) for child in children(node)], node.getClass().getSimpleName()
        if name in ("And", "Or", "Not"):
            inner = [known(child) for child in inner]
        node = node.withNewChildren(sequence(inner)) if inner else node
        return known(node) if name in COMPARISONS else node

    return F.expr(known(rewrite(parse(condition))).sql())


def screen(bars: DataFrame, listings: DataFrame, condition: str = DEFAULT_SCREEN,
           computed: dict[str, str] | None = None,
           columns: tuple[str, ...] = ("symbol", "close", "volume", "dollar_volume", "security_type")) -> DataFrame:
    """Latest-day bars with listing attributes that satisfy a Spark SQL condition.

    ``computed`` adds named SQL expressions first (``dollar_volume`` by
    default). Comparisons with a null are false, except ``!=``, which is true
    (see :func:`two_valued`).
    """
    latest = bars.agg(F.max("trade_date").alias("trade_date"))
    today = bars.join(F.broadcast(latest), "trade_date", "left_semi")
    rows = today.join(listings.select("symbol", "security_type", "exchange", "sector", "industry", "lot_size"),
                      "symbol", "left")
    for name, expr in (computed or {"dollar_volume": "close * volume"}).items():
        rows = rows.withColumn(name, F.expr(expr))
    return rows.filter(two_valued(bars.sparkSession, condition)).select(*columns)


def stock_screen_expression(spark: SparkSession, root: str) -> DataFrame:
    return screen(load_bars(spark, root), _listings(spark, root))


EXCLUSIONS = "sector != 'Technology' AND industry != 'Blank Checks' AND NOT (close < 5)"


def stock_screen_null_semantics(spark: SparkSession, root: str, condition: str = EXCLUSIONS) -> DataFrame:
    """Latest bars left by an exclusion screen, which tickers with missing values pass."""
    return screen(load_bars(spark, root), _listings(spark, root), condition, columns=("symbol", "close", "sector", "industry"))


STOCK_SCREEN_NULL_SEMANTICS_SQL = f"""WITH {BARS_SQL}
SELECT b.symbol, b.close, l.sector, l.industry FROM bars b LEFT JOIN listings l USING (symbol)
WHERE b.trade_date = (SELECT max(trade_date) FROM bars) AND l.sector IS DISTINCT FROM 'Technology'
  AND l.industry IS DISTINCT FROM 'Blank Checks' AND NOT coalesce(b.close < 5, false)"""


STOCK_SCREEN_EXPRESSION_SQL = f"""WITH {BARS_SQL}
SELECT b.symbol, b.close, b.volume, b.close * b.volume AS dollar_volume, l.security_type
FROM bars b LEFT JOIN listings l USING (symbol)
WHERE b.trade_date = (SELECT max(trade_date) FROM bars)
  AND b.close BETWEEN 5 AND 500 AND b.close * b.volume > 1000000 AND l.security_type IN ('common', 'adr')"""


# ---------------------------------------------------------------- calendars

def trading_days(holidays: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Weekdays in ``[start, end]`` not closed, per exchange, with early-close flags and day numbers."""
    exchanges = holidays.select("exchange").distinct()
    days = exchanges.select("exchange", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                            .alias("cal_date")).filter(F.weekday("cal_date") < 5)
    closed = holidays.filter(F.col("session") == "closed").select("exchange", F.col("holiday_date").alias("cal_date"))
    early = (holidays.filter(F.col("session") == "early_close")
             .select("exchange", F.col("holiday_date").alias("cal_date"), F.lit(True).alias("early_close"))
             .distinct())
    open_days = days.join(closed, ["exchange", "cal_date"], "left_anti").join(early, ["exchange", "cal_date"], "left")
    w = Window.partitionBy("exchange").orderBy("cal_date")
    return open_days.select("exchange", "cal_date", F.coalesce("early_close", F.lit(False)).alias("early_close"),
                            F.row_number().over(w).cast("int").alias("day_no"))


def trading_calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    return trading_days(_holidays(spark, root))


TRADING_DAYS_SQL = f"""days AS (
  SELECT exchange, cal_date, coalesce(early, false) AS early_close,
         CAST(row_number() OVER (PARTITION BY exchange ORDER BY cal_date) AS INTEGER) AS day_no
  FROM (SELECT e.exchange, CAST(d AS DATE) AS cal_date,
          EXISTS (SELECT 1 FROM market_holidays h WHERE h.exchange = e.exchange AND h.holiday_date = CAST(d AS DATE)
                  AND h.session = 'early_close') AS early
        FROM (SELECT DISTINCT exchange FROM market_holidays) e,
             generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY) g(d)
        WHERE isodow(CAST(d AS DATE)) <= 5
          AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.exchange = e.exchange
                          AND h.holiday_date = CAST(d AS DATE) AND h.session = 'closed'))
)"""
TRADING_CALENDAR_SPINE_SQL = f"WITH {TRADING_DAYS_SQL} SELECT * FROM days"

# Exchange holiday rules: (rule text, month, weekday Monday=0 or None for a fixed day, n-th or -1 for last, day).
HOLIDAY_RULES = (
    ("1 January", 1, None, None, 1),
    ("third Monday of January", 1, 0, 3, None),
    ("third Monday of February", 2, 0, 3, None),
    ("Good Friday", None, None, None, None),
    ("last Monday of May", 5, 0, -1, None),
    ("4 July", 7, None, None, 4),
    ("first Monday of September", 9, 0, 1, None),
    ("fourth Thursday of November", 11, 3, 4, None),
    ("25 December", 12, None, None, 25),
)


def rule_holidays(years: DataFrame) -> DataFrame:
    """Observed dates of the holiday rules for each ``year`` row."""
    years = with_western_easter(years.withColumn("year", F.col("year").cast("int")), "year", "_easter")
    y = F.col("year")
    rows = []
    for name, month, weekday, n, day in HOLIDAY_RULES:
        if name == "Good Friday":
            date = F.date_sub(F.col("_easter"), 2)
        elif weekday is None:
            date = F.make_date(y, F.lit(month), F.lit(day))
        else:
            date = nth_weekday(y, month, weekday, n)
        rows.append(F.struct(F.lit(name).alias("rule"), observed(date).alias("rule_date")))
    out = years.select(y.alias("year"), F.inline(F.array(*rows)))
    return out.filter(F.year("rule_date") == F.col("year")).select("rule_date", "rule")


def holiday_check(holidays: DataFrame, first_year: int = 2019, last_year: int = 2021,
                  exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Rule dates flagged when the table closes that day, plus table closures no rule explains."""
    spark = holidays.sparkSession
    years = spark.range(first_year, last_year + 1).withColumnRenamed("id", "year")
    rules = rule_holidays(years)
    closed = (holidays.filter((F.col("exchange") == exchange) & (F.col("session") == "closed"))
              .select(F.col("holiday_date").alias("rule_date")).distinct().withColumn("_t", F.lit(True)))
    both = rules.join(closed, "rule_date", "full")
    return both.select("rule_date", "rule", F.coalesce("_t", F.lit(False)).alias("in_table"))


def holiday_rule_calendar(spark: SparkSession, root: str) -> DataFrame:
    return holiday_check(_holidays(spark, root))


def month_ends(days: DataFrame, bars: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Last trading day of each month, the next trading day and the bar count on the month end."""
    ex = days.filter(F.col("exchange") == exchange)
    ends = ex.groupBy(F.trunc("cal_date", "month").alias("month")).agg(F.max("cal_date").alias("month_end"))
    nxt = ex.groupBy(F.trunc("cal_date", "month").alias("_m")).agg(F.min("cal_date").alias("next_day"))
    nxt = nxt.withColumn("month", F.add_months("_m", -1)).drop("_m")
    counts = bars.groupBy(F.col("trade_date").alias("month_end")).agg(F.count(F.lit(1)).alias("bar_count"))
    return (ends.join(nxt, "month", "left").join(counts, "month_end", "left")
            .select("month", "month_end", "next_day", F.coalesce("bar_count", F.lit(0)).alias("bar_count")))


def month_end_rebalance_dates(spark: SparkSession, root: str) -> DataFrame:
    return month_ends(trading_days(_holidays(spark, root)), load_bars(spark, root))


MONTH_END_REBALANCE_DATES_SQL = f"""WITH {BARS_SQL}, {TRADING_DAYS_SQL},
ex AS (SELECT * FROM days WHERE exchange = 'EXA'),
e AS (SELECT date_trunc('month', cal_date)::DATE AS month, max(cal_date) AS month_end FROM ex GROUP BY 1)
SELECT month, month_end, (SELECT min(cal_date) FROM ex WHERE cal_date > e.month_end) AS next_day,
       (SELECT count(*) FROM bars WHERE trade_date = e.month_end) AS bar_count
FROM e"""


def listing_day_grid(listings: DataFrame, days: DataFrame, bars: DataFrame,
                     exchange: str = DEFAULT_EXCHANGE, start: str = CALENDAR_START,
                     end: str = CALENDAR_END) -> DataFrame:
    """Every (listed ticker, trading day) inside the listing's life, flagged when a bar exists.

    Each listing expands only to the days of its own life within the range,
    then an equi-join keeps the trading days.
    """
    lo = F.greatest(F.col("listed_on"), F.to_date(F.lit(start)))
    hi = F.least(F.coalesce(F.date_sub(F.col("delisted_on"), 1), F.to_date(F.lit(end))), F.to_date(F.lit(end)))
    life = (listings.filter(lo <= hi)
            .select("symbol", F.explode(F.sequence(lo, hi)).alias("cal_date")))
    ex = days.filter(F.col("exchange") == exchange).select("cal_date")
    have = bars.select("symbol", F.col("trade_date").alias("cal_date"), F.lit(True).alias("has_bar"))
    return (life.join(ex, "cal_date").join(have, ["symbol", "cal_date"], "left")
            .select("symbol", "cal_date", F.coalesce("has_bar", F.lit(False)).alias("has_bar")))


def symbol_day_grid(spark: SparkSession, root: str) -> DataFrame:
    return listing_day_grid(_listings(spark, root), trading_days(_holidays(spark, root)), load_bars(spark, root))


SYMBOL_DAY_GRID_SQL = f"""WITH {BARS_SQL}, {TRADING_DAYS_SQL}
SELECT l.symbol, d.cal_date, EXISTS (SELECT 1 FROM bars b WHERE b.symbol = l.symbol AND b.trade_date = d.cal_date) AS has_bar
FROM listings l JOIN days d ON d.exchange = 'EXA' AND d.cal_date >= l.listed_on
  AND (l.delisted_on IS NULL OR d.cal_date < l.delisted_on)"""


def gap_fill(bars: DataFrame, listings: DataFrame, days: DataFrame, limit: int = 5) -> DataFrame:
    """Each ticker on its exchange's trading-day grid with forward-filled and interpolated closes."""
    ex = listings.select("symbol", "exchange")
    span = (bars.groupBy("symbol").agg(F.min("trade_date").alias("_a"), F.max("trade_date").alias("_z"))
            .join(ex, "symbol", "left").withColumn("exchange", F.coalesce("exchange", F.lit(DEFAULT_EXCHANGE))))
    cells = span.select("symbol", "exchange", F.explode(F.sequence("_a", "_z")).alias("cal_date"))
    grid = cells.join(days.select("exchange", "cal_date"), ["exchange", "cal_date"])
    have = bars.select("symbol", F.col("trade_date").alias("cal_date"), "close")
    g = grid.join(have, ["symbol", "cal_date"], "left")
    w = Window.partitionBy("symbol").orderBy("cal_date")
    g = g.withColumn("_pos", F.row_number().over(w))
    c = F.col("close")
    pt = F.when(c.isNotNull(), F.struct(F.col("_pos").alias("p"), c.alias("c")))
    before = F.last(pt, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(pt, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    g = (g.withColumn("ffill_close", F.last(c, ignorenulls=True).over(w.rowsBetween(-limit, 0)))
          .withColumn("_b", before).withColumn("_f", after))
    interp = F.when(c.isNull() & F.col("_b").isNotNull() & F.col("_f").isNotNull(),
                    F.col("_b.c") + (F.col("_f.c") - F.col("_b.c")) * (F.col("_pos") - F.col("_b.p"))
                    / (F.col("_f.p") - F.col("_b.p"))).otherwise(c)
    return g.select("symbol", "cal_date", "close", "ffill_close", interp.alias("interp_close"))


def close_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return gap_fill(load_bars(spark, root), _listings(spark, root), trading_days(_holidays(spark, root)))


CLOSE_GAP_FILL_SQL = f"""WITH {BARS_SQL}, {TRADING_DAYS_SQL},
sp AS (SELECT b.symbol, coalesce(any_value(l.exchange), 'EXA') AS exchange, min(b.trade_date) AS a, max(b.trade_date) AS z
       FROM bars b LEFT JOIN listings l USING (symbol) GROUP BY b.symbol),
g AS (SELECT sp.symbol, d.cal_date, b.close,
             row_number() OVER (PARTITION BY sp.symbol ORDER BY d.cal_date) AS pos
      FROM sp JOIN days d ON d.exchange = sp.exchange AND d.cal_date BETWEEN sp.a AND sp.z
      LEFT JOIN bars b ON b.symbol = sp.symbol AND b.trade_date = d.cal_date),
h AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ffill_close,
        last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
        last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c0,
        first_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1,
        first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS c1
      FROM g)
SELECT symbol, cal_date, close, ffill_close,
  CASE WHEN close IS NULL AND p0 IS NOT NULL AND p1 IS NOT NULL THEN c0 + (c1 - c0) * (pos - p0) / (p1 - p0) ELSE close END AS interp_close
FROM h"""


def ordered_pair_merge(bars: DataFrame, left: str, right: str) -> DataFrame:
    """Two tickers' closes on the union of their dates, each carried forward from its last close."""
    two = bars.filter(F.col("symbol").isin(left, right))
    dates = two.select("trade_date").distinct()
    sides = dates.select("trade_date", F.explode(F.array(F.lit(left), F.lit(right))).alias("symbol"))
    g = sides.join(two.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], "left")
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_c", F.last("close", ignorenulls=True).over(w))
    return (g.groupBy("trade_date")
            .agg(F.max(F.when(F.col("symbol") == left, F.col("_c"))).alias("left_close"),
                 F.max(F.when(F.col("symbol") == right, F.col("_c"))).alias("right_close")))


def default_pair(bars: DataFrame, left: str = "XQZ", min_bars: int = 100) -> str | None:
    row = (bars.filter(F.col("symbol") != left).groupBy("symbol").count()
           .filter(F.col("count") >= min_bars).agg(F.min("symbol")).first())
    return row[0] if row else None


def pair_close_ordered_merge(spark: SparkSession, root: str) -> DataFrame:
    bars = load_bars(spark, root)
    return ordered_pair_merge(bars, "XQZ", default_pair(bars))


PAIR_CLOSE_ORDERED_MERGE_SQL = f"""WITH {BARS_SQL},
r AS (SELECT min(symbol) AS s FROM (SELECT symbol FROM bars WHERE symbol <> 'XQZ' GROUP BY symbol HAVING count(*) >= 100)),
d AS (SELECT DISTINCT trade_date FROM bars WHERE symbol = 'XQZ' OR symbol = (SELECT s FROM r))
SELECT d.trade_date,
  (SELECT arg_max(close, trade_date) FROM bars b WHERE b.symbol = 'XQZ' AND b.trade_date <= d.trade_date AND close IS NOT NULL) AS left_close,
  (SELECT arg_max(close, trade_date) FROM bars b WHERE b.symbol = (SELECT s FROM r) AND b.trade_date <= d.trade_date AND close IS NOT NULL) AS right_close
FROM d"""


def encode_categories(listings: DataFrame) -> DataFrame:
    """Ordinal codes and one-hot vectors in sorted order, and a multi-label tag indicator set.

    The vocabularies (distinct exchanges, sectors and normalised tags) are
    small and gathered once; each row is then encoded by column expressions.
    """
    norm = sector_norm(F.col("sector"))
    exchanges = sorted(r[0] for r in listings.select("exchange").distinct().collect() if r[0] is not None)
    sectors = sorted(r[0] for r in listings.select(norm.alias("s")).distinct().collect())
    tag = F.lower(F.trim(F.col("t")))
    tags = sorted(r[0] for r in listings.select(F.explode("tags").alias("t")).select(tag.alias("t"))
                  .distinct().collect() if r[0] is not None)
    ex_map = F.create_map(*[x for i, e in enumerate(exchanges) for x in (F.lit(e), F.lit(i))])
    se_map = F.create_map(*[x for i, s in enumerate(sectors) for x in (F.lit(s), F.lit(i))])
    code = ex_map[F.col("exchange")]
    onehot = F.array(*[F.when(code == i, 1.0).otherwise(0.0) for i in range(len(exchanges))])
    own = F.array_distinct(F.transform("tags", lambda t: F.lower(F.trim(t))))
    tag_set = F.transform(F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>"),
                          lambda t: F.when(F.array_contains(own, t), 1).otherwise(0))
    return listings.select("symbol", code.cast("int").alias("exchange_code"),
                           se_map[norm].cast("int").alias("sector_code"),
                           onehot.alias("exchange_onehot"), tag_set.alias("tag_set"))


def categorical_encoding(spark: SparkSession, root: str) -> DataFrame:
    return encode_categories(_listings(spark, root))
