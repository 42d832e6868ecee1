"""Daily bars from landed end-of-day lines.

Landed files repeat their header line, carry junk fields, late corrections and
whole re-deliveries. Validation parses every line once; accepted lines are
consolidated to one bar per ticker and day (the latest delivery wins), and
rejected lines go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.parsing import DATE_PATTERN, INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN
from tickforge.session import table_path
from tickforge.sources.tables import read_price_lines

PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "source_file"]


def is_header(symbol: Column) -> Column:
    return symbol.eqNullSafe(F.lit("Symbol"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line; ``reason`` is null for accepted lines.

    Header lines are dropped. Reasons, first match wins: ``symbol`` (empty
    after trimming), ``date`` (not ``yyyy-MM-dd``), ``number`` (a price or
    volume that is neither a missing token nor a number; volume must be an
    integer). Ticker text is kept as is after trimming, so ``NA`` is a ticker.
    Each field is cleaned once (trim, thousands separators removed) before the
    checks and the cast, and each check runs once per line.
    """
    fields = [*PRICE_FIELDS, "volume"]
    staged = lines.filter(~is_header(F.col("symbol"))).select(
        "source_file", "line_no", "landed_at", F.col("symbol").alias("raw_symbol"),
        F.col("trade_date").alias("raw_trade_date"), F.trim(F.col("symbol")).alias("symbol"),
        F.trim(F.col("trade_date")).alias("_date"),
        *[F.translate(F.trim(F.col(f)), ",", "").alias(f"_t_{f}") for f in fields])
    checked = staged.select(
        "*", F.when(F.col("_date").rlike(DATE_PATTERN),
                    F.try_to_timestamp(F.col("_date"), F.lit("yyyy-MM-dd")).cast("date")).alias("trade_date"),
        *[(F.col(f"_t_{f}").isNull() | F.lower(F.col(f"_t_{f}")).isin(*MISSING_TOKENS)).alias(f"_miss_{f}")
          for f in fields],
        *[F.col(f"_t_{f}").rlike(INTEGER_PATTERN if f == "volume" else NUMBER_PATTERN).alias(f"_num_{f}")
          for f in fields])
    bad_number = None
    for f in fields:
        bad = ~F.col(f"_miss_{f}") & ~F.col(f"_num_{f}")
        bad_number = bad if bad_number is None else bad_number | bad
    sym = F.col("symbol")
    reason = (F.when(sym.isNull() | (sym == ""), F.lit("symbol"))
              .when(F.col("trade_date").isNull(), F.lit("date"))
              .when(bad_number, F.lit("number")))
    values = [F.when(~F.col(f"_miss_{f}") & F.col(f"_num_{f}"),
                     F.col(f"_t_{f}").try_cast("long" if f == "volume" else "double")).alias(f) for f in fields]
    row = F.struct(*[F.col(c) for c in ("source_file", "line_no", "landed_at", "raw_symbol", "raw_trade_date",
                                        "symbol", "trade_date")], *values, reason.alias("reason"))
    # One generated row per line: a later filter on ``reason`` then reads the computed
    # columns instead of being pushed down and re-evaluating every check.
    return checked.select(F.inline(F.array(row)))


def accepted_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason", "raw_symbol", "raw_trade_date")


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected line deliveries with their raw symbol and date text and the reason."""
    return (validated.filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "landed_at",
                    F.col("raw_symbol").alias("symbol"), F.col("raw_trade_date").alias("trade_date"),
                    "reason"))


def delivery_order() -> Column:
    """Later landing wins, then the higher line number, then the file name."""
    return F.struct(F.col("landed_at"), F.col("line_no"), F.col("source_file"))


def consolidate(accepted: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the accepted line of the latest delivery.

    A grouped ``max_by`` combines partially on the map side, so a ticker-day
    delivered many times never gathers its copies in one place before the
    shuffle.
    """
    kept = F.struct(*[F.col(c) for c in ["open", "high", "low", "close", "volume", "source_file"]])
    return (accepted.groupBy("symbol", "trade_date")
            .agg(F.max_by(kept, delivery_order()).alias("_bar"))
            .select("symbol", "trade_date", "_bar.*"))


def bars_from_lines(lines: DataFrame) -> DataFrame:
    return consolidate(accepted_lines(validate_lines(lines)))


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated bars of the price lines in a data folder (lazy)."""
    return bars_from_lines(read_price_lines(spark, root))


def write_bars(bars: DataFrame, path: str, rebuild: bool = False, files_per_month: int = 4) -> None:
    """Write bars partitioned by month, each month over several files by ticker.

    Only the months written are replaced; with ``rebuild`` the whole table is.
    """
    (bars.withColumn("trade_month", F.date_format("trade_date", "yyyy-MM"))
     .repartition("trade_month", F.pmod(F.hash("symbol"), F.lit(files_per_month)))
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if rebuild else "dynamic")
     .partitionBy("trade_month").parquet(path))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def run_consolidation(spark: SparkSession, lines: DataFrame, bars_path: str,
                      quarantine_path: str) -> DataFrame:
    """Validate once, write the bars table by month and the quarantine beside it."""
    validated = validate_lines(lines).persist()
    try:
        write_bars(consolidate(accepted_lines(validated)), bars_path, rebuild=True)
        quarantine(validated).write.mode("overwrite").parquet(quarantine_path)
    finally:
        validated.unpersist()
    return read_bars(spark, bars_path)


def eod_file_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate a folder's price lines into the shared bars table and return it."""
    return run_consolidation(spark, read_price_lines(spark, root),
                             table_path(spark, "bars"), table_path(spark, "price_quarantine"))


def price_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected price line delivery with its reason."""
    return quarantine(validate_lines(read_price_lines(spark, root)))


def correction_patch(accepted: DataFrame) -> DataFrame:
    """Field-by-field patch: each field takes its latest non-null value over deliveries.

    Unlike :func:`consolidate`, a later null never erases an earlier value.
    ``revisions`` counts the lines after the first.
    """
    order = delivery_order()
    fields = ["open", "high", "low", "close", "volume"]
    return (accepted.groupBy("symbol", "trade_date")
            .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields],
                 (F.count(F.lit(1)) - 1).cast("int").alias("revisions"))
            .select("symbol", "trade_date", *fields, "revisions"))


def bars_correction_patch(spark: SparkSession, root: str) -> DataFrame:
    return correction_patch(accepted_lines(validate_lines(read_price_lines(spark, root))))


def _sql_missing(field: str) -> str:
    return (f"({field} IS NULL OR lower(regexp_replace(trim({field}), ',', '', 'g')) "
            "IN ('', 'n/a', 'n.a.', 'null', 'nan', '-'))")


def _sql_bad(field: str, integer: bool = False) -> str:
    pattern = "[+-]?[0-9]+" if integer else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (f"(NOT {_sql_missing(field)} AND NOT regexp_full_match("
            f"regexp_replace(trim({field}), ',', '', 'g'), '{pattern}'))")


def _sql_value(field: str, integer: bool = False) -> str:
    target = "BIGINT" if integer else "DOUBLE"
    return (f"CASE WHEN {_sql_missing(field)} THEN NULL ELSE "
            f"TRY_CAST(regexp_replace(trim({field}), ',', '', 'g') AS {target}) END")


_SQL_DATE = ("CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN CAST(try_strptime(trim(trade_date), '%Y-%m-%d') AS DATE) END")
_SQL_BAD_NUMBER = " OR ".join([_sql_bad(f) for f in PRICE_FIELDS] + [_sql_bad("volume", True)])

# Validated price lines (DuckDB), written from the rules of validate_lines.
VALIDATED_LINES_SQL = f"""
validated AS (
  SELECT source_file, line_no, landed_at, symbol AS raw_symbol, trade_date AS raw_trade_date,
         trim(symbol) AS symbol, {_SQL_DATE} AS trade_date,
         {_sql_value('open')} AS open, {_sql_value('high')} AS high, {_sql_value('low')} AS low,
         {_sql_value('close')} AS close, {_sql_value('volume', True)} AS volume,
         CASE WHEN symbol IS NULL OR trim(symbol) = '' THEN 'symbol'
              WHEN ({_SQL_DATE}) IS NULL THEN 'date'
              WHEN {_SQL_BAD_NUMBER} THEN 'number' END AS reason
  FROM price_lines WHERE symbol IS DISTINCT FROM 'Symbol'
)"""

# Consolidated bars (DuckDB): the latest accepted delivery per ticker and day.
BARS_SQL = f"""{VALIDATED_LINES_SQL},
bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY landed_at DESC, line_no DESC, source_file DESC) AS rn
    FROM validated WHERE reason IS NULL) WHERE rn = 1
)"""

EOD_FILE_CONSOLIDATION_SQL = f"WITH {BARS_SQL} SELECT * FROM bars"

PRICE_LINE_QUARANTINE_SQL = f"""WITH {VALIDATED_LINES_SQL}
SELECT source_file, line_no, landed_at, raw_symbol AS symbol, raw_trade_date AS trade_date, reason
FROM validated WHERE reason IS NOT NULL"""

BARS_CORRECTION_PATCH_SQL = f"""WITH {VALIDATED_LINES_SQL},
acc AS (SELECT * FROM validated WHERE reason IS NULL)
SELECT symbol, trade_date,
  arg_max(open, struct_pack(l := landed_at, n := line_no, f := source_file)) FILTER (WHERE open IS NOT NULL) AS open,
  arg_max(high, struct_pack(l := landed_at, n := line_no, f := source_file)) FILTER (WHERE high IS NOT NULL) AS high,
  arg_max(low, struct_pack(l := landed_at, n := line_no, f := source_file)) FILTER (WHERE low IS NOT NULL) AS low,
  arg_max(close, struct_pack(l := landed_at, n := line_no, f := source_file)) FILTER (WHERE close IS NOT NULL) AS close,
  arg_max(volume, struct_pack(l := landed_at, n := line_no, f := source_file)) FILTER (WHERE volume IS NOT NULL) AS volume,
  CAST(count(*) - 1 AS INTEGER) AS revisions
FROM acc GROUP BY symbol, trade_date"""
