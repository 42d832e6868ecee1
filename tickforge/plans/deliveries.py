"""Whether each trading day's price file arrived, and arrived whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.plans.bars import is_header, quarantine, validate_lines
from tickforge.plans.listings import trading_calendar_spine
from tickforge.sources.tables import read_price_lines


def check_deliveries(lines: DataFrame, days: DataFrame) -> DataFrame:
    """One row per trading day and per other day with a file: deliveries, lines, rejected and missing lines, status.

    A file ``eod_yyyyMMdd.csv`` belongs to the day in its name and is delivered
    once per landing time. Line numbers without a line, between the lowest and
    highest of a delivery, are missing.
    """
    stamp = F.regexp_extract("source_file", r"^eod_(\d{8})\.csv$", 1)
    day = F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date")
    known = lines.withColumn("file_date", day).filter(F.col("file_date").isNotNull())
    each = known.groupBy("file_date", "landed_at").agg(
        F.count_if(~is_header(F.col("symbol"))).alias("lines"),
        (F.max("line_no") - F.min("line_no") + 1 - F.countDistinct("line_no")).alias("missing_lines"))
    files = each.groupBy("file_date").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"), F.min("landed_at").alias("first_landed"),
        F.sum("lines").alias("lines"), F.sum("missing_lines").alias("missing_lines"))
    rejected = quarantine(validate_lines(lines)).groupBy(day.alias("file_date")).agg(F.count(F.lit(1)).alias("rejected"))
    table = (days.select(F.col("cal_date").alias("file_date"), F.lit(True).alias("_open"))
             .join(files, "file_date", "full").join(rejected, "file_date", "left"))
    status = (F.when(F.col("deliveries").isNull(), "missing").when(F.col("_open").isNull(), "unexpected")
              .when((F.col("missing_lines") > 0) | (F.col("lines") == 0), "incomplete").otherwise("ok"))
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("deliveries", "lines", "rejected", "missing_lines")}
    return table.select("file_date", counts["deliveries"], "first_landed", counts["lines"], counts["rejected"],
                        counts["missing_lines"], status.alias("status"))


def eod_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """The check for the default exchange's calendar."""
    days = trading_calendar_spine(spark, root).filter(F.col("exchange") == "EXA")
    return check_deliveries(read_price_lines(spark, root), days)
