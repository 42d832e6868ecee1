"""Parquet tables of a data folder, each read as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The landed end-of-day lines: every field is text as read, plus delivery metadata.
PRICE_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PRICE_CSV_FIELDS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed price lines, read with the declared all-text schema."""
    return spark.read.schema(PRICE_LINE_SCHEMA).parquet(f"{root.rstrip('/')}/price_lines.parquet")


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily CSV files as all-text lines with file name, line number and landing time.

    Header lines are kept, as they recur among the data when files are
    concatenated; validation drops them explicitly. ``line_no`` counts from 1
    per file (the header is line 1) and ``landed_at`` is the file's
    modification time. Compressed files (gzip, bzip2) are read by suffix.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_CSV_FIELDS])
    raw = (spark.read.schema(schema).option("header", False).option("encoding", "UTF-8")
           .csv(path)
           .select("*", F.col("_metadata.file_name").alias("source_file"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_byte")))
    w = Window.partitionBy("source_file", "landed_at").orderBy("_byte")
    out = raw.withColumn("line_no", F.row_number().over(w).cast("long")).drop("_byte")
    return out.select(*[f.name for f in PRICE_LINE_SCHEMA.fields])
