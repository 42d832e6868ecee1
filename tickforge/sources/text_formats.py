"""Delimited, JSON-lines and fixed-width text sinks and sources for bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_TEXT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
# Fixed-width layout of a bar line: (column, width), right-aligned, blank for null.
FIXED_LAYOUT = (("symbol", 6), ("trade_date", 10), ("open", 16), ("high", 16), ("low", 16),
                ("close", 16), ("volume", 14))


def write_csv(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Comma-separated with a header; nulls become empty fields."""
    w = df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "")
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = BAR_TEXT_SCHEMA) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = BAR_TEXT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_fixed_width(df: DataFrame, path: str, layout=FIXED_LAYOUT) -> None:
    """Right-aligned fixed-width lines; a value wider than its field is an error."""
    texts = [(name, width, F.coalesce(F.col(name).cast("string"), F.lit(""))) for name, width in layout]
    too_wide = df.filter(F.greatest(*[F.length(t) - F.lit(w) for _, w, t in texts]) > 0).limit(1).count()
    if too_wide:
        raise ValueError("a value does not fit its fixed-width field")
    line = F.concat(*[F.lpad(t, w, " ") for _, w, t in texts])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_fixed_width(spark: SparkSession, path: str, layout=FIXED_LAYOUT,
                     schema: T.StructType = BAR_TEXT_SCHEMA) -> DataFrame:
    raw = spark.read.text(path)
    cols, start = [], 1
    for name, width in layout:
        field = F.trim(F.substring("value", start, width))
        typed = F.when(field == "", None).otherwise(field).cast(schema[name].dataType)
        cols.append(typed.alias(name))
        start += width
    return raw.select(*cols)
