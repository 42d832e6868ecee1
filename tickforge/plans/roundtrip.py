"""Export and re-import jobs: bars as text and columnar files, model rows as sparse text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.plans.bars import load_bars
from tickforge.plans.model import FEATURES, model_table
from tickforge.session import table_path
from tickforge.sources import columnar, svmlight, text_formats

BAR_FIELDS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's exports in the shared folder."""
    return f"{table_path(spark, name)}/{uuid.uuid4().hex}"


def text_roundtrip(bars: DataFrame, folder: str) -> DataFrame:
    """Write bars as gzip CSV, JSON lines and fixed width, read each back with the declared schema."""
    spark = bars.sparkSession
    b = bars.select(*BAR_FIELDS)
    text_formats.write_csv(b, f"{folder}/csv")
    text_formats.write_jsonl(b, f"{folder}/jsonl")
    text_formats.write_fixed_width(b, f"{folder}/fixed")
    parts = [(name, reader(spark, f"{folder}/{name}")) for name, reader in
             (("csv", text_formats.read_csv), ("jsonl", text_formats.read_jsonl),
              ("fixed", text_formats.read_fixed_width))]
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias("format"), *BAR_FIELDS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def bars_text_format_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return text_roundtrip(load_bars(spark, root), run_folder(spark, "text_roundtrip"))


def columnar_roundtrip(bars: DataFrame, folder: str, start: str = "2020-02-01",
                       end: str = "2020-04-30") -> DataFrame:
    """Write month-partitioned Parquet, ORC and Arrow files; read each back for ``[start, end]``."""
    spark = bars.sparkSession
    b = bars.select(*BAR_FIELDS)
    columnar.write_month_partitioned(b, f"{folder}/parquet")
    columnar.write_orc(b, f"{folder}/orc")
    columnar.write_arrow_files(b, f"{folder}/arrow")
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    pq = columnar.read_month_range(spark, f"{folder}/parquet", start, end)
    orc = spark.read.orc(f"{folder}/orc").filter(F.col("trade_date").between(lo, hi))
    arrow = columnar.read_arrow_files(spark, f"{folder}/arrow", b.schema).filter(
        F.col("trade_date").between(lo, hi))
    out = None
    for name, df in (("parquet", pq), ("orc", orc), ("arrow", arrow)):
        tagged = df.select(F.lit(name).alias("format"), *BAR_FIELDS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def bars_columnar_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return columnar_roundtrip(load_bars(spark, root), run_folder(spark, "columnar_roundtrip"))


def svmlight_roundtrip(table: DataFrame, folder: str) -> DataFrame:
    svmlight.write_svmlight(table, folder, "target", FEATURES, "seq")
    return svmlight.read_svmlight(table.sparkSession, folder, len(FEATURES), "seq")


def features_svmlight_export(spark: SparkSession, root: str) -> DataFrame:
    return svmlight_roundtrip(model_table(spark, root), run_folder(spark, "svmlight"))
