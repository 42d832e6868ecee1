"""Sparse labelled rows as text: ``label index:value ...`` with 1-based indices and zeros left out.

Each line ends with ``# <id>`` so rows can be matched after a distributed read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_svmlight(df: DataFrame, path: str, label: str, features: list[str], id_col: str) -> None:
    pairs = [F.when(F.col(c) != 0, F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("string"))) for i, c in enumerate(features)]
    body = F.concat_ws(" ", F.col(label).cast("double").cast("string"), *pairs)
    line = F.concat(body, F.lit(" # "), F.col(id_col).cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_svmlight(spark: SparkSession, path: str, num_features: int, id_col: str = "id") -> DataFrame:
    """Rows of ``(id, label, features)`` with the dense feature array restored."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), " # ")
    tokens = F.split(F.trim(parts[0]), " +")
    pairs = F.transform(F.slice(tokens, 2, num_features + 1), lambda t: F.split(t, ":"))
    row = F.struct(parts[1].cast("long").alias(id_col), tokens[0].cast("double").alias("label"),
                   F.transform(pairs, lambda p: p[0].cast("int")).alias("_idx"),
                   F.transform(pairs, lambda p: p[1].cast("double")).alias("_vals"))
    # One generated row per line, so that the line is split once and not again for every feature.
    read = raw.select(F.inline(F.array(row)))

    def value_at(i):
        pos = F.array_position("_idx", i)
        return F.when(pos > 0, F.element_at("_vals", pos.cast("int"))).otherwise(F.lit(0.0))

    return read.select(id_col, "label", F.transform(F.sequence(F.lit(1), F.lit(num_features)), value_at).alias("features"))
