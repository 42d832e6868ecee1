"""Columnar sinks and sources: month-partitioned Parquet, ORC and Arrow IPC files."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def write_month_partitioned(df: DataFrame, path: str, date_col: str = "trade_date") -> None:
    (df.withColumn("year_month", F.date_format(date_col, "yyyy-MM"))
     .repartition("year_month").write.mode("overwrite").partitionBy("year_month").parquet(path))


def read_month_range(spark: SparkSession, path: str, start: str, end: str,
                     date_col: str = "trade_date") -> DataFrame:
    """Rows with ``date_col`` in ``[start, end]``; only overlapping month folders are listed."""
    ym = F.col("year_month")
    return (spark.read.parquet(path)
            .filter(ym.between(start[:7], end[:7]))
            .filter(F.col(date_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .drop("year_month"))


def write_orc(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").orc(path)


def write_arrow_files(df: DataFrame, path: str) -> int:
    """One Arrow IPC file per partition under ``path``; returns the number of files written.

    A file is named for its partition, so a task that is repeated after a
    failure replaces the file of its first attempt.
    """
    schema = to_arrow_schema(df.schema)
    folder, run = path.rstrip("/"), uuid.uuid4().hex

    def write(batches):
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        name = f"{base}/part-{run}-{TaskContext.get().partitionId():05d}.arrow"
        rows = 0
        with fs.open_output_stream(name) as sink, pa.ipc.new_file(sink, schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
                rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"file": [name], "rows": [rows]})

    written = df.mapInArrow(write, "file string, rows long").collect()
    return len(written)


def read_arrow_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Arrow IPC files of a folder, decoded by the tasks that read them."""
    def read(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                reader = pa.ipc.open_file(pa.BufferReader(content))
                for i in range(reader.num_record_batches):
                    yield reader.get_batch(i)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").load(path).select("content")
    return files.mapInArrow(read, schema)
