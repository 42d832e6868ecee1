"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tickforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is made under the system temp
    directory and registered as the checkpoint directory; on a cluster an
    unset setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickforge-"))
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table in the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared folder and continue from it.

    Used where a result is joined back to aggregates of itself, so the logical
    plan does not double at each step, and as a restart point: a lost
    executor re-reads the table instead of recomputing from the source files.
    The table is written once (a reliable RDD checkpoint would compute its
    input twice) under ``<shared dir>/stages/<random id>``. It is deleted when
    the session's JVM ends, or earlier by :func:`release`.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _file_system(spark, path).deleteOnExit(spark._jvm.org.apache.hadoop.fs.Path(path))
    stage = spark.read.schema(df.schema).parquet(path)
    stage._stage_path = path
    return stage


def release(stage) -> None:
    """Delete the table behind a frame that :func:`cut_lineage` returned; nothing may read it afterwards."""
    spark, path = stage.sparkSession, stage._stage_path
    _file_system(spark, path).delete(spark._jvm.org.apache.hadoop.fs.Path(path), True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    return _file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
