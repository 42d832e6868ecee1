"""Row frames over one long ordered sequence.

A window without ``partitionBy`` runs in one task. For a fixed frame of the
last ``n`` rows the sequence is cut into chunks of consecutive positions and
each chunk also receives a copy of the last ``halo`` rows of the chunk before
it, so a partitioned window sees complete frames. The copies are dropped after
the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_halo(df: DataFrame, position: str, chunk_size: int, halo: int) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; rows near a chunk's end are repeated in the next chunk."""
    if halo >= chunk_size:
        raise ValueError("halo must be shorter than the chunk")
    chunk = F.floor(F.col(position) / F.lit(chunk_size)).cast("long")
    base = df.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    copies = (base.filter(F.col(position) - F.col("_chunk") * F.lit(chunk_size) >= F.lit(chunk_size - halo))
              .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_halo", F.lit(True)))
    return base.unionByName(copies)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_halo")).drop("_chunk", "_halo")


def frame_keys(partition_by: Sequence[str], chunked: bool) -> list[str]:
    return [*partition_by, "_chunk"] if chunked else list(partition_by)
