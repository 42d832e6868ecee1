"""Whitening of embeddings by their principal components, found with Golub-Kahan-Lanczos steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

#: Vectors in one row of the packed table that every step reads.
PACK = 1024


def on_grid(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vector`` as whole numbers ``floor(scale * entry) + shift``, without unusable vectors.

    Left out are null vectors, those with a null or non-finite entry, and
    those whose length is not the commonest (of equally common ones, the longest).
    Sums of whole numbers are exact, so they do not depend on how Spark splits the rows.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.filter(F.col("vector").isNotNull() & finite).withColumn("size", F.size("vector"))
    common = usable.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.filter(F.col("size") == (common["size"] if common else 0)).withColumn(
        "vector", F.transform("vector", lambda v: F.floor(v.cast("double") * scale) + shift)).drop("size")


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """The centred vectors as matrices of up to ``PACK`` rows, each in one binary value."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(matrix(part.column("vector")) - mean).astype(np.float64).tobytes()
                    for part in (batch.slice(i, PACK) for i in range(0, batch.num_rows, PACK))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["rows"])

    return vectors.select("vector").mapInArrow(pack, "rows binary")


def summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all matrices of what ``measure`` gives for each; Spark adds the parts of all tasks by place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            for rows in batch.column("rows"):
                part = measure(np.frombuffer(rows.as_buffer(), np.float64).reshape(-1, width))
                total = total + part if len(total) else part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = blocks.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(parts.collect())])


def principal_components(blocks: DataFrame, width: int, k: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` right singular vectors, as columns, and singular values of the packed matrix X.

    Golub-Kahan-Lanczos bidiagonalisation. A step multiplies the newest right
    vector v by X and the resulting left vector u by the transpose of X, in
    one pass over the rows. Both are orthogonalised against all earlier ones.
    Left vectors are as long as the table, so each is kept as the combination
    of columns that gives it, ``u = X w``, and is rebuilt by each task for its
    own rows. The singular vectors of the small bidiagonal matrix combine the
    right vectors. Steps end when the first ``k`` have converged, or with the
    dimensions. If a direction is used up, the next starts at random.
    """
    rng = np.random.default_rng(12)
    right, left, images = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    diagonal, beside, largest = [], [], 0.0
    v, beta = _fresh(rng, right), 0.0
    while True:
        right = np.column_stack([right, v])
        w = v - beta * left[:, -1] if left.shape[1] else v

        def products(x: np.ndarray, w: np.ndarray = w, left: np.ndarray = left) -> np.ndarray:
            u = x @ w
            return np.concatenate([x.T @ u, (x @ left).T @ u, [u @ u]])

        found = summed(blocks, products, width)
        image, overlap, square = found[:width], found[width:-1], found[-1]
        w, image, square = w - left @ overlap, image - images @ overlap, square - overlap @ overlap
        alpha = np.sqrt(max(square, 0.0))
        largest = max(largest, alpha, beta)
        alpha = alpha if alpha > 1e-14 * largest else 0.0
        left = np.column_stack([left, w / alpha if alpha else 0 * w])
        images = np.column_stack([images, image / alpha if alpha else 0 * image])
        diagonal.append(alpha)
        rest = images[:, -1] - alpha * v
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        beta = np.linalg.norm(rest)
        largest = max(largest, beta)
        small = np.diag(diagonal) + np.diag(beside, 1)
        p, values, q = np.linalg.svd(small)
        steps = len(diagonal)
        if steps == width or (steps > k and (beta * np.abs(p[-1, :k]) <= tolerance * largest).all() and beta > 0):
            return right @ q[:k].T, values[:k]
        if beta > 1e-13 * largest:
            v = rest / beta
        else:
            v, beta = _fresh(rng, right), 0.0
        beside.append(beta)


def _fresh(rng: np.random.Generator, right: np.ndarray) -> np.ndarray:
    """A random unit vector orthogonal to the columns of ``right``."""
    v = rng.standard_normal(len(right))
    for _ in range(2):
        v = v - right @ (right.T @ v)
        v = v / np.linalg.norm(v)
    return v


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 8,
           scale: int = 1024, shift: int = 0) -> DataFrame:
    """Coordinates of each vector on the first principal components, scaled to unit variance.

    Entries are first put on a grid of whole numbers (see :func:`on_grid`,
    which also says which vectors are left out). Mean and variance are those of
    all remaining vectors, repeated ones included.

    Returns one row per vector and component, up to ``components``:
    ``(id_col, component, n, deviation, whitened, explained, identity_error)``.
    Components count from 1 by falling variance; ``explained`` is their share
    of the total. ``n`` is the number of vectors and ``deviation`` the exact
    sum of squares of ``n * entry - sum``, null where it exceeds a long.
    ``identity_error`` is the largest entry of the whitened vectors'
    covariance minus the identity. Components without variance have a null
    ``whitened`` and take no part in that error. No vectors give no rows.
    """
    clean = cut_lineage(on_grid(vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")), scale, shift))
    sums = clean.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    schema = T.StructType([T.StructField(id_col, clean.schema["id"].dataType), *T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields])
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total, width = sums[0]["n"], np.array([r["total"] for r in sums]), len(sums)
    mean = total / n
    blocks = cut_lineage(packed(clean, mean))
    k = min(components, width)
    axes, singular = principal_components(blocks, width, k)
    spread = np.where(singular > 1e-12 * max(singular[0], 1e-300), singular / np.sqrt(n), np.nan)
    project = axes / spread

    def second_moments(x: np.ndarray) -> np.ndarray:
        white = x @ project
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel(), [(x * x).sum()]])

    found = summed(blocks, second_moments, width)
    average, moments = found[:k] / n, found[k:-1].reshape(k, k) / n
    error = np.abs(moments - np.outer(average, average) - np.eye(k))
    error = float(np.nanmax(error)) if not np.isnan(error).all() else None
    explained = singular**2 / found[-1] if found[-1] else np.full(k, np.nan)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, PACK) for b in batches for i in range(0, b.num_rows, PACK)):
            x = matrix(batch.column("vector"))
            white = (x - mean) @ project
            far = [int(r @ r) for r in x.astype(object) * n - total.astype(object)]
            far = [r if r < 2**63 else None for r in far]
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                 pa.array([r for r in far for _ in range(k)], pa.int64()),
                 pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(explained, rows), from_pandas=True),
                 pa.array([error] * (rows * k), pa.float64())], names=schema.names)

    return clean.select("id", "vector").mapInArrow(answer, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first eight components; entries are kept to 1/1024 and shifted to be positive."""
    return whiten(read_table(spark, root, "embeddings"), components=8, scale=1024, shift=100_000)
