"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

#: Higher rates are split into several draws of at most this mean, so a distribution table has under 400 entries.
LARGEST_MEAN = 200

#: Up to so many sources, their distribution tables (at most 3 kB each) go to every worker.
BROADCAST_SOURCES = 10_000


def uniform(hashed: Column) -> Column:
    """A number in (0, 1) from a 64-bit hash, so lost tasks repeat it."""
    return (F.shiftrightunsigned(hashed, 12) + 0.5) / float(2**52)


def poisson_table(rate: Column) -> Column:
    """Cumulative Poisson probabilities at 0, 1, 2, ... as an array, up to a tail below 1e-16.

    Probabilities are taken through logarithms, so large rates do not
    underflow. A rate of zero gives ``[1.0]``.
    """
    last = F.when(rate > 0, F.ceil(rate + 12 * F.sqrt(rate) + 20)).otherwise(0).cast("int")
    steps = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda k: F.log(rate / k))
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def add(state: Column, step: Column) -> Column:
        log_p = state["log_p"] + step
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.when(rate > 0, F.aggregate(steps, start, add, lambda s: s["all"])).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", text: str = "text",
                size: float = 1.0, seed: int = 7) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of all text come to target weights.

    ``weights`` has columns ``(source, weight)``; weights count relative to
    each other, and a source without one, or with a null or negative one, has
    weight 0. Without ``weights``, a source weighs the square root of its
    characters, which lifts small sources and damps large ones. The result
    holds about ``size`` times the characters of ``docs``.

    A document's number of copies is Poisson distributed with its source's
    repetition rate as mean: a hash of the seed and the whole row is inverted
    through the distribution function, so rows that are equal in every column
    get as many copies each. A high rate is the sum of several such draws. The copies are dealt out and sorted by another
    hash, which shuffles them globally and reproducibly.

    Returns the columns of ``docs`` with one row per copy. Null sources form a
    source of their own. Texts that are null or empty add no characters; a
    source with only such texts is repeated at rate 1 if it has weight.
    """
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    of = docs.groupBy(F.col(source).alias("_name")).agg(F.sum(F.length(text)).alias("_chars"))
    of = of.withColumn("_chars", F.coalesce("_chars", F.lit(0)))
    if weights is None:
        of = of.withColumn("_weight", F.sqrt("_chars"))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.max("weight").cast("double").alias("_weight"))
        of = (of.join(given, F.col("_name").eqNullSafe(F.col("_given")), "left").drop("_given")
              .withColumn("_weight", F.greatest(F.coalesce("_weight", F.lit(0.0)), F.lit(0.0))))
    of = cut_lineage(of)
    chars, weight, n_sources = of.agg(F.coalesce(F.sum("_chars"), F.lit(0)), F.coalesce(F.sum("_weight"), F.lit(0.0)),
                                      F.count(F.lit(1))).first()
    rate = F.when(F.col("_weight") <= 0, 0.0).when(F.col("_chars") == 0, 1.0).otherwise(
        size * chars * F.col("_weight") / (weight or 1.0) / F.col("_chars"))
    parts = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    of = of.select("_name", parts.alias("_parts"), poisson_table(rate / parts).alias("_sums"))
    if n_sources <= BROADCAST_SOURCES:  # beyond, Spark joins by source and splits the large ones
        of = F.broadcast(of)

    def draw(hashed: Column) -> Column:
        return F.size(F.filter("_sums", lambda p: p < uniform(hashed)))

    parts = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
                        lambda n, part: n + draw(F.xxhash64("_hash", part)))
    copies = (docs.select(row.alias("_row"), F.col(source).alias("_of"))
              .withColumn("_hash", F.xxhash64(F.lit(seed), "_row"))
              .join(of, F.col("_of").eqNullSafe(F.col("_name")))
              .withColumn("_n", F.when(F.col("_parts") == 1, draw(F.col("_hash"))).otherwise(parts)))
    placed = (copies.filter("_n > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
              .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_row", "_copy")))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_row.*")


def balanced_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that each source weighs the square root of its characters."""
    return mix_sources(read_table(spark, root, "documents"))
