"""Neighbour-based jobs over ticker profiles and feature rows: similar tickers, density clusters, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.graph import connected_components
from tickforge.operators.neighbors import knn_join, radius_pairs
from tickforge.operators.quantiles import table_quantiles
from tickforge.plans.bars import load_bars
from tickforge.plans.learning import symbol_profiles
from tickforge.plans.listings import recode_sectors
from tickforge.plans.returns import daily_returns, daily_returns_from_bars
from tickforge.plans.signals import signal_features_from_returns
from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

Z = ["z_mean_ret", "z_std_ret", "z_log_volume"]


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    bars = load_bars(spark, root)
    return cut_lineage(symbol_profiles(daily_returns_from_bars(bars), bars))


def similar_symbols(profiles: DataFrame, listings: DataFrame, k: int = 5) -> DataFrame:
    """Each ticker's k nearest tickers by standardised profile, and their majority sector."""
    nn = knn_join(profiles.select("symbol", *Z), profiles.select(F.col("symbol").alias("nb"), *Z),
                  "symbol", "nb", Z, k, exclude_self=True)
    sectors = recode_sectors(listings).select(F.col("symbol").alias("nb"), "sector_norm")
    nn = nn.join(sectors, "nb", "left").withColumn("sector_norm", F.coalesce("sector_norm", F.lit("Unknown")))
    votes = nn.groupBy("symbol", "sector_norm").agg(F.count(F.lit(1)).alias("_v"), F.min("position").alias("_p"))
    best = votes.groupBy("symbol").agg(F.min_by("sector_norm", F.struct(-F.col("_v"), F.col("_p"))).alias("voted_sector"))
    return (nn.join(best, "symbol")
            .select("symbol", F.col("position").cast("int").alias("position"), F.col("nb").alias("neighbour"),
                    "distance", "voted_sector"))


def similar_symbols_knn(spark: SparkSession, root: str) -> DataFrame:
    return similar_symbols(_profiles(spark, root), read_table(spark, root, "listings"))


def dbscan(profiles: DataFrame, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Density clusters: core points have ``min_samples`` points within ``eps`` (themselves included)."""
    pairs = cut_lineage(radius_pairs(profiles.select("symbol", *Z), "symbol", Z, eps))
    counts = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("_n"))
    core = counts.filter(F.col("_n") >= min_samples).select(F.col("a").alias("node"))
    core_edges = (pairs.join(core.withColumnRenamed("node", "a"), "a", "left_semi")
                  .join(core.withColumnRenamed("node", "b"), "b", "left_semi").select("a", "b"))
    groups = connected_components(core_edges)
    labels = core.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    ids = labels.select("label").distinct().withColumn(
        "cluster", (F.dense_rank().over(Window.orderBy("label")) - 1).cast("int"))
    core_cluster = labels.join(ids, "label").select(F.col("node").alias("symbol"), "cluster")
    border = (pairs.join(core_cluster.withColumnRenamed("symbol", "b"), "b")
              .groupBy("a").agg(F.min("cluster").alias("_bc")).withColumnRenamed("a", "symbol"))
    out = (profiles.select("symbol")
           .join(core_cluster.withColumn("core", F.lit(True)), "symbol", "left")
           .join(border, "symbol", "left"))
    return out.select("symbol", F.coalesce("core", F.lit(False)).alias("core"),
                      F.coalesce("cluster", "_bc", F.lit(-1)).cast("int").alias("cluster"))


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    return dbscan(_profiles(spark, root))


FEATURES_4 = ["fast_close", "slow_close", "fast_vol", "slow_vol"]


def impute(rows: DataFrame, target: str = "bollinger_std", k: int = 5) -> DataFrame:
    """Fill missing ``target`` by mean, median, mode, constant 0 and the mean of the k nearest rows."""
    spark = rows.sparkSession
    have = rows.filter(F.col(target).isNotNull())
    st = have.agg(F.avg(target).alias("m")).first()["m"]
    med = table_quantiles(have, target, (0.5,))[0]
    mode = (have.groupBy(target).count()
            .agg(F.min_by(target, F.struct(-F.col("count"), F.col(target)))).first()[0])
    miss = F.col(target).isNull()
    parts = []
    for name, value in (("mean", st), ("median", med), ("most_frequent", mode), ("constant", 0.0)):
        parts.append(rows.select(F.lit(name).alias("strategy"), "symbol", "trade_date", miss.alias("missing"),
                                 F.coalesce(F.col(target), F.lit(value)).alias(target)))
    queries = rows.filter(miss).select("seq", *FEATURES_4)
    pts = have.select(F.col("seq").alias("pseq"), *FEATURES_4, target)
    nn = knn_join(queries, pts.select("pseq", *FEATURES_4), "seq", "pseq", FEATURES_4, k)
    fill = nn.join(pts.select("pseq", target), "pseq").groupBy("seq").agg(F.avg(target).alias("_fill"))
    knn = rows.join(fill, "seq", "left").select(
        F.lit("knn").alias("strategy"), "symbol", "trade_date", miss.alias("missing"),
        F.coalesce(F.col(target), F.col("_fill")).alias(target))
    out = parts[0]
    for p in parts[1:] + [knn]:
        out = out.unionByName(p)
    return out


def feature_imputation(spark: SparkSession, root: str) -> DataFrame:
    feats = signal_features_from_returns(daily_returns(spark, root), "by_symbol")
    gapped = feats.withColumn("bollinger_std", F.when(F.col("crossover_signal") == 0, None)
                              .otherwise(F.col("bollinger_std")))
    return impute(gapped)
