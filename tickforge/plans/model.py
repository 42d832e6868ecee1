"""Model input, splits, the random forest, picks and the daily buy digest.

``as_written`` keeps the single mixed sequence of the signal table: the label is the same row's
return above 0.02, seven continuous features are min-max scaled over all rows,
the first 70% of the date-ordered rows train a 100-tree forest of depth 3 and
every ticker with a positive prediction among the test rows is a pick. The
``forecast`` run labels the next day's return instead, splits between dates,
fits the scaler on training dates only and ranks the latest day's tickers.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.ordinal import global_sequence, rank_in_group
from tickforge.plans.bars import load_bars, read_bars, run_consolidation
from tickforge.plans.returns import daily_returns, daily_returns_from_bars
from tickforge.plans.signals import CONTINUOUS, SIGNALS, signal_features_from_returns
from tickforge.session import table_path
from tickforge.sources.tables import read_price_lines

SCALED_AS_WRITTEN = ["fast_close", "slow_close", "fast_vol", "slow_vol", "bollinger_mid_band",
                     "bollinger_std", "bollinger_upper_band"]
FEATURES = ["fast_close", "slow_close", "fast_vol", "slow_vol", "bollinger_mid_band", "bollinger_std",
            "bollinger_upper_band", "bollinger_lower_band", "crossover_long", "crossover_short",
            "crossover_signal", "vol_trend_long", "vol_trend_short", "vol_trend_signal",
            "bollinger_long", "bollinger_short", "bollinger_signal"]
LABEL_THRESHOLD = 0.02
ROWS_PER_PARTITION = 50_000
DIGEST_HEADER = "These are today's buys: \n"


def with_label(df: DataFrame, return_col: str = "daily_return",
               threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """``target = 1`` when the return is strictly above ``threshold``."""
    return df.withColumn("target", F.when(F.col(return_col) > threshold, 1).otherwise(0).cast("int"))


def min_max_scale(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale each column to ``(x - min) / (max - min)``; a constant column becomes 0.

    The minima and maxima (two numbers per column) are one aggregate, fetched
    and applied as literals.
    """
    source = fit_on if fit_on is not None else df
    stats = source.agg(*[F.min(c).alias(f"min_{c}") for c in columns],
                       *[F.max(c).alias(f"max_{c}") for c in columns]).first()
    out = df
    for c in columns:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or not hi > lo:
            out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lit(0.0)))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo)))
    return out


def labelled_scaled_from_features(features: DataFrame) -> DataFrame:
    """Label, drop the return, scale seven columns over all rows (``bollinger_lower_band`` stays raw)."""
    out = min_max_scale(with_label(features).drop("daily_return"), SCALED_AS_WRITTEN)
    return out.select("symbol", "trade_date", "seq", *FEATURES, "target")


def model_table(spark: SparkSession, root: str) -> DataFrame:
    return labelled_scaled_from_features(
        signal_features_from_returns(daily_returns(spark, root), "as_written"))


def labelled_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    return model_table(spark, root)


def with_rank_by_seq(df: DataFrame) -> DataFrame:
    """0-based rank of each row by ``seq`` (``seq`` is ordered by trade date first)."""
    return global_sequence(df, "trade_date", ["seq"], "_rank")


def ordered_split(df: DataFrame, cutoff: float = 0.7) -> DataFrame:
    """``split`` is 'train' for rows ranked below ``floor(n * cutoff)`` by ``seq``, else 'test'."""
    ranked = with_rank_by_seq(df)
    n = ranked.count()
    cut = math.floor(float(n) * float(cutoff))
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, "train").otherwise("test")).drop("_rank")


def fixed_split(df: DataFrame, k: int = 660102) -> DataFrame:
    """Rows before position ``k`` train, rows after it test, the row at ``k`` is left out."""
    ranked = with_rank_by_seq(df)
    return (ranked.filter(F.col("_rank") != k)
            .withColumn("split", F.when(F.col("_rank") < k, "train").otherwise("test"))
            .drop("_rank"))


def ordered_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return ordered_split(model_table(spark, root)).select("symbol", "trade_date", "seq", "split")


def fixed_row_split(spark: SparkSession, root: str) -> DataFrame:
    return fixed_split(model_table(spark, root)).select("symbol", "trade_date", "seq", "split")


def forest(num_trees: int = 100, max_depth: int = 3, seed: int = 0,
           features: list[str] | None = None, label: str = "target") -> Pipeline:
    """The job's forest: 100 trees of depth 3, square-root feature sampling, seed 0."""
    assembler = VectorAssembler(inputCols=features or FEATURES, outputCol="features",
                                handleInvalid="error")
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt",
                                maxBins=32, subsamplingRate=1.0, bootstrap=True)
    return Pipeline(stages=[assembler, rf])


def stable_layout(df: DataFrame, order_col: str, rows: int | None = None) -> DataFrame:
    """A fixed, sorted partition layout, so a seeded fit repeats on the same data.

    With the number of ``rows`` given, no more partitions are made than they
    fill: a forest gathers the statistics of all its nodes from each partition.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows is not None:
        parts = min(parts, max(8, math.ceil(rows / ROWS_PER_PARTITION)))
    return df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)


def fit_forest(train: DataFrame, features: list[str] | None = None, order_col: str = "seq",
               **params) -> PipelineModel:
    """Persist the training rows once, fit, then release them."""
    cols = features or FEATURES
    data = stable_layout(train.select(order_col, *cols, "target"), order_col).persist()
    try:
        return forest(features=cols, **params).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (0/1) and ``probability`` of class 1."""
    out = model.transform(rows)
    return (out.withColumn("predicted", F.col("prediction").cast("int"))
            .withColumn("probability", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "prediction"))


def forest_fit_and_score_on(table: DataFrame, model_path: str | None = None) -> DataFrame:
    split = ordered_split(table)
    model = fit_forest(split.filter(F.col("split") == "train"))
    if model_path:
        model.write().overwrite().save(model_path)
    return (score(model, split.filter(F.col("split") == "test"))
            .select("symbol", "trade_date", "seq", "target", "predicted", "probability"))


def forest_fit_and_score(spark: SparkSession, root: str) -> DataFrame:
    return forest_fit_and_score_on(model_table(spark, root), table_path(spark, "models/forest"))


def first_picks(scored: DataFrame) -> DataFrame:
    """Each symbol's predicted-positive row with the smallest ``seq``."""
    row = F.struct("trade_date", "target", "predicted")
    return (scored.filter(F.col("predicted") == 1).groupBy("symbol")
            .agg(F.min_by(row, F.col("seq")).alias("_r"))
            .select("symbol", "_r.trade_date", "_r.target", "_r.predicted"))


def digest(picks: DataFrame, run_date: DataFrame) -> DataFrame:
    """One row per run date: the pick count and the message, symbols in code-point order.

    ``run_date`` is a one-row table. The message is the header line, then one
    ``<symbol>: 1`` line per pick; it holds one line per picked ticker, so its
    size is bounded by the ticker universe.
    """
    agg = picks.agg(F.array_sort(F.collect_set("symbol")).alias("_s")).withColumn("_one", F.lit(1))
    body = F.array_join(F.transform(F.col("_s"), lambda s: F.concat(s, F.lit(": 1\n"))), "")
    return (run_date.withColumn("_one", F.lit(1)).join(F.broadcast(agg), "_one")
            .select("run_date", F.size("_s").cast("int").alias("pick_count"),
                    F.concat(F.lit(DIGEST_HEADER), body).alias("message")))


def write_outbox(messages: DataFrame, path: str,
                 deliver: Callable[[dt.date, str], None] | None = None) -> DataFrame:
    """Store each run date's message once, replacing an earlier run of that date.

    ``deliver`` (for example a notification client) is called per stored row
    after the write; any exception it raises propagates.
    """
    (messages.repartition("run_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    stored = messages.sparkSession.read.parquet(path).select("run_date", "pick_count", "message")
    if deliver is not None:
        dates = [r["run_date"] for r in messages.select("run_date").distinct().collect()]
        for row in stored.filter(F.col("run_date").isin(dates)).toLocalIterator():
            deliver(row["run_date"], row["message"])
    return stored


def latest_bar_date(bars: DataFrame) -> DataFrame:
    return bars.agg(F.max("trade_date").alias("run_date"))


def pick_digest_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Digest of stand-in predictions (test rows whose crossover signal is 1), stored in the outbox."""
    bars = load_bars(spark, root)
    table = labelled_scaled_from_features(
        signal_features_from_returns(daily_returns_from_bars(bars), "as_written"))
    test = ordered_split(table).filter(F.col("split") == "test")
    picks = test.filter(F.col("crossover_signal") == 1).select("symbol").distinct()
    messages = digest(picks, latest_bar_date(bars))
    path = table_path(spark, "outbox")
    stored = write_outbox(messages, path)
    return stored.join(messages.select("run_date"), "run_date")


def daily_pick_run(spark: SparkSession, root: str,
                   deliver: Callable[[dt.date, str], None] | None = None,
                   cutoff: float = 0.7) -> DataFrame:
    """The whole daily run from landed lines to the stored digest; returns the picks.

    Writes the bars and quarantine tables, persists the feature table once,
    records the split sizes, saves the model, writes the picks per run date
    and stores the message in the outbox.
    """
    bars = run_consolidation(spark, read_price_lines(spark, root), table_path(spark, "bars"),
                             table_path(spark, "price_quarantine"))
    run_date = latest_bar_date(bars)
    table = labelled_scaled_from_features(
        signal_features_from_returns(daily_returns_from_bars(bars), "as_written")).persist()
    try:
        split = ordered_split(table, cutoff).persist()
        sizes = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).withColumn("_one", F.lit(1))
        sizes = run_date.withColumn("_one", F.lit(1)).join(sizes, "_one").drop("_one")
        (sizes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(table_path(spark, "split_sizes")))
        model = fit_forest(split.filter(F.col("split") == "train"))
        model.write().overwrite().save(table_path(spark, "models/daily_forest"))
        scored = score(model, split.filter(F.col("split") == "test"))
        picks = first_picks(scored)
        picks_path = table_path(spark, "picks")
        day = f"{picks_path}/run_date={run_date.first()['run_date']}"
        picks.write.mode("overwrite").parquet(day)  # also without picks, so a rerun never keeps old ones
        stored = spark.read.schema(picks.schema).parquet(day)
        write_outbox(digest(stored.select("symbol"), run_date), table_path(spark, "outbox"), deliver)
        split.unpersist()
    finally:
        table.unpersist()
    return stored.select("symbol", "trade_date", "target", "predicted")


def accuracy_report(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 per class, and overall accuracy."""
    t, p = F.col("target"), F.col("predicted")
    cells = scored.agg(*[F.sum(F.when((t == a) & (p == b), 1).otherwise(0)).cast("long").alias(f"c{a}{b}")
                         for a in (0, 1) for b in (0, 1)])
    rows = []
    for c in (0, 1):
        o = 1 - c
        rows.append(F.struct(F.lit(c).alias("class"), (F.col(f"c{c}{c}") + F.col(f"c{c}{o}")).alias("support"),
                             F.col(f"c{c}{c}").alias("tp"), F.col(f"c{o}{c}").alias("fp"),
                             F.col(f"c{c}{o}").alias("fn")))
    total = sum(F.col(f"c{a}{b}") for a in (0, 1) for b in (0, 1))
    out = cells.select(F.inline(F.array(*rows)),
                       F.try_divide(F.col("c00") + F.col("c11"), total.cast("double")).alias("accuracy"))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select("class", "support", "tp", "fp", "fn", "precision", "recall",
                                           "f1", "accuracy")


def pick_accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_report(forest_fit_and_score_on(model_table(spark, root)))


def forecast_table(features: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Next-row label per symbol; the latest row of each symbol stays unlabelled."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    nxt = F.lead("daily_return").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    return features.withColumn("target", F.when(has_next, F.when(nxt > threshold, 1).otherwise(0)).cast("int"))


def last_train_date(labelled: DataFrame, share: float = 0.7):
    """The last of the first ``floor(D * share)`` distinct trade dates of the labelled rows.

    Distinct trade dates number one per trading day, so they are gathered on
    the driver. Returns None when no date trains.
    """
    dates = sorted(r[0] for r in labelled.select("trade_date").distinct().collect())
    cut = math.floor(len(dates) * float(share))
    return dates[cut - 1] if cut > 0 else None


def forecast_from_features(features: DataFrame, model_path: str | None = None,
                           share: float = 0.7) -> DataFrame:
    table = forecast_table(features)
    labelled = table.filter(F.col("target").isNotNull())
    last_train = last_train_date(labelled, share)
    if last_train is None:
        raise ValueError("no trade date falls in the training share")
    train = labelled.filter(F.col("trade_date") <= F.lit(last_train))
    latest = features.agg(F.max("trade_date").alias("trade_date"))
    today = table.join(F.broadcast(latest), "trade_date", "left_semi")
    scaled_train = min_max_scale(train, CONTINUOUS)
    scaled_today = min_max_scale(today, CONTINUOUS, fit_on=train)
    model = fit_forest(scaled_train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = score(model, scaled_today).select("symbol", "probability").withColumn("_all", F.lit(0))
    ranked = rank_in_group(scored, ["_all"], [F.col("probability").desc(), F.col("symbol")], "rank")
    return ranked.select("symbol", "probability", F.col("rank").cast("int").alias("rank"),
                         (F.col("probability") >= 0.5).alias("pick"))


def forecast_pick_run(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free run: label tomorrow, split by date, scale on training dates, rank today's tickers."""
    features = signal_features_from_returns(daily_returns(spark, root), "by_symbol").persist()
    run_date = features.agg(F.max("trade_date")).first()[0]
    ranked = forecast_from_features(features, table_path(spark, f"models/forecast/run_date={run_date}"))
    path = table_path(spark, "forecast_picks")
    (ranked.withColumn("run_date", F.lit(run_date)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    features.unpersist()
    return (spark.read.parquet(path).filter(F.col("run_date") == F.lit(run_date))
            .select("symbol", "probability", "rank", "pick"))


def read_stored_bars(spark: SparkSession) -> DataFrame:
    return read_bars(spark, table_path(spark, "bars"))
