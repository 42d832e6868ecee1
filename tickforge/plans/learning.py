"""Models over the signal features and ticker profiles: trees, classifiers, chains, clusters, text.

Fits are MLlib estimators over distributed rows. Per-class moments for the
discriminant and centroid classifiers are aggregates (17 x 17 per class) and
scoring is a column expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import LDA, GaussianMixture, KMeans
from pyspark.ml.feature import CountVectorizer, MinMaxScaler, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.ordinal import rank_in_group
from tickforge.operators.quantiles import group_quantiles
from tickforge.plans.bars import load_bars
from tickforge.plans.evaluation import CORE, fold_columns, with_next_return
from tickforge.plans.model import (FEATURES, fit_forest, forest, forest_fit_and_score_on, model_table,
                                   ordered_split, score, stable_layout)
from tickforge.plans.listings import recode_sectors, sector_code, sector_norm
from tickforge.plans.returns import daily_returns, daily_returns_from_bars
from tickforge.plans.signals import CONTINUOUS, SIGNALS, signal_features_from_returns
from tickforge.session import cut_lineage, table_path
from tickforge.sources.tables import read_table


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = ordered_split(model_table(spark, root)).persist()
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")


def _assembled(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def _accuracy(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.when(F.col("prediction").cast("int") == F.col("target"), 1.0)
                          .otherwise(0.0))).first()[0]


# ---------------------------------------------------------------- trees

def tree_family(train: DataFrame, test: DataFrame) -> DataFrame:
    """A depth-5 tree, the 100-tree forest and 50 rounds of boosted depth-3 trees on one split."""
    tr = stable_layout(_assembled(train), "seq").persist()
    te = _assembled(test)
    models = {
        "tree": DecisionTreeClassifier(labelCol="target", maxDepth=5, seed=0),
        "forest": RandomForestClassifier(labelCol="target", numTrees=100, maxDepth=3, seed=0,
                                         featureSubsetStrategy="sqrt"),
        "boosted": GBTClassifier(labelCol="target", maxIter=50, maxDepth=3, seed=0),
    }
    rows = []
    for name, est in models.items():
        m = est.fit(tr)
        acc = _accuracy(m.transform(te))
        imp = m.featureImportances.toArray()
        rows += [(name, f, float(imp[i]), acc) for i, f in enumerate(FEATURES)]
    tr.unpersist()
    return train.sparkSession.createDataFrame(rows, "model string, feature string, importance double, accuracy double")


def tree_model_family(spark: SparkSession, root: str) -> DataFrame:
    return tree_family(*_split(spark, root))


def calibration(scored: DataFrame, bins: int = 5) -> DataFrame:
    """Reliability curve of forest probabilities and the mean isotonic fit per bin."""
    iso = IsotonicRegression(featuresCol="probability", labelCol="target", predictionCol="iso", isotonic=True)
    fitted = iso.fit(scored.select(F.col("probability").cast("double"), F.col("target").cast("double")))
    rows = fitted.transform(scored.select("probability", "target"))
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("probability").alias("mean_predicted"),
                                            F.avg("target").alias("fraction_positive"),
                                            F.avg("iso").alias("iso_mean"))


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    return calibration(forest_fit_and_score_on(model_table(spark, root)))


def feature_elimination(train: DataFrame, keep: int = 5) -> DataFrame:
    """Recursive elimination: refit the forest and drop the least important feature until ``keep`` remain."""
    data = stable_layout(train.select("seq", *FEATURES, "target"), "seq").persist()
    active = list(FEATURES)
    ranks = {}
    while len(active) > keep:
        m = forest(features=active).fit(data)
        imp = m.stages[-1].featureImportances.toArray()
        worst = min(range(len(active)), key=lambda i: (imp[i], active[i]))
        ranks[active[worst]] = len(active) - keep + 1
        active.pop(worst)
    for f in active:
        ranks[f] = 1
    data.unpersist()
    return train.sparkSession.createDataFrame(sorted(ranks.items()), "feature string, rank int")


def model_feature_elimination(spark: SparkSession, root: str) -> DataFrame:
    return feature_elimination(_split(spark, root)[0])


def walk_forward(table: DataFrame, depths=(3, 5), trees=(50, 100)) -> DataFrame:
    """Fit on earlier blocks and score each fold's block, for every grid point; mark the best.

    A fold's training rows are laid out once for all its fits.
    """
    folds = fold_columns(table).select("symbol", "trade_date", "block", "ts_fold")
    rows = table.join(folds, ["symbol", "trade_date"]).persist()
    out = []
    for k in range(1, 6):
        tr, te = rows.filter(F.col("block") < k), rows.filter(F.col("block") == k)
        n_tr, n_te = tr.count(), te.count()
        tr = stable_layout(tr.select("seq", *FEATURES, "target"), "seq", n_tr).persist()
        for d in depths:
            for t in trees:
                m = forest(num_trees=t, max_depth=d).fit(tr)
                acc = score(m, te).agg(F.avg(F.when(F.col("predicted") == F.col("target"), 1.0)
                                             .otherwise(0.0))).first()[0]
                out.append([k, d, t, n_tr, n_te, acc])
        tr.unpersist()
    rows.unpersist()
    for k in range(1, 6):
        fold = [r for r in out if r[0] == k]
        best = max(fold, key=lambda r: (r[5] if r[5] is not None else -1, -r[1], -r[2]))
        for r in fold:
            r.append(r is best)
    return table.sparkSession.createDataFrame(
        [tuple(r) for r in out],
        "ts_fold int, max_depth int, trees int, train_rows bigint, test_rows bigint, accuracy double, best boolean")


def walk_forward_validation(spark: SparkSession, root: str) -> DataFrame:
    return walk_forward(model_table(spark, root))


# ---------------------------------------------------------------- classifiers

def _class_moments(train: DataFrame, cols: list[str]):
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in train.groupBy("target").agg(*aggs).collect():
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        out[int(r["target"])] = (int(r["n"]), np.array([r[f"m{i}"] for i in range(p)]), cov)
    return out


def discriminant_predictions(train: DataFrame, test: DataFrame, cols: list[str] = FEATURES,
                             reg: float = 0.1) -> DataFrame:
    """Linear and quadratic discriminant analysis and nearest centroid, as (model, symbol, trade_date, predicted).

    Class moments are one aggregate; the fitted parameters (17 x 17 per
    class) are applied with numpy to each Arrow batch of test rows.
    """
    mom = _class_moments(train, cols)
    n = sum(v[0] for v in mom.values())
    p = len(cols)
    pooled = sum((v[0] - 1) * v[2] for v in mom.values()) / max(n - len(mom), 1)
    pinv = np.linalg.pinv(pooled)
    params = {}
    for k, (nk, mu, cov) in mom.items():
        ck = (1 - reg) * cov + reg * np.eye(p)
        params[k] = (mu, math.log(nk / n), np.linalg.inv(ck), float(np.linalg.slogdet(ck)[1]))

    def quad(d, m):
        return np.einsum("ij,jk,ik->i", d, m, d)

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            s = {name: {} for name in ("lda", "qda", "nearest_centroid")}
            for k, (mu, prior, inv, logdet) in params.items():
                d = x - mu
                s["lda"][k] = -0.5 * quad(d, pinv) + prior
                s["qda"][k] = -0.5 * logdet - 0.5 * quad(d, inv) + prior
                s["nearest_centroid"][k] = -np.einsum("ij,ij->i", d, d)
            out = pdf[["symbol", "trade_date"]].copy()
            for name, by_class in s.items():
                if set(by_class) == {0, 1}:
                    out[name] = (by_class[1] > by_class[0]).astype("int32")
                else:
                    out[name] = np.int32(next(iter(by_class)))
            yield out

    scored = test.select("symbol", "trade_date", *cols).mapInPandas(
        score, "symbol string, trade_date date, lda int, qda int, nearest_centroid int")
    return scored.unpivot(["symbol", "trade_date"], ["lda", "qda", "nearest_centroid"], "model", "predicted")


def classifiers(train: DataFrame, test: DataFrame) -> DataFrame:
    tr = stable_layout(_assembled(train), "seq").persist()
    te = _assembled(test)
    ests = {
        "logistic": LogisticRegression(labelCol="target", maxIter=100),
        "linear_svm": LinearSVC(labelCol="target", maxIter=100),
        "mlp": MultilayerPerceptronClassifier(labelCol="target", layers=[len(FEATURES), 8, 2], seed=0, maxIter=200),
        "gaussian_nb": NaiveBayes(labelCol="target", modelType="gaussian"),
    }
    parts = []
    for name, est in ests.items():
        pred = est.fit(tr).transform(te)
        parts.append(pred.select(F.lit(name).alias("model"), "symbol", "trade_date",
                                 F.col("prediction").cast("int").alias("predicted")))
    parts.append(discriminant_predictions(train, test).select("model", "symbol", "trade_date", "predicted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def signal_classifiers(spark: SparkSession, root: str) -> DataFrame:
    return classifiers(*_split(spark, root))


def feature_chain(features: DataFrame, listings: DataFrame, cutoff: str, path: str) -> DataFrame:
    """Scaler, sector encoder, assembler and forest as one saved chain; reloaded predictions must agree."""
    s = recode_sectors(listings).select("symbol", F.col("sector_code").cast("double").alias("sector_code"))
    rows = (features.join(s, "symbol", "left").withColumn("sector_code", F.coalesce("sector_code", F.lit(11.0)))
            .withColumn("target", F.when(F.col("daily_return") > 0.02, 1).otherwise(0)))
    stages = [VectorAssembler(inputCols=CONTINUOUS, outputCol="_cont"),
              MinMaxScaler(inputCol="_cont", outputCol="_scaled"),
              OneHotEncoder(inputCols=["sector_code"], outputCols=["_sector"], dropLast=False, handleInvalid="keep"),
              VectorAssembler(inputCols=["_scaled", "_sector", *SIGNALS], outputCol="features"),
              RandomForestClassifier(labelCol="target", numTrees=100, maxDepth=3, seed=0,
                                     featureSubsetStrategy="sqrt")]
    train = stable_layout(rows.filter(F.col("trade_date") < F.lit(cutoff)), "seq")
    test = rows.filter(F.col("trade_date") >= F.lit(cutoff))
    model = Pipeline(stages=stages).fit(train)
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model.transform(test).select("symbol", "trade_date", F.col("prediction").alias("_before"))
    b = reloaded.transform(test).select("symbol", "trade_date", F.col("prediction").cast("int").alias("predicted"))
    return b.join(a, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "predicted", (F.col("predicted") == F.col("_before").cast("int")).alias("same"))


def feature_model_chain(spark: SparkSession, root: str) -> DataFrame:
    feats = signal_features_from_returns(daily_returns(spark, root), "by_symbol")
    return feature_chain(feats, read_table(spark, root, "listings"), "2020-04-01",
                         table_path(spark, "models/feature_chain"))


def robust_regression(rows: DataFrame, y: str, xs: list[str], epsilon: float = 1.35,
                      alpha: float = 1e-4) -> DataFrame:
    """Huber regression with an L2 penalty ``alpha`` on the slopes; also reports the fitted scale."""
    d = _assembled(rows.select(*xs, y).na.drop(), xs)
    n = d.count()
    lr = LinearRegression(labelCol=y, loss="huber", epsilon=epsilon, regParam=alpha / max(n, 1),
                          elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10)
    m = lr.fit(d)
    out = [("intercept", float(m.intercept))] + [(x, float(c)) for x, c in zip(xs, m.coefficients)]
    out.append(("scale", float(m.scale)))
    return rows.sparkSession.createDataFrame(out, "term string, coef double")


def robust_return_regression(spark: SparkSession, root: str) -> DataFrame:
    feats = signal_features_from_returns(daily_returns(spark, root), "by_symbol")
    return robust_regression(with_next_return(feats), "y", CORE)


def count_regression(rows: DataFrame, y: str, xs: list[str], alpha: float = 1.0, tol: float = 1e-10) -> DataFrame:
    """Poisson regression with log link and an L2 penalty on the slopes; mean deviance reported.

    Minimises half the mean deviance plus ``alpha / 2`` times the squared
    slopes by Newton's method. Each step is one aggregate over the rows, which
    returns the gradient and the small matrix of second derivatives. A step
    that would raise the objective is halved. Without a positive count there is
    no minimum and the result is empty.
    """
    data = rows.select(F.col(y).cast("double").alias("y"), F.array(F.lit(1.0), *[F.col(x).cast("double") for x in xs])
                       .alias("x")).filter(F.col("y").isNotNull() & ~F.exists("x", lambda v: v.isNull())).persist()
    size = len(xs) + 1
    penalty = alpha * np.diag([0.0] + [1.0] * len(xs))
    x = [F.col("x")[i] for i in range(size)]

    def look(beta: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        eta = sum(c * float(b) for c, b in zip(x, beta))
        mu = F.exp(eta)
        deviance = 2 * (F.when(F.col("y") > 0, F.col("y") * (F.log("y") - eta)).otherwise(0.0) - (F.col("y") - mu))
        r = data.agg(F.avg(deviance), *[F.avg((mu - F.col("y")) * c) for c in x],
                     *[F.avg(mu * x[i] * x[j]) for i in range(size) for j in range(size)]).first()
        gradient = np.array(r[1:size + 1]) + penalty @ beta
        return r[0], r[0] / 2 + beta @ penalty @ beta / 2, gradient, np.array(r[size + 1:]).reshape(size, size) + penalty

    try:
        mean = data.agg(F.avg("y")).first()[0]
        beta = np.zeros(size)
        beta[0] = math.log(mean) if mean else 0.0
        deviance, value, gradient, second = look(beta) if mean else (None, 0.0, np.zeros(size), np.eye(size))
        while np.abs(gradient).max() > tol * (mean or 1.0):
            step = np.linalg.solve(second, gradient)
            found = look(beta - step)
            while not found[1] <= value and np.abs(step).max() > tol:
                step = step / 2
                found = look(beta - step)
            if np.abs(step).max() <= tol:
                break
            beta = beta - step
            deviance, value, gradient, second = found
    finally:
        data.unpersist()
    out = [(term, float(b), deviance) for term, b in zip(["intercept", *xs], beta) if mean]
    return rows.sparkSession.createDataFrame(out, "term string, coef double, deviance double")


def volume_count_regression(spark: SparkSession, root: str) -> DataFrame:
    bars = load_bars(spark, root)
    feats = signal_features_from_returns(daily_returns_from_bars(bars), "by_symbol")
    rows = (feats.join(bars.select("symbol", "trade_date", "volume"), ["symbol", "trade_date"])
            .filter(F.col("volume") >= 0)
            .select((F.col("volume") / 1000.0).alias("y"), F.abs("daily_return").alias("abs_return"), "slow_vol"))
    return count_regression(rows, "y", ["abs_return", "slow_vol"])


# ---------------------------------------------------------------- profiles and clusters

def symbol_profiles(returns: DataFrame, bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Per symbol: mean and std of returns and log(1 + median volume), standardised over symbols."""
    r = returns.filter(F.col("daily_return").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("daily_return").alias("mean_ret"),
        F.stddev_samp("daily_return").alias("std_ret"))
    med = group_quantiles(bars, ["symbol"], "volume", (0.5,)).select(
        "symbol", F.log1p("linear_0").alias("log_volume"))
    prof = r.filter(F.col("_n") >= min_returns).join(med, "symbol").drop("_n")
    cols = ["mean_ret", "std_ret", "log_volume"]
    st = prof.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    for c in cols:
        s = st[f"s_{c}"]
        prof = prof.withColumn(f"z_{c}", (F.col(c) - F.lit(st[f"m_{c}"])) / F.lit(s) if s else F.lit(0.0))
    return prof


def profile_clusters(profiles: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    z = ["z_mean_ret", "z_std_ret", "z_log_volume"]
    n = profiles.count()
    kk = min(k, n)
    data = VectorAssembler(inputCols=z, outputCol="features").transform(profiles).persist()
    km = KMeans(k=kk, seed=seed, tol=1e-6, maxIter=300).fit(data)
    centres = km.clusterCenters()
    dists = [sum((F.col(z[d]) - F.lit(float(c[d]))) ** 2 for d in range(3)) for c in centres]
    best = F.lit(0)
    bestd = dists[0]
    for i in range(1, len(dists)):
        best = F.when(dists[i] < bestd, F.lit(i)).otherwise(best)
        bestd = F.least(bestd, dists[i])
    gm = GaussianMixture(k=kk, seed=seed, tol=1e-6, maxIter=200).fit(data)
    out = gm.transform(data).select("symbol", "mean_ret", "std_ret", "log_volume", *z,
                                    best.cast("int").alias("cluster"),
                                    F.col("prediction").cast("int").alias("gmm_cluster"))
    data.unpersist()
    return out


def symbol_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    bars = load_bars(spark, root)
    prof = symbol_profiles(daily_returns_from_bars(bars), bars)
    return profile_clusters(prof).select("symbol", "mean_ret", "std_ret", "log_volume", "cluster", "gmm_cluster")


def agreement(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand, mutual information, normalised MI, homogeneity, completeness, V and Fowlkes-Mallows."""
    cells = [(r[0], r[1], r[2]) for r in pairs.groupBy(a, b).count().collect()]
    n = sum(c for _, _, c in cells)
    ra, rb = {}, {}
    for x, y, c in cells:
        ra[x] = ra.get(x, 0) + c
        rb[y] = rb.get(y, 0) + c

    def comb(v):
        return v * (v - 1) / 2.0

    sum_ij = sum(comb(c) for _, _, c in cells)
    sum_a, sum_b = sum(comb(v) for v in ra.values()), sum(comb(v) for v in rb.values())
    expected = sum_a * sum_b / comb(n) if n > 1 else 0.0
    max_idx = (sum_a + sum_b) / 2
    ari = 1.0 if max_idx == expected else (sum_ij - expected) / (max_idx - expected)
    mi = sum(c / n * math.log(c * n / (ra[x] * rb[y])) for x, y, c in cells if c > 0)
    ha = -sum(v / n * math.log(v / n) for v in ra.values())
    hb = -sum(v / n * math.log(v / n) for v in rb.values())
    nmi = 1.0 if ha == hb == 0 else (mi / ((ha + hb) / 2) if ha + hb > 0 else 0.0)
    hom = 1.0 if ha == 0 else mi / ha
    com = 1.0 if hb == 0 else mi / hb
    v = 0.0 if hom + com == 0 else 2 * hom * com / (hom + com)
    either = math.sqrt(sum_a * sum_b)
    fm = sum_ij / either if either else 0.0  # pairs together in both groupings, over the geometric mean of each one's
    schema = ("adjusted_rand double, mutual_info double, normalized_mi double, homogeneity double, "
              "completeness double, v_measure double, fowlkes_mallows double")
    return pairs.sparkSession.createDataFrame([(ari, mi, nmi, hom, com, v, fm)], schema)


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    clusters = symbol_profile_clusters(spark, root)
    sectors = recode_sectors(read_table(spark, root, "listings")).select("symbol", "sector_norm")
    pairs = clusters.join(sectors, "symbol", "left").withColumn(
        "sector_norm", F.coalesce("sector_norm", F.lit("Unknown")))
    return agreement(pairs, "sector_norm", "cluster")


# ---------------------------------------------------------------- text and hashing

TOKEN_PATTERN = r"(?U)\w\w+"


def term_weights(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Term counts and L2-normalised TF-IDF with smoothed idf = ln((1 + N)/(1 + df)) + 1."""
    toks = docs.select(id_col, F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0))
                       .alias("term"))
    tf = toks.groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = docs.count()
    w = tf.join(df, "term").withColumn("_w", F.col("tf") * (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", "tf", "df", (F.col("_w") / norm).alias("tfidf"))


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings").filter(F.col("business_summary").isNotNull()).select(
        "symbol", "business_summary")


def summary_term_weights(spark: SparkSession, root: str) -> DataFrame:
    return term_weights(_summaries(spark, root), "symbol", "business_summary")


def topics(docs: DataFrame, id_col: str, text_col: str, k: int = 10, seed: int = 0) -> DataFrame:
    tokens = docs.select(id_col, F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0).alias("t"))
    terms = tokens.select(F.explode("t")).distinct().count()
    cv = CountVectorizer(inputCol="t", outputCol="features", vocabSize=max(terms, 1)).fit(tokens)
    counts = cv.transform(tokens)
    model = LDA(k=k, seed=seed, maxIter=50, optimizer="online").fit(counts)
    mix = model.transform(counts).select(id_col, F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight"))
    return mix.select(id_col, F.col("topic").cast("int").alias("topic"), "weight")


def summary_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics(_summaries(spark, root), "symbol", "business_summary")


def hashed_tokens(ticks: DataFrame, slots: int = 1024) -> DataFrame:
    """Signed hashing of condition flags and venue into ``slots`` slots, summarised per trade."""
    new = ticks.filter(F.col("event_type") == "new").dropDuplicates(["trade_id"])
    toks = new.select("trade_id", F.concat(F.coalesce("conditions", F.array().cast("array<string>")),
                                           F.array(F.concat(F.lit("venue="), F.col("venue")))).alias("tokens"))
    ex = toks.select("trade_id", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("tok"))
    h = F.hash("tok")
    slot = F.pmod(h, F.lit(slots))
    sign = F.when(h >= 0, 1).otherwise(-1)
    per_slot = ex.groupBy("trade_id", "n_tokens", slot.alias("slot")).agg(F.sum(sign).alias("v"))
    return per_slot.groupBy("trade_id").agg(
        F.first("n_tokens").cast("int").alias("tokens"),
        F.count(F.when(F.col("v") != 0, 1)).cast("int").alias("nnz"),
        F.sum("v").cast("int").alias("total"))


def condition_feature_hashing(spark: SparkSession, root: str) -> DataFrame:
    return hashed_tokens(read_table(spark, root, "trade_ticks"))


def row_fingerprints(bars: DataFrame) -> DataFrame:
    """A 64-bit xxHash of every bar field with an explicit null flag per field."""
    fields = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]
    parts = []
    for f in fields:
        parts += [F.col(f).isNull(), F.coalesce(F.col(f).cast("string"), F.lit(""))]
    return bars.select("symbol", "trade_date", F.xxhash64(*parts).alias("fingerprint"))


def bars_row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return row_fingerprints(load_bars(spark, root))


RSI_SCHEMA = "symbol string, trade_date date, close double, rsi_14 double"


def rsi_14(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example indicator: Wilder's 14-day relative strength index of one ticker's closes."""
    pdf = pdf.sort_values("trade_date")
    c = pdf["close"].astype(float).ffill()
    d = c.diff()
    up = d.clip(lower=0).ewm(alpha=1 / 14, adjust=False, min_periods=14).mean()
    down = (-d.clip(upper=0)).ewm(alpha=1 / 14, adjust=False, min_periods=14).mean()
    rs = up / down
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "close": pdf["close"],
                         "rsi_14": 100 - 100 / (1 + rs)})


def per_symbol(bars: DataFrame, fn=rsi_14, schema: str = RSI_SCHEMA) -> DataFrame:
    """Run a pandas function over each ticker's bars (a ticker's daily history fits one task)."""
    return bars.select("symbol", "trade_date", "close").groupBy("symbol").applyInPandas(fn, schema)


def grouped_user_function(spark: SparkSession, root: str) -> DataFrame:
    return per_symbol(load_bars(spark, root))


# ---------------------------------------------------------------- ensembles and explanations

def _fit_predict(est, tr: DataFrame, te: DataFrame) -> DataFrame:
    return est.fit(tr).transform(te)


def ensembles(train: DataFrame, test: DataFrame, seed: int = 0) -> DataFrame:
    """Hard vote, bagged trees, AdaBoost on stumps and stacking; test accuracy of each."""
    tr = stable_layout(_assembled(train), "seq").persist()
    te = _assembled(test).persist()
    n_test = te.count()
    lr = LogisticRegression(labelCol="target", maxIter=100)
    rf = RandomForestClassifier(labelCol="target", numTrees=100, maxDepth=3, seed=seed, featureSubsetStrategy="sqrt")
    nb = NaiveBayes(labelCol="target", modelType="gaussian")
    votes = None
    for name, est in (("lr", lr), ("rf", rf), ("nb", nb)):
        p = _fit_predict(est, tr, te).select("seq", "target", F.col("prediction").alias(f"p_{name}"))
        votes = p if votes is None else votes.join(p.drop("target"), "seq")
    vote = F.when(F.col("p_lr") + F.col("p_rf") + F.col("p_nb") >= 2, 1).otherwise(0)
    results = {"vote": votes.agg(F.avg(F.when(vote == F.col("target"), 1.0).otherwise(0.0))).first()[0]}
    bag = RandomForestClassifier(labelCol="target", numTrees=10, maxDepth=30, seed=seed,
                                 featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0)
    results["bagging"] = _accuracy(_fit_predict(bag, tr, te))
    results["adaboost"] = _adaboost(tr, te, rounds=50, seed=seed)
    results["stacking"] = _stacking(tr, te, seed=seed)
    tr.unpersist()
    te.unpersist()
    rows = [(k, n_test, float(v) if v is not None else None) for k, v in results.items()]
    return train.sparkSession.createDataFrame(rows, "ensemble string, test_rows bigint, accuracy double")


def _adaboost(tr: DataFrame, te: DataFrame, rounds: int, seed: int) -> float:
    """Discrete AdaBoost (SAMME, two classes) with depth-1 trees refitted on reweighted rows.

    A stump is one comparison, so the weights and the summed vote are written
    as expressions over the stumps so far; no round copies the rows.
    """
    x = vector_to_array("features")
    data = tr.select("features", x.alias("x"), "target").persist()
    weight, votes = F.lit(1.0 / data.count()), F.lit(0.0)
    for _ in range(rounds):
        stump = DecisionTreeClassifier(labelCol="target", weightCol="w", maxDepth=1, seed=seed).fit(
            data.select("features", "target", weight.alias("w")))
        predicted = _stump_prediction(stump)
        wrong = predicted != F.col("target")
        err = data.select(weight.alias("w"), wrong.alias("wrong")).agg(
            (F.sum(F.when(F.col("wrong"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("e")).first()["e"]
        if err is None or err >= 0.5:
            break
        err = max(err, 1e-12)
        alpha = math.log((1 - err) / err)
        weight = weight * F.when(wrong, F.lit(math.exp(alpha))).otherwise(1.0)
        votes = votes + F.when(predicted == 1, F.lit(alpha)).otherwise(-alpha)
        if err <= 1e-12:
            break
    data.unpersist()
    return te.select("target", x.alias("x")).agg(
        F.avg(F.when(F.when(votes > 0, 1).otherwise(0) == F.col("target"), 1.0).otherwise(0.0))).first()[0]


def _stump_prediction(stump) -> Column:
    """The class that a fitted depth-1 tree gives to a row with the feature array ``x``."""
    root = stump._call_java("rootNode")
    if root.subtreeDepth() == 0:
        return F.lit(int(root.prediction()))
    split = root.split()
    return F.when(F.col("x")[split.featureIndex()] <= split.threshold(), int(root.leftChild().prediction())).otherwise(
        int(root.rightChild().prediction()))


def _stacking(tr: DataFrame, te: DataFrame, folds: int = 5, seed: int = 0) -> float:
    """Logistic regression over out-of-fold probabilities of the forest and a logistic model."""
    fold = (F.conv(F.substring(F.md5(F.col("seq").cast("string")), 1, 8), 16, 10).cast("long") % folds)
    data = tr.withColumn("_fold", fold)
    base = {"rf": lambda: RandomForestClassifier(labelCol="target", numTrees=100, maxDepth=3, seed=seed,
                                                 featureSubsetStrategy="sqrt"),
            "lr": lambda: LogisticRegression(labelCol="target", maxIter=100)}
    oof = None
    for k in range(folds):
        part = None
        for name, make in base.items():
            p = make().fit(data.filter(F.col("_fold") != k)).transform(data.filter(F.col("_fold") == k))
            p = p.select("seq", "target", vector_to_array("probability")[1].alias(f"s_{name}"))
            part = p if part is None else part.join(p.drop("target"), "seq")
        oof = part if oof is None else oof.unionByName(part)
    meta_in = VectorAssembler(inputCols=["s_rf", "s_lr"], outputCol="features").transform(oof)
    meta = LogisticRegression(labelCol="target", maxIter=100).fit(meta_in)
    test_in = te
    for name, make in base.items():
        p = make().fit(tr).transform(te).select("seq", vector_to_array("probability")[1].alias(f"s_{name}"))
        test_in = test_in.join(p, "seq")
    test_in = VectorAssembler(inputCols=["s_rf", "s_lr"], outputCol="meta").transform(
        test_in.drop("features")).withColumnRenamed("meta", "features")
    return _accuracy(meta.transform(test_in))


def model_ensembles(spark: SparkSession, root: str) -> DataFrame:
    return ensembles(*_split(spark, root))


def model_explanations(spark: SparkSession, root: str) -> DataFrame:
    return explanations(*_split(spark, root))


def permuted_values(rows: DataFrame, features: list[str], repeats: int, seed: int) -> DataFrame:
    """Each feature's values in ``repeats`` random orders, as ``(_feature, _rep, _r, _v)`` with ranks from 1.

    ``_feature`` is the position in ``features``. The order is that of a
    seeded hash, ties by ``seq``. Hashes spread evenly, so their first byte
    cuts each order into pieces; a piece's ranks start after the rows of the
    pieces before it, which a small table of counts tells.
    """
    order = F.floor(F.col("_key") / 256).cast("int")
    feature, rep = F.floor(order / repeats).cast("int"), order % repeats
    h = F.xxhash64(F.lit(seed), rep, F.array(*[F.lit(f) for f in features])[feature], F.col("seq"))
    values = [F.struct(F.lit(256 * i).alias("_key"), F.col(f).alias("_v")) for i, f in enumerate(f for f in features for _ in range(repeats))]
    cells = rows.select("seq", F.inline(F.array(*values)))
    # One short key for feature, repeat and piece, as these rows are many and are shuffled.
    cells = cells.select("seq", "_v", (F.col("_key") + F.shiftright(h, 56).cast("int") + 128).alias("_key"))
    earlier = Window.partitionBy(order).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).select(
        "_key", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = cells.withColumn("_rn", F.row_number().over(Window.partitionBy("_key").orderBy(h, "seq")))
    return numbered.join(F.broadcast(before), "_key").select(
        feature.alias("_feature"), rep.alias("_rep"), (F.col("_before") + F.col("_rn")).alias("_r"), "_v")


def explanations(train: DataFrame, test: DataFrame, repeats: int = 5, grid: int = 20, seed: int = 0) -> DataFrame:
    """Permutation importance of each feature and partial dependence of the buy probability on fast_close.

    Each (feature, repeat) orders the test rows by a seeded hash; the row at
    hash rank r donates its feature value to the row at rank r by ``seq``.
    Only these values travel, not copies of the rows.
    """
    model = fit_forest(train)
    base = cut_lineage(test.select("seq", "target", *FEATURES))
    donors = permuted_values(base, FEATURES, repeats, seed)
    ranked = rank_in_group(base.withColumn("_all", F.lit(0)), ["_all"], ["seq"], "_r").drop("_all", "seq")
    swapped = donors.join(ranked.hint("shuffle_hash"), "_r").select(
        "_feature", "_rep", "target",
        *[F.when(F.col("_feature") == i, F.col("_v")).otherwise(F.col(f)).alias(f) for i, f in enumerate(FEATURES)])
    right = F.when(F.col("predicted") == F.col("target"), 1.0).otherwise(0.0)
    base_acc = score(model, base).agg(F.avg(right)).first()[0]
    acc = score(model, swapped).groupBy("_feature", "_rep").agg(F.avg(right).alias("a"))
    drop = F.lit(base_acc) - F.col("a")
    imp = acc.groupBy("_feature").agg(F.avg(drop).alias("mean"), F.stddev_pop(drop).alias("std"))
    name = F.array(*[F.lit(f) for f in FEATURES])[F.col("_feature")]
    st = base.agg(F.min("fast_close").alias("lo"), F.max("fast_close").alias("hi")).first()
    values = [float(v) for v in np.linspace(st["lo"], st["hi"], grid)]
    points = F.array(*[F.lit(v) for v in values])
    on_grid = base.select(*[c for c in base.columns if c != "fast_close"], F.explode(points).alias("fast_close"))
    pds = score(model, on_grid).groupBy("fast_close").agg(F.avg("probability").alias("mean"))
    return imp.select(F.lit("importance").alias("kind"), name.alias("name"), "mean", "std").unionByName(
        pds.select(F.lit("pd").alias("kind"), F.col("fast_close").cast("string").alias("name"), "mean",
                   F.lit(None).cast("double").alias("std")))
