"""Model evaluation and feature preparation: metrics, folds, scalers, bins, scores and factor models.

Row-level work is Spark aggregates; only matrices sized by the number of
features (at most 17 x 17) reach the driver for a solve or an eigen
decomposition.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.ordinal import cumulative_sums
from tickforge.operators.quantiles import table_quantiles
from tickforge.plans.model import FEATURES, model_table, ordered_split
from tickforge.plans.returns import daily_returns
from tickforge.plans.signals import CONTINUOUS, signal_features_from_returns

CORE = ["fast_close", "slow_close", "fast_vol", "slow_vol"]


def _by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return signal_features_from_returns(daily_returns(spark, root), "by_symbol")


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    return ordered_split(model_table(spark, root)).filter(F.col("split") == "test")


def with_next_return(features: DataFrame) -> DataFrame:
    """The same symbol's next-row return as ``y``; rows without a next row are dropped."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (features.withColumn("y", F.lead("daily_return").over(w))
            .withColumn("_has", F.lead(F.lit(1)).over(w).isNotNull())
            .filter(F.col("_has")).drop("_has"))


# ---------------------------------------------------------------- classification metrics

def classification_summary(df: DataFrame, truth: str = "target", pred: str = "predicted",
                           prob: str = "probability") -> DataFrame:
    """Accuracy, balanced accuracy, Cohen's kappa, Matthews, Jaccard (class 1), log loss and Brier."""
    y, p, q = F.col(truth), F.col(pred), F.col(prob)
    c = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
               F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
               F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).alias("fn"),
               F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).alias("tn"),
               F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
               F.avg((q - y) * (q - y)).alias("brier"))
    tp, fp, fn, tn, n = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn", "n"))
    acc = (tp + tn) / n
    rec1, rec0 = F.try_divide(tp, tp + fn), F.try_divide(tn, tn + fp)
    bal = (F.coalesce(rec1, F.lit(0.0)) + F.coalesce(rec0, F.lit(0.0))) / 2
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    kappa = F.try_divide(acc - pe, 1 - pe)
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(den > 0, (tp * tn - fp * fn) / den)
    jac = F.try_divide(tp, tp + fp + fn)
    return c.select(acc.alias("accuracy"), bal.alias("balanced_accuracy"), kappa.alias("cohen_kappa"),
                    mcc.alias("matthews"), jac.alias("jaccard"), "log_loss", "brier")


def stand_in_predictions(test: DataFrame) -> DataFrame:
    """Rule predictions from the lagged crossover signal, with a clipped pseudo-probability."""
    eps = 1e-15
    prob = F.least(F.greatest((F.col("crossover_signal") + 1) / 2, F.lit(eps)), F.lit(1 - eps))
    return test.select("target", F.when(F.col("crossover_signal") == 1, 1).otherwise(0).alias("predicted"),
                       prob.alias("probability"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return classification_summary(stand_in_predictions(_test_rows(spark, root)))


def ranking_curves(df: DataFrame, score: str = "score", truth: str = "target") -> DataFrame:
    """ROC and precision points per distinct threshold, AUC, average precision and NDCG.

    Scores are counted per distinct value and accumulated in descending
    order by a range-partitioned running sum.
    """
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(truth)).cast("long").alias("_pos"), F.count(F.lit(1)).alias("_cnt"))
    per = per.withColumn("_neg", F.col("_cnt") - F.col("_pos")).withColumn("_key", -F.col("threshold"))
    cum = cumulative_sums(per, [], ["_key"], ["_pos", "_neg", "_cnt"], "c")
    tot = per.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N")).first()
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    tpr = F.col("c_pos") / F.lit(P) if P else F.lit(None).cast("double")
    fpr = F.col("c_neg") / F.lit(N) if N else F.lit(None).cast("double")
    prec = F.col("c_pos") / F.col("c_cnt")
    pts = cum.select("threshold", "_pos", "_neg", "_cnt", "c_pos", "c_neg", "c_cnt",
                     fpr.alias("fpr"), tpr.alias("tpr"), prec.alias("precision"))
    prev_tpr = F.when(F.lit(P) > 0, (F.col("c_pos") - F.col("_pos")) / F.lit(P or 1.0))
    prev_fpr = F.when(F.lit(N) > 0, (F.col("c_neg") - F.col("_neg")) / F.lit(N or 1.0))
    start = F.col("c_cnt") - F.col("_cnt") + 1
    disc = F.aggregate(F.sequence(start, F.col("c_cnt")), F.lit(0.0),
                       lambda acc, i: acc + 1.0 / F.log2(i + 1))
    gains = pts.select(
        ((F.col("fpr") - prev_fpr) * (F.col("tpr") + prev_tpr) / 2).alias("_auc"),
        ((F.col("tpr") - prev_tpr) * F.col("precision")).alias("_ap"),
        (F.col("_pos") / F.col("_cnt") * disc).alias("_dcg")).agg(
        F.sum("_auc").alias("auc"), F.sum("_ap").alias("average_precision"), F.sum("_dcg").alias("dcg")).first()
    idcg = float(np.sum(1.0 / np.log2(np.arange(2, int(P) + 2)))) if P else 0.0
    ndcg = gains["dcg"] / idcg if idcg > 0 else None
    return pts.select("threshold", "fpr", "tpr", "precision",
                      F.lit(gains["auc"]).cast("double").alias("auc"),
                      F.lit(gains["average_precision"]).cast("double").alias("average_precision"),
                      F.lit(ndcg).cast("double").alias("ndcg"))


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    test = _test_rows(spark, root)
    return ranking_curves(test.select(F.col("fast_close").alias("score"), "target"))


def regression_summary(df: DataFrame, truth: str = "y", pred: str = "p") -> DataFrame:
    """MAE, MSE, MSLE, median and maximum absolute error, explained variance and R²."""
    y, p = F.col(truth), F.col(pred)
    e = y - p
    a = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
               F.min(F.least(y, p)).alias("_lo"),
               F.avg(F.pow(F.log1p(F.greatest(y, F.lit(-1.0 + 1e-300))) - F.log1p(F.greatest(p, F.lit(-1.0 + 1e-300))), 2)).alias("_msle"),
               F.max(F.abs(e)).alias("max_error"), F.var_pop(e).alias("_ve"), F.var_pop(y).alias("_vy"),
               F.sum(e * e).alias("_sse")).first()
    med = table_quantiles(df.select(F.abs(e).alias("ae")), "ae", (0.5,))[0]
    n = a["n"]
    sst = a["_vy"] * n if a["_vy"] is not None else None
    r2 = 1 - a["_sse"] / sst if sst else None
    ev = 1 - a["_ve"] / a["_vy"] if a["_vy"] else None
    msle = a["_msle"] if a["_lo"] is not None and a["_lo"] >= -1 else None
    schema = ("n bigint, mae double, mse double, msle double, median_ae double, max_error double, "
              "explained_variance double, r2 double")
    return df.sparkSession.createDataFrame([(n, a["mae"], a["mse"], msle, med, a["max_error"], ev, r2)], schema)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = with_next_return(_by_symbol(spark, root))
    return regression_summary(rows.select("y", F.col("fast_close").alias("p")))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced class weights and the majority-class test accuracy a model must beat."""
    train = split.filter(F.col("split") == "train")
    counts = {r["target"]: r["count"] for r in train.groupBy("target").count().collect()}
    n = sum(counts.values())
    majority = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    test = split.filter(F.col("split") == "test").agg(
        F.avg(F.when(F.col("target") == majority, 1.0).otherwise(0.0)).alias("a")).first()["a"]
    rows = [(int(c), int(k), n / (2.0 * k), k / n, test) for c, k in sorted(counts.items())]
    return split.sparkSession.createDataFrame(
        rows, "class int, train_count bigint, weight double, prior_share double, majority_accuracy double")


def class_weight_baseline(spark: SparkSession, root: str) -> DataFrame:
    return class_weights(ordered_split(model_table(spark, root)))


# ---------------------------------------------------------------- folds

def date_blocks(dates: list, blocks: int = 6) -> list[tuple]:
    """Consecutive blocks of sorted dates; the first ``len % blocks`` blocks are one date longer."""
    base, extra = divmod(len(dates), blocks)
    out, i = [], 0
    for b in range(blocks):
        size = base + (1 if b < extra else 0)
        out += [(d, b) for d in dates[i:i + size]]
        i += size
    return out


def fold_columns(table: DataFrame, blocks: int = 6, groups: int = 5) -> DataFrame:
    """Walk-forward block and test fold per row by date, and a hashed group fold per symbol."""
    dates = sorted(r[0] for r in table.select("trade_date").distinct().collect())
    spark = table.sparkSession
    blk = spark.createDataFrame(date_blocks(dates, blocks), "trade_date date, block int")
    gfold = (F.conv(F.substring(F.md5(F.col("symbol")), 1, 8), 16, 10).cast("long") % groups).cast("int")
    return (table.join(F.broadcast(blk), "trade_date")
            .select("symbol", "trade_date", "block",
                    F.when(F.col("block") > 0, F.col("block")).cast("int").alias("ts_fold"),
                    gfold.alias("group_fold")))


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    return fold_columns(model_table(spark, root))


# ---------------------------------------------------------------- scalers and bins

def scaled_features(features: DataFrame, col: str = "fast_close", vector: tuple[str, ...] = tuple(CORE)) -> DataFrame:
    """Standard, robust and max-abs scaling of one feature, and unit-norm rows of several."""
    st = features.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"),
                      F.max(F.abs(F.col(col))).alias("mx")).first()
    q25, q50, q75 = table_quantiles(features, col, (0.25, 0.5, 0.75))
    x = F.col(col)
    std = x - F.lit(st["m"]) if not st["s"] else (x - F.lit(st["m"])) / F.lit(st["s"])
    if not st["s"]:
        std = F.when(x.isNotNull(), F.lit(0.0))
    rng = (q75 - q25) if q25 is not None else 0.0
    robust = (x - F.lit(q50)) / F.lit(rng) if rng else x - F.lit(q50)
    maxabs = x / F.lit(st["mx"]) if st["mx"] else x
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in vector), F.lit(0.0)))
    l2 = F.array(*[F.when(norm > 0, F.col(c) / norm).otherwise(F.col(c)) for c in vector])
    return features.select("symbol", "trade_date", std.alias(f"std_{col}"), robust.alias(f"robust_{col}"),
                           maxabs.alias(f"maxabs_{col}"), l2.alias("l2"))


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    return scaled_features(_by_symbol(spark, root))


def kbins(features: DataFrame, col: str = "fast_vol", bins: int = 5, merge_tol: float = 1e-8) -> DataFrame:
    """Quantile bins (close edges merged) and equal-width bins; the maximum falls in the last bin."""
    vals = features.filter(F.col(col).isNotNull())
    qs = [k / bins for k in range(bins + 1)]
    q_edges = table_quantiles(vals, col, qs)
    kept = [q_edges[0]]
    for e in q_edges[1:]:
        if e - kept[-1] > merge_tol:
            kept.append(e)
    st = vals.agg(F.min(col).alias("a"), F.max(col).alias("b")).first()
    u_edges = list(np.linspace(st["a"], st["b"], bins + 1)) if st["a"] is not None else []
    x = F.col(col)

    def digitize(edges):
        inner = edges[1:-1]
        k = sum((F.when(x >= F.lit(float(e)), 1).otherwise(0) for e in inner), F.lit(0))
        return F.least(k, F.lit(max(len(edges) - 2, 0))).cast("int")

    return vals.select("symbol", "trade_date", x.alias(col), digitize(kept).alias("q_bin"),
                       digitize(u_edges).alias("u_bin"))


def feature_kbins(spark: SparkSession, root: str) -> DataFrame:
    return kbins(_by_symbol(spark, root))


def selection_scores(table: DataFrame, features: list[str] = FEATURES, k: int = 10) -> DataFrame:
    """Variance, ANOVA F and sum-based chi-square of each feature against the label; the best k."""
    y = F.col("target")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("n1")]
    for f in features:
        x = F.col(f)
        aggs += [F.var_pop(x).alias(f"v_{f}"), F.sum(x).alias(f"s_{f}"), F.min(x).alias(f"lo_{f}"),
                 F.sum(F.when(y == 1, x)).alias(f"s1_{f}"), F.sum(x * x).alias(f"q_{f}"),
                 F.sum(F.when(y == 1, x * x)).alias(f"q1_{f}")]
    a = table.agg(*aggs).first()
    n, n1 = a["n"], a["n1"] or 0
    n0 = n - n1
    rows = []
    for f in features:
        s, s1, q, q1 = a[f"s_{f}"], a[f"s1_{f}"] or 0.0, a[f"q_{f}"], a[f"q1_{f}"] or 0.0
        s0, q0 = s - s1, q - q1
        fscore = None
        if n0 > 0 and n1 > 0 and n > 2:
            m, m0, m1 = s / n, s0 / n0, s1 / n1
            ssb = n0 * (m0 - m) ** 2 + n1 * (m1 - m) ** 2
            ssw = (q0 - n0 * m0 ** 2) + (q1 - n1 * m1 ** 2)
            fscore = (ssb / 1) / (ssw / (n - 2)) if ssw > 0 else None
        chi = None
        if a[f"lo_{f}"] is not None and a[f"lo_{f}"] >= 0 and n > 0:
            terms = []
            for obs, share in ((s0, n0 / n), (s1, n1 / n)):
                exp = s * share
                terms.append((obs - exp) ** 2 / exp if exp > 0 else None)
            chi = None if any(t is None for t in terms) else sum(terms)
        var = a[f"v_{f}"]
        rows.append((f, var, fscore, chi, var == 0))
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
    best = {r[0] for r in order[:k]}
    out = [(*r, r[0] in best) for r in rows]
    return table.sparkSession.createDataFrame(
        out, "feature string, variance double, f_score double, chi2 double, flat boolean, selected boolean")


def feature_selection_scores(spark: SparkSession, root: str) -> DataFrame:
    return selection_scores(model_table(spark, root))


# ---------------------------------------------------------------- covariance and factors

def _gram(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and population covariance of ``cols`` from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    a = df.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = a[f"c{i}_{j}"] or 0.0
    return np.array([a[f"m{i}"] for i in range(p)], dtype=float), cov, int(a["n"])


def _toward_sphere(cov: np.ndarray, sphere: np.ndarray, fourth_moment: float, n: int) -> np.ndarray:
    """Ledoit and Wolf's (2004) mix of a covariance with the sphere of the same mean variance.

    The weight of the sphere is the expected squared error of the covariance
    over its squared distance from the sphere, at most 1. The error is the mean
    of ``|x x' - cov|^2`` over the rows, divided by their number; as the rows'
    products average to ``cov``, that mean is the fourth moment less ``|cov|^2``.
    """
    error = (fourth_moment - np.square(cov).sum()) / n
    distance = np.square(cov - sphere).sum()
    weight = min(1.0, error / distance) if distance > 0 else 0.0
    return weight * sphere + (1 - weight) * cov


def shrunk_covariance(features: DataFrame, cols: list[str] = CORE, shrinkage: float = 0.1) -> DataFrame:
    """Empirical, fixed-shrinkage and Ledoit-Wolf covariances, and the largest Mahalanobis distance."""
    x = features.select(*cols).na.drop()
    mean, emp, n = _gram(x, cols)
    p = len(cols)
    sphere = np.eye(p) * np.trace(emp) / p
    shrunk = (1 - shrinkage) * emp + shrinkage * sphere
    centred = [F.col(c) - F.lit(float(mean[i])) for i, c in enumerate(cols)]
    length = sum((z * z for z in centred), F.lit(0.0))
    fourth_moment = x.agg(F.avg(length * length)).first()[0] or 0.0
    lw = _toward_sphere(emp, sphere, fourth_moment, n)
    inv = np.linalg.inv(shrunk)
    quad = sum((centred[i] * centred[j] * F.lit(float(inv[i, j])) for i in range(p) for j in range(p)), F.lit(0.0))
    dmax = x.agg(F.max(F.sqrt(F.greatest(quad, F.lit(0.0))))).first()[0]
    rows = []
    for name, m in (("empirical", emp), ("shrunk", shrunk), ("ledoit_wolf", lw)):
        rows += [(name, i, j, float(m[i, j])) for i in range(p) for j in range(p)]
    rows.append(("max_mahalanobis", 0, 0, float(dmax) if dmax is not None else None))
    return features.sparkSession.createDataFrame(rows, "method string, i int, j int, value double")


def shrunk_return_covariance(spark: SparkSession, root: str) -> DataFrame:
    return shrunk_covariance(_by_symbol(spark, root))


def principal_factors(features: DataFrame, cols: list[str] = CONTINUOUS) -> DataFrame:
    """Principal components of the standardised features; the largest loading of each is positive."""
    x = features.select(*cols).na.drop()
    mean, cov_pop, n = _gram(x, cols)
    sd = np.sqrt(np.diag(cov_pop))
    scale = np.where(sd > 0, sd, np.inf)
    corr = cov_pop / np.outer(scale, scale) * n / (n - 1) if n > 1 else np.zeros_like(cov_pop)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(np.sum(vals))
    rows = []
    for k in range(len(cols)):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((k + 1, float(vals[k]), float(vals[k] / total) if total > 0 else None, [float(t) for t in v]))
    return features.sparkSession.createDataFrame(
        rows, "component int, explained_variance double, explained_ratio double, loadings array<double>")


def principal_return_factors(spark: SparkSession, root: str) -> DataFrame:
    return principal_factors(_by_symbol(spark, root))


def random_features(table: DataFrame, cols: list[str] = FEATURES, dims: int = 4, fourier: int = 16,
                    gamma: float = 1.0, seed: int = 0) -> DataFrame:
    """A seeded Gaussian projection and random Fourier features, applied as column expressions."""
    rng = np.random.RandomState(seed)
    R = rng.normal(0.0, math.sqrt(1.0 / dims), size=(len(cols), dims))
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(cols), fourier))
    b = rng.uniform(0.0, 2 * math.pi, size=fourier)
    xs = [F.col(c) for c in cols]
    proj = F.array(*[sum((xs[i] * F.lit(float(R[i, j])) for i in range(len(cols))), F.lit(0.0))
                     for j in range(dims)])
    rff = F.array(*[F.lit(math.sqrt(2.0 / fourier)) * F.cos(
        sum((xs[i] * F.lit(float(W[i, j])) for i in range(len(cols))), F.lit(0.0)) + F.lit(float(b[j])))
        for j in range(fourier)])
    return table.select("symbol", "trade_date", proj.alias("proj"), rff.alias("rff"))


def random_projection_features(spark: SparkSession, root: str) -> DataFrame:
    return random_features(model_table(spark, root))


def least_squares(rows: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """OLS from the distributed Gram matrix; the pseudo-inverse gives the minimum-norm solution."""
    cols = ["_one", *xs]
    d = rows.select(F.lit(1.0).alias("_one"), *xs, y).na.drop()
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}") for i, a in enumerate(cols)
            for j, b in enumerate(cols) if j >= i]
    aggs += [F.sum(F.col(a) * F.col(y)).alias(f"h{i}") for i, a in enumerate(cols)]
    aggs += [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    a = d.agg(*aggs).first()
    p = len(cols)
    G = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            G[i, j] = G[j, i] = a[f"g{i}_{j}"] or 0.0
    h = np.array([a[f"h{i}"] or 0.0 for i in range(p)])
    beta = np.linalg.pinv(G) @ h
    fit = sum((F.col(c) * F.lit(float(beta[i])) for i, c in enumerate(cols)), F.lit(0.0))
    r = d.agg(F.sum(F.pow(F.col(y) - fit, 2)).alias("sse"),
              F.sum(F.pow(F.col(y) - F.lit(a["my"]), 2)).alias("sst")).first()
    r2 = 1 - r["sse"] / r["sst"] if r["sst"] else None
    names = ["intercept", *xs]
    return rows.sparkSession.createDataFrame([(names[i], float(beta[i]), r2, int(a["n"])) for i in range(p)],
                                             "term string, coef double, r2 double, n bigint")


def linear_return_regression(spark: SparkSession, root: str) -> DataFrame:
    return least_squares(with_next_return(_by_symbol(spark, root)), "y", CORE)


def quantile_power(features: DataFrame, col: str = "slow_vol") -> DataFrame:
    """Empirical-CDF uniform scores (average ranks) and a fitted, standardised Yeo-Johnson transform.

    λ is searched on a coarse grid over [-3, 3] and refined at step 0.01;
    each grid is one aggregate over the rows.
    """
    vals = features.filter(F.col(col).isNotNull())
    counts = vals.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    cum = cumulative_sums(counts, [], [col], ["_c"], "k")
    n = vals.count()
    ranks = cum.select(col, ((F.col("k_c") - F.col("_c")) + (F.col("_c") + 1) / 2.0).alias("_rank"))
    x = F.col(col)
    pos = F.when(x >= 0, 1.0).otherwise(0.0)

    def yj(lmb: float):
        if abs(lmb) < 1e-12:
            a = F.log1p(x)
        else:
            a = (F.pow(x + 1, F.lit(lmb)) - 1) / F.lit(lmb)
        if abs(lmb - 2) < 1e-12:
            b = -F.log1p(-x)
        else:
            b = -(F.pow(1 - x, F.lit(2 - lmb)) - 1) / F.lit(2 - lmb)
        return F.when(x >= 0, a).otherwise(b)

    logsum = vals.agg(F.sum(F.signum(x) * F.log1p(F.abs(x)))).first()[0] or 0.0

    def best(grid):
        aggs = []
        for k, lmb in enumerate(grid):
            aggs.append(F.var_pop(yj(lmb)).alias(f"v{k}"))
        a = vals.agg(*aggs).first()
        scores = []
        for k, lmb in enumerate(grid):
            v = a[f"v{k}"]
            scores.append(-n / 2.0 * math.log(v) + (lmb - 1) * logsum if v and v > 0 else -math.inf)
        return grid[int(np.argmax(scores))]

    coarse = [round(-3 + 0.1 * k, 10) for k in range(61)]
    lam = best(coarse)
    fine = [round(lam - 0.1 + 0.01 * k, 10) for k in range(21) if -3 <= lam - 0.1 + 0.01 * k <= 3]
    lam = best(fine)
    st = vals.agg(F.avg(yj(lam)).alias("m"), F.stddev_pop(yj(lam)).alias("s")).first()
    normal = (yj(lam) - F.lit(st["m"])) / F.lit(st["s"]) if st["s"] else F.lit(0.0)
    uniform = (F.col("_rank") - 1) / F.lit(max(n - 1, 1))
    return (vals.join(ranks, col).select("symbol", "trade_date", uniform.alias("uniform"), normal.alias("normal"),
                                         F.lit(float(lam)).alias("lambda")))


def quantile_power_transform(spark: SparkSession, root: str) -> DataFrame:
    return quantile_power(_by_symbol(spark, root))
