"""Regression with ridge, lasso and elastic-net penalties, all from one pass over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.plans.evaluation import CORE
from tickforge.plans.returns import daily_returns
from tickforge.plans.signals import signal_features_from_returns
from tickforge.session import cut_lineage

#: Share of the absolute penalty in each kind; the rest penalises squares.
PENALTIES = {"ridge": 0.0, "elastic_net": 0.5, "lasso": 1.0}
STRENGTHS = (0.00001, 0.0001, 0.001, 0.01)
TERMS = [*CORE, "bollinger_mid_band", "bollinger_std"]


def minimise(gram: np.ndarray, target: np.ndarray, strength: float, share: float) -> np.ndarray:
    """Coefficients b with the least ``b'Gb/2 - b'h + strength * (share * |b| + (1 - share) * b'b / 2)``.

    Coordinate descent finds which coefficients are zero and the signs of the
    others; for these the minimum is then the solution of a linear system,
    which is taken once it meets the optimality conditions.
    """
    gram = gram + strength * (1 - share) * np.eye(len(target))
    edge, b = strength * share, np.zeros(len(target))
    scale = max(np.abs(target).max(), 1e-300)
    for _ in range(10_000):
        for _ in range(100):
            for j in np.flatnonzero(np.diag(gram) > 0):
                pull = target[j] - gram[j] @ b + gram[j, j] * b[j]
                b[j] = np.sign(pull) * max(abs(pull) - edge, 0) / gram[j, j]
        active, exact = np.flatnonzero(b), np.zeros_like(b)
        exact[active] = np.linalg.lstsq(gram[np.ix_(active, active)], target[active] - edge * np.sign(b[active]), rcond=None)[0]
        slope = target - gram @ exact
        if ((np.sign(exact) == np.sign(b)).all() and (np.abs(slope) <= edge + 1e-10 * scale).all()
                and np.allclose(slope[active], edge * np.sign(b[active]), rtol=0, atol=1e-10 * scale)):
            return exact
    return b


def penalised_fits(rows: DataFrame, y: str, terms: list[str], strengths: tuple[float, ...] = STRENGTHS) -> DataFrame:
    """Fit every penalty and strength on the rows marked ``train`` and measure it on the others.

    Terms are standardised by the training rows; a constant one gets 0. Spark
    sums the products of all terms once for each part. The fits and their
    errors need only these sums. Rows with a null take no part.
    """
    rows = cut_lineage(rows.select("train", F.col(y).alias("_y"), *terms).dropna())
    columns = ["_y", *terms]
    first = rows.filter("train").agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    schema = "penalty string, strength double, term string, coef double, holdout_mse double, best boolean"
    if first["m__y"] is None:
        return rows.sparkSession.createDataFrame([], schema)
    flat = {c: first[f"s_{c}"] <= 1e-12 * abs(first[f"m_{c}"]) for c in terms}
    z = rows.select("train", (F.col("_y") - first["m__y"]).alias("_y"), F.lit(1.0).alias("_one"), *[
        F.lit(0.0).alias(c) if flat[c] else ((F.col(c) - first[f"m_{c}"]) / first[f"s_{c}"]).alias(c) for c in terms])
    names = ["_y", "_one", *terms]
    sums = {r["train"]: np.array([[r[f"{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
            for r in z.groupBy("train").agg(*[F.avg(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(names)
                                              for j, b in enumerate(names) if i <= j]).collect()}
    fits = []
    for penalty, share in PENALTIES.items():
        for strength in strengths:
            b = minimise(sums[True][2:, 2:], sums[True][2:, 0], strength, share)
            away = np.concatenate([[1.0, 0.0], -b])
            error = float(away @ sums[False] @ away) if False in sums else None
            fits.append((penalty, strength, [first["m__y"], *b], error))
    best = min(range(len(fits)), key=lambda i: fits[i][3]) if False in sums else None
    return rows.sparkSession.createDataFrame(
        [(penalty, strength, term, float(coef), error, i == best) for i, (penalty, strength, b, error) in enumerate(fits)
         for term, coef in zip(["intercept", *terms], b)], schema)


def penalised_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Next-day returns on six signals; the first 70 percent of the dates train, later ones measure."""
    rows = signal_features_from_returns(daily_returns(spark, root), "by_symbol")
    ahead = F.lead("daily_return").over(Window.partitionBy("symbol").orderBy("trade_date"))
    rows = cut_lineage(rows.select("trade_date", *TERMS, ahead.alias("actual")).filter("actual IS NOT NULL"))
    dates = sorted(r[0] for r in rows.select("trade_date").distinct().collect())
    train = dates[:int(len(dates) * 0.7 + 1e-9)]
    return penalised_fits(rows.withColumn("train", F.col("trade_date") <= F.lit(train[-1] if train else None).cast("date")), "actual", TERMS)
