"""Linear regressors fitted from sufficient statistics.

One aggregation over the rows yields, per fold, the Gram matrix of the
features (with a column of ones), the feature-label products and the label's
sum of squares. Least squares, ridge, lasso and elastic net are then solved on
those small matrices on the driver, exactly, and so is the error of any
coefficient vector on any fold. Cross-validating a whole grid costs one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Stats:
    """Uncentred sums over a set of rows: n, X'X, X'y, y'y (X has a leading column of ones)."""
    n: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    def __add__(self, other: Stats) -> Stats:
        return Stats(self.n + other.n, self.xtx + other.xtx, self.xty + other.xty,
                     self.yty + other.yty)

    def __sub__(self, other: Stats) -> Stats:
        return Stats(self.n - other.n, self.xtx - other.xtx, self.xty - other.xty,
                     self.yty - other.yty)

    def sse(self, coef: np.ndarray) -> float:
        """Sum of squared errors of (intercept, slopes) ``coef`` over these rows."""
        return float(self.yty - 2 * coef @ self.xty + coef @ self.xtx @ coef)

    def rmse(self, coef: np.ndarray) -> float:
        return float(np.sqrt(max(self.sse(coef), 0.0) / self.n))


def gram_stats(df: DataFrame, features: list[str], label: str,
               group: Column | str | None = None) -> dict:
    """Sufficient statistics per group value (or under key None), from one aggregation.

    Only rows with every feature and the label present take part. The result
    has (p + 1)^2 numbers per group, whatever the row count.
    """
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    p = len(cols)
    aggs = [F.count(F.lit(1)).cast("double").alias("n"),
            F.sum(y * y).alias("yty")]
    for i in range(p):
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
    keep = df.where(F.col(label).isNotNull())
    for f in features:
        keep = keep.where(F.col(f).isNotNull())
    if group is None:
        rows = [(None, r) for r in keep.agg(*aggs).collect()]
    else:
        g = F.col(group) if isinstance(group, str) else group
        rows = [(r["_g"], r) for r in keep.groupBy(g.alias("_g")).agg(*aggs).collect()]
    out = {}
    for key, r in rows:
        if r["n"] == 0:
            continue
        xtx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        xty = np.array([r[f"xy_{i}"] for i in range(p)])
        out[key] = Stats(r["n"], xtx, xty, r["yty"])
    return out


def total(stats: dict) -> Stats:
    vals = list(stats.values())
    acc = vals[0]
    for s in vals[1:]:
        acc = acc + s
    return acc


def _centred(s: Stats) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    mean = s.xtx[0, 1:] / s.n
    my = s.xty[0] / s.n
    sxx = s.xtx[1:, 1:] - s.n * np.outer(mean, mean)
    sxy = s.xty[1:] - s.n * mean * my
    return sxx, sxy, mean, my


def fit_ridge(s: Stats, alpha: float = 0.0) -> np.ndarray:
    """Minimise SSE + alpha * |b|^2 with an unpenalised intercept; alpha = 0 is least squares."""
    sxx, sxy, mean, my = _centred(s)
    b = np.linalg.lstsq(sxx + alpha * np.eye(len(sxy)), sxy, rcond=None)[0]
    return np.concatenate([[my - mean @ b], b])


def fit_elastic_net(s: Stats, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-12,
                    max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise SSE / (2n) + alpha * rho * |b|_1 + alpha * (1 - rho) / 2 * |b|^2.

    Cyclic coordinate descent on the centred Gram matrix (the intercept is not
    penalised); each sweep costs O(p^2), independent of the row count.
    """
    sxx, sxy, mean, my = _centred(s)
    n = s.n
    p = len(sxy)
    b = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if sxx[j, j] <= 0:
                continue
            rho = (sxy[j] - sxx[j] @ b + sxx[j, j] * b[j]) / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sxx[j, j] / n + l2)
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol * (1 + np.abs(b).max()):
            break
    return np.concatenate([[my - mean @ b], b])


def coefficients_frame(spark: SparkSession, features: list[str], coef: np.ndarray
                       ) -> DataFrame:
    """(term, coefficient) rows: 'intercept' then one per feature."""
    terms = ["intercept", *features]
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, coef)],
                                 "term string, coefficient double")


def predict_expr(features: list[str], coef: np.ndarray) -> Column:
    """b0 + sum b_j x_j as a column expression (runs inside whole-stage codegen)."""
    expr = F.lit(float(coef[0]))
    for f, c in zip(features, coef[1:]):
        expr = expr + F.lit(float(c)) * F.col(f).cast("double")
    return expr


def fold_rmse(stats: dict, fit) -> dict:
    """RMSE of ``fit`` (a Stats -> coef function) on each fold, fitted on the other folds."""
    all_rows = total(stats)
    return {k: s.rmse(fit(all_rows - s)) for k, s in stats.items()}
