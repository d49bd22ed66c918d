"""Linear quantile regression with an L1 penalty, fitted by majorize-minimize rounds.

Each round replaces the check loss by a weighted quadratic that touches it at
the current fit (Hunter and Lange, 2000), so a round is one weighted least
squares solve. Its statistics come from one pass over the data in which every
task folds its rows into small per-model matrices with NumPy; many models (a
whole grid, each fold held out in turn) share that pass. Rows are first
compressed to distinct (features, label, fold) with counts, which is exact for
a sum-of-losses objective.
"""

from __future__ import annotations

from dataclasses import dataclass

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate.models.parts import in_few_parts

EPS = 1e-6
# Rows whose residuals by all models are held at once.
SLICE = 2_000


@dataclass(frozen=True)
class QuantileSpec:
    q: float
    alpha: float
    held_out: int | None = None   # fit on rows outside this fold; None = all rows


def compress(df: DataFrame, features: list[str], label: str, fold: str | None) -> DataFrame:
    """Distinct (features, label, fold) with their row counts (complete rows only)."""
    cols = [*features, label] + ([fold] if fold else [])
    keep = df
    for c in cols:
        keep = keep.where(F.col(c).isNotNull())
    fold_col = F.col(fold).cast("int") if fold else F.lit(-1)
    return (keep.select(*[F.col(c).cast("double").alias(c) for c in [*features, label]],
                        fold_col.alias("_fold"))
            .groupBy(*features, label, "_fold").agg(F.count(F.lit(1)).cast("double")
                                                    .alias("_w")))


def _round_stats(data: DataFrame, features: list[str], label: str,
                 specs: list[QuantileSpec], coefs: np.ndarray) -> list[tuple]:
    p = len(features) + 1
    spec_q = np.array([s.q for s in specs])[:, None]
    held = np.array([-99 if s.held_out is None else s.held_out for s in specs])

    def fold_batches(batches):
        a = np.zeros((len(specs), p * p))
        c = np.zeros((len(specs), p))
        loss = np.zeros(len(specs))
        n = np.zeros(len(specs))
        for pdf in batches:
            every = np.column_stack([np.ones(len(pdf)), *(pdf[f] for f in features), pdf[label], pdf["_w"]])
            fold = pdf["_fold"].to_numpy()
            # models that hold out the same fold are fitted on the same rows, all at once
            for out in np.unique(held):
                mine, kept = held == out, every[fold != out]
                q = spec_q[mine]
                for at in range(0, len(kept), SLICE):
                    x, y, w = np.split(kept[at:at + SLICE], [p, p + 1], axis=1)
                    r = y.T - coefs[mine] @ x.T
                    loss[mine] += (np.maximum(q * r, (q - 1) * r) @ w)[:, 0]
                    n[mine] += w.sum()
                    u = w.T / (2 * np.maximum(np.abs(r), EPS))
                    a[mine] += u @ (x[:, :, None] * x[:, None]).reshape(len(x), -1)
                    c[mine] += u @ (x * y) + (q - 0.5) * (w.T @ x)
        yield pd.DataFrame({"m": np.arange(len(specs)), "a": list(a),
                            "c": list(c), "loss": loss, "n": n})

    schema = "m long, a array<double>, c array<double>, loss double, n double"
    parts = data.mapInPandas(fold_batches, schema)
    summed = parts.groupBy("m").agg(
        F.aggregate(F.collect_list("a"), F.array_repeat(F.lit(0.0), p * p),
                    lambda acc, v: F.zip_with(acc, v, lambda s, t: s + t)).alias("a"),
        F.aggregate(F.collect_list("c"), F.array_repeat(F.lit(0.0), p),
                    lambda acc, v: F.zip_with(acc, v, lambda s, t: s + t)).alias("c"),
        F.sum("loss").alias("loss"), F.sum("n").alias("n"))
    return sorted((r["m"], np.array(r["a"]).reshape(p, p), np.array(r["c"]), r["loss"], r["n"])
                  for r in summed.collect())


def fit_quantile_models(data: DataFrame, features: list[str], label: str,
                        specs: list[QuantileSpec], rounds: int = 200,
                        tol: float = 1e-6) -> np.ndarray:
    """Coefficients (intercept first) of every spec, from shared majorize-minimize rounds.

    Rounds stop once no model's objective, its penalty included, changes by more than
    ``tol`` of itself. A warning tells when ``rounds`` end before that.

    ``data`` is the output of :func:`compress`. Per round and model, the
    surrogate's minimiser solves (A/n + alpha D) b = c/n, where D holds
    1/|b_j| for the penalised slopes (the same majorisation of |b_j|).
    """
    p = len(features) + 1
    data = in_few_parts(data)
    coefs = np.zeros((len(specs), p))
    alphas = np.array([s.alpha for s in specs])
    before = np.full(len(specs), np.inf)
    for step in range(rounds):
        stats = _round_stats(data, features, label, specs, coefs)
        new = coefs.copy()
        objective = alphas * np.abs(coefs[:, 1:]).sum(axis=1)
        for m, a, c, loss, n in stats:
            d = np.zeros(p)
            # the first round starts from zero slopes, so it runs unpenalised
            if specs[m].alpha > 0 and step > 0:
                d[1:] = specs[m].alpha / np.maximum(np.abs(coefs[m, 1:]), 1e-8)
            new[m] = np.linalg.lstsq(a / n + np.diag(d), c / n, rcond=None)[0]
            objective[m] += loss / n
        # the unpenalised first round may raise the objective, so it is not compared
        if step > 1 and np.all(np.abs(before - objective) <= tol * np.abs(objective)):
            break
        coefs, before = new, objective
    else:
        warnings.warn(f"quantile fit: objectives still changing after {rounds} rounds", stacklevel=2)
    return coefs
