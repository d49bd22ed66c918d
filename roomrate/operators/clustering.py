"""K-means with many seeded starts, and principal components, on assembled feature rows.

Both fit from distributed sums: k-means runs Lloyd rounds in which every task
assigns its rows for all starts at once (NumPy inside the task) and returns
per-centre sums; PCA needs one aggregation of the covariance. The driver only
holds centres and a small covariance matrix. Applying a fit is a column
expression, so scoring rows never leave their partitions.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrate.functions.draws import uniform


def _vectors(df: DataFrame, exprs: list[Column]) -> DataFrame:
    """Distinct feature vectors with their row counts (exact for squared-distance sums)."""
    return (df.select(F.array(*[e.cast("double") for e in exprs]).alias("v"))
            .groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w")))


def _initial_centres(vectors: DataFrame, k: int, starts: int, seed: int) -> np.ndarray:
    """k distinct vectors per start, taken in seeded hash order (one distributed top-n)."""
    keyed = vectors.select("v", uniform(seed, F.to_json("v"), stream="init").alias("u"))
    picked = [r["v"] for r in keyed.orderBy("u").limit(k * starts).collect()]
    d = len(picked[0])
    centres = np.zeros((starts, k, d))
    for i in range(starts * k):
        centres[i // k, i % k] = picked[i % len(picked)]
    return centres


def _lloyd_round(vectors: DataFrame, centres: np.ndarray):
    starts, k, d = centres.shape
    flat = centres.reshape(starts * k, d)
    norms = (flat ** 2).sum(axis=1)

    def fold(batches):
        sums = np.zeros((starts, k, d))
        counts = np.zeros((starts, k))
        cost = np.zeros(starts)
        for pdf in batches:
            x = np.stack(pdf["v"].to_numpy())
            w = pdf["w"].to_numpy()
            dist = (x ** 2).sum(axis=1)[:, None] - 2 * x @ flat.T + norms[None, :]
            dist = np.maximum(dist, 0.0).reshape(len(x), starts, k)
            lab = dist.argmin(axis=2)
            cost += (w[:, None] * dist.min(axis=2)).sum(axis=0)
            # weighted assignment matrix (rows x all centres of all starts): one
            # matrix product gives every start's centre sums
            assign = np.zeros((len(x), starts * k))
            assign[np.arange(len(x))[:, None], lab + (np.arange(starts) * k)[None, :]] = \
                w[:, None]
            sums += (assign.T @ x).reshape(starts, k, d)
            counts += assign.sum(axis=0).reshape(starts, k)
        yield pd.DataFrame({"s": np.arange(starts), "sums": list(sums.reshape(starts, -1)),
                            "counts": list(counts), "cost": cost})

    parts = vectors.mapInPandas(fold, "s long, sums array<double>, counts array<double>, "
                                      "cost double").collect()
    sums = np.zeros((starts, k, d))
    counts = np.zeros((starts, k))
    cost = np.zeros(starts)
    for r in parts:
        sums[r["s"]] += np.array(r["sums"]).reshape(k, d)
        counts[r["s"]] += np.array(r["counts"])
        cost[r["s"]] += r["cost"]
    return sums, counts, cost


def fit_kmeans(df: DataFrame, exprs: list[Column], k: int = 5, starts: int = 50,
               seed: int = 0, max_rounds: int = 100) -> tuple[np.ndarray, float]:
    """Centres (k x d) of the start with the lowest total squared distance.

    Rounds continue until no centre moves, so every centre is the mean of the
    rows nearest to it. A start that empties a cluster keeps that centre in place
    and is only chosen when every cluster holds rows.
    """
    # one slice of the (bounded) distinct vectors per core, so every Lloyd pass
    # uses the whole cluster even when the vectors are few megabytes
    slices = df.sparkSession.sparkContext.defaultParallelism
    vectors = _vectors(df, exprs).repartition(slices).persist()
    try:
        centres = _initial_centres(vectors, k, starts, seed)
        for _ in range(max_rounds):
            sums, counts, cost = _lloyd_round(vectors, centres)
            new = np.where(counts[:, :, None] > 0,
                           sums / np.maximum(counts[:, :, None], 1e-300), centres)
            moved = np.abs(new - centres).max()
            centres = new
            if moved == 0:
                break
        else:
            warnings.warn(f"centres still move by {moved:.3g} after {max_rounds} rounds")
        sums, counts, cost = _lloyd_round(vectors, centres)
    finally:
        vectors.unpersist()
    full = (counts > 0).all(axis=1)
    order = np.where(full, cost, np.inf)
    best = int(np.argmin(order))
    return centres[best], float(cost[best])


def distance_exprs(exprs: list[Column], centres: np.ndarray) -> list[Column]:
    """Euclidean distance of the row's vector to each centre, as column expressions."""
    out = []
    for c in centres:
        sq = None
        for e, v in zip(exprs, c):
            term = (e.cast("double") - F.lit(float(v))) ** 2
            sq = term if sq is None else sq + term
        out.append(F.sqrt(sq))
    return out


def nearest_expr(distances: list[Column]) -> Column:
    """Index of the smallest distance, ties to the lower index."""
    best = F.lit(0)
    best_d = distances[0]
    for i, d in enumerate(distances[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


# ------------------------------------------------------------------ principal components

def moment_sums(df: DataFrame, exprs: list[Column]) -> tuple[float, np.ndarray, np.ndarray]:
    """(n, sum x, sum x x') of the assembled vectors; each task folds its rows with NumPy."""
    d = len(exprs)
    vec = df.select(F.array(*[e.cast("double") for e in exprs]).alias("v"))

    def fold(batches):
        n, s, m2 = 0.0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["v"].to_numpy())
            n += len(x)
            s += x.sum(axis=0)
            m2 += x.T @ x
        yield pd.DataFrame({"n": [n], "s": [s], "m2": [m2.ravel()]})

    parts = vec.mapInPandas(fold, "n double, s array<double>, m2 array<double>").collect()
    n = sum(r["n"] for r in parts)
    s = np.sum([np.array(r["s"]) for r in parts], axis=0)
    m2 = np.sum([np.array(r["m2"]) for r in parts], axis=0).reshape(d, d)
    return n, s, m2


def fit_pca(df: DataFrame, exprs: list[Column]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, eigenvalues descending, eigenvectors as columns) of the sample covariance.

    One pass of first and second moments; each component's sign is fixed so that
    its largest-magnitude loading is positive.
    """
    d = len(exprs)
    n, s, m2 = moment_sums(df, exprs)
    mean = s / n
    cov = (m2 - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for k in range(d):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return mean, vals, vecs


def score_exprs(exprs: list[Column], mean: np.ndarray, vecs: np.ndarray) -> list[Column]:
    """Component scores of the centred vector, one column expression per component."""
    out = []
    for k in range(vecs.shape[1]):
        acc = None
        for e, mu, w in zip(exprs, mean, vecs[:, k]):
            term = (e.cast("double") - F.lit(float(mu))) * F.lit(float(w))
            acc = term if acc is None else acc + term
        out.append(acc)
    return out
