"""Weights that make collected search keys resemble a target table in every field at once.

The weight of a key is a product of one factor per field. The factors maximize a penalized
likelihood, whose only solution has the property that each field value's leftover gap to its target share
is ``penalty`` times the logarithm of its factor. So the weights exist and are unique, even where
no weights could meet all shares.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrate.operators.profile import field_values

STEPS = [0.5 ** i for i in range(24)]


class _Levels:
    """Position of every field value that the keys use in one vector of log factors."""

    def __init__(self, keys: DataFrame, fields: list[str]):
        found = keys.agg(*(F.array_sort(F.collect_set(f)).alias(f) for f in fields)).first()
        self.values = {f: found[f] for f in fields}
        starts = np.cumsum([0, *(len(v) for v in self.values.values())])
        self.start = {f: int(s) for f, s in zip(fields, starts)}
        self.size = int(starts[-1])

    def number(self, field: str) -> Column:
        """Position of the row's value of ``field``, from 0."""
        at = F.array_position(F.lit(self.values[field]), F.col(field))
        return (at - 1 + self.start[field]).cast("int").alias(f"_{field}")


def _dot(vector: np.ndarray, fields: list[str]) -> Column:
    """Sum of the vector's entries at the row's field values."""
    entries = F.lit([float(x) for x in vector])
    return sum((F.get(entries, F.col(f"_{f}")) for f in fields), F.lit(0.0))


def _moments(keys: DataFrame, theta: np.ndarray, fields: list[str]) -> tuple[np.ndarray, float, float]:
    """Weight of every pair of field values (values alone on the diagonal), and the scale of the weights."""
    scored = keys.withColumn("_l", _dot(theta, fields))
    top = scored.agg(F.max("_l")).first()[0]
    numbers = [f"_{f}" for f in fields]
    sets = [[a, b] for i, a in enumerate(numbers) for b in numbers[i + 1:]] + [[a] for a in numbers]
    sums = scored.groupingSets([[F.col(c) for c in s] for s in sets], *numbers).agg(
        F.sum(F.exp(F.col("_l") - top)).alias("_w")).collect()
    pairs = np.zeros((len(theta), len(theta)))
    for row in sums:
        at = [row[c] for c in numbers if row[c] is not None]
        pairs[at[0], at[-1]] = pairs[at[-1], at[0]] = row["_w"]
    total = sum(row["_w"] for row in sums if [row[c] is None for c in numbers] == [False] + [True] * (len(fields) - 1))
    return pairs / total, top, total


def _log_totals(keys: DataFrame, theta: np.ndarray, step: np.ndarray, fields: list[str]) -> np.ndarray:
    """Logarithm of the summed weights after each of ``STEPS`` times ``step``."""
    scored = keys.select(_dot(theta, fields).alias("_l"), _dot(step, fields).alias("_d"))
    moved = [F.col("_l") + t * F.col("_d") for t in STEPS]
    tops = scored.agg(*(F.max(m).alias(f"m{i}") for i, m in enumerate(moved))).first()
    sums = scored.agg(*(F.sum(F.exp(m - top)).alias(f"s{i}") for i, (m, top) in enumerate(zip(moved, tops)))).first()
    return np.array(tops) + np.log(np.array(sums))


def matching_weights(stored: DataFrame, target: DataFrame, fields: list[str], penalty: float = 0.001,
                     tolerance: float = 1e-9, max_rounds: int = 200) -> DataFrame:
    """Distinct keys of ``stored`` with positive weights that sum to 1.

    For every value of every field, ln(factor) = (its share of ``target`` rows - the weight of its
    keys) / ``penalty``. Without target rows there are no rows. Newton's method: each round
    sums weights over pairs of field values on the cluster and solves for the factors, whose
    number is that of the fields' values. Keys and values are bounded by what the service allows.
    """
    levels = _Levels(stored, fields)
    keys = stored.select(*fields).distinct().select("*", *(levels.number(f) for f in fields)).checkpoint()
    named = field_values(target, {f: F.col(f) for f in fields}).groupBy("field", "value").count().collect()
    rows = sum(r["count"] for r in named if r["field"] == fields[0])
    if not rows or not levels.size:
        return keys.select(*fields, F.lit(0.0).alias("weight")).where(F.lit(False))
    at = {(f, str(v)): levels.start[f] + i for f in fields for i, v in enumerate(levels.values[f])}
    share = np.zeros(levels.size)
    for r in named:
        if (r["field"], r["value"]) in at:
            share[at[r["field"], r["value"]]] = r["count"] / rows

    theta = np.zeros(levels.size)
    for _ in range(max_rounds):
        pairs, top, total = _moments(keys, theta, fields)
        used = np.diag(pairs)
        slope = used - share + penalty * theta
        curve = pairs - np.outer(used, used) + penalty * np.eye(levels.size)
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            break
        chosen = 1.0
        if np.abs(step).max() > 0.1:
            after = np.array([-(theta + t * step) @ share + penalty / 2 * np.sum((theta + t * step) ** 2) for t in STEPS])
            now = top + np.log(total) - theta @ share + penalty / 2 * theta @ theta
            chosen = STEPS[int(np.argmin(_log_totals(keys, theta, step, fields) + after - now))]
        theta = theta + chosen * step
    else:
        raise RuntimeError(f"the weights did not settle in {max_rounds} rounds")
    return keys.select(*fields, (F.exp(_dot(theta, fields) - top) / total).alias("weight"))
