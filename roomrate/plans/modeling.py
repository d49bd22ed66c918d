"""Linear model jobs, splits, metrics and linear searches over the flagship features.

The linear family (least squares, ridge, lasso, elastic net, quantile) uses
lead days and stock as inputs, on flagship training rows with a stock value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.models import linear
from roomrate.models.quantile import QuantileSpec, compress, fit_quantile_models
from roomrate.operators import validation
from roomrate.plans.features import (BASE_TRAINING_CTES, TRAINING_CTES,
                                     base_features_scoring, base_features_training,
                                     training_table)
from roomrate.session import scratch_path
from roomrate.sources.sinks import record_rows, written_predictions
from roomrate.sources.tables import Tables

INPUTS = ["lead_days", "stock"]
EXTENDED = ["lead_days", "stock", "mobile", "user_history"]
DEFAULT_SEED = 20240601
RIDGE_GRID = [0.1, 1.0, 10.0, 100.0, 1000.0]
QUANTILE_ALPHAS = [1.0, 2.0, 5.0, 10.0]
QUANTILE_LEVELS = [0.05, 0.14, 0.23, 0.32, 0.41, 0.5, 0.59, 0.68, 0.77, 0.86, 0.95]


def _training(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return base_features_training(t.searches, t.quotes, t.hotels).where(
        F.col("stock").isNotNull())


def linear_fit_job(spark: SparkSession, root: str) -> DataFrame:
    s = linear.total(linear.gram_stats(_training(spark, root), INPUTS, "price"))
    return linear.coefficients_frame(spark, INPUTS, linear.fit_ridge(s, 0.0))


def ridge_fit_job(spark: SparkSession, root: str, alpha: float = 10.0) -> DataFrame:
    s = linear.total(linear.gram_stats(_training(spark, root), INPUTS, "price"))
    return linear.coefficients_frame(spark, INPUTS, linear.fit_ridge(s, alpha))


def lasso_fit_job(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    s = linear.total(linear.gram_stats(_training(spark, root), INPUTS, "price"))
    return linear.coefficients_frame(spark, INPUTS, linear.fit_elastic_net(s, alpha, 1.0))


def elastic_net_fit_job(spark: SparkSession, root: str, alpha: float = 0.1,
                        l1_ratio: float = 0.9) -> DataFrame:
    s = linear.total(linear.gram_stats(_training(spark, root), INPUTS, "price"))
    return linear.coefficients_frame(spark, INPUTS,
                                     linear.fit_elastic_net(s, alpha, l1_ratio))


def quantile_fit_job(spark: SparkSession, root: str, q: float = 0.5,
                     alpha: float = 0.0) -> DataFrame:
    data = compress(_training(spark, root), INPUTS, "price", None).persist()
    try:
        coef = fit_quantile_models(data, INPUTS, "price", [QuantileSpec(q, alpha)])[0]
    finally:
        data.unpersist()
    return linear.coefficients_frame(spark, INPUTS, coef)


def cross_validate_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold RMSE of least squares (folds query_id % k), with mean and deviation."""
    stats = linear.gram_stats(_training(spark, root), INPUTS, "price", F.col("query_id") % k)
    per_fold = linear.fold_rmse(stats, lambda s: linear.fit_ridge(s, 0.0))
    vals = np.array(list(per_fold.values()))
    mean, std = float(vals.mean()), float(vals.std())
    return spark.createDataFrame([(int(f), float(r), mean, std) for f, r in per_fold.items()],
                                 "fold int, rmse double, mean_rmse double, std_rmse double")


def feature_set_score_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean out-of-fold RMSE of least squares with and without the added inputs."""
    rows = _training(spark, root)
    out = []
    for name, cols in [("base", INPUTS), ("extended", EXTENDED)]:
        stats = linear.gram_stats(rows, cols, "price", F.col("query_id") % k)
        per_fold = linear.fold_rmse(stats, lambda s: linear.fit_ridge(s, 0.0))
        out.append((name, float(np.mean(list(per_fold.values())))))
    return spark.createDataFrame(out, "feature_set string, mean_rmse double")


def ridge_grid(spark: SparkSession, rows: DataFrame, grid: list[float], k: int = 3
               ) -> tuple[list[tuple[float, float]], np.ndarray]:
    """Mean out-of-fold RMSE per alpha (one data pass for the whole grid) and the refit."""
    stats = linear.gram_stats(rows, INPUTS, "price", F.col("query_id") % k)
    scores = []
    for a in grid:
        per_fold = linear.fold_rmse(stats, lambda s, a=a: linear.fit_ridge(s, a))
        scores.append((a, float(np.mean(list(per_fold.values())))))
    best = min(scores, key=lambda t: (t[1], t[0]))[0]
    return scores, linear.fit_ridge(linear.total(stats), best)


def grid_search_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ridge penalty by three-fold RMSE; the chosen model, refitted on all rows, is saved.

    The refitted coefficients go to ``out`` (default: a fresh folder under the
    checkpoint folder) as a coefficient table.
    """
    folder = out or scratch_path(spark, "grid-search")
    scores, coef = ridge_grid(spark, _training(spark, root), RIDGE_GRID)
    linear.coefficients_frame(spark, INPUTS, coef).coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/model")
    best = min(scores, key=lambda t: (t[1], t[0]))[0]
    return spark.createDataFrame([(a, m, int(a == best)) for a, m in scores],
                                 "alpha double, mean_rmse double, chosen int")


def quantile_grid(spark: SparkSession, rows: DataFrame, alphas: list[float],
                  levels: list[float], k: int = 3):
    """Mean out-of-fold RMSE of each (alpha, q) quantile model and the refitted winner."""
    data = compress(rows.withColumn("_fold", F.col("query_id") % k), INPUTS, "price",
                    "_fold").persist()
    try:
        grid = [(a, q) for a in alphas for q in levels]
        specs = [QuantileSpec(q, a, f) for a, q in grid for f in range(k)]
        coefs = fit_quantile_models(data, INPUTS, "price", specs)
        scores = []
        for gi, (a, q) in enumerate(grid):
            errs = []
            for f in range(k):
                b = coefs[gi * k + f]
                pred = linear.predict_expr(INPUTS, b)
                errs.append((f, pred))
            scores.append(((a, q), errs))
        rmse_cols = []
        for gi, (_, errs) in enumerate(scores):
            for f, pred in errs:
                e = F.when(F.col("_fold") == f, (F.col("price") - pred)).cast("double")
                rmse_cols.append(F.sqrt(F.sum(F.col("_w") * e * e)
                                        / F.sum(F.when(F.col("_fold") == f, F.col("_w"))))
                                 .alias(f"r_{gi}_{f}"))
        r = data.agg(*rmse_cols).collect()[0]
        means = [(a, q, float(np.mean([r[f"r_{gi}_{f}"] for f in range(k)])))
                 for gi, ((a, q), _) in enumerate(scores)]
        best = min(means, key=lambda t: t[2])
        refit = fit_quantile_models(data, INPUTS, "price",
                                    [QuantileSpec(best[1], best[0], None)])[0]
    finally:
        data.unpersist()
    return means, best, refit


def quantile_grid_forecast_job(spark: SparkSession, root: str, out: str | None = None
                               ) -> DataFrame:
    """Quantile model chosen by three-fold RMSE, refitted, predicting scoring rows.

    Every candidate's mean RMSE is recorded under ``out`` and the prediction file
    is written there; its rows are returned.
    """
    folder = out or scratch_path(spark, "quantile-grid")
    t = Tables(spark, root)
    rows = base_features_training(t.searches, t.quotes, t.hotels).where(
        F.col("stock").isNotNull())
    means, best, coef = quantile_grid(spark, rows, QUANTILE_ALPHAS, QUANTILE_LEVELS)
    record_rows(spark, [(a, q, m, int((a, q) == (best[0], best[1]))) for a, q, m in means],
                "alpha double, q double, mean_rmse double, chosen int",
                f"{folder}/candidates")
    scoring = base_features_scoring(t.scoring, t.hotels).where(F.col("stock").isNotNull())
    pred = scoring.select("row_id", linear.predict_expr(INPUTS, coef).alias("price"))
    return written_predictions(spark, pred, f"{folder}/predictions")


def holdout_split_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, root)
    units = base_features_training(t.searches, t.quotes, t.hotels)
    return validation.holdout(units, "query_id", 0.25, seed)


def kfold_assign_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, root)
    units = base_features_training(t.searches, t.quotes, t.hotels)
    return validation.kfold(units, "query_id", 10, seed)


def repeated_holdout_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED
                         ) -> DataFrame:
    t = Tables(spark, root)
    units = base_features_training(t.searches, t.quotes, t.hotels)
    return validation.repeated_holdout(units, "query_id", 5, 0.2, seed)


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of a stand-in prediction: the mean training price of the row's hotel."""
    t = Tables(spark, root)
    rows = training_table(t.searches, t.quotes, t.hotels)
    per_hotel = rows.groupBy("hotel_id").agg(F.avg("price").alias("_pred"))
    joined = rows.join(per_hotel, "hotel_id", "left")
    return validation.metrics(joined, "price", "_pred")


# ------------------------------------------------------- reference SQL (DuckDB views)

REGRESSION_METRICS_SQL = "WITH " + TRAINING_CTES + """,
j AS (SELECT price, avg(price) OVER (PARTITION BY hotel_id) AS pred FROM tt)
SELECT count(*) AS n, sqrt(avg((price - pred) * (price - pred))) AS rmse,
       avg((price - pred) * (price - pred)) AS mse, avg(abs(price - pred)) AS mae,
       CASE WHEN var_pop(price) > 0
            THEN 1 - sum((price - pred) * (price - pred)) / (var_pop(price) * count(*)) END AS r2
FROM j
"""

# Least squares of price on lead days and stock, in closed form from centred sums.
LINEAR_FIT_SQL = "WITH " + BASE_TRAINING_CTES + """,
r AS (SELECT CAST(lead_days AS DOUBLE) AS x1, CAST(stock AS DOUBLE) AS x2, price AS y
      FROM bft WHERE stock IS NOT NULL),
m AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my FROM r),
s AS (SELECT sum((x1 - m1) * (x1 - m1)) AS s11, sum((x1 - m1) * (x2 - m2)) AS s12,
             sum((x2 - m2) * (x2 - m2)) AS s22, sum((x1 - m1) * (y - my)) AS s1y,
             sum((x2 - m2) * (y - my)) AS s2y, any_value(m1) AS m1, any_value(m2) AS m2,
             any_value(my) AS my FROM r, m),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my FROM s)
SELECT 'intercept' AS term, my - b1 * m1 - b2 * m2 AS coefficient FROM b
UNION ALL SELECT 'lead_days', b1 FROM b
UNION ALL SELECT 'stock', b2 FROM b
"""

RIDGE_FIT_SQL = LINEAR_FIT_SQL.replace(
    "(s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)",
    "((s22 + 10) * s1y - s12 * s2y) / ((s11 + 10) * (s22 + 10) - s12 * s12)").replace(
    "(s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)",
    "((s11 + 10) * s2y - s12 * s1y) / ((s11 + 10) * (s22 + 10) - s12 * s12)")
