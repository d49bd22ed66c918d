"""Held-out quality of the forecasters: fit on four fifths of the searches, score the rest.

Each model must beat predicting the mean price of the fitted rows by a factor
(its RMSE on the held-out searches below bound x the mean predictor's RMSE).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomrate.plans.features import base_features_training_job, history_features_job


def _split(rows):
    rows = rows.withColumn("row_id", F.monotonically_increasing_id()).persist()
    return rows.where(F.col("query_id") % 5 != 0), rows.where(F.col("query_id") % 5 == 0)


def _ratio(fit, test, pred):
    """RMSE of ``pred`` (row_id, price) on ``test`` over that of the fitted mean price."""
    mean = fit.agg(F.avg("price")).first()[0]
    joined = test.select("row_id", F.col("price").alias("y")).join(
        pred.withColumnRenamed("price", "p"), "row_id", "inner")
    assert joined.count() == test.count()
    err = joined.agg(F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("price") - F.lit(mean)) ** 2))).first()[0]
    return err / base


@pytest.fixture(scope="module")
def sides(spark, small):
    return _split(base_features_training_job(spark, small))


def test_adaboost_quality_and_range(spark, sides):
    from roomrate.models.adaboost import fit_adaboost
    fit, test = sides
    model = fit_adaboost(fit, rounds=50, depth=6)
    pred = model.predict(test)
    assert _ratio(fit, test, pred) < 0.7
    # the weighted median lies between the smallest and largest tree prediction
    per_tree = model.predictions(test).select(
        "row_id", F.array_min(F.transform("_tree_preds", lambda p: p["p"])).alias("lo"),
        F.array_max(F.transform("_tree_preds", lambda p: p["p"])).alias("hi"))
    outside = pred.join(per_tree, "row_id").where(
        (F.col("price") < F.col("lo") - 1e-9) | (F.col("price") > F.col("hi") + 1e-9))
    assert outside.count() == 0


def test_stack_quality(spark, sides):
    from roomrate.plans.forecasts import fit_stack
    fit, test = sides
    assert _ratio(fit, test, fit_stack(fit).predict(test)) < 0.6


def test_id_feature_stack_quality(spark, small):
    from roomrate.plans.features import id_features_job
    from roomrate.plans.forecasts import ID_STACK, fit_stack
    fit, test = _split(id_features_job(spark, small))
    assert _ratio(fit, test, fit_stack(fit, ID_STACK).predict(test)) < 0.6
