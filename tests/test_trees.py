"""Trees grown side by side: exact splits, shared Spark jobs, errors of folds, stored models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrate.models import adaboost


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up prices that depend on a category and a number."""
    i = F.col("id")
    return spark.range(600, numPartitions=3).select(
        i.alias("query_id"), F.concat(F.lit("c"), i % 5).alias("city"), (i % 7).alias("stock"),
        (10.0 * (i * 3 % 5) + F.when(i % 7 > 3, 100.0).otherwise(0.0)).alias("price")).persist()


def _jobs(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


@pytest.fixture(scope="module")
def skewed(rows):
    """Made-up prices that small trees miss by little in the mean, so that several rounds follow."""
    level = F.col("query_id") * 3 % 5
    return rows.withColumn("price", (level * level + 10.0) * F.col("stock")).persist()


def test_weighted_trees_follow_adaboost(spark, skewed):
    """Each tree's weight and the weighted means of its leaves, worked out anew from the trees' predictions."""
    model = adaboost.fit_adaboost(skewed, 5, 2, categorical=["city"], numeric=["stock"])
    found = model.predictions(skewed).select("price", "_tree_preds").collect()
    price, weight = np.array([r.price for r in found]), np.ones(len(found))
    for t, (p, w) in enumerate(found[0]._tree_preds):
        value = np.array([r._tree_preds[t].p for r in found])
        for leaf in np.unique(value):
            rows_in = value == leaf
            assert leaf == pytest.approx(np.average(price[rows_in], weights=weight[rows_in]), rel=1e-4)
        loss = np.abs(price - value) / np.abs(price - value).max()
        mean = np.average(loss, weights=weight)
        assert w == pytest.approx(np.log((1 - mean) / mean), rel=1e-4)
        weight *= (mean / (1 - mean)) ** (1 - loss)
    assert t > 0
    both = model.trees.transform(model.features.transform(skewed)).select(F.col("query_id").alias("row_id"), "prediction").join(
        model.predict(skewed.withColumnRenamed("query_id", "row_id")), "row_id")
    assert both.count() == len(found) and both.where("abs(price - prediction) > 1e-9").isEmpty()
