"""Fitted jobs compared with plain NumPy calculations on the same training rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomrate.models import adaboost, parts, quantile
from roomrate.operators.mutual_info import bin_values, mutual_information
from roomrate.plans import engineered, forecasts, modeling
from roomrate.plans.features import base_features_training_job


@pytest.fixture(scope="module")
def rows(spark, small):
    return base_features_training_job(spark, small).where("stock is not null").toPandas()


def _fold_errors(rows, columns):
    x = np.column_stack([np.ones(len(rows)), *(rows[c].astype(float) for c in columns)])
    y, fold = rows["price"].to_numpy(), rows["query_id"].to_numpy() % 5
    errors = {}
    for f in np.unique(fold):
        fit = np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
        errors[int(f)] = float(np.sqrt(np.mean((y[fold == f] - x[fold == f] @ fit) ** 2)))
    return errors


def test_cross_validated_errors(spark, small, rows):
    want = _fold_errors(rows, ["lead_days", "stock"])
    got = modeling.cross_validate_job(spark, small).collect()
    assert {r.fold: r.rmse for r in got} == pytest.approx(want)
    assert got[0].mean_rmse == pytest.approx(np.mean(list(want.values())))
    assert got[0].std_rmse == pytest.approx(np.std(list(want.values())))


def test_feature_set_errors(spark, small, rows):
    got = {r.feature_set: r.mean_rmse for r in modeling.feature_set_score_job(spark, small).collect()}
    for name, columns in (("base", ["lead_days", "stock"]),
                          ("extended", ["lead_days", "stock", "mobile", "user_history"])):
        assert got[name] == pytest.approx(np.mean(list(_fold_errors(rows, columns).values())))


def test_elastic_net_meets_its_optimality_conditions(spark, small, rows):
    coef = {r.term: r.coefficient for r in modeling.elastic_net_fit_job(spark, small).collect()}
    rest = rows["price"] - coef["intercept"] - sum(coef[c] * rows[c] for c in ("lead_days", "stock"))
    assert rest.mean() == pytest.approx(0, abs=1e-6)
    for c in ("lead_days", "stock"):
        slope = (rest * rows[c]).mean() - 0.1 * 0.1 * coef[c]
        assert abs(slope) <= 0.09 + 1e-6
        if coef[c]:
            assert slope == pytest.approx(0.09 * np.sign(coef[c]), abs=1e-6)


def test_component_scores_are_centred_and_uncorrelated(spark, small):
    from roomrate.operators.clustering import score_exprs
    train = base_features_training_job(spark, small).where("stock is not null")
    exprs, _, mean, variances, vectors = engineered.fit_components(train)
    scores = np.array(train.select(*score_exprs(exprs, mean, vectors)).collect())
    assert np.abs(scores.mean(axis=0)).max() < 1e-8
    assert np.allclose(np.cov(scores.T), np.diag(variances), atol=1e-8)


def test_binned_noise_tells_little_about_the_label(spark):
    df = spark.range(4000).select(F.col("id").cast("double").alias("price"), (F.col("id") * 0.5).alias("signal"),
                                  F.rand(3).alias("noise"))
    found = dict(mutual_information(bin_values(df, ["signal", "noise"]), ["signal", "noise"], "price").collect())
    assert found["signal"] > 2.2
    assert found["noise"] < 0.05


def test_linear_inputs_are_scaled_by_quartiles(spark):
    df = spark.createDataFrame([(float(x), 3.0) for x in range(101)], "a double, b double")
    assert forecasts.robust_scales(df, ["a", "b"]) == {"a": (50.0, 50.0), "b": (3.0, 1.0)}


def test_grouped_features_are_saved_for_both_sides(spark, small, tmp_path):
    train = engineered.grouped_features_job(spark, small, str(tmp_path))
    score = spark.read.parquet(f"{tmp_path}/scoring")
    assert "hotel_id" not in train.columns and train.count() > 0
    assert set(train.columns) - set(score.columns) <= {"query_id", "avatar_id", "price"}


def test_weighted_median_sorts_a_row_once(spark):
    rng = np.random.default_rng(5)
    rows = [([(float(p), float(w)) for p, w in zip(rng.integers(0, 20, 9), rng.random(9))],) for _ in range(50)]
    df = spark.createDataFrame(rows, "pairs array<struct<p double, w double>>").select(
        "pairs", adaboost.weighted_median("pairs").alias("median"))
    assert df._jdf.queryExecution().analyzed().toString().count("array_sort") == 1
    for pairs, median in df.collect():
        ordered = sorted((r.p, r.w) for r in pairs)
        sums = np.cumsum([w for _, w in ordered])
        assert median == ordered[int(np.argmax(sums >= sums[-1] / 2))][0]


def test_quantile_rounds_read_few_partitions(spark, monkeypatch):
    seen, stats = [], quantile._round_stats

    def counted(data, *rest):
        seen.append(data.rdd.getNumPartitions())
        return stats(data, *rest)

    monkeypatch.setattr(quantile, "_round_stats", counted)
    data = spark.range(300, numPartitions=50).select(
        (F.col("id") % 7).cast("double").alias("x"), F.col("id").cast("double").alias("y"),
        (F.col("id") % 3).cast("int").alias("_fold"), F.lit(1.0).alias("_w"))
    specs = [quantile.QuantileSpec(q, 0.0, f) for q in (0.3, 0.5) for f in (0, None)]
    coefs = quantile.fit_quantile_models(data, ["x"], "y", specs)
    assert set(seen) == {spark.sparkContext.defaultParallelism}
    rows = data.toPandas()
    for spec, (a, b) in zip(specs, coefs):
        kept = rows[rows["_fold"] != spec.held_out]
        assert (kept["y"] < a + b * kept["x"]).mean() == pytest.approx(spec.q, abs=0.02)
