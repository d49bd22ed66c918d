"""Laws of the seeded, fitted and searched queries that have no single right answer."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrate.models import quantile
from roomrate.operators import coverage
from roomrate.plans import collection, engineered, modeling
from roomrate.plans.features import base_features_training_job
from roomrate.sources.tables import Tables


def test_holdout_and_repeated_holdout_shares(spark, medium):
    h = modeling.holdout_split_job(spark, medium).agg(F.avg("is_test")).first()[0]
    assert 0.2 < h < 0.3
    rep = modeling.repeated_holdout_job(spark, medium)
    per = {r.split: r.s for r in rep.groupBy("split").agg(F.avg("is_test").alias("s"))
           .collect()}
    assert set(per) == {0, 1, 2, 3, 4} and all(0.15 < v < 0.25 for v in per.values())
    sets = [frozenset(r.query_id for r in rep.where(f"split = {s} and is_test = 1")
                      .collect()) for s in range(5)]
    assert len(set(sets)) == 5


def test_covering_sample_uses_every_level(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    cover = collection.covering_sample_job(spark, root)
    grid = collection.session_grid_job(spark, root)
    fields = ["city", "language", "lead_days", "mobile"]
    # every returned combination is a combination of the avatar's own levels
    assert cover.join(grid, ["avatar_id", *fields], "left_anti").count() == 0
    assert cover.count() == cover.distinct().count()
    for f in fields:
        used = cover.select("avatar_id", f).distinct().count()
        assert used == grid.select("avatar_id", f).distinct().count()


def test_weighted_draw_follows_profile_shares(spark, data_root):
    # Draws of five seeds are pooled: the tolerance is three standard errors of
    # the pooled share, so a biased draw fails sooner than with one seed.
    root = os.path.join(data_root, "sf0.1")
    profiles = {(r.cities, r.languages, r.dates, r.mobile): r.prob for r in
                __import__("roomrate.plans.profile", fromlist=["x"])
                .user_profiles_job(spark, root).collect()}
    counts, n = {}, 0
    for seed in range(5):
        rows = collection.weighted_draw_job(spark, root, seed=seed).collect()
        n += len(rows)
        for r in rows:
            key = (r.cities, r.languages, r.dates, r.mobile)
            assert key in profiles
            counts[key] = counts.get(key, 0) + 1
    for key, p in profiles.items():
        se = np.sqrt(p * (1 - p) / n)
        assert abs(counts.get(key, 0) / n - p) <= 3 * se + 1e-9


def test_weighted_draw_is_stable_and_follows_weights_on_many_units(spark):
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2), ("z", 0.0)],
                                    "level string, w double")
    units = spark.range(20000).withColumnRenamed("id", "unit")
    drawn = coverage.weighted_draw(units, "unit", weights, "w", ["level"], 7)
    again = coverage.weighted_draw(units.repartition(13), "unit", weights, "w", ["level"], 7)
    assert sorted(drawn.collect()) == sorted(again.collect())
    counts = {r.level: r["count"] for r in drawn.groupBy("level").count().collect()}
    assert sum(counts.values()) == 20000 and "z" not in counts
    for level, p in [("a", 0.5), ("b", 0.3), ("c", 0.2)]:
        assert abs(counts[level] / 20000 - p) <= 3 * np.sqrt(p * (1 - p) / 20000)


def test_weighted_draw_from_an_empty_table_gives_no_rows(spark):
    weights = spark.createDataFrame([], "level string, w double")
    units = spark.range(10).withColumnRenamed("id", "unit")
    assert coverage.weighted_draw(units, "unit", weights, "w", ["level"], 7).count() == 0


def test_sample_per_group_draws_distinct_days(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    drawn = collection.sample_per_group_job(spark, root)
    per = drawn.groupBy("avatar_id").agg(F.count("*").alias("n"),
                                         F.countDistinct("lead_days").alias("d"))
    assert per.where("n != d").count() == 0
    again = collection.sample_per_group_job(spark, root)
    assert sorted(drawn.collect()) == sorted(again.collect())


def test_quantile_fit_splits_residuals_by_q(spark, small):
    coef = {r.term: r.coefficient for r in modeling.quantile_fit_job(spark, small).collect()}
    rows = base_features_training_job(spark, small).where("stock is not null")
    pred = (F.lit(coef["intercept"]) + F.lit(coef["lead_days"]) * F.col("lead_days")
            + F.lit(coef["stock"]) * F.col("stock"))
    share = rows.agg(F.avg((F.col("price") - pred < 0).cast("double"))).first()[0]
    assert abs(share - 0.5) <= 0.01


def test_lasso_matches_ridge_free_optimum_conditions(spark, small):
    from roomrate.models import linear
    rows = base_features_training_job(spark, small).where("stock is not null")
    s = linear.total(linear.gram_stats(rows, ["lead_days", "stock"], "price"))
    b = linear.fit_elastic_net(s, 0.1, 1.0)
    # subgradient conditions of (1/2n)|r|^2 + alpha |b|_1 at the solution
    grad = (s.xtx @ b - s.xty)[1:] / s.n
    for g, w in zip(grad, b[1:]):
        if w != 0:
            assert g == pytest.approx(-0.1 * np.sign(w), abs=1e-6)
        else:
            assert abs(g) <= 0.1 + 1e-6


def test_pca_components_are_orthonormal_and_sorted(spark, small):
    load = engineered.pca_loadings_job(spark, small).collect()
    comps = sorted({r.component for r in load})
    feats = sorted({r.feature for r in load})
    m = np.zeros((len(feats), len(comps)))
    var = {}
    for r in load:
        m[feats.index(r.feature), r.component - 1] = r.loading
        var[r.component] = r.explained_variance
    assert np.allclose(m.T @ m, np.eye(len(comps)), atol=1e-8)
    vals = [var[c] for c in comps]
    assert all(a >= b - 1e-12 for a, b in zip(vals, vals[1:]))


def test_cluster_labels_are_nearest_centres(spark, small):
    labels = {r.row_id: r.cluster for r in engineered.cluster_labels_job(spark, small).collect()}
    dists = engineered.cluster_distances_job(spark, small).collect()
    assert labels
    for r in dists:
        d = [r[f"centroid_{i}"] for i in range(5)]
        assert min(d) >= 0
        assert labels[r.row_id] == int(np.argmin(d))


def test_planned_searches_are_new_distinct_and_in_domain(spark, medium):
    from roomrate.sources.tables import Tables
    t = Tables(spark, medium)
    plan = collection.plan_random_searches_job(spark, medium)
    key = ["city", "lead_days", "language", "mobile"]
    assert plan.count() == plan.distinct().count() <= 500
    assert plan.join(t.searches.select(*key), key, "left_semi").count() == 0
    used = t.scoring.select(*key)
    for c in key:
        assert plan.join(used.select(c).distinct(), c, "left_anti").count() == 0


def test_feature_store_round_trip_keeps_rows_and_codes(spark, small):
    from roomrate.plans.encoding import ordinal_encode_job
    back = engineered.feature_store_roundtrip_job(spark, small)
    base = base_features_training_job(spark, small)
    assert back.count() == base.count()
    assert back.select("query_id", "hotel_id", "price", "stock").exceptAll(
        base.select("query_id", "hotel_id", "price", "stock")).count() == 0
    vocab = {(r.column_name, r.level): r.code for r in ordinal_encode_job(spark, small).collect()}
    langs = {r.language_code for r in back.select("language_code").distinct().collect()}
    assert langs <= {c for (col, _), c in vocab.items() if col == "language"}


def test_penalised_quantile_fit_reaches_the_minimum(spark):
    """One feature: the best intercept for a slope is a quantile, so slopes can be tried in turn."""
    rng = np.random.default_rng(4)
    x = rng.integers(0, 30, 400).astype(float)
    y = np.round(100 - 2 * x + rng.exponential(20, 400))

    def objective(q, alpha, intercept, slope):
        r = y - intercept - slope * x
        return np.where(r >= 0, q * r, (q - 1) * r).mean() + alpha * abs(slope)

    data = quantile.compress(spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
        "query_id long, x double, price double"), ["x"], "price", None)
    specs = [(0.5, 0.0), (0.5, 1.0), (0.59, 1.0), (0.3, 10.0)]
    fits = quantile.fit_quantile_models(data, ["x"], "price",
                                        [quantile.QuantileSpec(*spec) for spec in specs])
    for spec, fit in zip(specs, fits):
        least = min(objective(*spec, np.quantile(y - s * x, spec[0]), s)
                    for s in np.linspace(-4, 1, 2001))
        assert objective(*spec, *fit) <= least * 1.001


def test_planned_keys_stay_in_the_service_domain(spark):
    shares = [("city", "rome", 0.5), ("city", "atlantis", 0.5), ("date", "3", 1.0),
              ("language", "dutch", 1.0), ("mobile", "1", 1.0)]
    domain = [("city", "rome"), ("date", "3"), ("language", "dutch"), ("mobile", "1")]
    weights = coverage.key_weights(
        spark.createDataFrame(shares, "feature string, value string, probability double"),
        spark.createDataFrame(domain, "field string, value string"))
    assert [r.city for r in weights.collect()] == ["rome"]
