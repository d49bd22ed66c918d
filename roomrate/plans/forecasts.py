"""Price forecasts: tree ensembles, boosting, networks, stacks, blends and their searches.

Every job trains on flagship training features and predicts flagship scoring
rows as (row_id, price). Training rows are cached once per job because a tree
fit reads them once per level. Model sizes are parameters: full-size presets
are kept beside the quicker ones used by default.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.models import adaboost, grown, linear, trees
from roomrate.models.mlp import NetSpec, fit_network
from roomrate.models.parts import in_few_parts
from roomrate.operators import encoders, validation
from roomrate.operators.filters import category_levels
from roomrate.operators.profile import field_values
from roomrate.plans.features import base_features_scoring, base_features_training, \
    history_features, id_feature_sides
from roomrate.plans.modeling import DEFAULT_SEED
from roomrate.session import scratch_path
from roomrate.sources.sinks import record_rows, written_predictions
from roomrate.sources.tables import Tables

# Full-size boosting presets (rounds, rate, depth).
PRESET_A = trees.BoostPreset(rounds=1250, rate=0.1, depth=10)
PRESET_B = trees.BoostPreset(rounds=3000, rate=0.5, depth=2)
PRESET_C = trees.BoostPreset(rounds=1500, rate=0.2, depth=15)
# Quicker presets with the same shape, used by the registered jobs.
QUICK_A = trees.BoostPreset(rounds=40, rate=0.3, depth=6, bins=64)
QUICK_B = trees.BoostPreset(rounds=40, rate=0.5, depth=2, bins=64)
QUICK_C = trees.BoostPreset(rounds=20, rate=0.3, depth=8, bins=64)
FOREST = trees.ForestPreset(trees=200, depth=8, bins=32)
LINEAR_INPUTS = ["lead_days", "stock", "mobile", "user_history", "parking", "pool",
                 "children_policy"]


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    train = base_features_training(t.searches, t.quotes, t.hotels).persist()
    score = base_features_scoring(t.scoring, t.hotels)
    return train, score


def _filled(df: DataFrame, cols: list[str], scales: dict | None = None) -> DataFrame:
    """Numeric inputs of the linear members with a missing stock as -1.

    With ``scales`` (centre and width per column) they are centred and divided by the width.
    """
    def value(c: str):
        centre, width = (scales or {}).get(c, (0.0, 1.0))
        return (F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) - F.lit(centre)) / F.lit(width)
    return df.select("*", *[value(c).alias(f"_l_{c}") for c in cols])


def robust_scales(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Median and interquartile range of each training column; a range of 0 counts as 1."""
    row = encoders.fit_quartiles(train, cols, approx_accuracy=10_000).first()
    quartiles = {c: row[f"{c}_q"] or (0.0, 0.0, 0.0) for c in cols}
    return {c: (float(mid), float(high - low) or 1.0) for c, (low, mid, high) in quartiles.items()}


def random_forest_fit_job(spark: SparkSession, root: str,
                          preset: trees.ForestPreset = FOREST) -> DataFrame:
    train, score = _sides(spark, root)
    model = trees.fit_pipeline(train, trees.forest(preset))
    return trees.predict(model, score)


def extra_trees_fit_job(spark: SparkSession, root: str, n_trees: int = 100) -> DataFrame:
    train, score = _sides(spark, root)
    model = trees.fit_pipeline(train, trees.extra_trees(n_trees, depth=8))
    return trees.predict(model, score)


def boosted_trees_fit_job(spark: SparkSession, root: str,
                          preset: trees.BoostPreset = QUICK_A) -> DataFrame:
    train, score = _sides(spark, root)
    model = trees.fit_pipeline(train, trees.boosted(preset))
    return trees.predict(model, score)


def train_and_predict_job(spark: SparkSession, root: str, out: str | None = None,
                          preset: trees.BoostPreset = QUICK_A) -> DataFrame:
    """Fit boosted trees, save the fitted pipeline, reload it and write its predictions.

    Predictions come from the reloaded pipeline (so the stored model is the one
    that scores) and are written as ``index,price`` CSV sorted by row id under
    ``out`` (default: a fresh folder under the checkpoint folder); the rows are
    returned as read back from that file.
    """
    folder = out or scratch_path(spark, "train-and-predict")
    train, score = _sides(spark, root)
    model = save_and_reload(trees.fit_pipeline(train, trees.boosted(preset)),
                            f"{folder}/model")
    return written_predictions(spark, trees.predict(model, score), f"{folder}/predictions")


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline (encoders included) and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def out_of_fold_predictions(rows: DataFrame, fit, path: str, folds: int = 5) -> DataFrame:
    """``rows`` with a ``prediction`` by a model fitted without any row of the same fold.

    Folds hold whole searches. ``fit`` takes the rows of the other folds and returns a fitted
    pipeline. Each fold is stored under ``path`` as soon as it is done; folds are fitted side by side.
    """
    fold = F.col("query_id") % folds

    def store(f: int) -> None:
        fit(rows.where(fold != f)).transform(rows.where(fold == f)).select(
            *rows.columns, "prediction").write.parquet(f"{path}/fold={f}")

    with ThreadPoolExecutor(max_workers=folds) as pool:
        list(pool.map(store, range(folds)))
    return rows.sparkSession.read.parquet(path).drop("fold")


def forecast_errors_job(spark: SparkSession, root: str, out: str | None = None,
                        preset: trees.BoostPreset = QUICK_A) -> DataFrame:
    """Out-of-fold error of boosted trees by city, language, lead day, device, group and brand.

    The predictions behind the report stay under ``out`` (default: a fresh folder under the
    checkpoint folder).
    """
    t = Tables(spark, root)
    rows = base_features_training(t.searches, t.quotes, t.hotels).persist()
    try:
        predicted = out_of_fold_predictions(
            rows, lambda others: trees.fit_pipeline(others, trees.boosted(preset)),
            out or scratch_path(spark, "out-of-fold"))
    finally:
        rows.unpersist()
    return errors_by_level(predicted, ERROR_COLUMNS)


ERROR_COLUMNS = ["city", "language", "lead_days", "mobile", "hotel_group", "brand"]


def errors_by_level(predicted: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, mean price, RMSE and bias (prediction minus price) for every level of the columns."""
    error = F.col("prediction") - F.col("price")
    levels = field_values(predicted.withColumn("_e", error), {c: F.col(c) for c in columns},
                          "price", "_e")
    return levels.groupBy(F.col("field").alias("column_name"), F.col("value").alias("level")).agg(
        F.count("*").alias("rows"), F.avg("price").alias("mean_price"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"), F.avg("_e").alias("bias"))


def adaboost_fit_job(spark: SparkSession, root: str, rounds: int = 50,
                     depth: int = 6) -> DataFrame:
    train, score = _sides(spark, root)
    return adaboost.fit_adaboost(train, rounds=rounds, depth=depth).predict(score)


def network_inputs(train: DataFrame) -> list:
    """One-hot text categories and min-max numeric columns, fitted on training rows."""
    cats = ["language", "city", "hotel_group", "brand"]
    nums = ["user_history", "lead_days", "hotel_id", "stock", "parking", "pool",
            "children_policy"]
    levels = [(r["column_name"], r["level"]) for r in
              category_levels(train, cats).orderBy("column_name", "level").collect()]
    bounds = encoders.fit_minmax_values(train, nums)
    onehot = [F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0))
              for c, lv in levels]
    scaled = [F.coalesce(encoders.minmax_literal_expr(c, *bounds[c]), F.lit(0.0))
              for c in nums]
    return onehot + scaled


def mlp_fit_job(spark: SparkSession, root: str, spec: NetSpec = NetSpec()) -> DataFrame:
    t = Tables(spark, root)
    train = history_features(t.searches, t.quotes, t.hotels).drop("mobile").persist()
    inputs = network_inputs(train)
    net = fit_network(train, inputs, "price", spec)
    return net.predict(base_features_scoring(t.scoring, t.hotels))


LEVEL_INPUTS = ["user_history", "city", "language", "hotel_group", "brand", "parking", "pool",
                "children_policy"]
ABSOLUTE_NET = NetSpec(hidden=(64, 64, 64), batch=64, loss="absolute")


def polynomial_inputs(train: DataFrame) -> list:
    """Scaled lead days and stock with their products up to degree three, and one indicator per
    training level of the other features; a missing stock counts as the smallest."""
    bounds = encoders.fit_minmax_values(train, ["lead_days", "stock"])
    days, stock = (F.coalesce(encoders.minmax_literal_expr(c, *bounds[c]), F.lit(0.0))
                   for c in ("lead_days", "stock"))
    levels = category_levels(train, LEVEL_INPUTS).orderBy("column_name", "level").collect()
    return [*encoders.polynomial_terms(days, stock),
            *(F.coalesce((F.col(r.column_name).cast("string") == r.level).cast("double"), F.lit(0.0))
              for r in levels)]


def network_forecast_job(spark: SparkSession, root: str, out: str | None = None,
                         spec: NetSpec = ABSOLUTE_NET) -> DataFrame:
    """Train a network on absolute error over all searches of an avatar; write the prediction file."""
    t = Tables(spark, root)
    train = history_features(t.searches, t.quotes, t.hotels).persist()
    try:
        net = fit_network(train, polynomial_inputs(train), "price", spec)
    finally:
        train.unpersist()
    return written_predictions(spark, net.predict(base_features_scoring(t.scoring, t.hotels)),
                               out or scratch_path(spark, "network-forecast"))


# ------------------------------------------------------------------ stacking


@dataclass
class StackSpec:
    boost: trees.BoostPreset = field(default_factory=lambda: replace(QUICK_A, rounds=8,
                                                                     depth=5))
    extra_trees: int = 10
    final_trees: int = 30
    folds: int = 5
    ridge_alpha: float = 10.0
    lasso_alpha: float = 0.1
    passthrough: bool = True
    # AdaBoost.R2 member: rounds (0 leaves it out) and tree depth.
    adaboost_rounds: int = 0
    adaboost_depth: int = 5
    # Feature columns of the tree members and inputs of the linear members.
    categorical: tuple = tuple(trees.CATEGORICAL)
    numeric: tuple = tuple(trees.NUMERIC)
    linear_inputs: tuple = tuple(LINEAR_INPUTS)


class StackModel:
    """Linear members, tree members and a final forest over their predictions.

    Feature stages are fitted once on all training rows (vocabularies and fills
    carry no label), so every member fit reads one cached, assembled frame.
    """

    def __init__(self, features: PipelineModel, members: dict, final, spec: StackSpec):
        self.features = features
        self.members = members
        self.final = final
        self.spec = spec

    def member_columns(self, rows: DataFrame) -> DataFrame:
        assembled = _filled(self.features.transform(rows), list(self.spec.linear_inputs))
        return _apply_members(assembled, self.members, self.spec)

    def predict(self, rows: DataFrame, id_col: str = "row_id") -> DataFrame:
        stacked = _stack_assembler(self.spec).transform(self.member_columns(rows))
        return self.final.transform(stacked).select(id_col, F.col("prediction").alias("price"))


def member_names(spec: StackSpec) -> list[str]:
    names = ["m_linear", "m_ridge", "m_lasso", "m_boost", "m_extra"]
    return names + (["m_ada"] if spec.adaboost_rounds > 0 else [])


def _stack_assembler(spec: StackSpec) -> VectorAssembler:
    cols = member_names(spec) + (["features"] if spec.passthrough else [])
    return VectorAssembler(inputCols=cols, outputCol="stack_features", handleInvalid="keep")


def _apply_members(assembled: DataFrame, members: dict, spec: StackSpec) -> DataFrame:
    names = [f"_l_{c}" for c in spec.linear_inputs]
    out = assembled
    for name, coef in members["linear"].items():
        out = out.withColumn(name, linear.predict_expr(names, coef))
    for name, model in members["trees"].items():
        out = model.copy().setPredictionCol(name).transform(out)
    return out


def _linear_members(stats: linear.Stats, spec: StackSpec) -> dict:
    return {"m_linear": linear.fit_ridge(stats, 0.0),
            "m_ridge": linear.fit_ridge(stats, spec.ridge_alpha),
            "m_lasso": linear.fit_elastic_net(stats, spec.lasso_alpha, 1.0)}


def _tree_members(assembled: DataFrame, spec: StackSpec, fold: Column, held_out: list[int | None]) -> list[dict]:
    """For each entry of ``held_out`` the tree members fitted without that fold (None: on all rows)."""
    extras = trees.fit_folds(trees.extra_trees(spec.extra_trees, depth=8), assembled, fold, held_out)
    boost = trees.boosted(spec.boost)
    settings, bins = [grown.Growth.of(boost, f) for f in held_out], spec.boost.bins
    if spec.adaboost_rounds > 0:
        settings += [grown.Growth.adaptive(spec.adaboost_rounds, spec.adaboost_depth, f) for f in held_out]
        bins = max(bins, adaboost.BINS)
    models = grown.fit(assembled, settings, bins, fold=fold)
    n = len(held_out)
    return [{"m_boost": models[i], "m_extra": extras[i]} | ({"m_ada": models[n + i]} if len(models) > n else {})
            for i in range(n)]


def fit_stack(train: DataFrame, spec: StackSpec = StackSpec()) -> StackModel:
    """Out-of-fold member predictions (folds by query_id), a final forest, members refitted.

    A row's out-of-fold prediction comes from members fitted without any row of
    its search, since folds are whole searches.
    """
    rows = train.where(F.col("price").isNotNull())
    features = Pipeline(stages=trees.feature_stages(list(spec.categorical),
                                                    list(spec.numeric))).fit(rows)
    # every member reads these rows by the pass, so they are kept in as few parts as there are tasks
    assembled = in_few_parts(_filled(features.transform(rows), list(spec.linear_inputs))).persist()
    try:
        fold = F.col("query_id") % spec.folds
        stats = linear.gram_stats(assembled, [f"_l_{c}" for c in spec.linear_inputs], "price", fold)
        # last come the members fitted on all rows
        held_out = [*range(spec.folds), None]
        fitted = [{"linear": _linear_members(linear.total({k: s for k, s in stats.items() if k != f or f is None}), spec),
                   "trees": grown_trees}
                  for f, grown_trees in zip(held_out, _tree_members(assembled, spec, fold, held_out))]
        oof = reduce(DataFrame.unionByName, (_apply_members(assembled.where(fold == f), fitted[f], spec)
                                             for f in range(spec.folds)))
        final_est = trees.forest(trees.ForestPreset(trees=spec.final_trees, depth=8))
        final_est.setFeaturesCol("stack_features")
        final = trees.fit_assembled(final_est, _stack_assembler(spec).transform(oof))
        members = fitted[-1]
    finally:
        assembled.unpersist()
    return StackModel(features, members, final, spec)


def stacked_fit_job(spark: SparkSession, root: str, spec: StackSpec = StackSpec()) -> DataFrame:
    train, score = _sides(spark, root)
    return fit_stack(train, spec).predict(score)


# ------------------------------------------------------------------ blends

BLEND_WEIGHTS = {"elastic_net": 0.1, "lasso": 0.05, "ridge": 0.05, "boost_a": 0.2,
                 "boost_b": 0.1, "boost_c": 0.2, "stack": 0.3}


def blend_members(train: DataFrame, score: DataFrame, presets=(QUICK_A, QUICK_B, QUICK_C),
                  stack: StackSpec = StackSpec(), linear_params: dict | None = None
                  ) -> DataFrame:
    """One row per scoring row with every member's prediction as a column.

    Inputs of the linear members are scaled by training quartiles, so their penalties
    weigh all inputs alike.
    """
    scales = robust_scales(train, LINEAR_INPUTS)
    lp = linear_params or {"elastic_net": (0.1, 0.9), "lasso": (0.1, 1.0), "ridge": 10.0}
    names = [f"_l_{c}" for c in LINEAR_INPUTS]
    stats = linear.total(linear.gram_stats(_filled(train, LINEAR_INPUTS, scales), names, "price"))
    out = _filled(score, LINEAR_INPUTS, scales)
    out = out.withColumn("elastic_net", linear.predict_expr(
        names, linear.fit_elastic_net(stats, *lp["elastic_net"])))
    out = out.withColumn("lasso", linear.predict_expr(
        names, linear.fit_elastic_net(stats, *lp["lasso"])))
    out = out.withColumn("ridge", linear.predict_expr(names, linear.fit_ridge(stats,
                                                                              lp["ridge"])))
    members = out.select("row_id", "elastic_net", "lasso", "ridge")

    # the boosted members are grown side by side, and the stack from another driver thread
    with ThreadPoolExecutor(max_workers=2) as pool:
        boosts = pool.submit(trees.fit_pipelines, train, [trees.boosted(p) for p in presets])
        stacked = pool.submit(fit_stack, train, stack)
        for name, model in zip(["boost_a", "boost_b", "boost_c"], boosts.result()):
            members = members.join(trees.predict(model, score, out=name), "row_id", "inner")
        members = members.join(stacked.result().predict(score).withColumnRenamed(
            "price", "stack"), "row_id", "inner")
    return members


def blend(members: DataFrame, weights: dict = BLEND_WEIGHTS) -> DataFrame:
    """price = sum of weight x member prediction, for rows every member predicts."""
    expr = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        expr = term if expr is None else expr + term
    return members.select("row_id", expr.alias("price"))


def blend_predictions_job(spark: SparkSession, root: str, out: str | None = None
                          ) -> DataFrame:
    """Blend of the seven members; their predictions are stored first under ``out``.

    The stored member table (row_id and one column per member) is what the blend
    reads, so the blend can be recomputed, or reweighted, without refitting.
    """
    folder = out or scratch_path(spark, "blend")
    train, score = _sides(spark, root)
    blend_members(train, score).write.mode("overwrite").parquet(f"{folder}/members")
    return blend(spark.read.parquet(f"{folder}/members"))


def linear_member_scores(fold_stats: dict, fits: dict) -> list[tuple]:
    """(member, fold, rmse, mean_rmse, std_rmse) rows of linear members, exact per fold."""
    rows = []
    for name, fit in fits.items():
        per_fold = linear.fold_rmse(fold_stats, fit)
        vals = np.array(list(per_fold.values()))
        rows += [(name, int(f), float(r), float(vals.mean()), float(vals.std()))
                 for f, r in per_fold.items()]
    return rows


def tree_member_scores(train: DataFrame, presets: dict, k: int) -> list[tuple]:
    """The same rows for boosted members, each refitted out of fold on ``query_id % k``."""
    rows = []
    errors = trees.fold_errors(train, [trees.boosted(p) for p in presets.values()], k)
    for name, per_fold in zip(presets, errors):
        vals = np.array([r for _, r in per_fold])
        rows += [(name, f, r, float(vals.mean()), float(vals.std())) for f, r in per_fold]
    return rows


MEMBER_SCORE_SCHEMA = "member string, fold int, rmse double, mean_rmse double, std_rmse double"


def weighted_blend_forecast_job(spark: SparkSession, root: str, out: str | None = None,
                                tree_folds: int = 3) -> DataFrame:
    """Blend whose linear members are chosen by 10-fold RMSE over folds of searches.

    Recorded under ``out``: every member's per-fold RMSE with mean and population
    deviation (linear members over the ten selection folds, exactly from fold
    statistics; boosted members refitted over ``tree_folds`` folds), the member
    predictions, and the blended prediction file, whose rows are returned.
    """
    folder = out or scratch_path(spark, "weighted-blend")
    train, score = _sides(spark, root)
    names = [f"_l_{c}" for c in LINEAR_INPUTS]
    filled = _filled(train, LINEAR_INPUTS, robust_scales(train, LINEAR_INPUTS))
    stats = linear.gram_stats(filled, names, "price", F.col("query_id") % 10)

    def cv(fit):
        return float(np.mean(list(linear.fold_rmse(stats, fit).values())))

    ridge_alpha = min([10.0, 15.0], key=lambda a: (cv(lambda s: linear.fit_ridge(s, a)), a))
    grid = [(a, r) for a in [0.0001, 0.1, 1.0] for r in [0.8, 0.9, 1.0]]
    lasso = min([0.0001, 0.1, 1.0], key=lambda a: (cv(
        lambda s: linear.fit_elastic_net(s, a, 1.0)), a))
    enet = min(grid, key=lambda g: (cv(lambda s: linear.fit_elastic_net(s, *g)), g))
    scores = linear_member_scores(stats, {
        "elastic_net": lambda s: linear.fit_elastic_net(s, *enet),
        "lasso": lambda s: linear.fit_elastic_net(s, lasso, 1.0),
        "ridge": lambda s: linear.fit_ridge(s, ridge_alpha)})
    scores += tree_member_scores(train, {"boost_a": QUICK_A, "boost_b": QUICK_B,
                                         "boost_c": QUICK_C}, tree_folds)
    record_rows(spark, scores, MEMBER_SCORE_SCHEMA, f"{folder}/member_scores")
    members = blend_members(train, score, linear_params={
        "elastic_net": enet, "lasso": (lasso, 1.0), "ridge": ridge_alpha})
    members.write.mode("overwrite").parquet(f"{folder}/members")
    blended = blend(spark.read.parquet(f"{folder}/members"))
    return written_predictions(spark, blended, f"{folder}/predictions")


# ------------------------------------------------------------------ searches


def _fold_rmse(train: DataFrame, estimators: list, k: int, categorical=trees.CATEGORICAL,
               numeric=trees.NUMERIC) -> list[float]:
    """Mean RMSE of every estimator over ``k`` folds of searches; all are fitted side by side."""
    return [float(np.mean([r for _, r in errors]))
            for errors in trees.fold_errors(train, estimators, k, categorical, numeric)]


@dataclass(frozen=True)
class ForestSpace:
    """Settings to draw from; every drawn setting is fitted as it stands."""

    trees: tuple = (5, 10, 20)
    depth: tuple = (4, 6, 8)
    min_leaf: tuple = (1, 2, 4)
    feature_share: tuple = ("all", "sqrt")
    bootstrap: tuple = (True, False)


def draw_candidates(space: ForestSpace, n: int, seed: int) -> list[trees.ForestPreset]:
    """``n`` distinct settings drawn with a seed (the full grid is never built)."""
    rng = random.Random(seed)
    seen, out = set(), []
    while len(out) < n:
        c = (rng.choice(space.trees), rng.choice(space.depth), rng.choice(space.min_leaf),
             rng.choice(space.feature_share), rng.choice(space.bootstrap))
        if c not in seen:
            seen.add(c)
            out.append(trees.ForestPreset(trees=c[0], depth=c[1], min_leaf=c[2],
                                          feature_share=c[3], bootstrap=c[4], bins=32))
    return out


RANDOM_SEARCH_SCHEMA = ("candidate int, trees int, depth int, min_leaf int, "
                        "feature_share string, bootstrap boolean, mean_rmse double, "
                        "chosen int")


def random_search_job(spark: SparkSession, root: str, space: ForestSpace = ForestSpace(),
                      n: int = 10, seed: int = DEFAULT_SEED, out: str | None = None
                      ) -> DataFrame:
    """Score ``n`` drawn forest settings by three-fold RMSE, refit the best on all rows.

    The candidate table is recorded and the refitted pipeline saved under ``out``
    (default: a fresh folder under the checkpoint folder).
    """
    folder = out or scratch_path(spark, "random-search")
    train, _ = _sides(spark, root)
    drawn = draw_candidates(space, n, seed)
    errors = _fold_rmse(train, [trees.forest(c) for c in drawn], 3)
    rows = [(i, c.trees, c.depth, c.min_leaf, c.feature_share, c.bootstrap, e)
            for i, (c, e) in enumerate(zip(drawn, errors))]
    best = min(rows, key=lambda r: (r[6], r[0]))[0]
    trees.fit_pipeline(train, trees.forest(drawn[best])).write().overwrite().save(
        f"{folder}/model")
    return record_rows(spark, [(*r, int(r[0] == best)) for r in rows], RANDOM_SEARCH_SCHEMA,
                       f"{folder}/candidates")


def repeated_holdout_score_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                               preset: trees.ForestPreset = replace(FOREST, trees=40)
                               ) -> DataFrame:
    train, _ = _sides(spark, root)
    splits = validation.repeated_holdout(train, "query_id", 5, 0.2, seed)
    out = []
    for s in range(5):
        side = train.join(splits.where(F.col("split") == s), "query_id", "inner")
        model = trees.fit_pipeline(side.where("is_test = 0"), trees.forest(preset))
        pred = model.transform(side.where("is_test = 1"))
        out.append((s, float(pred.agg(validation.rmse_expr(F.col("price"),
                                                           F.col("prediction"))).first()[0])))
    mean = float(np.mean([r for _, r in out]))
    return spark.createDataFrame([(s, r, mean) for s, r in out],
                                 "split int, rmse double, mean_rmse double")


BOOST_GRID = [trees.BoostPreset(rounds=r, rate=lr, depth=d)
              for r in (5, 10) for lr in (0.2, 0.4) for d in (4, 6)]


BOOST_GRID_SCHEMA = ("candidate int, rounds int, rate double, depth int, "
                     "mean_rmse double, chosen int")


def boosted_grid_forecast_job(spark: SparkSession, root: str, grid=None,
                              out: str | None = None) -> DataFrame:
    """Grid of boosted settings by three-fold RMSE, each fitted as it stands.

    Each candidate's mean RMSE is recorded under ``out``, the winner is refitted on
    all rows, and its prediction file is written there and returned.
    """
    folder = out or scratch_path(spark, "boosted-grid")
    train, score = _sides(spark, root)
    grid = grid or BOOST_GRID
    errors = _fold_rmse(train, [trees.boosted(p) for p in grid], 3)
    scored = [(e, i, p) for i, (e, p) in enumerate(zip(errors, grid))]
    _, chosen, best = min(scored, key=lambda t: t[:2])
    record_rows(spark, [(i, p.rounds, p.rate, p.depth, e, int(i == chosen))
                        for e, i, p in scored], BOOST_GRID_SCHEMA, f"{folder}/candidates")
    pred = trees.predict(trees.fit_pipeline(train, trees.boosted(best)), score)
    return written_predictions(spark, pred, f"{folder}/predictions")


# Id-feature columns of the six-member stack: request order, avatar code and hotel id
# are numbers; a null code (an avatar training never saw) is filled like a missing stock.
ID_NUMERIC = ("query_id", "avatar_code", "lead_days", "mobile", "hotel_id", "stock",
              "parking", "pool", "children_policy")
ID_LINEAR_INPUTS = ("lead_days", "stock", "mobile", "parking", "pool", "children_policy",
                    "avatar_code")
ID_STACK = StackSpec(adaboost_rounds=5, numeric=ID_NUMERIC, linear_inputs=ID_LINEAR_INPUTS)


def stacked_search_forecast_job(spark: SparkSession, root: str, draws: int = 10,
                                seed: int = DEFAULT_SEED, base: StackSpec = ID_STACK
                                ) -> DataFrame:
    """Six-member stack on id features, its linear settings chosen by seeded draws.

    Each draw picks the ridge and lasso penalties; a draw is scored by the mean
    five-fold RMSE (folds of searches) of those two members, computed exactly from
    one pass of per-fold statistics. The best draw's stack (linear, ridge, lasso,
    AdaBoost, extra trees and boosted trees under a forest) is fitted once and
    predicts every scoring row; scoring avatars take training codes.
    """
    t = Tables(spark, root)
    train, score = id_feature_sides(t.searches, t.quotes, t.hotels, t.scoring)
    train = train.persist()
    inputs = list(base.linear_inputs)
    names = [f"_l_{c}" for c in inputs]
    stats = linear.gram_stats(_filled(train, inputs), names, "price", F.col("query_id") % 5)
    rng = random.Random(seed)
    best = None
    for _ in range(draws):
        ra, la = rng.choice([0.1, 1.0, 10.0, 100.0]), rng.choice([0.001, 0.01, 0.1, 1.0])
        err = float(np.mean(list(linear.fold_rmse(
            stats, lambda s: linear.fit_ridge(s, ra)).values()))) + float(np.mean(list(
                linear.fold_rmse(stats, lambda s: linear.fit_elastic_net(s, la, 1.0))
                .values())))
        if best is None or err < best[0]:
            best = (err, ra, la)
    spec = replace(base, ridge_alpha=best[1], lasso_alpha=best[2])
    return fit_stack(train, spec).predict(score)


ENGINEERED_GRID = [trees.BoostPreset(rounds=20, rate=0.3, depth=d) for d in (4, 6)]


def engineered_boosted_forecast_job(spark: SparkSession, root: str, grid=None) -> DataFrame:
    """Boosted trees on engineered features (product, cluster, components, pruning).

    The setting with the lowest three-fold RMSE of ``grid`` is refitted on all rows.
    """
    from roomrate.plans.engineered import engineered_features

    t = Tables(spark, root)
    train, score = engineered_features(base_features_training(t.searches, t.quotes, t.hotels),
                                       base_features_scoring(t.scoring, t.hotels))
    train = train.persist()
    try:
        cats = [c for c in trees.CATEGORICAL if c in train.columns]
        nums = [c for c in train.columns if c not in cats and c not in
                ("query_id", "avatar_id", "price", "row_id")]
        grid = grid or ENGINEERED_GRID
        errors = _fold_rmse(train, [trees.boosted(p) for p in grid], 3, cats, nums)
        best = grid[int(np.argmin(errors))]
        model = trees.fit_pipeline(train, trees.boosted(best), cats, nums)
    finally:
        train.unpersist()
    return trees.predict(model, score)
