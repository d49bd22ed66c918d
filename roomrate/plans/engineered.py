"""Engineered features: clusters, principal components, group statistics and a saved store.

Every fit (vocabularies, scalers, centres, components, scores) uses training
rows only and is applied to scoring rows as column expressions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrate.functions.scalars import product
from roomrate.operators import clustering, encoders
from roomrate.operators.filters import category_levels, zscore_filter
from roomrate.operators.joins import broadcast_if_small
from roomrate.operators.mutual_info import bin_values, drop_uninformative, keep_informative, \
    mutual_information
from roomrate.operators.profile import group_median, group_zscore
from roomrate.plans.features import (BASE_TRAINING_COLUMNS, base_features_scoring,
                                     base_features_training, scoring_table, training_table)
from roomrate.session import scratch_path
from roomrate.sources.tables import Tables

CLUSTER_CATEGORIES = ["language", "city", "hotel_group", "brand"]
PCA_CATEGORIES = ["hotel_group", "brand"]
MAX_LEVELS = 10_000


def _levels(train: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    """Training levels of category columns, collected after a bound check (a vocabulary)."""
    levels = category_levels(train, columns).orderBy("column_name", "level")
    rows = levels.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError("too many category levels to expand into indicator columns")
    return [(r["column_name"], r["level"]) for r in rows]


def _indicators(levels: list[tuple[str, str]]) -> list[Column]:
    return [F.coalesce((F.col(c).cast("string") == F.lit(lv)).cast("double"), F.lit(0.0))
            for c, lv in levels]


def cluster_inputs(train: DataFrame) -> tuple[list[Column], list[str]]:
    """Indicator and scaled-stock expressions of the clustering vector, with their names."""
    levels = _levels(train, CLUSTER_CATEGORIES)
    lo, hi = encoders.fit_minmax_values(train, ["stock"])["stock"]
    exprs = _indicators(levels) + [encoders.minmax_literal_expr("stock", lo, hi)]
    names = [f"{c}_{lv}" for c, lv in levels] + ["stock"]
    return exprs, names


def pca_inputs(train: DataFrame) -> tuple[list[Column], list[str]]:
    """Scaled day and stock plus group and brand indicators, with their feature names."""
    bounds = encoders.fit_minmax_values(train, ["lead_days", "stock"])
    levels = _levels(train, PCA_CATEGORIES)
    exprs = [encoders.minmax_literal_expr(c, *bounds[c]) for c in ["lead_days", "stock"]]
    exprs += _indicators(levels)
    names = ["lead_days", "stock"] + [f"{c}_{lv}" for c, lv in levels]
    return exprs, names


def fit_clusters(train: DataFrame, k: int = 5, starts: int = 50, seed: int = 0):
    """Clustering inputs and fitted centres; the training rows are read once for the fit."""
    rows = train.where(F.col("stock").isNotNull()).persist()
    try:
        exprs, _ = cluster_inputs(rows)
        centres, _ = clustering.fit_kmeans(rows, exprs, k, starts, seed)
    finally:
        rows.unpersist()
    return exprs, centres


def cluster_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    exprs, centres = fit_clusters(training_table(t.searches, t.quotes, t.hotels))
    rows = scoring_table(t.scoring, t.hotels).where(F.col("stock").isNotNull())
    dists = rows.select("row_id", *[d.alias(f"_d{i}") for i, d in
                                    enumerate(clustering.distance_exprs(exprs, centres))])
    nearest = clustering.nearest_expr([F.col(f"_d{i}") for i in range(len(centres))])
    return dists.select("row_id", nearest.alias("cluster"))


def cluster_distances_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    exprs, centres = fit_clusters(training_table(t.searches, t.quotes, t.hotels))
    rows = scoring_table(t.scoring, t.hotels).where(F.col("stock").isNotNull())
    dists = clustering.distance_exprs(exprs, centres)
    return rows.select("row_id", *[d.alias(f"centroid_{i}") for i, d in enumerate(dists)])


def fit_components(train: DataFrame):
    """Component inputs and the fitted components; the training rows are read once."""
    rows = train.where(F.col("stock").isNotNull()).persist()
    try:
        exprs, names = pca_inputs(rows)
        mean, vals, vecs = clustering.fit_pca(rows, exprs)
    finally:
        rows.unpersist()
    return exprs, names, mean, vals, vecs


def pca_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    exprs, _, mean, _, vecs = fit_components(base_features_training(t.searches, t.quotes,
                                                                    t.hotels))
    rows = base_features_scoring(t.scoring, t.hotels).where(F.col("stock").isNotNull())
    scores = clustering.score_exprs(exprs, mean, vecs)
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("component"), s.alias("score"))
                      for i, s in enumerate(scores)])
    return rows.select("row_id", F.inline(pairs))


def pca_loadings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, names, _, vals, vecs = fit_components(base_features_training(t.searches, t.quotes,
                                                                    t.hotels))
    rows = [(name, k + 1, float(vecs[i, k]), float(vals[k]))
            for k in range(vecs.shape[1]) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, component int, loading double, "
                                       "explained_variance double")


def engineered_features(train: DataFrame, score: DataFrame, threshold: float = 0.01,
                        trim_outliers: bool = False, components: bool = True,
                        component_threshold: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Flagship features plus day x stock, cluster and components, pruned by mutual information.

    Each addition is fitted on the training side and applied to both sides; the
    same uninformative columns are dropped from both; components must reach a limit of
    their own. Hotels are described by their attributes, so ``hotel_id`` is left out. Every
    row is kept: one without a stock takes the median training stock for its cluster and
    components. ``trim_outliers`` removes training rows outside one deviation of price,
    day and stock (training only).
    """
    # the training rows feed three fits; they are written once to the checkpoint
    # folder, and the cluster and component fits (independent) run side by side
    train, score = train.drop("hotel_id").checkpoint(), score.drop("hotel_id")
    typical = train.agg(F.percentile_approx("stock", 0.5)).first()[0]
    with ThreadPoolExecutor(max_workers=2) as pool:
        clusters = pool.submit(fit_clusters, train)
        fitted = pool.submit(fit_components, train) if components else None
        c_exprs, centres = clusters.result()
        pca = fitted.result() if fitted is not None else None
    distances = {f"_d{i}": d for i, d in enumerate(clustering.distance_exprs(c_exprs, centres))}
    scores = {}
    if pca is not None:
        p_exprs, _, mean, _, vecs = pca
        scores = {f"PC{i + 1}": s for i, s in
                  enumerate(clustering.score_exprs(p_exprs, mean, vecs))}

    def extended(rows: DataFrame) -> DataFrame:
        full = rows.withColumn("_stock", F.col("stock")).withColumn(
            "stock", F.coalesce("stock", F.lit(typical)))
        full = full.withColumns(distances | scores).withColumn(
            "cluster", clustering.nearest_expr([F.col(d) for d in distances]))
        return full.withColumn("stock", F.col("_stock")).drop("_stock", *distances).withColumn(
            "date_mul_stock", product("lead_days", "stock"))

    train, score = extended(train), extended(score)
    features = [c for c in train.columns if c not in ("query_id", "avatar_id", "price")]
    real = [c for c, kind in train.dtypes if c in features and kind in ("double", "float")]
    limit = F.when(F.col("feature").isin(list(scores)), component_threshold).otherwise(threshold)
    decisions = keep_informative(
        mutual_information(bin_values(train, real), features, "price"), limit)
    train, score = drop_uninformative([train, score], decisions)
    if trim_outliers:
        train = zscore_filter(train, ["price", "lead_days", "stock"])
    return train, score


def engineered_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    train, _ = engineered_features(base_features_training(t.searches, t.quotes, t.hotels),
                                   base_features_scoring(t.scoring, t.hotels))
    return train


def grouped_features(train: DataFrame, score: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group median and z-score of stock, hotel type code, then the engineered additions.

    Group statistics and type codes are fitted on training rows and joined to
    both sides by their group keys.
    """
    group = ["brand", "hotel_group", "city", "language"]
    stats = train.groupBy(*group).agg(F.median("stock").alias("stock_group_median"),
                                      F.avg("stock").alias("_gm"),
                                      F.stddev_samp("stock").alias("_gs"))
    types = encoders.combo_codes(train, ["parking", "pool", "children_policy"], "stock",
                                 "hotel_type").drop("stock_median")

    def add(df: DataFrame) -> DataFrame:
        out = (df.join(broadcast_if_small(stats), group, "left")
               .join(broadcast_if_small(types), ["parking", "pool", "children_policy"], "left"))
        z = F.when(F.col("_gs") > 0, (F.col("stock") - F.col("_gm")) / F.col("_gs"))
        return out.withColumn("stock_group_z", z).drop("_gm", "_gs")

    return engineered_features(add(train), add(score))


def grouped_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save both sides under ``out`` for later fits; the stored training side is returned.

    ``out`` defaults to a fresh folder under the checkpoint folder.
    """
    folder = out or scratch_path(spark, "grouped-features")
    t = Tables(spark, root)
    train, score = grouped_features(base_features_training(t.searches, t.quotes, t.hotels),
                                    base_features_scoring(t.scoring, t.hotels))
    train.write.mode("overwrite").parquet(f"{folder}/training")
    score.write.mode("overwrite").parquet(f"{folder}/scoring")
    return spark.read.parquet(f"{folder}/training")


# ------------------------------------------------------------------ feature store

BASE_TRAINING_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("avatar_id", T.LongType()),
    T.StructField("user_history", T.IntegerType()), T.StructField("language", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("lead_days", T.IntegerType()),
    T.StructField("mobile", T.IntegerType()), T.StructField("hotel_id", T.LongType()),
    T.StructField("stock", T.IntegerType()), T.StructField("hotel_group", T.StringType()),
    T.StructField("brand", T.StringType()), T.StructField("parking", T.IntegerType()),
    T.StructField("pool", T.IntegerType()), T.StructField("children_policy", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])
VOCAB_SCHEMA = "column_name string, level string, code int"


def save_feature_store(train: DataFrame, vocab: DataFrame, hotels: DataFrame,
                       path: str) -> None:
    """Write training features (declared types), the fitted vocabulary and hotel labels."""
    train.select(*BASE_TRAINING_COLUMNS).write.mode("overwrite").parquet(f"{path}/training")
    vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    hotels.select("hotel_id", F.col("hotel_group").alias("_raw_group"),
                  F.col("brand").alias("_raw_brand")).write.mode("overwrite").parquet(
        f"{path}/hotel_labels")


def load_feature_store(spark: SparkSession, path: str) -> DataFrame:
    """Reload training features and add codes from the reloaded vocabulary.

    Group and brand codes are those of the hotel's stored label, which is what
    the vocabulary was fitted on.
    """
    train = spark.read.schema(BASE_TRAINING_SCHEMA).parquet(f"{path}/training")
    vocab = spark.read.schema(VOCAB_SCHEMA).parquet(f"{path}/vocabulary")
    labels = spark.read.parquet(f"{path}/hotel_labels")
    rows = train.join(broadcast_if_small(labels), "hotel_id", "left")
    for col, src in [("language", "language"), ("city", "city"),
                     ("hotel_group", "_raw_group"), ("brand", "_raw_brand")]:
        codes = broadcast_if_small(vocab.where(F.col("column_name") == col).select(
            F.col("level").alias(f"_lv_{col}"), F.col("code").alias(f"{col}_code")))
        rows = rows.join(codes, F.col(src) == F.col(f"_lv_{col}"), "left").drop(f"_lv_{col}")
    return rows.select("query_id", "avatar_id", "user_history", "language_code", "city_code",
                       "lead_days", "mobile", "hotel_id", "stock", "hotel_group_code",
                       "brand_code", "parking", "pool", "children_policy", "price")


def feature_store_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    train = base_features_training(t.searches, t.quotes, t.hotels)
    vocab = encoders.fit_vocabulary(training_table(t.searches, t.quotes, t.hotels),
                                    CLUSTER_CATEGORIES)
    path = scratch_path(spark, "feature-store")
    save_feature_store(train, vocab, t.hotels, path)
    return load_feature_store(spark, path)
