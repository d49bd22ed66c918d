"""Encoding and scaling jobs: vocabularies, indicators, scalers and feature scores.

Everything is fitted on training rows (the training table or the flagship
training features) and applied to scoring rows, so both sides share one meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.operators import encoders
from roomrate.operators.mutual_info import keep_informative, mutual_information, ranked
from roomrate.plans.features import (BASE_TRAINING_CTES, TRAINING_CTES, base_features_scoring,
                                     base_features_training, scoring_table, training_table)
from roomrate.session import scratch_path
from roomrate.sources.tables import Tables

TEXT_CATEGORIES = ["language", "city", "hotel_group", "brand"]
ONE_HOT_COLUMNS = ["language", "city", "lead_days", "mobile", "hotel_group", "brand"]
MI_FEATURES = ["language", "city", "lead_days", "mobile", "user_history", "stock",
               "hotel_group", "brand", "parking", "pool", "children_policy"]
SCALED = ["lead_days", "stock"]


def ordinal_encode_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encoders.fit_vocabulary(training_table(t.searches, t.quotes, t.hotels),
                                   TEXT_CATEGORIES)


def one_hot_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    vocab = encoders.fit_vocabulary(training_table(t.searches, t.quotes, t.hotels),
                                    ONE_HOT_COLUMNS)
    return encoders.one_hot_long(scoring_table(t.scoring, t.hotels), "row_id", vocab,
                                 ONE_HOT_COLUMNS)


def city_stock_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    scoring = Tables(spark, root).scoring
    levels = scoring.select("city").where(F.col("city").isNotNull()).distinct()
    return encoders.spread_by_level(scoring, "row_id", "city", "stock", levels)


def hotel_type_codes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encoders.combo_codes(training_table(t.searches, t.quotes, t.hotels),
                                ["parking", "pool", "children_policy"], "stock", "hotel_type")


def minmax_scale_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = encoders.fit_minmax(training_table(t.searches, t.quotes, t.hotels), SCALED)
    return t.scoring.select("row_id", *[encoders.minmax_expr(c, stats).alias(f"{c}_scaled")
                                        for c in SCALED])


def robust_scale_job(spark: SparkSession, root: str, approx_accuracy: int | None = None
                     ) -> DataFrame:
    t = Tables(spark, root)
    q = encoders.fit_quartiles(training_table(t.searches, t.quotes, t.hotels), SCALED,
                               approx_accuracy)
    return t.scoring.select("row_id", *[encoders.robust_expr(c, q).alias(f"{c}_scaled")
                                        for c in SCALED])


def approx_robust_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """Robust scaling from quantile sketches (rank error about n / 1000, within 0.01 n)."""
    return robust_scale_job(spark, root, approx_accuracy=1000)


def polynomial_terms_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = encoders.fit_minmax(training_table(t.searches, t.quotes, t.hotels), SCALED)
    a = encoders.minmax_expr("lead_days", stats)
    b = encoders.minmax_expr("stock", stats)
    scaled = t.scoring.select("row_id", a.alias("_a"), b.alias("_b"))
    return scaled.select("row_id", *encoders.polynomial_terms(F.col("_a"), F.col("_b")))


def mutual_information_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = base_features_training(t.searches, t.quotes, t.hotels)
    return ranked(mutual_information(rows, MI_FEATURES, "price"))


def informative_features_job(spark: SparkSession, root: str, threshold: float = 0.01,
                             out: str | None = None) -> DataFrame:
    """Judge each feature by its mutual information with the price and drop the others.

    The pruned ``training`` and ``scoring`` features are written under ``out`` (default: a fresh
    folder under the checkpoint folder). Returns the score of and the decision on every feature.
    """
    folder = out or scratch_path(spark, "informative-features")
    t = Tables(spark, root)
    rows = base_features_training(t.searches, t.quotes, t.hotels)
    keep_informative(mutual_information(rows, MI_FEATURES, "price"), threshold).write.mode(
        "overwrite").parquet(f"{folder}/decisions")
    decisions = spark.read.parquet(f"{folder}/decisions")
    unkept = [r.feature for r in decisions.where("kept = 0").collect()]
    rows.drop(*unkept).write.mode("overwrite").parquet(f"{folder}/training")
    base_features_scoring(t.scoring, t.hotels).drop(*unkept).write.mode("overwrite").parquet(
        f"{folder}/scoring")
    return decisions


# ------------------------------------------------------- reference SQL (DuckDB views)

_TEXT_LEVELS = """
lv AS (SELECT DISTINCT * FROM (
  SELECT 'language' AS column_name, language AS level FROM tt
  UNION ALL SELECT 'city', city FROM tt
  UNION ALL SELECT 'hotel_group', hotel_group FROM tt
  UNION ALL SELECT 'brand', brand FROM tt) WHERE level IS NOT NULL)
"""

ORDINAL_ENCODE_SQL = "WITH " + TRAINING_CTES + "," + _TEXT_LEVELS + """
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code
FROM lv
"""

ONE_HOT_SQL = "WITH " + TRAINING_CTES + """,
lv AS (SELECT DISTINCT * FROM (
  SELECT 'language' AS column_name, language AS level FROM tt
  UNION ALL SELECT 'city', city FROM tt
  UNION ALL SELECT 'lead_days', CAST(lead_days AS VARCHAR) FROM tt
  UNION ALL SELECT 'mobile', CAST(mobile AS VARCHAR) FROM tt
  UNION ALL SELECT 'hotel_group', hotel_group FROM tt
  UNION ALL SELECT 'brand', brand FROM tt) WHERE level IS NOT NULL),
st AS (SELECT s.row_id, s.language, s.city, s.lead_days, s.mobile, h.hotel_group, h.brand
       FROM scoring s JOIN hotels h ON h.hotel_id = s.hotel_id)
SELECT st.row_id, lv.column_name, lv.level,
  CAST(coalesce(CASE lv.column_name
    WHEN 'language' THEN st.language = lv.level WHEN 'city' THEN st.city = lv.level
    WHEN 'lead_days' THEN CAST(st.lead_days AS VARCHAR) = lv.level
    WHEN 'mobile' THEN CAST(st.mobile AS VARCHAR) = lv.level
    WHEN 'hotel_group' THEN st.hotel_group = lv.level
    WHEN 'brand' THEN st.brand = lv.level END, false) AS INTEGER) AS flag
FROM st, lv
"""

CITY_STOCK_INTERACTIONS_SQL = """
SELECT s.row_id, c.city AS city_level,
       CASE WHEN s.city = c.city THEN s.stock ELSE 0 END AS value
FROM scoring s, (SELECT DISTINCT city FROM scoring WHERE city IS NOT NULL) c
"""

HOTEL_TYPE_CODES_SQL = "WITH " + TRAINING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY parking, pool, children_policy) - 1 AS INTEGER)
         AS hotel_type, parking, pool, children_policy,
       CAST(median(stock) AS DOUBLE) AS stock_median
FROM tt GROUP BY parking, pool, children_policy
"""

_MINMAX = """
mm AS (SELECT CAST(min(lead_days) AS DOUBLE) AS dlo, CAST(max(lead_days) AS DOUBLE) AS dhi,
              CAST(min(stock) AS DOUBLE) AS slo, CAST(max(stock) AS DOUBLE) AS shi FROM tt),
sc AS (SELECT s.row_id,
  CASE WHEN s.lead_days IS NULL THEN NULL WHEN dhi = dlo THEN 0.0
       ELSE (s.lead_days - dlo) / (dhi - dlo) END AS a,
  CASE WHEN s.stock IS NULL THEN NULL WHEN shi = slo THEN 0.0
       ELSE (s.stock - slo) / (shi - slo) END AS b
  FROM scoring s, mm)
"""

MINMAX_SCALE_SQL = "WITH " + TRAINING_CTES + "," + _MINMAX + """
SELECT row_id, a AS lead_days_scaled, b AS stock_scaled FROM sc
"""

ROBUST_SCALE_SQL = "WITH " + TRAINING_CTES + """,
q AS (SELECT quantile_cont(lead_days, 0.25) AS d1, quantile_cont(lead_days, 0.5) AS d2,
             quantile_cont(lead_days, 0.75) AS d3, quantile_cont(stock, 0.25) AS s1,
             quantile_cont(stock, 0.5) AS s2, quantile_cont(stock, 0.75) AS s3 FROM tt)
SELECT s.row_id,
  (s.lead_days - d2) / CASE WHEN d3 - d1 = 0 THEN 1.0 ELSE d3 - d1 END AS lead_days_scaled,
  (s.stock - s2) / CASE WHEN s3 - s1 = 0 THEN 1.0 ELSE s3 - s1 END AS stock_scaled
FROM scoring s, q
"""

POLYNOMIAL_TERMS_SQL = "WITH " + TRAINING_CTES + "," + _MINMAX + """
SELECT row_id, a AS poly_0, b AS poly_1, a * a AS poly_2, a * b AS poly_3, b * b AS poly_4,
       a * a * a AS poly_5, a * a * b AS poly_6, a * b * b AS poly_7, b * b * b AS poly_8
FROM sc
"""

_MI = BASE_TRAINING_CTES + """,
r AS (SELECT *, CAST(floor(10 * (rank() OVER (ORDER BY price) - 1) / count(*) OVER ())
                     AS INTEGER) AS y FROM bft),
u AS (
  SELECT 'language' AS feature, language AS x, y FROM r
  UNION ALL SELECT 'city', city, y FROM r
  UNION ALL SELECT 'lead_days', CAST(lead_days AS VARCHAR), y FROM r
  UNION ALL SELECT 'mobile', CAST(mobile AS VARCHAR), y FROM r
  UNION ALL SELECT 'user_history', CAST(user_history AS VARCHAR), y FROM r
  UNION ALL SELECT 'stock', CAST(stock AS VARCHAR), y FROM r
  UNION ALL SELECT 'hotel_group', hotel_group, y FROM r
  UNION ALL SELECT 'brand', brand, y FROM r
  UNION ALL SELECT 'parking', CAST(parking AS VARCHAR), y FROM r
  UNION ALL SELECT 'pool', CAST(pool AS VARCHAR), y FROM r
  UNION ALL SELECT 'children_policy', CAST(children_policy AS VARCHAR), y FROM r),
c AS (SELECT feature, x, y, count(*) AS nxy FROM u GROUP BY ALL),
n AS (SELECT count(*) AS n FROM bft),
p AS (SELECT feature, CAST(nxy AS DOUBLE) AS nxy,
             CAST(sum(nxy) OVER (PARTITION BY feature, x) AS DOUBLE) AS nx,
             CAST(sum(nxy) OVER (PARTITION BY feature, y) AS DOUBLE) AS ny FROM c),
mi AS (SELECT feature, sum(nxy / n * ln(nxy * n / (nx * ny))) AS mi FROM p, n GROUP BY feature)
"""

MUTUAL_INFORMATION_SQL = "WITH " + _MI + """
SELECT feature, mi, CAST(row_number() OVER (ORDER BY mi DESC, feature) AS INTEGER) AS rank
FROM mi
"""

INFORMATIVE_FEATURES_SQL = "WITH " + _MI + """
SELECT feature, mi, CAST(mi >= 0.01 AS INTEGER) AS kept FROM mi
"""
