"""Reports over the stored and scoring tables: shares, counts, group statistics and
per-row helper features. Each job reads a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.functions import scalars, stamps
from roomrate.functions.labels import brand_tier
from roomrate.operators import coverage, profile
from roomrate.operators.cleaning import one_row_per_search
from roomrate.operators.filters import compare_schemas, zscore_filter
from roomrate.operators.windows import dense_running_rank, running_rank
from roomrate.plans.features import (BASE_TRAINING_CTES, BFS_CTE, TRAINING_CTES,
                                     base_features_scoring, base_features_training,
                                     scoring_table, training_table)
from roomrate.sources.tables import Tables

GROUP = ["brand", "hotel_group", "city", "language"]
SCHEMA_COLUMNS = ["language", "city", "lead_days", "mobile", "hotel_group", "brand",
                  "parking", "pool", "children_policy"]


def scoring_fields(df: DataFrame) -> dict:
    """The four request fields of scoring rows, under the service's field names."""
    return {"city": F.col("city"), "language": F.col("language"),
            "date": F.col("lead_days"), "mobile": F.col("mobile")}


def device_price_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.segment_ratio(training_table(t.searches, t.quotes, t.hotels))


def quotes_per_lead_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.count_by(training_table(t.searches, t.quotes, t.hotels), "lead_days",
                            "quotes")


def singleton_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.singleton_keys(t.scoring, coverage.KEY, "row_id")


def scoring_marginals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    scoring = t.scoring
    return profile.marginals(scoring, scoring_fields(scoring), t.api_domain)


def session_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.session_lengths(Tables(spark, root).scoring)


def user_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.user_profiles(Tables(spark, root).scoring)


def city_visit_index_job(spark: SparkSession, root: str) -> DataFrame:
    scoring = Tables(spark, root).scoring
    ranked = dense_running_rank(scoring, ["avatar_id", "city"], "query_id", "visits_in_city")
    return ranked.select("row_id", "avatar_id", "city", "visits_in_city")


def group_stock_median_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = scoring_table(t.scoring, t.hotels)
    return profile.group_median(rows, GROUP, "stock", "row_id", "stock_median")


def group_stock_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = scoring_table(t.scoring, t.hotels)
    return profile.group_zscore(rows, GROUP, "stock", "row_id", "stock_z")


def session_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Each avatar's searches by lead day, latest stay first (ties by query_id).

    Lead days have a small domain, so they are the coarse sort column of the
    skew-safe running rank and the sweep avatar's searches spread over many tasks.
    """
    one = one_row_per_search(Tables(spark, root).searches).select(
        "avatar_id", "query_id", "lead_days", (-F.col("lead_days")).alias("_desc_day"))
    ranked = running_rank(one, ["avatar_id"], "query_id", "_pos", coarse_cols=["_desc_day"])
    return ranked.select("avatar_id", "query_id", "lead_days",
                         (F.col("_pos") + 1).cast("int").alias("session_pos"))


def brand_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).hotels.select("hotel_id", "brand",
                                             brand_tier("brand").alias("brand_tier"))


def date_stock_product_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).scoring.select(
        "row_id", scalars.product("lead_days", "stock").alias("date_mul_stock"))


def stock_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).scoring.select(
        "row_id", scalars.guarded_ratio("stock", "lead_days").alias("stock_per_day"))


def language_pair_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).scoring.select("row_id", *scalars.pair_flags("language"))


def batch_stamps_job(spark: SparkSession, root: str) -> DataFrame:
    searches = Tables(spark, root).searches
    return (searches.groupBy("saved_at").agg(F.count(F.lit(1)).alias("rows"))
            .select("saved_at", stamps.batch_day("saved_at").alias("batch_day"),
                    stamps.batch_stamp("saved_at").alias("batch_stamp"), "rows"))


def uncollected_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.uncollected_keys(t.scoring, t.searches)


def zscore_trim_job(spark: SparkSession, root: str, limit: float = 1.0) -> DataFrame:
    t = Tables(spark, root)
    return zscore_filter(training_table(t.searches, t.quotes, t.hotels),
                         ["price", "lead_days", "stock"], limit)


def schema_gap_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    train = base_features_training(t.searches, t.quotes, t.hotels)
    score = base_features_scoring(t.scoring, t.hotels)
    return compare_schemas(train, score, SCHEMA_COLUMNS)


# ------------------------------------------------------- reference SQL (DuckDB views)

DEVICE_PRICE_RATIO_SQL = "WITH " + TRAINING_CTES + """
SELECT avg(price) FILTER (WHERE mobile = 0) AS desktop_mean,
       avg(price) FILTER (WHERE mobile = 1) AS mobile_mean,
       CASE WHEN avg(price) FILTER (WHERE mobile = 1) = 0 THEN NULL
            ELSE avg(price) FILTER (WHERE mobile = 0) / avg(price) FILTER (WHERE mobile = 1)
       END AS ratio
FROM tt
"""

QUOTES_PER_LEAD_DAY_SQL = "WITH " + TRAINING_CTES + """
SELECT lead_days, count(*) AS quotes FROM tt GROUP BY lead_days
"""

SINGLETON_KEYS_SQL = """
SELECT city, lead_days, language, mobile, min(row_id) AS row_id
FROM scoring GROUP BY city, lead_days, language, mobile HAVING count(*) = 1
"""

SCORING_MARGINALS_SQL = """
WITH v AS (
  SELECT 'city' AS feature, city AS value FROM scoring
  UNION ALL SELECT 'language', language FROM scoring
  UNION ALL SELECT 'date', CAST(lead_days AS VARCHAR) FROM scoring
  UNION ALL SELECT 'mobile', CAST(mobile AS VARCHAR) FROM scoring),
c AS (SELECT feature, value, count(*) AS n FROM v GROUP BY ALL),
d AS (SELECT DISTINCT field AS feature, value FROM api_domain),
b AS (SELECT coalesce(c.feature, d.feature) AS feature, coalesce(c.value, d.value) AS value,
             coalesce(c.n, 0) AS n
      FROM c FULL JOIN d ON c.feature = d.feature AND c.value = d.value)
SELECT feature, value,
       coalesce(CAST(n AS DOUBLE) / nullif(sum(n) OVER (PARTITION BY feature), 0), 0.0)
         AS probability
FROM b
"""

SESSION_LENGTHS_SQL = """
WITH per AS (SELECT avatar_id, count(DISTINCT query_id) AS searches FROM scoring GROUP BY 1),
g AS (SELECT searches, count(*) AS avatars FROM per GROUP BY 1)
SELECT searches, avatars, avatars / sum(avatars) OVER () AS share FROM g
"""

USER_PROFILES_SQL = """
WITH per AS (
  SELECT avatar_id, CAST(count(DISTINCT city) AS INTEGER) AS cities,
         CAST(count(DISTINCT language) AS INTEGER) AS languages,
         CAST(count(DISTINCT lead_days) AS INTEGER) AS dates,
         CAST(count(DISTINCT mobile) AS INTEGER) AS mobile
  FROM scoring GROUP BY avatar_id HAVING count(DISTINCT query_id) >= 2),
g AS (SELECT cities, languages, dates, mobile, count(*) AS count, min(avatar_id) AS avatar_id
      FROM per GROUP BY ALL)
SELECT avatar_id, cities, languages, dates, mobile, count, count / sum(count) OVER () AS prob
FROM g
"""

CITY_VISIT_INDEX_SQL = """
SELECT row_id, avatar_id, city,
       CAST(dense_rank() OVER (PARTITION BY avatar_id, city ORDER BY query_id) - 1 AS INTEGER)
         AS visits_in_city
FROM scoring
"""

_SCORING_TABLE_CTE = """
st AS (SELECT s.row_id, s.city, s.language, s.stock, h.hotel_group, h.brand
       FROM scoring s JOIN hotels h ON h.hotel_id = s.hotel_id)
"""

GROUP_STOCK_MEDIAN_SQL = "WITH " + _SCORING_TABLE_CTE + """
SELECT row_id, CAST(median(stock) OVER (PARTITION BY brand, hotel_group, city, language)
                    AS DOUBLE) AS stock_median
FROM st
"""

GROUP_STOCK_ZSCORE_SQL = "WITH " + _SCORING_TABLE_CTE + """
SELECT row_id,
  CASE WHEN stddev_samp(stock) OVER w > 0
       THEN (stock - avg(stock) OVER w) / stddev_samp(stock) OVER w END AS stock_z
FROM st WINDOW w AS (PARTITION BY brand, hotel_group, city, language)
"""

SESSION_ORDER_SQL = """
WITH s1 AS (
  SELECT query_id, avatar_id, lead_days FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id
      ORDER BY saved_at, avatar_id, language, city, lead_days, mobile) AS rn
    FROM searches) WHERE rn = 1)
SELECT avatar_id, query_id, lead_days,
       CAST(row_number() OVER (PARTITION BY avatar_id ORDER BY lead_days DESC, query_id)
            AS INTEGER) AS session_pos
FROM s1
"""

BRAND_TIERS_SQL = """
SELECT hotel_id, brand, CASE
  WHEN brand IN ('CV Express', 'Pavo Lite', 'Moss Inn') THEN 'tier1'
  WHEN brand IN ('Corvane Classic', 'Aubrin', 'Stello Blu', 'Independent') THEN 'tier2'
  WHEN brand IN ('Corvane Select', 'Helder', 'Aubrin Lodge', 'Pavo Garden') THEN 'tier3'
  WHEN brand IN ('Helder Suites', 'Nuit Bleue', 'Stelloway', 'Pavo Palace', 'Pavo Marina')
    THEN 'tier4'
  ELSE brand END AS brand_tier
FROM hotels
"""

DATE_STOCK_PRODUCT_SQL = """
SELECT row_id, CAST(lead_days AS BIGINT) * CAST(stock AS BIGINT) AS date_mul_stock FROM scoring
"""

STOCK_PER_DAY_SQL = """
SELECT row_id, CASE WHEN stock IS NULL OR lead_days IS NULL THEN NULL
                    WHEN lead_days > 0 THEN CAST(stock AS DOUBLE) / lead_days
                    ELSE 0.0 END AS stock_per_day
FROM scoring
"""

LANGUAGE_PAIR_FLAGS_SQL = """
SELECT row_id,
  CAST(coalesce(language IN ('arvani', 'belosk'), false) AS INTEGER) AS language_arvani_belosk,
  CAST(coalesce(language IN ('corith', 'dunmeri'), false) AS INTEGER) AS language_corith_dunmeri,
  CAST(coalesce(language IN ('elvasi', 'fenrik'), false) AS INTEGER) AS language_elvasi_fenrik,
  CAST(coalesce(language IN ('galdor', 'hestian'), false) AS INTEGER) AS language_galdor_hestian,
  CAST(coalesce(language IN ('iskari', 'jorvan'), false) AS INTEGER) AS language_iskari_jorvan
FROM scoring
"""

BATCH_STAMPS_SQL = """
SELECT saved_at, strftime(saved_at AT TIME ZONE 'UTC', '%d_%m_%Y') AS batch_day,
       strftime(saved_at AT TIME ZONE 'UTC', '%d_%m_%Y__%H_%M_%S') AS batch_stamp,
       count(*) AS rows
FROM searches GROUP BY saved_at
"""

UNCOLLECTED_KEYS_SQL = """
SELECT city, lead_days, language, mobile, count(*) AS scoring_rows
FROM scoring s
WHERE NOT EXISTS (SELECT 1 FROM searches x WHERE x.city = s.city AND x.lead_days = s.lead_days
                  AND x.language = s.language AND x.mobile = s.mobile)
GROUP BY ALL
"""

ZSCORE_TRIM_SQL = "WITH " + TRAINING_CTES + """,
st AS (SELECT avg(price) AS mp, stddev_pop(price) AS sp, avg(lead_days) AS md,
              stddev_pop(lead_days) AS sd, avg(stock) AS ms, stddev_pop(stock) AS ss FROM tt)
SELECT tt.* FROM tt, st
WHERE sp > 0 AND sd > 0 AND ss > 0
  AND (price - mp) / sp > -1 AND (price - mp) / sp < 1
  AND (lead_days - md) / sd > -1 AND (lead_days - md) / sd < 1
  AND (stock - ms) / ss > -1 AND (stock - ms) / ss < 1
"""

SCHEMA_GAP_SQL = "WITH " + BASE_TRAINING_CTES + "," + BFS_CTE + """,
lt AS (
  SELECT DISTINCT * FROM (
    SELECT 'language' AS column_name, language AS level FROM bft
    UNION ALL SELECT 'city', city FROM bft
    UNION ALL SELECT 'lead_days', CAST(lead_days AS VARCHAR) FROM bft
    UNION ALL SELECT 'mobile', CAST(mobile AS VARCHAR) FROM bft
    UNION ALL SELECT 'hotel_group', hotel_group FROM bft
    UNION ALL SELECT 'brand', brand FROM bft
    UNION ALL SELECT 'parking', CAST(parking AS VARCHAR) FROM bft
    UNION ALL SELECT 'pool', CAST(pool AS VARCHAR) FROM bft
    UNION ALL SELECT 'children_policy', CAST(children_policy AS VARCHAR) FROM bft)
  WHERE level IS NOT NULL),
ls AS (
  SELECT DISTINCT * FROM (
    SELECT 'language' AS column_name, language AS level FROM bfs
    UNION ALL SELECT 'city', city FROM bfs
    UNION ALL SELECT 'lead_days', CAST(lead_days AS VARCHAR) FROM bfs
    UNION ALL SELECT 'mobile', CAST(mobile AS VARCHAR) FROM bfs
    UNION ALL SELECT 'hotel_group', hotel_group FROM bfs
    UNION ALL SELECT 'brand', brand FROM bfs
    UNION ALL SELECT 'parking', CAST(parking AS VARCHAR) FROM bfs
    UNION ALL SELECT 'pool', CAST(pool AS VARCHAR) FROM bfs
    UNION ALL SELECT 'children_policy', CAST(children_policy AS VARCHAR) FROM bfs)
  WHERE level IS NOT NULL)
SELECT column_name, level, 'training' AS side FROM (SELECT * FROM lt EXCEPT SELECT * FROM ls)
UNION ALL
SELECT column_name, level, 'scoring' AS side FROM (SELECT * FROM ls EXCEPT SELECT * FROM lt)
"""
