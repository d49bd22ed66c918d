"""Base feature tables: the training star join and the aligned scoring side.

Training rows: the first search per search key, its quotes and its hotel.
Scoring rows: each row to be priced with its hotel. Both sides share the same
feature columns, so one fitted pipeline applies to either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.functions.labels import safe_hotel_labels
from roomrate.operators.cleaning import distinct_quotes, one_row_per_search
from roomrate.operators.joins import broadcast_if_small, enrich_with_hotels
from roomrate.operators.windows import dense_running_rank, running_rank
from roomrate.sources.tables import SEARCH_KEY, Tables

HOTEL_ATTRS = ["hotel_group", "brand", "parking", "pool", "children_policy"]
TRAINING_COLUMNS = ["query_id", "avatar_id", "language", "city", "lead_days", "mobile",
                    "hotel_id", "stock", *HOTEL_ATTRS, "price"]
SCORING_COLUMNS = ["row_id", "query_id", "avatar_id", "language", "city", "lead_days",
                   "mobile", "hotel_id", "stock", *HOTEL_ATTRS]
BASE_TRAINING_COLUMNS = ["query_id", "avatar_id", "user_history", "language", "city",
                         "lead_days", "mobile", "hotel_id", "stock", *HOTEL_ATTRS, "price"]
BASE_SCORING_COLUMNS = ["row_id", "query_id", "avatar_id", "user_history", "language",
                        "city", "lead_days", "mobile", "hotel_id", "stock", *HOTEL_ATTRS]
# Columns that describe a row to a model (ids and label excluded).
FEATURE_COLUMNS = ["user_history", "language", "city", "lead_days", "mobile", "hotel_id",
                   "stock", *HOTEL_ATTRS]


def first_search_per_key(searches: DataFrame) -> DataFrame:
    """One row per search key: the search with the smallest query_id.

    A ``min(struct)`` aggregate per key; the result is bounded by the key domain.
    """
    one = one_row_per_search(searches)
    best = F.min(F.struct("query_id", "avatar_id")).alias("_s")
    return one.groupBy(*SEARCH_KEY).agg(best).select(
        F.col("_s.query_id").alias("query_id"), F.col("_s.avatar_id").alias("avatar_id"),
        *SEARCH_KEY)


def attach_quotes(kept: DataFrame, quotes: DataFrame) -> DataFrame:
    """Inner-join kept searches to their distinct quotes on query_id.

    Quotes of other searches are dropped first, in the scan stage when the kept side
    passes its size check. The rest is made distinct on its four numeric columns
    alone, so it needs neither a sort nor the searches' text columns, which join last.
    """
    # kept searches are written once to the checkpoint folder: the size check and
    # the joins then read that small table instead of re-running the search plan
    kept = broadcast_if_small(kept.checkpoint())
    own = (quotes.select("query_id", "hotel_id", "price", "stock")
           .join(kept.select("query_id"), "query_id", "left_semi").distinct())
    return own.join(kept, "query_id", "inner")


def training_table(searches: DataFrame, quotes: DataFrame, hotels: DataFrame) -> DataFrame:
    """Star join of the first search per key with its quotes and hotels (raw labels)."""
    rows = attach_quotes(first_search_per_key(searches), quotes)
    return enrich_with_hotels(rows, hotels).select(*TRAINING_COLUMNS)


def scoring_table(scoring: DataFrame, hotels: DataFrame) -> DataFrame:
    """Scoring rows with their hotel's attributes; unknown hotels vanish."""
    return enrich_with_hotels(scoring, hotels).select(*SCORING_COLUMNS)


def base_features_training(searches: DataFrame, quotes: DataFrame,
                           hotels: DataFrame) -> DataFrame:
    """Flagship training rows: kept searches with the avatar's earlier kept-search count."""
    kept = running_rank(first_search_per_key(searches), ["avatar_id"], "query_id",
                        "user_history")
    rows = attach_quotes(kept, quotes)
    return enrich_with_hotels(rows, safe_hotel_labels(hotels)).select(*BASE_TRAINING_COLUMNS)


def base_features_scoring(scoring: DataFrame, hotels: DataFrame) -> DataFrame:
    """Flagship scoring rows: safe labels and each avatar's earlier distinct-search count."""
    rows = dense_running_rank(scoring, ["avatar_id"], "query_id", "user_history")
    return enrich_with_hotels(rows, safe_hotel_labels(hotels)).select(*BASE_SCORING_COLUMNS)


def history_features(searches: DataFrame, quotes: DataFrame, hotels: DataFrame,
                     max_history: int = 3) -> DataFrame:
    """Training rows without key de-duplication: each avatar's first searches only.

    ``user_history`` is the true count of the avatar's earlier searches; searches
    with a count above ``max_history`` are dropped before the quote join.
    """
    ranked = running_rank(one_row_per_search(searches).select("query_id", "avatar_id",
                                                              *SEARCH_KEY),
                          ["avatar_id"], "query_id", "user_history")
    kept = ranked.where(F.col("user_history") <= max_history)
    rows = attach_quotes(kept, quotes)
    return enrich_with_hotels(rows, safe_hotel_labels(hotels)).select(*BASE_TRAINING_COLUMNS)


def repeat_visit_effect(rows: DataFrame, max_history: int = 3) -> DataFrame:
    """Prices quoted to returning users against those of first-time users, per number of visits.

    Only like is compared with like: an offer (hotel and search key) counts for a number of
    earlier searches when it was also quoted to a user without any, and it counts once,
    however often it was quoted. ``rows`` are history features; rows without a price do not count.
    """
    visits = range(1, max_history + 1)
    mean = lambda n: F.avg(F.when(F.col("user_history") == n, F.col("price")))
    offers = rows.groupBy("hotel_id", *SEARCH_KEY).agg(
        mean(0).alias("first"), F.array(*(F.struct(F.lit(n).alias("user_history"), mean(n).alias("again"))
                                          for n in visits)).alias("_visits"))
    pairs = offers.where(F.col("first").isNotNull()).select("first", F.inline("_visits")).where(
        F.col("again").isNotNull())
    return pairs.groupBy("user_history").agg(
        F.count("*").alias("matches"), F.avg("first").alias("first_price"),
        F.avg("again").alias("return_price")).withColumn("ratio", F.try_divide("return_price", "first_price"))


ID_COLUMNS = ["query_id", "avatar_code", "language", "city", "lead_days", "mobile",
              "hotel_id", "stock", *HOTEL_ATTRS]


def _id_rows(searches: DataFrame, quotes: DataFrame, hotels: DataFrame) -> DataFrame:
    kept = first_search_per_key(searches)
    return enrich_with_hotels(attach_quotes(kept, quotes), safe_hotel_labels(hotels))


def avatar_codes(rows: DataFrame) -> DataFrame:
    """(avatar_id, avatar_code): 0-based rank of each distinct avatar_id, ascending.

    The codes are written once to the checkpoint folder, so that size checks and joins
    on both sides do not read all quotes again.
    """
    return running_rank(rows.select("avatar_id").distinct(), [], "avatar_id", "avatar_code").checkpoint()


def id_features(searches: DataFrame, quotes: DataFrame, hotels: DataFrame) -> DataFrame:
    """Training rows with request order, hotel id and a 0-based avatar code as numbers."""
    rows = _id_rows(searches, quotes, hotels)
    coded = rows.join(broadcast_if_small(avatar_codes(rows)), "avatar_id", "left")
    return coded.select(*ID_COLUMNS, "price")


def id_feature_sides(searches: DataFrame, quotes: DataFrame, hotels: DataFrame,
                     scoring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training id features and scoring rows with the same columns (plus row_id).

    Scoring avatars take their code from the training vocabulary; an avatar that
    training never saw gets a null code.
    """
    rows = _id_rows(searches, quotes, hotels)
    codes = avatar_codes(rows)
    train = rows.join(broadcast_if_small(codes), "avatar_id", "left").select(*ID_COLUMNS,
                                                                             "price")
    score = (enrich_with_hotels(scoring, safe_hotel_labels(hotels))
             .join(broadcast_if_small(codes), "avatar_id", "left")
             .select("row_id", *ID_COLUMNS))
    return train, score


# ---------------------------------------------------------------- jobs over a folder

def training_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return training_table(t.searches, t.quotes, t.hotels)


def scoring_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scoring_table(t.scoring, t.hotels)


def base_features_training_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return base_features_training(t.searches, t.quotes, t.hotels)


def base_features_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return base_features_scoring(t.scoring, t.hotels)


def history_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history_features(t.searches, t.quotes, t.hotels)


def repeat_visit_effect_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether returning users are quoted other prices than first-time users for the same offer."""
    return repeat_visit_effect(history_features_job(spark, root))


def id_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return id_features(t.searches, t.quotes, t.hotels)


# ------------------------------------------------------- reference SQL (DuckDB views)

# One row per search (earliest copy), first search per key, distinct quotes.
TRAINING_CTES = r"""
s1 AS (
  SELECT query_id, avatar_id, language, city, lead_days, mobile FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id
      ORDER BY saved_at, avatar_id, language, city, lead_days, mobile) AS rn
    FROM searches) WHERE rn = 1),
kept AS (
  SELECT query_id, avatar_id, language, city, lead_days, mobile FROM (
    SELECT *, row_number() OVER (PARTITION BY language, city, lead_days, mobile
      ORDER BY query_id) AS rn FROM s1) WHERE rn = 1),
dq AS (SELECT DISTINCT query_id, hotel_id, price, stock FROM quotes),
tt AS (
  SELECT k.query_id, k.avatar_id, k.language, k.city, k.lead_days, k.mobile, dq.hotel_id,
         dq.stock, h.hotel_group, h.brand, h.parking, h.pool, h.children_policy, dq.price
  FROM kept k JOIN dq ON dq.query_id = k.query_id JOIN hotels h ON h.hotel_id = dq.hotel_id)
"""

# Safe group and brand labels of the hotel dimension.
SAFE_HOTELS_CTES = r"""
lab AS (
  SELECT kind, label, count(*) OVER (PARTITION BY label) AS kinds FROM (
    SELECT DISTINCT 'group' AS kind, hotel_group AS label FROM hotels
    UNION SELECT DISTINCT 'brand' AS kind, brand AS label FROM hotels)),
safe AS (
  SELECT kind, label,
    regexp_replace(regexp_replace(label, '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g')
    || CASE WHEN kinds = 2 THEN CASE WHEN kind = 'group' THEN '_Group' ELSE '_Brand' END
       ELSE '' END AS safe FROM lab),
sh AS (
  SELECT h.hotel_id, h.city, g.safe AS hotel_group, b.safe AS brand, h.parking, h.pool,
         h.children_policy
  FROM hotels h JOIN safe g ON g.kind = 'group' AND g.label = h.hotel_group
  JOIN safe b ON b.kind = 'brand' AND b.label = h.brand)
"""

TRAINING_TABLE_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM tt"

SCORING_TABLE_SQL = """
SELECT s.row_id, s.query_id, s.avatar_id, s.language, s.city, s.lead_days, s.mobile,
       s.hotel_id, s.stock, h.hotel_group, h.brand, h.parking, h.pool, h.children_policy
FROM scoring s JOIN hotels h ON h.hotel_id = s.hotel_id
"""

BASE_TRAINING_CTES = TRAINING_CTES + "," + SAFE_HOTELS_CTES + r""",
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY avatar_id ORDER BY query_id) - 1
                         AS INTEGER) AS user_history FROM kept),
bft AS (
  SELECT k.query_id, k.avatar_id, k.user_history, k.language, k.city, k.lead_days, k.mobile,
         dq.hotel_id, dq.stock, h.hotel_group, h.brand, h.parking, h.pool,
         h.children_policy, dq.price
  FROM ranked k JOIN dq ON dq.query_id = k.query_id JOIN sh h ON h.hotel_id = dq.hotel_id)
"""

BASE_FEATURES_TRAINING_SQL = "WITH " + BASE_TRAINING_CTES + "SELECT * FROM bft"

BFS_CTE = r"""
bfs AS (
  SELECT s.row_id, s.query_id, s.avatar_id,
         CAST(dense_rank() OVER (PARTITION BY s.avatar_id ORDER BY s.query_id) - 1
              AS INTEGER) AS user_history,
         s.language, s.city, s.lead_days, s.mobile, s.hotel_id, s.stock, h.hotel_group,
         h.brand, h.parking, h.pool, h.children_policy
  FROM scoring s JOIN sh h ON h.hotel_id = s.hotel_id)
"""

BASE_SCORING_CTES = SAFE_HOTELS_CTES + "," + BFS_CTE

BASE_FEATURES_SCORING_SQL = "WITH " + BASE_SCORING_CTES + "SELECT * FROM bfs"

HISTORY_FEATURES_SQL = "WITH " + TRAINING_CTES + "," + SAFE_HOTELS_CTES + r""",
hist AS (SELECT *, CAST(row_number() OVER (PARTITION BY avatar_id ORDER BY query_id) - 1
                        AS INTEGER) AS user_history FROM s1)
SELECT k.query_id, k.avatar_id, k.user_history, k.language, k.city, k.lead_days, k.mobile,
       dq.hotel_id, dq.stock, h.hotel_group, h.brand, h.parking, h.pool, h.children_policy,
       dq.price
FROM hist k JOIN dq ON dq.query_id = k.query_id JOIN sh h ON h.hotel_id = dq.hotel_id
WHERE k.user_history <= 3
"""

REPEAT_VISIT_EFFECT_SQL = f"""
WITH offers AS (
  SELECT hotel_id, city, language, lead_days, mobile, user_history, avg(price) AS price
  FROM ({HISTORY_FEATURES_SQL}) GROUP BY ALL)
SELECT b.user_history, count(*) AS matches, avg(a.price) AS first_price, avg(b.price) AS return_price,
       avg(b.price) / nullif(avg(a.price), 0) AS ratio
FROM offers a JOIN offers b USING (hotel_id, city, language, lead_days, mobile)
WHERE a.user_history = 0 AND b.user_history > 0 GROUP BY b.user_history
"""

ID_FEATURES_SQL = "WITH " + TRAINING_CTES + "," + SAFE_HOTELS_CTES + r""",
rows AS (
  SELECT k.query_id, k.avatar_id, k.language, k.city, k.lead_days, k.mobile, dq.hotel_id,
         dq.stock, h.hotel_group, h.brand, h.parking, h.pool, h.children_policy, dq.price
  FROM kept k JOIN dq ON dq.query_id = k.query_id JOIN sh h ON h.hotel_id = dq.hotel_id),
codes AS (SELECT avatar_id, CAST(row_number() OVER (ORDER BY avatar_id) - 1 AS INTEGER)
                 AS avatar_code FROM (SELECT DISTINCT avatar_id FROM rows))
SELECT r.query_id, c.avatar_code, r.language, r.city, r.lead_days, r.mobile, r.hotel_id,
       r.stock, r.hotel_group, r.brand, r.parking, r.pool, r.children_policy, r.price
FROM rows r JOIN codes c ON c.avatar_id = r.avatar_id
"""
