"""Collection planning jobs: which search keys to ask the pricing service for next.

The scoring set is the target distribution; stored searches are what we have.
Each job returns keys (with a 'submitted' flag where useful). The worklist is
kept as numbered versions (:mod:`roomrate.sources.sinks`): building it writes a
new version, and choosing the next batch writes another with the chosen keys
marked submitted, so every earlier state stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.operators import coverage, profile
from roomrate.operators.raking import matching_weights
from roomrate.plans.profile import scoring_fields
from roomrate.session import scratch_path
from roomrate.sources.sinks import latest_version, read_version, write_new_version
from roomrate.sources.tables import Tables

DEFAULT_SEED = 20240601
FIELDS = ["city", "language", "lead_days", "mobile"]


def flipped_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.flipped_keys(t.scoring, t.searches).select(
        "city", "lead_days", "language", "mobile", "new_mobile", "submitted")


def neighbour_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.neighbour_keys(t.scoring, t.searches).select(
        "city", "lead_days", "language", "mobile", "submitted")


def language_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.language_sweep(t.scoring, t.searches, t.api_domain).select(
        "city", "lead_days", "language", "mobile", "submitted")


WORKLIST_COLUMNS = ["city", "lead_days", "language", "mobile", "submitted"]


def city_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.field_sweep(t.scoring, t.searches, t.api_domain, "city").select(
        "city", "lead_days", "language", "mobile", "submitted")


def device_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.field_sweep(t.scoring, t.searches, t.api_domain, "mobile").select(
        "city", "lead_days", "language", "mobile", "submitted")


def worklist_flag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of worklist keys per submitted flag (how much of the worklist is done)."""
    t = Tables(spark, root)
    return (coverage.collection_worklist(t.scoring, t.searches)
            .groupBy("submitted").agg(F.count(F.lit(1)).alias("keys")))


def collection_worklist_job(spark: SparkSession, root: str, out: str | None = None
                            ) -> DataFrame:
    """Build the worklist and write it as a new version under ``out``; return that version.

    ``out`` defaults to a fresh folder under the session's checkpoint folder.
    """
    folder = out or scratch_path(spark, "worklist")
    t = Tables(spark, root)
    worklist = coverage.collection_worklist(t.scoring, t.searches).select(*WORKLIST_COLUMNS)
    version = write_new_version(spark, worklist, folder)
    return read_version(spark, folder, version)


def next_batch_job(spark: SparkSession, root: str, n: int = 50, out: str | None = None
                   ) -> DataFrame:
    """Choose the next ``n`` pending keys and mark them submitted in a new worklist version.

    The latest worklist version under ``out`` is used; with none there, the
    worklist is built and written first. The chosen batch is stored beside the
    version that marks it (``batch=<version>``) and returned from there.
    """
    folder = out or scratch_path(spark, "worklist")
    t = Tables(spark, root)
    if latest_version(spark, folder) is None:
        write_new_version(spark, coverage.collection_worklist(t.scoring, t.searches)
                          .select(*WORKLIST_COLUMNS), folder)
    worklist = read_version(spark, folder)
    chosen = coverage.next_batch(worklist, t.searches, n).select(
        "position", "city", "lead_days", "language", "mobile")
    version = (latest_version(spark, folder) or 0) + 1
    batch_path = f"{folder}/batch={version}"
    chosen.coalesce(1).write.mode("overwrite").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    write_new_version(spark, coverage.mark_submitted(worklist, batch)
                      .select(*WORKLIST_COLUMNS), folder)
    return batch


def plan_random_searches_job(spark: SparkSession, root: str, n: int = 500,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, root)
    scoring = t.scoring
    shares = profile.marginals(scoring, scoring_fields(scoring), t.api_domain)
    weights = coverage.key_weights(shares, t.api_domain)
    return coverage.sample_unseen(weights, t.searches, n, seed)


def weighted_draw_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    scoring = Tables(spark, root).scoring
    profiles = profile.user_profiles(scoring)
    return coverage.weighted_draw(scoring, "avatar_id", profiles, "prob",
                                  ["cities", "languages", "dates", "mobile"], seed)


def sample_per_group_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    scoring = Tables(spark, root).scoring
    day_counts = scoring.groupBy("lead_days").agg(F.count(F.lit(1)).cast("double").alias("w"))
    per_avatar = profile.searches_per_unit(scoring, "avatar_id")
    return coverage.sample_per_group(per_avatar, "avatar_id", "searches", day_counts,
                                     "lead_days", "w", seed)


def plan_user_sessions_job(spark: SparkSession, root: str, users: int = 15,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Sessions of ``users`` new users who search like the scoring users with several searches.

    Positions replay a session from the latest stay to the soonest.
    """
    scoring = Tables(spark, root).scoring
    units = spark.range(1, users + 1).select(F.col("id").cast("int").alias("user_no"))
    sizes = {"city": "cities", "language": "languages", "lead_days": "dates", "mobile": "mobile"}
    plan = coverage.planned_sessions(units, "user_no", profile.user_profiles(scoring), scoring,
                                     sizes, seed)
    order = Window.partitionBy("user_no").orderBy(F.desc("lead_days"), "city", "language", "mobile")
    return plan.select("user_no", F.row_number().over(order).alias("position"), *FIELDS)


def plan_leadup_sessions_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sessions that reach every worklist key still to collect by a user with earlier searches."""
    t = Tables(spark, root)
    pending = coverage.collection_worklist(t.scoring, t.searches).where("submitted = 0")
    return coverage.leadup_sessions(pending, t.api_domain, seed)


def training_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the collected search keys, so that together they resemble the scoring rows."""
    t = Tables(spark, root)
    return matching_weights(t.searches, t.scoring, FIELDS)


def coverage_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether stored searches use every language, day and device that scoring rows use, per city."""
    t = Tables(spark, root)
    fields = {"language": F.col("language"), "date": F.col("lead_days"), "mobile": F.col("mobile")}
    return profile.coverage_of_levels(t.scoring, t.searches, "city", fields)


def session_grid_job(spark: SparkSession, root: str) -> DataFrame:
    scoring = Tables(spark, root).scoring
    return coverage.session_grid(scoring, "avatar_id", FIELDS)


def covering_sample_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    scoring = Tables(spark, root).scoring
    return coverage.covering_sample(scoring, "avatar_id", FIELDS, seed)


# ------------------------------------------------------- reference SQL (DuckDB views)

_STORED = "(SELECT DISTINCT city, lead_days, language, mobile FROM searches)"

FLIPPED_KEYS_SQL = f"""
WITH single AS (
  SELECT city, lead_days, language, mobile, CASE WHEN mobile = 0 THEN 1 ELSE 0 END AS new_mobile
  FROM scoring GROUP BY city, lead_days, language, mobile HAVING count(*) = 1)
SELECT s.city, s.lead_days, s.language, s.mobile, s.new_mobile,
       CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
FROM single s LEFT JOIN {_STORED} x ON x.city = s.city AND x.lead_days = s.lead_days
  AND x.language = s.language AND x.mobile = s.new_mobile
"""

NEIGHBOUR_KEYS_SQL = f"""
WITH k AS (SELECT DISTINCT city, lead_days, language, mobile FROM scoring),
n AS (SELECT DISTINCT * FROM (
  SELECT city, lead_days - 1 AS lead_days, language, mobile FROM k WHERE lead_days > 0
  UNION ALL SELECT city, lead_days + 1, language, mobile FROM k))
SELECT n.*, CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
FROM n LEFT JOIN {_STORED} x ON x.city = n.city AND x.lead_days = n.lead_days
  AND x.language = n.language AND x.mobile = n.mobile
"""

LANGUAGE_SWEEP_SQL = f"""
WITH b AS (SELECT DISTINCT city, lead_days, mobile FROM scoring),
n AS (SELECT DISTINCT b.city, b.lead_days, d.value AS language, b.mobile
      FROM b, (SELECT DISTINCT value FROM api_domain WHERE field = 'language') d)
SELECT n.city, n.lead_days, n.language, n.mobile,
       CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
FROM n LEFT JOIN {_STORED} x ON x.city = n.city AND x.lead_days = n.lead_days
  AND x.language = n.language AND x.mobile = n.mobile
"""

# Every scoring key with its city (or device) replaced by each allowed value.
CITY_SWEEP_SQL = f"""
WITH b AS (SELECT DISTINCT lead_days, language, mobile FROM scoring),
n AS (SELECT DISTINCT d.value AS city, b.lead_days, b.language, b.mobile
      FROM b, (SELECT DISTINCT value FROM api_domain WHERE field = 'city') d)
SELECT n.city, n.lead_days, n.language, n.mobile,
       CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
FROM n LEFT JOIN {_STORED} x ON x.city = n.city AND x.lead_days = n.lead_days
  AND x.language = n.language AND x.mobile = n.mobile
"""

DEVICE_SWEEP_SQL = f"""
WITH b AS (SELECT DISTINCT city, lead_days, language FROM scoring),
n AS (SELECT DISTINCT b.city, b.lead_days, b.language, CAST(d.value AS INTEGER) AS mobile
      FROM b, (SELECT DISTINCT value FROM api_domain WHERE field = 'mobile') d)
SELECT n.city, n.lead_days, n.language, n.mobile,
       CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
FROM n LEFT JOIN {_STORED} x ON x.city = n.city AND x.lead_days = n.lead_days
  AND x.language = n.language AND x.mobile = n.mobile
"""

_WORKLIST_CTE = f"""
k AS (SELECT DISTINCT city, lead_days, language, mobile FROM scoring),
w0 AS (SELECT DISTINCT * FROM (
  SELECT city, lead_days, language, CASE WHEN mobile = 0 THEN 1 ELSE 0 END AS mobile
  FROM scoring GROUP BY city, lead_days, language, mobile HAVING count(*) = 1
  UNION ALL SELECT city, lead_days - 1, language, mobile FROM k WHERE lead_days > 0
  UNION ALL SELECT city, lead_days + 1, language, mobile FROM k)),
w AS (SELECT w0.city, w0.lead_days, w0.language, w0.mobile,
             CASE WHEN x.city IS NULL THEN 0 ELSE 1 END AS submitted
      FROM w0 LEFT JOIN {_STORED} x ON x.city = w0.city AND x.lead_days = w0.lead_days
        AND x.language = w0.language AND x.mobile = w0.mobile)
"""

COLLECTION_WORKLIST_SQL = "WITH " + _WORKLIST_CTE + "SELECT * FROM w"

WORKLIST_FLAG_COUNTS_SQL = "WITH " + _WORKLIST_CTE + """
SELECT submitted, count(*) AS keys FROM w GROUP BY submitted
"""

NEXT_BATCH_SQL = "WITH " + _WORKLIST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY city, language, lead_days, mobile) AS INTEGER)
         AS position, city, lead_days, language, mobile
FROM (SELECT * FROM w WHERE submitted = 0 ORDER BY city, language, lead_days, mobile LIMIT 50)
"""

SESSION_GRID_SQL = """
WITH a AS (SELECT avatar_id FROM scoring GROUP BY 1 HAVING count(DISTINCT query_id) >= 2),
c AS (SELECT DISTINCT avatar_id, city FROM scoring WHERE avatar_id IN (SELECT * FROM a)),
l AS (SELECT DISTINCT avatar_id, language FROM scoring WHERE avatar_id IN (SELECT * FROM a)),
d AS (SELECT DISTINCT avatar_id, lead_days FROM scoring WHERE avatar_id IN (SELECT * FROM a)),
m AS (SELECT DISTINCT avatar_id, mobile FROM scoring WHERE avatar_id IN (SELECT * FROM a))
SELECT c.avatar_id, c.city, l.language, d.lead_days, m.mobile
FROM c JOIN l USING (avatar_id) JOIN d USING (avatar_id) JOIN m USING (avatar_id)
"""

COVERAGE_CHECK_SQL = """
WITH wanted AS (
  SELECT DISTINCT city, field, value FROM (
    SELECT city, unnest(['language', 'date', 'mobile']) AS field,
           unnest([language, lead_days::VARCHAR, mobile::VARCHAR]) AS value FROM scoring)),
stored AS (
  SELECT city, field, value, count(DISTINCT query_id) AS searches FROM (
    SELECT query_id, city, unnest(['language', 'date', 'mobile']) AS field,
           unnest([language, lead_days::VARCHAR, mobile::VARCHAR]) AS value FROM searches)
  GROUP BY ALL),
counted AS (SELECT w.*, coalesce(searches, 0) AS searches FROM wanted w
            LEFT JOIN stored USING (city, field, value))
SELECT *, CAST(min(searches) OVER (PARTITION BY city, field) > 0 AS INTEGER) AS complete
FROM counted
"""
