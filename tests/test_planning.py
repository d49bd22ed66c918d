"""Planned sessions follow their shares; coverage and forecast errors keep their sums."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from roomrate.operators import coverage, profile
from roomrate.operators.raking import matching_weights
from roomrate.plans import collection
from roomrate.sources.tables import Tables
from tests.helpers import assert_same, rows_of

SIZES = {"city": "cities", "language": "languages", "lead_days": "dates", "mobile": "mobile"}


def test_coverage_check_matches_reference_sql(spark, small, medium):
    for root in (small, medium):
        assert_same(collection.coverage_check_job(spark, root), root, collection.COVERAGE_CHECK_SQL)


def test_more_searches_never_end_completeness(spark, medium):
    t, fields = Tables(spark, medium), {"language": F.col("language"), "mobile": F.col("mobile")}
    half = t.searches.where("query_id % 2 = 0")
    key = lambda rows: {(r.city, r.field, r.value) for r in rows.where("complete = 1").collect()}
    before, after = (key(profile.coverage_of_levels(t.scoring, s, "city", fields)) for s in (half, t.searches))
    assert before <= after and after


@pytest.fixture(scope="module")
def scoring(spark):
    """Users made up for the test: each makes 2 or 3 searches in 1 or 2 cities."""
    cities = ["oslo"] * 5 + ["rome"] * 3 + ["lima"] * 2
    rows = [(u, u * 10 + k, cities[(u * 7 + k * (u % 2)) % 10], f"l{(u + k) % 4}", (u * 3 + k) % 9, k % 2 if u % 3 else 0)
            for u in range(60) for k in range(2 + u % 2)]
    return spark.createDataFrame(rows, "avatar_id long, query_id long, city string, language string, lead_days int, mobile int")


def test_planned_sessions_follow_profiles_and_shares(spark, scoring):
    users = 20_000
    profiles = profile.user_profiles(scoring)
    units = spark.range(1, users + 1).select(F.col("id").cast("int").alias("user_no"))
    plan = coverage.planned_sessions(units, "user_no", profiles, scoring, SIZES, 7).cache()
    per = plan.groupBy("user_no").agg(F.count("*").alias("n"), F.count_distinct(*SIZES).alias("different"),
                                      *(F.count_distinct(c).alias(s) for c, s in SIZES.items()), F.min("city").alias("city")).cache()
    assert per.count() == users
    assert per.where("n <> different or n <> greatest(cities, languages, dates, mobile)").isEmpty()
    found = {tuple(r)[:4]: r["count"] for r in per.groupBy(*SIZES.values()).count().collect()}
    share = {tuple(r)[:4]: r.prob for r in profiles.select(*SIZES.values(), "prob").collect()}
    off = lambda count, n, p: abs(count - n * p) / math.sqrt(n * p * (1 - p))
    assert found.keys() == share.keys() and all(off(found[k], users, p) < 4 for k, p in share.items() if p < 1)
    single = {r.city: r["count"] for r in per.where("cities = 1").groupBy("city").count().collect()}
    rows, total = {r.city: r["count"] for r in scoring.groupBy("city").count().collect()}, scoring.count()
    assert all(off(single[c], sum(single.values()), rows[c] / total) < 4 for c in rows)
    again = coverage.planned_sessions(units.repartition(3), "user_no", profiles, scoring.repartition(5), SIZES, 7)
    assert rows_of(again.where("user_no < 50")) == rows_of(plan.where("user_no < 50").select(*again.columns))


def test_planned_session_positions(spark, medium):
    plan = collection.plan_user_sessions_job(spark, medium).collect()
    by_user = {}
    for r in sorted(plan, key=lambda r: (r.user_no, r.position)):
        by_user.setdefault(r.user_no, []).append(r)
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in by_user.values())
    assert all(a.lead_days >= b.lead_days for rows in by_user.values() for a, b in zip(rows, rows[1:]))


def _gaps(weights, shares, fields):
    """ln(weight) minus what the fields' factors explain, per key; equal for all keys when the weights are right."""
    held = {}
    for r in weights:
        for f in fields:
            held[f, r[f]] = held.get((f, r[f]), 0.0) + r.weight
    return [math.log(r.weight) - sum((shares.get((f, r[f]), 0.0) - held[f, r[f]]) / 0.001 for f in fields)
            for r in weights if r.weight > 1e-12]


def _shares(rows, fields):
    n = rows.count()
    return {(f, r[f]): r["count"] / n for f in fields for r in rows.groupBy(f).count().collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_training_weights_follow_their_factors(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    weights = collection.training_weights_job(spark, f"{data_root}/{folder}").collect()
    assert len(weights) == t.searches.select(*collection.FIELDS).distinct().count()
    assert sum(r.weight for r in weights) == pytest.approx(1, abs=1e-9) and min(r.weight for r in weights) >= 0
    gaps = _gaps(weights, _shares(t.scoring, collection.FIELDS), collection.FIELDS)
    assert max(gaps) - min(gaps) < 1e-5


def test_matching_weights_of_matching_keys_are_equal(spark):
    keys = spark.createDataFrame([("a", 1), ("a", 2), ("A", 1), ("A", 2), ("A", 2)], "city string, mobile int")
    wanted = keys.distinct()
    assert {round(r.weight, 12) for r in matching_weights(keys, wanted, ["city", "mobile"]).collect()} == {0.25}
    assert matching_weights(keys, wanted.limit(0), ["city", "mobile"]).count() == 0
    assert matching_weights(keys.limit(0), wanted, ["city", "mobile"]).count() == 0
    # no weights of these keys could give the value a half of the rows and 2 none
    apart = spark.createDataFrame([("a", 2), ("A", 2), ("b", 1)], "city string, mobile int")
    found = matching_weights(apart, wanted.where("mobile = 1"), ["city", "mobile"]).collect()
    gaps = _gaps(found, _shares(wanted.where("mobile = 1"), ["city", "mobile"]), ["city", "mobile"])
    assert max(gaps) - min(gaps) < 1e-5


def test_leadup_sessions_end_with_their_target(spark):
    days = spark.createDataFrame([("date", str(d)) for d in [*range(12), 100]], "field string, value string")
    targets = spark.range(20_000).selectExpr("concat('c', id) AS city", "cast(id % 12 AS int) AS lead_days",
                                             "'l' AS language", "cast(id % 2 AS int) AS mobile")
    plan = coverage.leadup_sessions(targets, days, 3).cache()
    sessions = plan.groupBy("city", "target_days").agg(
        F.count("*").alias("n"), F.max("position").alias("last"), F.count_distinct("lead_days").alias("days"),
        F.transform(F.array_sort(F.collect_list(F.struct("position", "lead_days"))), lambda e: e["lead_days"]).alias("order"))
    assert sessions.count() == 20_000
    assert sessions.where("n <> last OR n <> days OR element_at(order, -1) <> target_days"
                          " OR order <> sort_array(order, false)").isEmpty()
    assert sessions.where("target_days = 11 AND n <> 2").isEmpty()
    free = {r.n - 1: r["count"] for r in sessions.where("target_days < 9").groupBy("n").count().collect()}
    total = sum(free.values())
    assert all(abs(free[k] - total * p) < 4 * math.sqrt(total * p * (1 - p))
               for k, p in enumerate(coverage.LEADUP_SHARES, 1))
    first = {r.lead_days: r["count"] for r in plan.where("target_days = 0 AND lead_days > 0")
             .groupBy("lead_days").count().collect()}
    mean = sum(first.values()) / 12
    assert len(first) == 12 and all(abs(c - mean) < 5 * math.sqrt(mean) for c in first.values())
    again = coverage.leadup_sessions(targets.repartition(7), days.repartition(3), 3)
    assert again.exceptAll(plan).isEmpty()
