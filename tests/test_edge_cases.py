"""Small hand-built tables with the awkward cases each operator must get right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomrate.functions.labels import brand_tier, safe_hotel_labels
from roomrate.functions.scalars import guarded_ratio
from roomrate.operators import coverage, encoders, profile
from roomrate.operators.mutual_info import keep_informative, mutual_information
from roomrate.operators.windows import dense_running_rank, running_rank
from roomrate.plans.features import base_features_training, history_features
from roomrate.sources.logs import recover_from_logs
from roomrate.sources.tables import HOTELS, QUOTES, RUN_LOGS, SEARCHES

T0 = dt.datetime(2031, 3, 1, tzinfo=dt.timezone.utc)


def _searches(spark, rows):
    return spark.createDataFrame([(q, "n", a, lang, city, d, m, T0) for q, a, lang, city, d, m
                                  in rows], SEARCHES)


def _hotels(spark):
    return spark.createDataFrame([
        (1, "north", "Helder & Moss", "Independent", 1, 0, 2),
        (2, "north", "Independent", "Pavo Lite", 0, 1, 0),
        (3, "south", "Stelloway", "Stelloway", 0, 0, 1)], HOTELS)


def _quotes(spark, rows):
    return spark.createDataFrame([(q, h, float(p), s, T0) for q, h, p, s in rows], QUOTES)


def test_visits_counted_after_key_deduplication(spark):
    # searches 1, 2, 3 of one avatar; 2 repeats the key of 1
    s = _searches(spark, [(1, 7, "aa", "north", 5, 0), (2, 7, "aa", "north", 5, 0),
                          (3, 7, "bb", "north", 5, 0)])
    q = _quotes(spark, [(1, 1, 100, 3), (2, 1, 100, 3), (3, 2, 90, 1)])
    got = sorted((r.query_id, r.user_history) for r in
                 base_features_training(s, q, _hotels(spark)).collect())
    assert got == [(1, 0), (3, 1)]
    hist = sorted((r.query_id, r.user_history) for r in
                  history_features(s, q, _hotels(spark)).collect())
    assert hist == [(1, 0), (2, 1), (3, 2)]


def test_history_cap_keeps_first_four_searches(spark):
    s = _searches(spark, [(i, 9, f"l{i}", "north", 1, 0) for i in range(1, 6)])
    q = _quotes(spark, [(i, h, 50, 1) for i in range(1, 6) for h in (1, 2)])
    got = sorted((r.query_id, r.user_history) for r in
                 history_features(s, q, _hotels(spark)).collect())
    assert got == [(i, i - 1) for i in range(1, 5) for _ in (1, 2)]


def test_joins_drop_unknown_hotels_and_keep_search_city(spark):
    s = _searches(spark, [(1, 7, "aa", "north", 5, 0), (2, 7, "bb", "north", 5, 0)])
    # search 2 has no quotes; hotel 99 is unknown; hotel 3 lies in another city
    q = _quotes(spark, [(1, 99, 100, 3), (1, 3, 80, 2)])
    rows = base_features_training(s, q, _hotels(spark)).collect()
    assert [(r.query_id, r.hotel_id, r.city) for r in rows] == [(1, 3, "north")]


def test_safe_labels_mark_labels_used_as_group_and_brand(spark):
    rows = {r.hotel_id: (r.hotel_group, r.brand)
            for r in safe_hotel_labels(_hotels(spark)).collect()}
    assert rows[1] == ("Helder_Moss", "Independent_Brand")
    assert rows[2] == ("Independent_Group", "Pavo_Lite")
    assert rows[3] == ("Stelloway_Group", "Stelloway_Brand")


def test_brand_tiers_pass_unknown_brands_through(spark):
    df = spark.createDataFrame([("Moss Inn",), ("Unknown Brand",), (None,)], "brand string")
    got = [r[0] for r in df.select(brand_tier("brand")).collect()]
    assert got == ["tier1", "Unknown Brand", None]


def test_guarded_ratio_same_day(spark):
    df = spark.createDataFrame([(5, 0), (6, 3), (None, 2)], "stock int, lead_days int")
    got = [r[0] for r in df.select(guarded_ratio("stock", "lead_days")).collect()]
    assert got == [0.0, 2.0, None]


def test_group_median_and_zscore(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 5)],
                               "id int, g string, v int")
    med = dict(profile.group_median(df, ["g"], "v", "id").collect())
    assert med == {1: 1.5, 2: 1.5, 3: 5.0}
    z = dict(profile.group_zscore(df, ["g"], "v", "id").collect())
    assert z[1] == pytest.approx(-0.7071067811865475)
    assert z[2] == pytest.approx(0.7071067811865475)
    assert z[3] is None


def test_running_rank_splits_hot_group_into_ranges(spark):
    df = spark.range(0, 500).select(F.lit(1).alias("g"), F.col("id").alias("o"))
    got = running_rank(df, ["g"], "o", "r", range_width=7)
    assert all(r.o == r.r for r in got.collect())
    ties = spark.createDataFrame([(1, 10), (1, 10), (1, 20)], "g int, o long")
    assert sorted(r.r for r in dense_running_rank(ties, ["g"], "o", "r").collect()) == [0, 0, 1]


def test_neighbour_days_never_go_below_zero(spark):
    scoring = spark.createDataFrame([("c", d, "l", 0) for d in (0, 2, 44)],
                                    "city string, lead_days int, language string, mobile int")
    searches = spark.createDataFrame([("c", 1, "l", 0)],
                                     "city string, lead_days int, language string, mobile int")
    got = sorted((r.lead_days, r.submitted) for r in
                 coverage.neighbour_keys(scoring, searches).collect())
    assert got == [(1, 1), (3, 0), (43, 0), (45, 0)]


def test_flipped_keys_only_for_single_row_keys(spark):
    cols = "row_id long, city string, lead_days int, language string, mobile int"
    scoring = spark.createDataFrame([(1, "c", 3, "l", 0), (2, "d", 3, "l", 1),
                                     (3, "d", 3, "l", 1)], cols)
    searches = spark.createDataFrame([("c", 3, "l", 1)],
                                     "city string, lead_days int, language string, mobile int")
    got = [(r.city, r.new_mobile, r.submitted) for r in
           coverage.flipped_keys(scoring, searches).collect()]
    assert got == [("c", 1, 1)]


def test_sampling_skips_zero_weights_and_returns_what_exists(spark):
    weights = spark.createDataFrame([("c", d, "l", 0, float(d)) for d in range(4)],
                                    "city string, lead_days int, language string, mobile int, "
                                    "weight double")
    searches = spark.createDataFrame([], "city string, lead_days int, language string, "
                                         "mobile int")
    got = coverage.sample_unseen(weights, searches, 10, seed=3).collect()
    assert sorted(r.lead_days for r in got) == [1, 2, 3]


def test_one_hot_sets_no_flag_for_unseen_levels(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    vocab = encoders.fit_vocabulary(train, ["c"])
    rows = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "row_id long, c string")
    flags = {(r.row_id, r.level): r.flag for r in
             encoders.one_hot_long(rows, "row_id", vocab, ["c"]).collect()}
    assert flags == {(1, "a"): 1, (1, "b"): 0, (2, "a"): 0, (2, "b"): 0, (3, "a"): 0,
                     (3, "b"): 0}


def test_minmax_of_constant_is_zero_and_polynomial_order(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    stats = encoders.fit_minmax(df, ["x"])
    assert [r[0] for r in df.select(encoders.minmax_expr("x", stats)).collect()] == [0.0, 0.0]
    one = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    got = list(one.select(*encoders.polynomial_terms(F.col("a"), F.col("b"))).first())
    assert got == [2, 3, 4, 6, 9, 8, 12, 18, 27]


def test_robust_scale_interpolates_quartiles(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (9.0,), (20.0,)], "x double")
    q = encoders.fit_quartiles(df, ["x"]).first()[0]
    assert q[1] == 6.5


def test_mutual_information_of_copy_and_constant(spark):
    # a balanced 0/1 label, a copy of it and a constant feature
    df = spark.createDataFrame([(float(i % 2), i % 2, 1) for i in range(20)],
                               "price double, copy int, const int")
    mi = dict(mutual_information(df, ["copy", "const"], "price", bins=2).collect())
    assert mi["copy"] == pytest.approx(0.6931471805599453)
    assert mi["const"] == pytest.approx(0.0)
    kept = dict((r.feature, r.kept) for r in keep_informative(
        mutual_information(df, ["copy", "const"], "price", bins=2), 0.01).collect())
    assert kept == {"copy": 1, "const": 0}


def test_log_recovery_takes_key_from_reply(spark):
    # a made-up run log: a skipped random request, then a request and its reply
    lines = [
        "03/02/2024 12:05:01 AM INFO Generated random query: {'avatar_name': 'u1', "
        "'language': 'aa', 'city': 'south', 'date': 9, 'mobile': 0}",
        "03/02/2024 12:05:01 AM WARNING Generated query has already been submitted",
        "03/02/2024 12:05:01 AM INFO Generated query: {'avatar_name': 'u1', 'language': 'bb', "
        "'city': 'north', 'mobile': 1, 'date': 4}",
        "03/02/2024 12:05:02 AM INFO Response status: 200",
        "03/02/2024 12:05:02 AM INFO Response: {'prices': [{'hotel_id': 1, 'price': 80, "
        "'stock': 0}, {'hotel_id': 2, 'price': 95, 'stock': 7}], 'request': {'city': 'north', "
        "'date': 4, 'language': 'bb', 'mobile': 1, 'avatar_id': 10}}",
        "03/02/2024 12:05:03 AM INFO Saving out/prices__02_02_2024__23_05_03.csv",
    ]
    df = spark.createDataFrame([("run.log", i + 1, s) for i, s in enumerate(lines)], RUN_LOGS)
    stored = _searches(spark, [])
    got = sorted((r.query_id, r.avatar_name, r.city, r.lead_days, r.hotel_id)
                 for r in recover_from_logs(df, stored).collect())
    assert got == [(1, "u1", "north", 4, 1), (1, "u1", "north", 4, 2)]
