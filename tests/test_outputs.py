"""Jobs that write: versioned worklists, ingest reruns, saved models and prediction files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from roomrate.plans import collection, encoding, forecasts, modeling
from roomrate.sources import sinks
from roomrate.sources.tables import Tables


def test_worklist_versions_are_kept_and_batches_do_not_repeat(spark, medium, tmp_path):
    folder = str(tmp_path / "worklist")
    first = collection.collection_worklist_job(spark, medium, out=folder)
    assert sinks.latest_version(spark, folder) == 1
    batch_a = collection.next_batch_job(spark, medium, n=5, out=folder)
    assert sinks.latest_version(spark, folder) == 2
    batch_b = collection.next_batch_job(spark, medium, n=5, out=folder)
    assert sinks.latest_version(spark, folder) == 3
    key = ["city", "lead_days", "language", "mobile"]
    a, b = batch_a.select(*key).collect(), batch_b.select(*key).collect()
    assert a and not set(a) & set(b)
    # version 1 is unchanged; version 2 marks exactly the first batch
    v1 = sinks.read_version(spark, folder, 1)
    assert sorted(v1.collect()) == sorted(first.collect())
    v2 = sinks.read_version(spark, folder, 2)
    newly = v2.join(v1.withColumnRenamed("submitted", "before"), key).where(
        "submitted = 1 AND before = 0").select(*key).collect()
    assert sorted(newly) == sorted(a)
    assert v2.count() == v1.count()


def test_train_and_predict_writes_sorted_csv_from_the_saved_model(spark, small, tmp_path):
    folder = str(tmp_path / "tp")
    pred = forecasts.train_and_predict_job(spark, small, out=folder)
    assert os.path.isdir(os.path.join(folder, "model"))
    files = sorted(glob.glob(os.path.join(folder, "predictions", "part-*.csv")))
    lines = [ln.rstrip("\n") for f in files for ln in open(f)]
    assert lines[0] == "index,price"
    ids = [int(ln.split(",")[0]) for ln in lines if ln != "index,price"]
    assert ids == sorted(ids)
    n_score = forecasts.base_features_scoring(Tables(spark, small).scoring,
                                              Tables(spark, small).hotels).count()
    assert pred.count() == n_score == len(ids)
    assert pred.where(F.col("price").isNull() | F.isnan("price")).count() == 0


def test_grid_search_saves_the_refitted_choice(spark, small, tmp_path):
    folder = str(tmp_path / "gs")
    scores = modeling.grid_search_job(spark, small, out=folder)
    assert scores.where("chosen = 1").count() == 1
    coef = spark.read.parquet(os.path.join(folder, "model"))
    assert coef.count() == 3


def test_uninformative_features_are_dropped_on_both_sides(spark, small, tmp_path):
    folder = str(tmp_path / "informative")
    decisions = encoding.informative_features_job(spark, small, 0.05, folder).collect()
    dropped = {r.feature for r in decisions if not r.kept}
    assert dropped and len(dropped) < len(decisions)
    for side in ("training", "scoring"):
        columns = set(spark.read.parquet(f"{folder}/{side}").columns)
        assert not columns & dropped and {r.feature for r in decisions if r.kept} <= columns
