"""File layouts round trip: CSV batch folders, appended batches and raw log files."""

from __future__ import annotations

import os

import pytest

from roomrate.sources import files
from roomrate.sources.tables import Tables


def _write_csv(df, folder, name, index=False):
    pdf = df.toPandas()
    for f in df.schema.fields:
        if f.dataType.typeName() in ("integer", "long"):
            pdf[f.name] = pdf[f.name].astype("Int64")
    os.makedirs(folder, exist_ok=True)
    pdf.to_csv(os.path.join(folder, name), index=index,
               date_format="%Y-%m-%d %H:%M:%S.%f")


def test_batch_folders_read_back_by_file_name(spark, small, tmp_path):
    t = Tables(spark, small)
    searches = t.searches.orderBy("query_id", "saved_at")
    quotes = t.quotes.orderBy("query_id", "hotel_id", "saved_at")
    s_rows, q_rows = searches.collect(), quotes.collect()
    half_s, half_q = len(s_rows) // 2, len(q_rows) // 2
    day1, day2 = str(tmp_path / "07_11_2031"), str(tmp_path / "08_11_2031")
    mk = spark.createDataFrame
    _write_csv(mk(s_rows[:half_s], searches.schema), day1, "queries__07_11_2031__22_56_08.csv",
               index=True)
    _write_csv(mk(q_rows[:half_q], quotes.schema), day1, "prices__07_11_2031__22_56_08.csv",
               index=True)
    _write_csv(mk(s_rows[half_s:], searches.schema), day2,
               "backup_queries__08_11_2031__10_00_00.csv", index=True)
    _write_csv(mk(q_rows[half_q:], quotes.schema), day2,
               "backup_prices__08_11_2031__10_00_00.csv", index=True)
    got_s, got_q = files.read_batches(spark, str(tmp_path), index_col=True)
    assert sorted(got_s.collect()) == sorted(s_rows)
    assert sorted(got_q.collect()) == sorted(q_rows)


def test_appended_batches_partition_by_day(spark, small, tmp_path):
    t = Tables(spark, small)
    root = str(tmp_path / "store")
    files.append_batch(t.searches, t.quotes, root, "run1")
    files.append_batch(t.searches.limit(0), t.quotes.limit(0), root, "run2", backup=True)
    back = files.read_appended(spark, root, "quotes")
    assert sorted(back.drop("ingest_date", "run").collect()) == sorted(t.quotes.collect())
    days = {r[0] for r in back.select("ingest_date").distinct().collect()}
    assert days == {r[0] for r in t.quotes.selectExpr("to_date(saved_at)").distinct().collect()}


@pytest.mark.parametrize("block_bytes", ["128m", "20000"])
def test_log_files_read_back_with_line_numbers(spark, small, tmp_path, block_bytes):
    logs = Tables(spark, small).run_logs
    rows = logs.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.log_file, {})[r.line_no] = r.line
    folder = tmp_path / "logs"
    folder.mkdir()
    for name, lines in by_file.items():
        with open(folder / name, "w", newline="") as f:
            f.write("\n".join(lines[i] for i in sorted(lines)) + "\n")
    names = list(by_file)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        back = files.read_log_files(spark, str(folder), glob="*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((n, i, by_file[n][i]) for n in names for i in by_file[n])
    assert sorted(tuple(r) for r in back) == want
