"""Streams resume from their checkpoints: files arriving later are read once, none twice."""

from __future__ import annotations

from pyspark.sql import functions as F
from roomrate.sources.tables import Tables
from roomrate.streaming import ingest as streaming


def _arrive(df, folder, part):
    df.where(F.abs(F.hash("reply_name" if "reply_name" in df.columns else "log_file")) % 2
             == part).write.mode("append").parquet(folder)


def test_reply_stream_restarts_without_losing_or_repeating(spark, small, tmp_path):
    replies = Tables(spark, small).replies
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    _arrive(replies, inbox, 0)
    first = streaming.run_reply_stream(spark, inbox, None, work).count()
    _arrive(replies, inbox, 1)
    both = streaming.run_reply_stream(spark, inbox, None, work)
    again = streaming.run_reply_stream(spark, inbox, None, work)
    whole = streaming.reply_rows(replies)
    assert 0 < first < both.count() == again.count() == whole.count()
    assert sorted(both.collect()) == sorted(whole.collect())
    quarantined = spark.read.parquet(f"{work}/quarantine")
    bad = replies.count() - whole.select("reply_name").distinct().count()
    assert quarantined.count() == bad
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_log_stream_restarts_without_repeating(spark, small, tmp_path):
    lines = Tables(spark, small).run_logs
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    lines.write.mode("append").parquet(inbox)
    first = streaming.run_log_stream(spark, inbox, None, work).count()
    again = streaming.run_log_stream(spark, inbox, None, work).count()
    assert first == again > 0
