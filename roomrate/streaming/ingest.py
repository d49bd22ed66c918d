"""Structured Streaming jobs: replies and log lines flattened as they arrive.

Both jobs reuse the batch column expressions (parsing is per row, with no
cross-row state), write through a checkpointed file sink, and route bad
replies to a quarantine sink in the same micro-batch. A restart resumes from
the checkpoint: the file sink's commit log makes each micro-batch land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.sources.logs import RECORD_COLUMNS, parse_records
from roomrate.sources.replies import classify_replies, flatten_parsed
from roomrate.sources.sinks import is_folder
from roomrate.sources.tables import REPLIES, RUN_LOGS

REPLY_ROW_COLUMNS = ["reply_name", "received_at", "avatar_name", "avatar_id", "language",
                     "city", "lead_days", "mobile", "hotel_id", "price", "stock"]


def read_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                max_files: int = 64) -> DataFrame:
    """A file stream over the Parquet files arriving in ``folder`` (declared schema).

    ``name_glob`` keeps only matching file names, so one folder can feed several streams. Where
    it is the name of a sub-folder, as of a table stored in parts, all files there are read.
    """
    if name_glob and is_folder(spark, f"{folder}/{name_glob}"):
        folder, name_glob = f"{folder}/{name_glob}", None
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def reply_rows(replies: DataFrame) -> DataFrame:
    """Rows of good replies, one per price item (works on batch or stream input)."""
    return flatten_parsed(classify_replies(replies), ["reply_name", "received_at",
                                                      "avatar_name"]).select(*REPLY_ROW_COLUMNS)


def start_reply_stream(replies: DataFrame, out_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True):
    """Start the reply flattening stream; bad replies go to ``quarantine_path``.

    ``foreachBatch`` writes both sinks from one micro-batch; the batch id makes
    each write idempotent, so a batch replayed after a failure does not repeat rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_replies(batch).persist()
        try:
            rows = flatten_parsed(classified, ["reply_name", "received_at", "avatar_name"])
            (rows.select(*REPLY_ROW_COLUMNS).write.mode("overwrite")
             .parquet(f"{out_path}/batch={batch_id}"))
            (classified.where(F.col("problem").isNotNull())
             .select("reply_name", "received_at", "avatar_name", "status",
                     F.col("problem").alias("reason"))
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
        finally:
            classified.unpersist()

    writer = replies.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_log_stream(lines: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = True):
    """Start the log record stream into a Parquet file sink (exactly-once by its commit log)."""
    writer = (parse_records(lines).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_reply_stream(spark: SparkSession, folder: str, name_glob: str | None,
                     work: str) -> DataFrame:
    """Run the reply stream over ``folder`` until caught up, then read its output."""
    q = start_reply_stream(read_stream(spark, folder, REPLIES, name_glob), f"{work}/rows",
                           f"{work}/quarantine", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/rows").select(*REPLY_ROW_COLUMNS)


def run_log_stream(spark: SparkSession, folder: str, name_glob: str | None,
                   work: str) -> DataFrame:
    """Run the log stream over ``folder`` until caught up, then read its output."""
    q = start_log_stream(read_stream(spark, folder, RUN_LOGS, name_glob), f"{work}/records",
                         f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/records").select(*RECORD_COLUMNS)


# Every good reply row, copies included (reference SQL over DuckDB views).
STREAM_REPLY_INGEST_SQL = r"""
WITH good AS (
  SELECT r.*, CAST(body AS JSON) AS j FROM replies r
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.request') = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.prices') = 'ARRAY'),
items AS (
  SELECT g.*, unnest(CASE WHEN json_array_length(j, '$.prices') = 0 THEN [NULL::JSON]
                          ELSE CAST(json_extract(j, '$.prices') AS JSON[]) END) AS item
  FROM good g)
SELECT reply_name, received_at, avatar_name,
       CAST(json_extract(j, '$.request.avatar_id') AS BIGINT) AS avatar_id,
       json_extract_string(j, '$.request.language') AS language,
       json_extract_string(j, '$.request.city') AS city,
       CAST(json_extract(j, '$.request.date') AS INTEGER) AS lead_days,
       CAST(json_extract(j, '$.request.mobile') AS INTEGER) AS mobile,
       CAST(json_extract(item, '$.hotel_id') AS BIGINT) AS hotel_id,
       CAST(json_extract(item, '$.price') AS DOUBLE) AS price,
       CAST(json_extract(item, '$.stock') AS INTEGER) AS stock
FROM items
"""
