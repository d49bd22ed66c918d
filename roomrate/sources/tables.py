"""Declared schemas of the stored tables and a reader that applies them.

Every table is read with its declared schema, so a wrong file fails at scan
time instead of producing silently re-typed columns downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCHES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("avatar_name", T.StringType()),
    T.StructField("avatar_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("mobile", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
])

QUOTES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
])

HOTELS = T.StructType([
    T.StructField("hotel_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("hotel_group", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("parking", T.IntegerType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("children_policy", T.IntegerType()),
])

SCORING = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("mobile", T.IntegerType()),
    T.StructField("avatar_id", T.LongType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("stock", T.IntegerType()),
])

API_DOMAIN = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

REPLIES = T.StructType([
    T.StructField("reply_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("avatar_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RUN_LOGS = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "searches": SEARCHES,
    "quotes": QUOTES,
    "hotels": HOTELS,
    "scoring": SCORING,
    "api_domain": API_DOMAIN,
    "replies": REPLIES,
    "run_logs": RUN_LOGS,
}

# The search key: the fields of one request to the pricing service.
SEARCH_KEY = ["language", "city", "lead_days", "mobile"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, root).searches``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
