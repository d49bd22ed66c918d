"""Outputs of the jobs: prediction files, recorded search results and versioned tables.

Each writer returns what it wrote read back from storage, so a job's result is
the stored artifact itself (and its lineage ends at the written files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_SCHEMA = "index bigint, price double"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with header ``index,price``, sorted by row id.

    The sort is a range partitioning, so part files are in id order and the
    folder reads back sorted; ``single_file`` merges them into one file (one
    task writes every row, so only for small outputs).
    """
    out = predictions.select(F.col("row_id").alias("index"), "price").orderBy("index")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A prediction file as (row_id, price)."""
    rows = spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)
    return rows.select(F.col("index").alias("row_id"), "price")


def written_predictions(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    """Write a prediction file and return its rows read back."""
    write_predictions(predictions, path)
    return read_predictions(spark, path)


def record_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> DataFrame:
    """Store a small driver-side result (search scores, fold errors) as a Parquet table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """The highest ``version=<n>`` under ``folder``, or None when nothing was written."""
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        done = status.isDirectory() and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if done and name.startswith("version=") and name[8:].isdigit():
            found.append(int(name[8:]))
    return max(found) if found else None


def write_new_version(spark: SparkSession, df: DataFrame, folder: str) -> int:
    """Write ``df`` as the next version under ``folder``; earlier versions stay as they are.

    A version counts once its ``_SUCCESS`` marker exists, so a write stopped
    halfway is ignored and its number is simply taken again by the rerun.
    """
    version = (latest_version(spark, folder) or 0) + 1
    df.write.mode("overwrite").parquet(f"{folder}/version={version}")
    return version


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of a versioned table, the latest by default."""
    v = version if version is not None else latest_version(spark, folder)
    if v is None:
        raise FileNotFoundError(f"no version written under {folder}")
    return spark.read.parquet(f"{folder}/version={v}")
