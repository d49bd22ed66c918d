"""File layouts a collection run writes: CSV tables, dated batch folders and log files.

A collection run saves each batch as two headered CSV files under a folder
named for its UTC day: one holding searches (``queries`` in its name) and one
holding quotes (``prices`` in its name); a failed run saves the same files with
a ``backup_`` prefix. Run logs are plain text files, one record per line. These
readers turn such folders into the typed tables the jobs read, and
:func:`append_batch` writes new batches in the same layout, partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrate.operators.joins import broadcast_if_small
from roomrate.sources.tables import QUOTES, SEARCHES

SEARCH_FILES = "*queries*"
QUOTE_FILES = "*prices*"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   index_col: bool = False, name_glob: str | None = None) -> DataFrame:
    """A headered CSV table with a declared schema.

    With ``index_col`` the files carry an unnamed leading index column, which is
    read and dropped, so the declared columns line up. With ``name_glob`` only matching
    files are read, from any sub-folder.
    """
    full = T.StructType([T.StructField("_index", T.LongType()), *schema.fields]) \
        if index_col else schema
    reader = (spark.read.schema(full).option("header", True)
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"))
    if name_glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", name_glob)
    rows = reader.csv(path)
    return rows.drop("_index") if index_col else rows


def read_batches(spark: SparkSession, root: str, index_col: bool = False
                 ) -> tuple[DataFrame, DataFrame]:
    """(searches, quotes) from every batch file under ``root``, in any sub-folder.

    Files are told apart by name, so one scan per table reads only its own files;
    backup copies (``backup_`` prefix) are read like the others.
    """
    return (read_csv_table(spark, root, SEARCHES, index_col, SEARCH_FILES),
            read_csv_table(spark, root, QUOTES, index_col, QUOTE_FILES))


def append_batch(searches: DataFrame, quotes: DataFrame, root: str, run_stamp: str,
                 backup: bool = False) -> None:
    """Append one run's searches and quotes under ``root``, partitioned by UTC save day.

    Rows land in ``<root>/<table>/ingest_date=<day>/run=<stamp>``; a failed run
    (``backup``) writes to ``<root>/backup`` instead, which the history scan
    does not read.
    """
    base = f"{root.rstrip('/')}/backup" if backup else root.rstrip("/")
    for name, df in [("searches", searches), ("quotes", quotes)]:
        (df.withColumn("ingest_date", F.to_date("saved_at"))
         .withColumn("run", F.lit(run_stamp))
         .write.mode("append").partitionBy("ingest_date", "run").parquet(f"{base}/{name}"))


def read_appended(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every appended row of ``name`` (``searches`` or ``quotes``) with its declared columns.

    A day filter on ``ingest_date`` prunes the partitions read.
    """
    schema = SEARCHES if name == "searches" else QUOTES
    rows = spark.read.option("basePath", f"{root.rstrip('/')}/{name}").parquet(
        f"{root.rstrip('/')}/{name}")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                       "ingest_date", "run")


def read_log_files(spark: SparkSession, folder: str, glob: str = "*.log") -> DataFrame:
    """Raw run logs as (log_file, line_no, line), line numbers 1-based within each file.

    A large file is read in blocks by many tasks. Lines are stored with their order
    within the block; the table of blocks then tells how many lines come before each.
    """
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .option("lineSep", "\n").text(folder))
    lines = files.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", r"\r$", "").alias("line")).checkpoint()
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    starts = blocks.select("_file", "_block", shift.alias("_shift"))
    return lines.join(broadcast_if_small(starts), ["_file", "_block"]).select(
        "log_file", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line")
