"""Check a price forecast against newly collected replies as they arrive.

A model fitted once on the stored history prices every new quote. Each micro-batch stores only its
sums per day, under its own number, so a batch that is repeated after a stop replaces its
sums, and a late reply adds to its own day.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.functions.labels import safe_hotel_labels
from roomrate.models import trees
from roomrate.operators.joins import enrich_with_hotels
from roomrate.plans.features import base_features_training, first_search_per_key
from roomrate.session import scratch_path
from roomrate.sources.sinks import path_exists
from roomrate.sources.tables import REPLIES, Tables
from roomrate.streaming.ingest import read_stream, reply_rows

CHECK_MODEL = trees.BoostPreset(rounds=15, rate=0.3, depth=6)


def store_model(tables: Tables, work: str, preset: trees.BoostPreset = CHECK_MODEL) -> None:
    """Fit the forecast on the stored history and save it with the number of each avatar's searches.

    Both stay as they are once saved, so a restarted stream goes on with the same forecast.
    """
    spark = tables.searches.sparkSession
    if path_exists(spark, f"{work}/visits/_SUCCESS"):
        return
    rows = base_features_training(tables.searches, tables.quotes, tables.hotels).persist()
    try:
        trees.fit_pipeline(rows, trees.boosted(preset)).write().overwrite().save(f"{work}/model")
    finally:
        rows.unpersist()
    (first_search_per_key(tables.searches).groupBy("avatar_id").agg(F.count("*").cast("int").alias("user_history"))
     .write.mode("overwrite").parquet(f"{work}/visits"))


def daily_sums(replies: DataFrame, hotels: DataFrame, visits: DataFrame, model: PipelineModel) -> DataFrame:
    """Number, prices and forecast errors of the new quotes, summed per UTC day of arrival.

    Quotes without a price or of an unknown hotel do not count. An avatar that the history does not know
    has made no earlier search.
    """
    quotes = reply_rows(replies).where(F.col("price").isNotNull())
    known = enrich_with_hotels(quotes, safe_hotel_labels(hotels)).join(visits, "avatar_id", "left")
    rows = known.withColumn("user_history", F.coalesce("user_history", F.lit(0)))
    error = F.col("prediction") - F.col("price")
    return model.transform(rows).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("quotes"), F.sum("price").alias("prices"),
        F.sum(error).alias("errors"), F.sum(error * error).alias("squares"))


def run_forecast_check(tables: Tables, folder: str, name_glob: str | None, work: str,
                       preset: trees.BoostPreset = CHECK_MODEL) -> DataFrame:
    """Price all replies that arrived in ``folder`` since the last run; return the error of every day."""
    spark = tables.searches.sparkSession
    store_model(tables, work, preset)
    model, visits = PipelineModel.load(f"{work}/model"), spark.read.parquet(f"{work}/visits")

    def write(batch: DataFrame, batch_id: int) -> None:
        daily_sums(batch, tables.hotels, visits, model).write.mode("overwrite").parquet(
            f"{work}/days/batch={batch_id}")

    stream = read_stream(spark, folder, REPLIES, name_glob).writeStream.foreachBatch(write)
    stream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    sums = spark.read.parquet(f"{work}/days").groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("quotes", "prices", "errors", "squares")))
    per_quote = lambda c: F.col(c) / F.col("quotes")
    return sums.select("day", "quotes", per_quote("prices").alias("mean_price"),
                       F.sqrt(per_quote("squares")).alias("rmse"), per_quote("errors").alias("bias"))


def stream_forecast_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily error of the price forecast over all stored replies, read as a stream."""
    return run_forecast_check(Tables(spark, root), root, "replies.parquet", scratch_path(spark, "forecast-check"))
