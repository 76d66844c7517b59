"""Incremental jobs over a stream of raw rating rows.

The raw ratings arrive through Structured Streaming's file source; every
job keeps its progress (and any state) in a checkpoint folder, so a stop at
any point followed by a restart neither loses nor repeats rows:

* exact raw repeats are dropped across batches by streaming
  ``dropDuplicates`` on the four raw columns (state in the state store);
* sinks are either the exactly-once Parquet file sink or a store that takes
  each batch's changes under its batch id (:mod:`libris.streaming.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from libris.operators.cleaning import RATING_COLUMNS, clean_ratings
from libris.operators.recommend import attach_metadata
from libris.streaming import store

RAW_RATINGS_SCHEMA = "user_id bigint, isbn string, book_rating string, rated_at timestamp"
DAY_MICROS = 86_400_000_000


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file given by its path.

    The file source watches folders; a single file is read as its folder
    filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def rating_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, RAW_RATINGS_SCHEMA, files_per_batch)


def run_stream(writer, checkpoint: str, stop_after_batches: int | None = None):
    """Run until the available input is consumed, or stop after some batches."""
    writer = writer.option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while query.isActive and (query.lastProgress is None
                                  or query.lastProgress["batchId"] + 1 < stop_after_batches):
            query.awaitTermination(0.2)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def ingest_clean_ratings(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Append cleaned explicit ratings from the raw stream to the Parquet table ``table``."""
    cleaned = clean_ratings(rating_stream(spark, source, files_per_batch))
    run_stream(cleaned.writeStream.format("parquet").outputMode("append").option("path", table),
               checkpoint, stop_after_batches)
    return spark.read.schema(cleaned.schema).parquet(table).select(*RATING_COLUMNS)


def _latest(*keys: str):
    """Merge running counts: a key's count only grows, so its largest one is the latest."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("ratings").alias("ratings"),
                                       F.max_by("rating_sum", "ratings").alias("rating_sum"))
    return merge


_latest_per_book, _latest_per_reader = _latest("isbn"), _latest("day", "user_id")


def _write_to(root: str, merge):
    return lambda batch, batch_id: store.write_batch(batch, root, batch_id, merge)


def item_popularity_stream(spark: SparkSession, source: str, state_table: str, checkpoint: str,
                           books_clean: DataFrame, files_per_batch: int | None = None,
                           stop_after_batches: int | None = None) -> DataFrame:
    """Per-book explicit rating counts and means, maintained from the raw stream.

    The streaming aggregation emits the changed books of each batch (update
    mode), which are added to ``state_table``.
    """
    counts = (clean_ratings(rating_stream(spark, source, files_per_batch))
              .groupBy("isbn").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")))
    run_stream(counts.writeStream.outputMode("update").foreachBatch(_write_to(state_table, _latest_per_book)),
               checkpoint, stop_after_batches)
    return popularity_from_state(spark, state_table, books_clean)


def popularity_from_state(spark: SparkSession, state_table: str, books_clean: DataFrame) -> DataFrame:
    state = store.read_table(spark, state_table, _latest_per_book)
    if state is None:
        state = spark.createDataFrame([], "isbn string, ratings bigint, rating_sum double")
    pop = state.select("isbn", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))
    return attach_metadata(pop, books_clean).select("isbn", "ratings", "mean_rating", "book_title",
                                                    "book_author")


def utc_day(col: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / DAY_MICROS).cast("int"))


def daily_counts_stream(spark: SparkSession, source: str, state_table: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Explicit ratings per UTC day, readers and mean, corrected as late rows arrive.

    The stream keeps one state row per (day, reader); a late row updates its
    day's group whenever it arrives. Days are derived from that small table.
    """
    per_reader = (clean_ratings(rating_stream(spark, source, files_per_batch))
                  .where(F.col("rated_at").isNotNull())
                  .groupBy(utc_day("rated_at").alias("day"), "user_id")
                  .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")))
    run_stream(per_reader.writeStream.outputMode("update")
               .foreachBatch(_write_to(state_table, _latest_per_reader)), checkpoint, stop_after_batches)
    return daily_from_state(spark, state_table)


def daily_from_state(spark: SparkSession, state_table: str) -> DataFrame:
    state = store.read_table(spark, state_table, _latest_per_reader)
    if state is None:
        state = spark.createDataFrame([], "day date, user_id bigint, ratings bigint, rating_sum double")
    return (state.groupBy("day")
                 .agg(F.sum("ratings").cast("long").alias("ratings"),
                      F.count(F.lit(1)).alias("readers"),
                      (F.sum("rating_sum") / F.sum("ratings")).alias("mean_rating")))
