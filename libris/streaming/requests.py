"""Answer recommendation requests arriving as a stream, against a fixed matrix.

The matrix, the catalogue and the similarities of all its readers and books
are built once when the stream starts. Each micro-batch of requests is answered in bulk and written to
``results/batch=<id>`` (replaced on a replay), so after a stop and restart
every request is answered exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from libris.operators.similarity import item_similarity, user_similarity
from libris.plans.serving import ANSWER_COLUMNS, serve_requests
from libris.session import materialize
from libris.sources.tables import SCHEMAS
from libris.streaming.ingest import parquet_stream, run_stream

REQUEST_SCHEMA = ", ".join(f"{c} {t}" for c, t in SCHEMAS["rec_requests"])


def answer_request_stream(spark: SparkSession, source: str, matrix: DataFrame, books_clean: DataFrame,
                          results: str, checkpoint: str, files_per_batch: int | None = None,
                          stop_after_batches: int | None = None) -> DataFrame:
    stream = parquet_stream(spark, source, REQUEST_SCHEMA, files_per_batch)
    similar_readers, similar_books = materialize(user_similarity(matrix)), materialize(item_similarity(matrix))

    def answer(batch: DataFrame, batch_id: int) -> None:
        (serve_requests(matrix, books_clean, batch, similar_readers, similar_books)
         .write.mode("overwrite").parquet(f"{results}/batch={batch_id}"))

    run_stream(stream.writeStream.foreachBatch(answer), checkpoint, stop_after_batches)
    return read_answers(spark, results)


def read_answers(spark: SparkSession, results: str) -> DataFrame:
    schema = ("request_id bigint, rank int, isbn string, score double, book_title string, "
              "book_author string, batch bigint")
    try:
        return spark.read.schema(schema).parquet(results).select(*ANSWER_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema).select(*ANSWER_COLUMNS)
