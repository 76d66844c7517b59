"""The corpus operators over a folder of tables: each takes ``(spark, base)``.

``base`` holds ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet. Each job
applies one operator to its whole table and returns one row per document, page or vector, with
digests that make results easy to compare between runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from libris.llm import capture_history, chat_examples, decontamination, language_id, line_dedup
from libris.llm import near_duplicates, quality_outliers, secret_scan, source_mixing, token_shards, web_archive
from libris.llm import vector_codes, vector_search
from libris.llm.columns import broadcast_if_small
from libris.llm.vectors import whole_vectors
from libris.session import materialize, scratch_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _joined_digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark passages, with the number and a digest of the items."""
    found = decontamination.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _joined_digest(ids).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    return quality_outliers.judge_quality(_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mixture takes from every document, repeats counted."""
    mix = source_mixing.mixture(_table(spark, base, "documents"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and random-looking strings in every document, as spans of code points."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    span = F.concat_ws(":", "kind", "start", "end")
    ordered = F.struct("start", "rank", "end", span.alias("span"))
    known = F.when(F.col("kind") != secret_scan.ENTROPY, ordered)
    count = {f"n_{kind}": F.count(F.when(F.col("kind") == kind, 1)) for kind in secret_scan.FORMATS}
    per_document = secret_scan.secret_spans(documents).groupBy("doc_id").agg(
        *[n.alias(name) for name, n in count.items()],
        F.array_join(F.sort_array(F.collect_list(known))["span"], ",").alias("base"),
        F.array_join(F.sort_array(F.collect_list(ordered))["span"], ",").alias("spans"))
    return (documents.select("doc_id").join(per_document, "doc_id", "left")
            .select("doc_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in count],
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def token_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents as shards; place and checksum of each, read back."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_shards(_table(spark, base, "documents"), path)
    return token_shards.read_documents(spark, path)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of four fixed folds of the documents; fold 2 is held out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    documents = _table(spark, base, "documents")
    model = language_id.train_language_model(documents.where(_fold() != 2))
    predicted = language_id.predict_languages(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (_fold() == 2).alias("held_out"), "lang_pred", "score")


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Write the training examples of all conversations; digests of each, read back.

    Returns per conversation: n_turns and turns_sha256 over all turns, loss_chars and
    loss_sha256 over all text that is trained on, formatted_chars over all examples.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "chat-examples")
    chat_examples.format_examples(turns).write.parquet(path)
    examples = spark.read.parquet(path)
    trained = chat_examples.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", trained.alias("text"))))["text"], "").alias("loss"))
    read = per_conversation.withColumn("turns", chat_examples.read_turns(F.col("whole")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC files and merge their indexes into one capture history."""
    path = scratch_path(spark, "archives")
    web_archive.write_archives(_table(spark, base, "pages"), path)
    history = capture_history.merged_history(web_archive.read_captures(spark, path))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "place")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines of all documents with their similar lines, and which of them stay."""
    return line_dedup.similar_lines(_table(spark, base, "documents"))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding in 1024ths, its error, and the error of its label as a whole."""
    vectors = whole_vectors(_table(spark, base, "embeddings").select("vec_id", "label", "embedding"), 1024)
    books = vector_codes.train_codebooks(vectors)
    codes = materialize(vector_codes.encoded(vectors, books))
    per_label = broadcast_if_small(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    entries = hashlib.sha256(",".join(map(str, books.entries.flatten().tolist())).encode()).hexdigest()
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in 256ths."""
    vectors = whole_vectors(_table(spark, base, "embeddings").select("vec_id", "embedding"), 256)
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
