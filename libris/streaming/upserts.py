"""Idempotent merges of arriving batches into stored tables.

* rating cells: ``(user_id, isbn, rating_count, rating_sum, rating)`` always
  equal to the per-pair mean over all explicit ratings seen so far; raw rows
  already seen (in any earlier batch) are ignored, so a replayed batch
  changes nothing;
* catalogue: one row per exact ISBN text, the smallest ``line_no`` seen wins.

Each batch writes only what it adds (:mod:`libris.streaming.store`); the rows of all batches are
merged when the table is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from libris.operators.cleaning import RAW_RATING_COLUMNS, clean_books, parse_rating
from libris.session import materialize
from libris.streaming import store


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _summed_cells(added: DataFrame) -> DataFrame:
    return added.groupBy("user_id", "isbn").agg(
        F.sum("rating_count").cast("long").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))


def _first_lines(books: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in books.columns if c != "isbn"])
    return books.groupBy("isbn").agg(F.min_by(payload, F.col("line_no")).alias("b")).select("isbn", "b.*")


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


def upsert_rating_cells(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Merge one batch of raw rating rows into the cell table under ``root``."""
    spark = batch.sparkSession
    seen_root, cells_root = f"{root}/seen", f"{root}/cells"
    raw = batch.select(*RAW_RATING_COLUMNS).dropDuplicates(RAW_RATING_COLUMNS)
    seen = store.read_table(spark, seen_root, _unchanged, before=batch_id)
    if seen is not None:
        raw = raw.join(seen, _null_safe_keys(raw, seen, RAW_RATING_COLUMNS), "left_anti")
    fresh = materialize(raw)
    ratings = (fresh.select("user_id", "isbn", parse_rating().alias("rating"))
                    .where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
                           & F.col("rating").between(1.0, 10.0)))
    added = _summed_cells(ratings.select("user_id", "isbn", F.lit(1).cast("long").alias("rating_count"),
                                         F.col("rating").alias("rating_sum")))
    store.write_batch(fresh, seen_root, batch_id, _unchanged)
    store.write_batch(added, cells_root, batch_id, _summed_cells)
    cells = store.read_table(spark, cells_root, _summed_cells)
    return cells.withColumn("rating", F.col("rating_sum") / F.col("rating_count"))


def upsert_catalogue(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Merge one batch of raw catalogue rows; the smallest ``line_no`` per ISBN wins."""
    store.write_batch(clean_books(batch), root, batch_id, _first_lines)
    return store.read_table(batch.sparkSession, root, _first_lines)
