"""Approximate estimators with stated error bounds, in one bounded-memory pass.

* distinct counts: HyperLogLog++ at 0.5% relative standard deviation, so a
  2% error is four standard deviations;
* frequent books: a frequent-items sketch that tracks 10,000 candidates,
  whose count error stays below 3.5 / 10,000 of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DISTINCT_RSD = 0.005
TRACKED_ITEMS = 10000


def distinct_counts(explicit: DataFrame) -> DataFrame:
    """Estimated distinct readers, books and reader-book pairs."""
    return explicit.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("readers"),
        F.approx_count_distinct("isbn", DISTINCT_RSD).cast("double").alias("books"),
        F.approx_count_distinct(F.struct("user_id", "isbn"), DISTINCT_RSD).cast("double").alias("pairs"))


def top_items(explicit: DataFrame, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most-rated books with estimated row counts."""
    sketch = explicit.agg(F.expr(f"approx_top_k(isbn, {k}, {tracked})").alias("top"))
    return (sketch.select(F.explode("top").alias("t"))
                  .select(F.col("t.item").alias("isbn"), F.col("t.count").cast("double").alias("est_ratings")))
