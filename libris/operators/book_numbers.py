"""Book numbers: one form for the ways in which ratings and catalogue write an ISBN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _digit(text: Column, place: int) -> Column:
    return F.when(F.substring(text, place, 1) == "X", 10).otherwise(F.substring(text, place, 1).try_cast("int"))


def book_number(isbn: Column) -> Column:
    """The 13-digit number of a valid 10-digit ISBN; any other text without spaces and hyphens.

    Letters a-z become upper case. Nothing left gives null.
    """
    text = F.translate(F.regexp_replace(isbn, r"[ \t\r\n-]", ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    weighed = sum((_digit(text, i) * (11 - i) for i in range(1, 11)), F.lit(0))
    valid = text.rlike(r"^[0-9]{9}[0-9X]\z") & (weighed % 11 == 0)
    body = F.concat(F.lit("978"), F.substring(text, 1, 9))
    check = sum((_digit(body, i) * (1 if i % 2 else 3) for i in range(1, 13)), F.lit(0))
    return F.when(valid, F.concat(body, ((10 - check % 10) % 10).cast("string"))).otherwise(F.nullif(text, F.lit("")))


def link_ratings_to_catalogue(explicit: DataFrame, books_clean: DataFrame) -> DataFrame:
    """Add ``book_number`` and the ``catalogue_isbn`` that has the same number to every rating.

    Of several catalogue rows with one number the first in file order is taken.
    """
    first = (books_clean.withColumn("book_number", book_number(F.col("isbn"))).where(F.col("book_number").isNotNull())
             .groupBy("book_number").agg(F.min_by("isbn", "line_no").alias("catalogue_isbn")))
    return explicit.withColumn("book_number", book_number(F.col("isbn"))).join(first, "book_number", "left").select(
        "user_id", "isbn", "rating", "rated_at", "book_number", "catalogue_isbn")
