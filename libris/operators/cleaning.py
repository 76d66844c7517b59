"""Cleaning of the catalogue and of rating events.

Both cleaners are single aggregations or projections: no row is moved
through the driver, and the keep-first rule is an aggregate with a
map-side partial step, so a heavily repeated ISBN never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.functions.parsing import plain_decimal

YEAR_MIN, YEAR_MAX = 1900, 2026
RATING_MIN, RATING_MAX = 1.0, 10.0

BOOK_COLUMNS = ["isbn", "book_title", "book_author", "year", "publisher",
                "image_url_s", "image_url_m", "image_url_l", "line_no"]
RATING_COLUMNS = ["user_id", "isbn", "rating", "rated_at"]
RAW_RATING_COLUMNS = ["user_id", "isbn", "book_rating", "rated_at"]


def parse_year(col: str = "year_of_publication") -> F.Column:
    """Publication year as a number, null when unparseable or outside 1900..2026."""
    year = plain_decimal(col)
    return F.when(year.between(YEAR_MIN, YEAR_MAX), year)


def clean_books(books: DataFrame) -> DataFrame:
    """First row per exact ISBN text in file order, with a numeric year.

    Null ISBNs form one group, empty text another. A bad year nulls the
    value and never drops the row.
    """
    payload = F.struct(*[F.col(c) for c in books.columns if c != "isbn"])
    first = (books.groupBy("isbn")
                  .agg(F.min_by(payload, F.col("line_no")).alias("b"))
                  .select("isbn", "b.*"))
    return first.select(
        "isbn", "book_title", "book_author",
        parse_year().alias("year"),
        "publisher", "image_url_s", "image_url_m", "image_url_l", "line_no",
    )


def parse_rating(col: str = "book_rating") -> F.Column:
    return plain_decimal(col)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Explicit ratings: drop exact raw repeats, parse, drop incomplete, keep 1..10."""
    return (ratings.select(*RAW_RATING_COLUMNS)
                   .dropDuplicates(RAW_RATING_COLUMNS)
                   .select("user_id", "isbn", parse_rating().alias("rating"), "rated_at")
                   .where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
                          & F.col("rating").between(RATING_MIN, RATING_MAX)))


# DuckDB SQL stating the same results over the raw tables (used as test oracles).
_TRIM = r"regexp_replace({c}, '^[\s\x{{85}}\p{{Z}}]+|[\s\x{{85}}\p{{Z}}]+$', '', 'g')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _plain_decimal_sql(col: str) -> str:
    t = _TRIM.format(c=col)
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


CLEAN_RATINGS_SQL = f"""
SELECT user_id, isbn, rating, rated_at FROM (
  SELECT user_id, isbn, {_plain_decimal_sql('book_rating')} AS rating, rated_at
  FROM (SELECT DISTINCT user_id, isbn, book_rating, rated_at FROM ratings))
WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating BETWEEN 1 AND 10
"""

CLEAN_BOOKS_SQL = f"""
SELECT isbn, book_title, book_author,
       CASE WHEN y BETWEEN 1900 AND 2026 THEN y END AS year,
       publisher, image_url_s, image_url_m, image_url_l, line_no
FROM (SELECT *, {_plain_decimal_sql('year_of_publication')} AS y,
             row_number() OVER (PARTITION BY isbn ORDER BY line_no) AS rn
      FROM books)
WHERE rn = 1
"""
