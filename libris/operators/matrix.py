"""Support filter, activity caps and the sparse rating matrix.

The matrix stays in long form ``(user_id, isbn, rating)``; an absent cell
means unrated and counts as 0. Counting uses partial aggregation, and the
key sets are applied with semi joins that AQE turns into broadcasts when
their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.operators.cleaning import CLEAN_RATINGS_SQL

DEFAULT_MIN_USER, DEFAULT_MIN_BOOK = 5, 5
DEFAULT_MAX_USERS, DEFAULT_MAX_BOOKS = 3000, 3000


def activity_counts(ratings: DataFrame, key: str) -> DataFrame:
    """Rating rows per key, repeats counted."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("ratings"))


def min_support_filter(ratings: DataFrame, min_user_ratings: int = DEFAULT_MIN_USER,
                       min_book_ratings: int = DEFAULT_MIN_BOOK) -> DataFrame:
    """Keep rows whose reader and book each have enough rows in the input.

    Both counts are taken once over the input and applied together; this is
    deliberately not an iterated core.
    """
    users = activity_counts(ratings, "user_id").where(F.col("ratings") >= min_user_ratings)
    books = activity_counts(ratings, "isbn").where(F.col("ratings") >= min_book_ratings)
    return (ratings.join(users.select("user_id"), "user_id", "left_semi")
                   .join(books.select("isbn"), "isbn", "left_semi")
                   .select(*ratings.columns))


def _most_active(ratings: DataFrame, key: str, cap: int) -> DataFrame:
    # A distributed top-k (TakeOrderedAndProject): each partition keeps its
    # best `cap` keys, so only cap * partitions rows reach the final merge.
    return (activity_counts(ratings, key)
            .orderBy(F.col("ratings").desc(), F.col(key).asc())
            .limit(cap)
            .select(key))


def top_activity_cap(ratings: DataFrame, max_users: int | None = DEFAULT_MAX_USERS,
                     max_books: int | None = DEFAULT_MAX_BOOKS) -> DataFrame:
    """Rows of the most active readers and most rated books; ``None`` lifts a cap.

    Readers and books are chosen independently on the input counts and then
    intersected. Each kept-key table has at most ``cap`` rows, a proven
    bound, so it is broadcast.
    """
    out = ratings
    if max_users is not None:
        out = out.join(F.broadcast(_most_active(ratings, "user_id", max_users)),
                       "user_id", "left_semi")
    if max_books is not None:
        out = out.join(F.broadcast(_most_active(ratings, "isbn", max_books)),
                       "isbn", "left_semi")
    return out.select(*ratings.columns)


def cells(ratings: DataFrame) -> DataFrame:
    """Mean rating per (reader, book): one matrix cell per pair present."""
    return (ratings.groupBy("user_id", "isbn")
                   .agg(F.avg("rating").alias("rating")))


def capped_ratings(explicit: DataFrame, min_user_ratings: int = DEFAULT_MIN_USER,
                   min_book_ratings: int = DEFAULT_MIN_BOOK,
                   max_users: int | None = DEFAULT_MAX_USERS,
                   max_books: int | None = DEFAULT_MAX_BOOKS) -> DataFrame:
    supported = min_support_filter(explicit, min_user_ratings, min_book_ratings)
    return top_activity_cap(supported, max_users, max_books)


def rating_matrix(explicit: DataFrame, min_user_ratings: int = DEFAULT_MIN_USER,
                  min_book_ratings: int = DEFAULT_MIN_BOOK,
                  max_users: int | None = DEFAULT_MAX_USERS,
                  max_books: int | None = DEFAULT_MAX_BOOKS) -> DataFrame:
    """Support filter, activity caps, then one mean rating per (reader, book)."""
    return cells(capped_ratings(explicit, min_user_ratings, min_book_ratings,
                                max_users, max_books))


def rating_matrix_wide(matrix: DataFrame, fill: float | None = 0.0,
                       max_columns: int = 10000) -> DataFrame:
    """One row per reader, one column per book (ascending ISBN), gaps filled.

    A wide table is for publishing only; the number of book columns is
    checked against ``max_columns`` before the pivot is planned.
    """
    books = [r["isbn"] for r in
             matrix.select("isbn").distinct().orderBy("isbn").limit(max_columns + 1).collect()]
    if len(books) > max_columns:
        raise ValueError(f"more than {max_columns} books; keep the matrix in long form")
    wide = matrix.groupBy("user_id").pivot("isbn", books).agg(F.first("rating"))
    if fill is not None:
        wide = wide.fillna(fill, subset=books)
    return wide.orderBy("user_id")


# DuckDB SQL stating the same results (used as test oracles).

_SUPPORT_CTE = f"""
clean AS ({CLEAN_RATINGS_SQL}),
m1 AS (SELECT * FROM clean
       WHERE user_id IN (SELECT user_id FROM clean GROUP BY 1 HAVING count(*) >= 5)
         AND isbn IN (SELECT isbn FROM clean GROUP BY 1 HAVING count(*) >= 5)),
top_u AS (SELECT user_id FROM m1 GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 3000),
top_i AS (SELECT isbn FROM m1 GROUP BY 1 ORDER BY count(*) DESC, isbn LIMIT 3000),
m2 AS (SELECT * FROM m1 WHERE user_id IN (SELECT user_id FROM top_u)
                          AND isbn IN (SELECT isbn FROM top_i)),
matrix AS (SELECT user_id, isbn, avg(rating) AS rating FROM m2 GROUP BY 1, 2)
"""

MIN_SUPPORT_FILTER_SQL = f"WITH {_SUPPORT_CTE} SELECT * FROM m1"
TOP_ACTIVITY_CAP_SQL = f"WITH {_SUPPORT_CTE} SELECT * FROM m2"
RATING_MATRIX_SQL = f"WITH {_SUPPORT_CTE} SELECT * FROM matrix"
MATRIX_CTE = _SUPPORT_CTE
