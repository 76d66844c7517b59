"""Neighbourhood recommendation: neighbours, scores and ranked lists.

Every recommender takes a *table* of seeds, so one reader and every reader
share one plan; seeds restrict the left side of the similarity self-join
before it runs. Lists are ranked on values rounded to 9 decimals, ties by
ascending id, and short lists are padded with zero-valued entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from libris.operators.cleaning import CLEAN_BOOKS_SQL
from libris.operators.matrix import MATRIX_CTE
from libris.operators.nearest import nearest_vectors
from libris.operators.padding import positions, top_n_padded
from libris.operators.similarity import ITEM_SIM_CTE, USER_SIM_CTE, item_similarity

DEFAULT_TOP_N, DEFAULT_NEIGHBORS = 10, 20
SCORE_EPSILON = 1e-9

REC_COLUMNS = ["user_id", "rank", "isbn", "score", "book_title", "book_author"]
SIMILAR_COLUMNS = ["seed_isbn", "rank", "isbn", "similarity", "book_title", "book_author"]


def attach_metadata(df: DataFrame, books_clean: DataFrame) -> DataFrame:
    """Left join title and author by exact ISBN text (one catalogue row per ISBN)."""
    meta = books_clean.select("isbn", "book_title", "book_author")
    return df.join(meta, "isbn", "left")


def _matrix_users(matrix: DataFrame, users: DataFrame | None) -> DataFrame:
    present = matrix.select("user_id").distinct()
    if users is None:
        return present
    return users.select("user_id").distinct().join(present, "user_id", "left_semi")


def user_neighbors(matrix: DataFrame, n_neighbors: int = DEFAULT_NEIGHBORS,
                   users: DataFrame | None = None, similarities: DataFrame | None = None) -> DataFrame:
    """The ``n_neighbors`` most similar other readers of each reader.

    ``similarities`` may hold the matrix's stored ``user_similarity``.

    Returns ``(user_id, rank, neighbor_id, similarity)``; readers with zero
    similarity fill short lists in ascending id order.
    """
    targets = _matrix_users(matrix, users)
    if similarities is None:
        others = nearest_vectors(matrix, "user_id", "isbn", "other_id", n_neighbors, None if users is None else targets)
    else:
        others = similarities.join(targets, "user_id", "left_semi").where(F.col("user_id") != F.col("other_id"))
    universe = positions(matrix.select("user_id"), "user_id")
    excluded = targets.select("user_id", F.col("user_id").alias("neighbor_id"))
    ranked = top_n_padded(targets, others.withColumnRenamed("other_id", "neighbor_id"),
                          universe, excluded, "user_id", "neighbor_id", "similarity",
                          n_neighbors)
    return ranked.select("user_id", F.col("rank").cast("int"), "neighbor_id", "similarity")


def neighbor_scores(matrix: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Similarity-weighted ratings of each reader's neighbours, per book.

    score(u, i) = sum_v sim(u, v) r(v, i) / (sum_v |sim(u, v)| + 1e-9); the
    divisor is one number per reader, computed on the small neighbour table
    before it meets the ratings. Returns non-zero ``(user_id, isbn, score)``.
    """
    per_user = Window.partitionBy("user_id")
    nb = (neighbors.withColumn("_den", F.sum(F.abs("similarity")).over(per_user))
                   .where(F.col("similarity") != 0))
    ratings = matrix.select(F.col("user_id").alias("neighbor_id"), "isbn", "rating")
    sums = (nb.join(ratings, "neighbor_id")
              .groupBy("user_id", "isbn")
              .agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num"),
                   F.max("_den").alias("_den")))
    return (sums.select("user_id", "isbn",
                        (F.col("_num") / (F.col("_den") + F.lit(SCORE_EPSILON))).alias("score"))
                .where(F.col("score") != 0))


def recommend_for_users(matrix: DataFrame, books_clean: DataFrame, users: DataFrame | None = None,
                        top_n: int = DEFAULT_TOP_N,
                        n_neighbors: int = DEFAULT_NEIGHBORS) -> DataFrame:
    """Top ``top_n`` unrated matrix books per reader, with title and author.

    ``users`` limits the readers (one row gives the single-reader case);
    readers not in the matrix get no rows.
    """
    targets = _matrix_users(matrix, users)
    neighbors = user_neighbors(matrix, n_neighbors, targets if users is not None else None)
    scores = neighbor_scores(matrix, neighbors)
    rated = matrix.select("user_id", "isbn")
    if users is not None:
        rated = rated.join(targets, "user_id", "left_semi")
    candidates = scores.join(rated, ["user_id", "isbn"], "left_anti")
    universe = positions(matrix.select("isbn"), "isbn")
    ranked = top_n_padded(targets, candidates, universe, rated, "user_id", "isbn", "score", top_n)
    out = attach_metadata(ranked.withColumn("rank", F.col("rank").cast("int")), books_clean)
    return out.select(*REC_COLUMNS)


def recommend_for_user(matrix: DataFrame, books_clean: DataFrame, user_id: int,
                       top_n: int = DEFAULT_TOP_N,
                       n_neighbors: int = DEFAULT_NEIGHBORS) -> DataFrame:
    spark = matrix.sparkSession
    seed = spark.createDataFrame([(user_id,)], "user_id bigint")
    return recommend_for_users(matrix, books_clean, seed, top_n, n_neighbors)


def similar_items(matrix: DataFrame, books_clean: DataFrame, seeds: DataFrame | None = None,
                  top_n: int = DEFAULT_TOP_N, similarities: DataFrame | None = None) -> DataFrame:
    """Books most similar to each seed ISBN (exact text), the seed itself excluded.

    ``seeds`` is a table with an ``isbn`` column; ``None`` means every
    matrix book. Seeds that are not matrix books give no rows.
    ``similarities`` may hold the matrix's stored :func:`item_similarity`.
    """
    present = matrix.select("isbn").distinct()
    targets = present if seeds is None else \
        seeds.select("isbn").distinct().join(present, "isbn", "left_semi")
    sims = (item_similarity(matrix, None if seeds is None else targets) if similarities is None
            else similarities.join(targets, "isbn", "left_semi"))
    others = sims.where(F.col("isbn") != F.col("other_isbn"))
    universe = positions(matrix.select("isbn"), "isbn")
    excluded = targets.select("isbn", F.col("isbn").alias("other_isbn"))
    ranked = top_n_padded(targets, others, universe, excluded, "isbn", "other_isbn",
                          "similarity", top_n)
    out = ranked.select(F.col("isbn").alias("seed_isbn"), F.col("rank").cast("int"),
                        F.col("other_isbn").alias("isbn"), "similarity")
    return attach_metadata(out, books_clean).select(*SIMILAR_COLUMNS)


def case_insensitive_pattern(keyword: str, literal: bool = False) -> str:
    """Java regex for a Unicode case-insensitive search of ``keyword``."""
    if literal:
        keyword = "".join("\\" + ch if not ch.isalnum() and not ch.isspace() else ch
                          for ch in keyword)
    return "(?iu)" + keyword


def title_search(matrix: DataFrame, books_clean: DataFrame, keyword: str,
                 literal: bool = False) -> DataFrame:
    """Matrix books whose title contains ``keyword`` (a regex unless ``literal``)."""
    matched = (books_clean.join(matrix.select("isbn").distinct(), "isbn", "left_semi")
                          .where(F.col("book_title").rlike(case_insensitive_pattern(keyword, literal))))
    return matched.select("isbn", "book_title", "book_author", "line_no")


def similar_by_title(matrix: DataFrame, books_clean: DataFrame, keyword: str | None,
                     literal: bool = False, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """:func:`similar_items` seeded with the first title match in file order."""
    if keyword is None:
        return similar_items(matrix, books_clean, matrix.select("isbn").limit(0), top_n)
    seed = (title_search(matrix, books_clean, keyword, literal)
            .orderBy("line_no").limit(1).select("isbn"))
    return similar_items(matrix, books_clean, seed, top_n)


def default_seeds(matrix: DataFrame, books_clean: DataFrame) -> DataFrame:
    """The example reader, book and title keyword of the default runs.

    seed_user is the smallest matrix reader; seed_isbn is the matrix book
    listed first in the catalogue; seed_keyword its first 10 characters.
    """
    first_user = matrix.agg(F.min("user_id").alias("seed_user"))
    listed = books_clean.join(matrix.select("isbn").distinct(), "isbn", "left_semi")
    first_book = listed.agg(F.min_by(F.struct("isbn", "book_title"), F.col("line_no")).alias("b"))
    row = first_book.select(F.col("b.isbn").alias("seed_isbn"),
                            F.substring("b.book_title", 1, 10).alias("seed_keyword"))
    return first_user.select("seed_user", row.select("seed_isbn").scalar().alias("seed_isbn"),
                             row.select("seed_keyword").scalar().alias("seed_keyword"))


# DuckDB SQL stating the same results over the raw tables (used as test oracles).
# Dense rankings are written with full cross products, which is fine for test sizes.
_NEIGHBORS_CTE = """
mu AS (SELECT DISTINCT user_id FROM matrix),
mi AS (SELECT DISTINCT isbn FROM matrix),
nb_all AS (SELECT a.user_id, b.user_id AS neighbor_id, coalesce(s.similarity, 0.0) AS similarity
           FROM mu a JOIN mu b ON a.user_id <> b.user_id
           LEFT JOIN usim s ON s.user_id = a.user_id AND s.other_id = b.user_id),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                              ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank FROM nb_all)
       WHERE rank <= 20),
den AS (SELECT user_id, sum(abs(similarity)) AS den FROM nb GROUP BY 1),
num AS (SELECT nb.user_id, m.isbn, sum(nb.similarity * m.rating) AS num
        FROM nb JOIN matrix m ON m.user_id = nb.neighbor_id GROUP BY 1, 2),
scores AS (SELECT num.user_id, num.isbn, num / (den + 1e-9) AS score
           FROM num JOIN den USING (user_id) WHERE num <> 0),
cand AS (SELECT u.user_id, i.isbn, coalesce(s.score, 0.0) AS score
         FROM mu u CROSS JOIN mi i
         LEFT JOIN scores s ON s.user_id = u.user_id AND s.isbn = i.isbn
         WHERE NOT EXISTS (SELECT 1 FROM matrix m WHERE m.user_id = u.user_id AND m.isbn = i.isbn)),
recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                ORDER BY round(score, 9) DESC, isbn) AS rank FROM cand)
         WHERE rank <= 10),
isim_all AS (SELECT a.isbn AS seed_isbn, b.isbn, coalesce(s.similarity, 0.0) AS similarity
             FROM mi a JOIN mi b ON a.isbn <> b.isbn
             LEFT JOIN isim s ON s.isbn = a.isbn AND s.other_isbn = b.isbn),
sims AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seed_isbn
                                ORDER BY round(similarity, 9) DESC, isbn) AS rank FROM isim_all)
         WHERE rank <= 10),
first_book AS (SELECT isbn, book_title FROM cbooks WHERE isbn IN (SELECT isbn FROM mi)
               ORDER BY line_no LIMIT 1)
"""
_BASE_CTE = f"{MATRIX_CTE}, cbooks AS ({CLEAN_BOOKS_SQL}), {USER_SIM_CTE}, {ITEM_SIM_CTE}, {_NEIGHBORS_CTE}"

USER_NEIGHBORS_SQL = f"WITH {_BASE_CTE} SELECT user_id, rank, neighbor_id, similarity FROM nb"
NEIGHBOR_SCORES_SQL = f"WITH {_BASE_CTE} SELECT * FROM scores"
RECOMMEND_FOR_USERS_SQL = f"""
WITH {_BASE_CTE}
SELECT r.user_id, r.rank, r.isbn, r.score, b.book_title, b.book_author
FROM recs r LEFT JOIN cbooks b USING (isbn)
"""
RECOMMEND_FOR_USER_SQL = f"""
WITH {_BASE_CTE}
SELECT r.user_id, r.rank, r.isbn, r.score, b.book_title, b.book_author
FROM recs r LEFT JOIN cbooks b USING (isbn)
WHERE r.user_id = (SELECT min(user_id) FROM matrix)
"""
SIMILAR_ITEMS_ALL_SQL = f"""
WITH {_BASE_CTE}
SELECT s.seed_isbn, s.rank, s.isbn, s.similarity, b.book_title, b.book_author
FROM sims s LEFT JOIN cbooks b USING (isbn)
"""
SIMILAR_ITEMS_SQL = f"""
WITH {_BASE_CTE}
SELECT s.seed_isbn, s.rank, s.isbn, s.similarity, b.book_title, b.book_author
FROM sims s LEFT JOIN cbooks b USING (isbn)
WHERE s.seed_isbn = (SELECT isbn FROM first_book)
"""
DEFAULT_SEEDS_SQL = f"""
WITH {_BASE_CTE}
SELECT (SELECT min(user_id) FROM matrix) AS seed_user,
       (SELECT isbn FROM first_book) AS seed_isbn,
       (SELECT substring(book_title, 1, 10) FROM first_book) AS seed_keyword
"""
