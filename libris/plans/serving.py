"""Answer recommendation requests in bulk against one rating matrix.

Requests of the same kind are answered together: reader requests share one
neighbour ranking (cut per request to its ``n_neighbors``), book requests
share one seeded similarity join, and title keywords are matched once per
distinct keyword. A list for ``top_n`` is the prefix of the longest list
asked for, so each group is ranked once at the largest size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.operators.padding import positions, top_n_padded
from libris.operators.recommend import (DEFAULT_NEIGHBORS, DEFAULT_TOP_N, SCORE_EPSILON,
                                        attach_metadata, similar_items, user_neighbors)
from libris.operators.title_index import matching_titles
from libris.session import materialize

ANSWER_COLUMNS = ["request_id", "rank", "isbn", "score", "book_title", "book_author"]


def _max(df: DataFrame, col: str, default: int) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else default


def answer_user_requests(matrix: DataFrame, requests: DataFrame, similarities: DataFrame | None = None) -> DataFrame:
    """``(request_id, rank, isbn, score)`` for kind 'user' requests."""
    reqs = (requests.where((F.col("kind") == "user") & F.col("user_id").isNotNull())
                    .select("request_id", "user_id",
                            F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("tn"),
                            F.coalesce("n_neighbors", F.lit(DEFAULT_NEIGHBORS)).alias("nn")))
    reqs = materialize(reqs.join(matrix.select("user_id").distinct(), "user_id", "left_semi"))
    targets = reqs.select("user_id").distinct()
    max_nn, max_tn = _max(reqs, "nn", DEFAULT_NEIGHBORS), _max(reqs, "tn", DEFAULT_TOP_N)
    ranked = user_neighbors(matrix, max_nn, targets, similarities)
    combos = reqs.select("user_id", "nn").distinct()
    combo = F.concat_ws(":", F.col("user_id").cast("string"), F.col("nn").cast("string"))
    nb = (combos.join(ranked, "user_id").where(F.col("rank") <= F.col("nn"))
                .withColumn("combo", combo))
    den = nb.groupBy("combo").agg(F.sum(F.abs("similarity")).alias("_den"))
    ratings = matrix.select(F.col("user_id").alias("neighbor_id"), "isbn", "rating")
    sums = (nb.where(F.col("similarity") != 0).join(ratings, "neighbor_id")
              .groupBy("combo", "user_id", "isbn")
              .agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num")))
    scores = (sums.join(den, "combo")
                  .select("combo", "user_id", "isbn",
                          (F.col("_num") / (F.col("_den") + F.lit(SCORE_EPSILON))).alias("score"))
                  .where(F.col("score") != 0))
    rated = matrix.select("user_id", "isbn").join(targets, "user_id", "left_semi")
    candidates = scores.join(rated, ["user_id", "isbn"], "left_anti").select("combo", "isbn", "score")
    combo_rated = combos.withColumn("combo", combo).join(rated, "user_id").select("combo", "isbn")
    groups = combos.select(combo.alias("combo"))
    universe = positions(matrix.select("isbn"), "isbn")
    lists = top_n_padded(groups, candidates, universe, combo_rated, "combo", "isbn", "score", max_tn)
    keyed = reqs.withColumn("combo", combo)
    return (keyed.join(lists, "combo").where(F.col("rank") <= F.col("tn"))
                 .select("request_id", F.col("rank").cast("int"), "isbn", "score"))


def _answer_seeded(matrix: DataFrame, books_clean: DataFrame, seeded: DataFrame,
                   similarities: DataFrame | None = None) -> DataFrame:
    """``seeded`` holds ``(request_id, seed_isbn, tn)``; answers from the item similarity."""
    max_tn = _max(seeded, "tn", DEFAULT_TOP_N)
    seeds = seeded.select(F.col("seed_isbn").alias("isbn")).distinct()
    lists = similar_items(matrix, books_clean, seeds, max_tn, similarities)
    return (seeded.join(lists, "seed_isbn").where(F.col("rank") <= F.col("tn"))
                  .select("request_id", "rank", "isbn", F.col("similarity").alias("score")))


def answer_isbn_requests(matrix: DataFrame, books_clean: DataFrame, requests: DataFrame,
                         similarities: DataFrame | None = None) -> DataFrame:
    seeded = (requests.where((F.col("kind") == "isbn") & F.col("seed_isbn").isNotNull())
                      .select("request_id", "seed_isbn",
                              F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("tn")))
    return _answer_seeded(matrix, books_clean, materialize(seeded), similarities)


def first_title_matches(matrix: DataFrame, books_clean: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, seed_isbn)``: the first matrix book in file order whose title matches.

    Keywords are case-insensitive Unicode patterns, used untrimmed; invalid ones match nothing.
    """
    titles = books_clean.join(matrix.select("isbn").distinct(), "isbn", "left_semi")
    hits = matching_titles(titles, keywords.select("keyword").distinct())
    return hits.groupBy("keyword").agg(F.min_by("isbn", "line_no").alias("seed_isbn"))


def answer_title_requests(matrix: DataFrame, books_clean: DataFrame, requests: DataFrame,
                          similarities: DataFrame | None = None) -> DataFrame:
    reqs = materialize(requests.where((F.col("kind") == "title") & F.col("title_keyword").isNotNull())
                               .select("request_id", F.col("title_keyword").alias("keyword"),
                                       F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("tn")))
    firsts = materialize(first_title_matches(matrix, books_clean, reqs))
    seeded = reqs.join(firsts, "keyword").select("request_id", "seed_isbn", "tn")
    return _answer_seeded(matrix, books_clean, seeded, similarities)


def serve_requests(matrix: DataFrame, books_clean: DataFrame, requests: DataFrame,
                   similar_readers: DataFrame | None = None, similar_books: DataFrame | None = None) -> DataFrame:
    """Answers to every request: one row per (request_id, rank).

    Similarities are computed for the readers and books asked for, unless those of the whole
    matrix are given.
    """
    answers = (answer_user_requests(matrix, requests, similar_readers)
               .unionByName(answer_isbn_requests(matrix, books_clean, requests, similar_books))
               .unionByName(answer_title_requests(matrix, books_clean, requests, similar_books)))
    return attach_metadata(answers, books_clean).select(*ANSWER_COLUMNS)
