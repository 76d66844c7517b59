"""Small invented inputs with answers worked out by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from libris.operators import cleaning, evaluation, matrix as mx, recommend as rec

MATRIX = [(1, "A", 3.0), (1, "B", 4.0), (2, "A", 4.0), (2, "B", 4.0), (2, "C", 7.0),
          (3, "B", 6.0), (3, "D", 8.0), (4, "E", 9.0)]
BOOKS = [("A", "Alpha", "Ann", 1), ("B", "Beta", "Bob", 2), ("C", "Gamma", "Cy", 3),
         ("D", "Delta", "Di", 4)]  # E is missing from the catalogue on purpose


@pytest.fixture(scope="module")
def matrix(spark):
    return spark.createDataFrame(MATRIX, "user_id bigint, isbn string, rating double")


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(BOOKS, "isbn string, book_title string, book_author string, line_no bigint")


def as_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_items_like_a(matrix, books):
    out = rec.similar_items(matrix, books, matrix.sparkSession.createDataFrame([("A",)], "isbn string"))
    rows = [(r["isbn"], round(r["similarity"], 6), r["book_title"]) for r in out.orderBy("rank").collect()]
    assert rows == [("C", 0.8, "Gamma"), ("B", 0.6791, "Beta"), ("D", 0.0, "Delta"), ("E", 0.0, None)]


def test_recommend_scores_divide_by_all_neighbours(matrix, books):
    out = rec.recommend_for_user(matrix, books, 1).orderBy("rank").collect()
    assert [(r["isbn"], round(r["score"], 6)) for r in out] == [("C", 3.951613), ("D", 3.483871), ("E", 0.0)]
    one = rec.recommend_for_user(matrix, books, 1, n_neighbors=1).orderBy("rank").collect()
    assert [(r["isbn"], round(r["score"], 6)) for r in one] == [("C", 7.0), ("D", 0.0), ("E", 0.0)]


def test_padding_and_unknown_reader(matrix, books):
    four = rec.recommend_for_user(matrix, books, 4).orderBy("rank").collect()
    assert [(r["isbn"], r["score"]) for r in four] == [("A", 0.0), ("B", 0.0), ("C", 0.0), ("D", 0.0)]
    assert rec.recommend_for_user(matrix, books, 99).count() == 0


def test_neighbours_are_padded_with_zero_readers(matrix):
    nb = rec.user_neighbors(matrix, n_neighbors=3).where("user_id = 4").orderBy("rank").collect()
    assert [(r["neighbor_id"], r["similarity"]) for r in nb] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_one_pass_support_filter(spark):
    rows = spark.createDataFrame([(1, "A", 5.0), (1, "B", 5.0), (2, "A", 5.0), (2, "C", 5.0), (3, "B", 5.0)],
                                 "user_id bigint, isbn string, rating double")
    kept = mx.min_support_filter(rows, 2, 2).select("user_id", "isbn").collect()
    assert sorted(tuple(r) for r in kept) == [(1, "A"), (1, "B"), (2, "A")]


def test_dirty_books(spark):
    rows = [("X1", "First", "a", "1899", 1), ("X1", "Later copy", "a", "2000", 9), ("X2", "b", "b", "1900", 2),
            ("X3", "c", "c", "2026", 3), ("X4", "d", "d", "2027", 4), ("X5", "e", "e", "0", 5),
            ("X6", "f", "f", "abc", 6), (None, "g", "g", " 1999 ", 7), (None, "h", "h", "1998", 8)]
    df = spark.createDataFrame(rows, "isbn string, book_title string, book_author string, "
                                     "year_of_publication string, line_no bigint")
    df = df.select("isbn", "book_title", "book_author", "year_of_publication",
                   *[F.lit(None).cast("string").alias(c) for c in
                     ["publisher", "image_url_s", "image_url_m", "image_url_l"]], "line_no")
    out = {r["isbn"]: (r["book_title"], r["year"]) for r in cleaning.clean_books(df).collect()}
    assert out == {"X1": ("First", None), "X2": ("b", 1900.0), "X3": ("c", 2026.0), "X4": ("d", None),
                   "X5": ("e", None), "X6": ("f", None), None: ("g", 1999.0)}


def test_dirty_ratings(spark):
    values = ["0", "1", "7.5", "10", "11", "x", "NaN", "7d", None, "８", " 8", "10.0", "-1", ""]
    rows = [(1, f"B{i}", v, None) for i, v in enumerate(values)]
    rows += [(2, "A", "8", None), (2, "A", "8", None), (2, "A", "6", None), (None, "A", "5", None),
             (3, None, "5", None)]
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating string, rated_at timestamp")
    clean = cleaning.clean_ratings(df)
    kept = sorted((r["isbn"], r["rating"]) for r in clean.where("user_id = 1").collect())
    assert kept == [("B1", 1.0), ("B10", 8.0), ("B11", 10.0), ("B2", 7.5), ("B3", 10.0)]
    pair = clean.where("user_id = 2")
    assert pair.count() == 2
    assert mx.cells(pair).first()["rating"] == 7.0


def test_baselines_with_a_given_split(spark):
    rows = [(1, "A", 8.0, False), (1, "B", 6.0, False), (2, "B", 4.0, False),
            (1, "C", 9.0, True), (2, "A", 5.0, True), (3, "B", 2.0, True)]
    split = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, is_test boolean")
    r = evaluation.baseline_rmse(evaluation.baseline_predictions(split)).first()
    assert r["rmse_user_mean"] == pytest.approx(2.645751, abs=1e-6)
    assert r["rmse_global_mean"] == pytest.approx(2.943920, abs=1e-6)
    assert r["rmse_item_mean"] == pytest.approx(3.0)
    assert (r["train_rows"], r["test_rows"]) == (3, 3)
    board = evaluation.rmse_leaderboard(evaluation.baseline_rmse(evaluation.baseline_predictions(split)))
    assert [x["model"] for x in board.orderBy("rank").collect()] == ["User Mean", "Global Mean", "Item Mean"]


def test_precision_at_k(spark):
    recs = spark.createDataFrame([(1, ["A", "B", "C"]), (2, ["D"]), (3, ["A"])], "user_id bigint, isbns array<string>")
    rel = spark.createDataFrame([(1, ["A", "B"]), (2, ["D"]), (4, ["A"])], "user_id bigint, isbns array<string>")
    r = evaluation.precision_at_k(recs, rel, k=2).first()
    assert (r["readers"], r["hits"]) == (2, 3)
    assert r["precision_at_k"] == 0.75 and r["hits_per_reader"] == 1.5 and r["hit_rate_at_k"] == 1.0


def test_holdout_both_modes(spark, books):
    rows = [(1, "A", 5.0), (1, "B", 5.0), (1, "C", 9.0), (2, "A", 5.0), (2, "B", 5.0), (2, "C", 6.0)]
    capped = spark.createDataFrame([r + (None,) for r in rows],
                                   "user_id bigint, isbn string, rating double, rated_at timestamp")
    cells = mx.cells(capped)
    masked = evaluation.holdout_evaluation(cells, capped, books, k=1).first()
    assert (masked["evaluated_users"], masked["hits"], masked["hit_rate_at_k"]) == (1, 1, 1.0)
    unmasked = evaluation.holdout_evaluation(cells, capped, books, k=1, remove_holdout=False).first()
    assert (unmasked["evaluated_users"], unmasked["hits"], unmasked["precision_at_k"]) == (1, 0, 0.0)


def test_split_is_exact_and_partition_independent(spark):
    rows = [(u, f"B{i}", float(1 + (u * i) % 10), None) for u in range(40) for i in range(7)]
    rows += rows[:5]  # exact repeats stay separate rows
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, rated_at timestamp")
    a = evaluation.train_test_split(df)
    b = evaluation.train_test_split(df.repartition(7))
    n = len(rows)
    assert a.where("is_test").count() == math.ceil(0.2 * n)
    assert a.count() == n
    key = ["user_id", "isbn", "rating", "is_test"]
    assert sorted(tuple(r) for r in a.select(key).collect()) == sorted(tuple(r) for r in b.select(key).collect())
