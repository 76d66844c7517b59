"""Item-based and popular recommendations, list metrics, demand and book numbers on small tables."""

import random

import pytest

from libris.operators import book_numbers, evaluation
from libris.plans import jobs

BOOKS = "isbn string, book_title string, book_author string, line_no bigint"


@pytest.fixture(scope="module")
def ratings():
    rng = random.Random(3)
    return {(u, f"b{i}"): float(rng.randrange(1, 11)) for u in range(12) for i in range(9) if rng.random() < 0.35 or i == u % 9}


def matrix_of(spark, ratings):
    return spark.createDataFrame([(u, i, r) for (u, i), r in ratings.items()], "user_id bigint, isbn string, rating double")


def test_precision_counts_distinct_relevant_books(spark):
    schema = "user_id bigint, isbns array<string>"
    lists = spark.createDataFrame([(1, ["a", "a", None, "b", "c"]), (2, None), (3, ["x"]), (4, [])], schema)
    sets = spark.createDataFrame([(1, ["a", "c", None, "a", "b"]), (2, ["a"]), (4, None), (9, ["x"])], schema)
    assert tuple(evaluation.precision_at_k(lists, sets, 4).first()) == (4, 3, 2, 2 / 12, 2 / 3, 1 / 3)
    assert tuple(evaluation.precision_at_k(lists.limit(0), sets, 4).first()) == (4, 0, 0, 0.0, 0.0, 0.0)


def test_book_numbers(spark):
    texts = {"0-306-40615-2": "9780306406157", " 030640615 2\t": "9780306406157", "080442957x": "9780804429573",
             "0306406153": "0306406153", "978-0306406157": "9780306406157", "ab-1": "AB1", " - ": None, "": None, None: None,
             "X306406152": "X306406152"}
    frame = spark.createDataFrame([(t,) for t in texts], "isbn string")
    assert {r.isbn: r.n for r in frame.withColumn("n", book_numbers.book_number(frame.isbn)).collect()} == texts


def test_ratings_meet_the_first_catalogue_row_with_their_number(spark):
    explicit = spark.createDataFrame([(1, "0306406152", 5.0, None), (2, "zz", 5.0, None)],
                                     "user_id bigint, isbn string, rating double, rated_at timestamp")
    books = spark.createDataFrame([("9780306406157", "B", None, 4), ("0-306-40615-2", "A", None, 2)], BOOKS)
    found = book_numbers.link_ratings_to_catalogue(explicit, books).orderBy("user_id").collect()
    assert [(r.book_number, r.catalogue_isbn) for r in found] == [("9780306406157", "0-306-40615-2"), ("ZZ", None)]


def test_purchase_priorities_clean_the_ratings_once(spark, root, monkeypatch):
    cleaned, clean = [], jobs.explicit_ratings
    monkeypatch.setattr(jobs, "explicit_ratings", lambda *args: cleaned.append(args) or clean(*args))
    found = jobs.purchase_priorities(spark, f"{root}/sf0.001")
    assert found.count() == clean(spark, f"{root}/sf0.001").select("isbn").distinct().count()
    assert len(cleaned) == 1
