"""Summaries, title searches, clusters and indicators with answers worked out by hand."""

import pytest

from libris.operators import matrix as mx, recommend as rec
from libris.plans.report import batch_run

CELLS = [(1, "A", 3.0), (1, "B", 4.0), (2, "A", 4.0), (2, "B", 4.0), (2, "C", 7.0), (3, "B", 6.0), (3, "D", 8.0)]
BOOKS = [("A", "Alpha (1)", "Ann", 3), ("B", "Beta", "Bob", 2), ("C", "ALPHA two", "Cy", 4), ("X", "alpha unrated", "Xi", 1)]


@pytest.fixture(scope="module")
def matrix(spark):
    return spark.createDataFrame(CELLS, "user_id bigint, isbn string, rating double")


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(BOOKS, "isbn string, book_title string, book_author string, line_no bigint")


def test_wide_matrix(matrix):
    wide = mx.rating_matrix_wide(matrix)
    assert wide.columns == ["user_id", "A", "B", "C", "D"]
    assert [tuple(r) for r in wide.collect()] == [(1, 3, 4, 0, 0), (2, 4, 4, 7, 0), (3, 0, 6, 0, 8)]
    assert tuple(mx.rating_matrix_wide(matrix, fill=None).first()) == (1, 3, 4, None, None)
    with pytest.raises(ValueError, match="more than 3 books"):
        mx.rating_matrix_wide(matrix, max_columns=3)


def test_titles_and_books_like_the_first_match(matrix, books):
    def found(keyword, literal=False):
        return {r.isbn for r in rec.title_search(matrix, books, keyword, literal).collect()}

    assert found("alpha") == {"A", "C"} and found("a (1)") == set() and found("a (1)", literal=True) == {"A"}
    similar = rec.similar_by_title(matrix, books, "alpha", top_n=2).collect()
    assert sorted((r.seed_isbn, r.rank, r.isbn, round(r.similarity, 6)) for r in similar) == [
        ("A", 1, "C", 0.8), ("A", 2, "B", 0.6791)]
    assert rec.similar_by_title(matrix, books, "nothing").isEmpty()
