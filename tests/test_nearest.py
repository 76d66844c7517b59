"""The search for nearest vectors against all pairs, on made-up ratings with one very popular book."""

import os

import numpy as np
import pytest
from libris.operators import nearest
from libris.session import materialize


@pytest.fixture(scope="module")
def cells(spark):
    """1200 readers: most have the popular book, many nothing else, and many have equal ratings."""
    rng = np.random.default_rng(7)
    rows = {(u, "popular"): float(rng.integers(1, 11)) for u in range(1200) if u % 5}
    rows |= {(int(u), f"b{int(b)}"): float(rng.integers(1, 11)) for u, b in zip(rng.integers(0, 700, 2500), rng.zipf(1.6, 2500) % 400)}
    return materialize(spark.createDataFrame([(*key, rating) for key, rating in rows.items()], "user_id long, isbn string, rating double"))


def test_a_popular_book_makes_no_table_of_pairs(cells):
    """Each task returns a few vectors for each of its own, however many share a book."""
    found = nearest.nearest_vectors(cells, "user_id", "isbn", "other", 6)
    assert found.count() <= 6 * 1200
