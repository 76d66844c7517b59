"""Approximate estimators against exact answers on the same rows."""

import os

import pytest
from pyspark.sql import functions as F
from libris.operators import approx, cleaning, matrix as mx
from libris.sources import tables


def test_distinct_counts_within_two_percent(spark, root):
    explicit = cleaning.clean_ratings(tables.ratings(spark, os.path.join(root, "sf0.01")))
    est = approx.distinct_counts(explicit).first()
    exact = explicit.agg(F.count_distinct("user_id").alias("readers"), F.count_distinct("isbn").alias("books"),
                         F.count_distinct("user_id", "isbn").alias("pairs")).first()
    for key in ["readers", "books", "pairs"]:
        assert abs(est[key] - exact[key]) <= 0.02 * exact[key]


def test_top_items_error_bounds(spark, root):
    explicit = cleaning.clean_ratings(tables.ratings(spark, os.path.join(root, "sf0.01")))
    n = explicit.count()
    exact = {r["isbn"]: r["ratings"] for r in mx.activity_counts(explicit, "isbn").collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    est = {r["isbn"]: r["est_ratings"] for r in approx.top_items(explicit).collect()}
    assert len(est) <= 10
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in est.items())
    assert all(k in est for k, v in exact.items() if v > tenth + 0.002 * n)
    assert all(exact[k] >= tenth - 0.002 * n for k in est)
