"""Merged catalogue, rating predictions, lists for every reader and segment profiles on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from libris.operators import evaluation, merged_catalogue
from libris.sources import legacy

BOOKS = "isbn string, book_title string, book_author string, year_of_publication string, publisher string, line_no bigint"
META = "isbn string, book_title string, book_author string"
RATINGS = "user_id bigint, isbn string, rating double"


def test_records_of_one_book_fill_each_others_gaps(spark):
    books = spark.createDataFrame([
        ("0-306-40615-2", " ", None, "0", "P1", 5), ("9780306406157", "Late", "A2", "1999", "P2", 9),
        (" ", "lost", "x", "2000", "x", 1), ("zz", None, "Z", "2001", None, 2)], BOOKS)
    lines = ["ISBN;Title;Author;Year;Publisher", "030640615x;;;;", "0306406152;Early;A1;1990;P0", '"ZZ";NULL;Other;1980;" Pub "',
             "a;b;c;d;e;f", "NULL;No number;x;1;x", "q1;Only here"]
    other = ["User-ID;ISBN;Rating", "1;zz;5"]
    rows = [(name, i + 1, bytearray(text.encode())) for name, part in (("b.csv", lines), ("r.csv", other)) for i, text in enumerate(part)]
    parsed = legacy.parse_legacy_lines(legacy.decode_legacy_files(
        spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")))
    found = merged_catalogue.merge_catalogues(books, merged_catalogue.export_book_records(parsed))
    assert {tuple(r) for r in found.collect()} == {
        ("9780306406157", "Late", "A2", 1999.0, "P1", 2, 1), ("030640615X", None, None, None, None, 0, 1),
        ("ZZ", None, "Z", 2001.0, " Pub ", 1, 1), ("Q1", "Only here", None, None, None, 0, 1)}
    assert merged_catalogue.merge_catalogues(books.limit(0), merged_catalogue.export_book_records(parsed.limit(0))).isEmpty()


def split_of(spark, rows):
    explicit = spark.createDataFrame(rows, RATINGS).withColumn("rated_at", F.lit(None).cast("timestamp"))
    return evaluation.train_test_split(explicit)


def error(predictions):
    return predictions.where("is_test").agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
