"""One record per book from the catalogue and the book records of older exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from libris.functions.parsing import null_tokens, strip_ws
from libris.operators.book_numbers import book_number
from libris.operators.cleaning import parse_year
from libris.sources.legacy import field

VALUES = ["book_title", "book_author", "year", "publisher"]


def _present(text: Column) -> Column:
    """The text as it stands; null when it is only white space."""
    return F.when(strip_ws(text) != "", text)


def export_book_records(parsed: DataFrame) -> DataFrame:
    """Well-formed lines of the exports that list books, with the catalogue's column names."""
    names = {"isbn": "ISBN", "book_title": "Title", "book_author": "Author", "year_of_publication": "Year",
             "publisher": "Publisher"}
    listed = F.array_contains("header", "ISBN") & F.array_contains("header", "Title")
    return parsed.where((F.col("status") == "ok") & listed).select(
        "file_name", "line_no", *[null_tokens(field(name)).alias(column) for column, name in names.items()])


def merge_catalogues(books: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per book number; each value is the first that any record of the book has.

    Catalogue rows come first, in file order, then export records by file and line. Title, author,
    year and publisher are chosen independently, so a gap in the catalogue is filled from an export.
    Records without a book number are left out. ``catalogue_records`` and ``export_records`` say
    how many records were merged. Records are reduced where they are read, so a book with very many
    records needs no large task.
    """
    def records(table: DataFrame, source: int, file_name: Column) -> DataFrame:
        return table.where(_present(F.col("isbn")).isNotNull()).select(
            book_number(F.col("isbn")).alias("book_number"), _present(F.col("book_title")).alias("book_title"),
            _present(F.col("book_author")).alias("book_author"), parse_year().alias("year"),
            _present(F.col("publisher")).alias("publisher"),
            F.struct(F.lit(source).alias("source"), file_name.alias("file_name"), "line_no").alias("place"))

    both = records(books, 0, F.lit("")).unionByName(records(exported, 1, F.col("file_name")))
    first = [F.min_by(value, F.when(F.col(value).isNotNull(), F.col("place"))).alias(value) for value in VALUES]
    return both.where(F.col("book_number").isNotNull()).groupBy("book_number").agg(
        *first, F.count_if(F.col("place.source") == 0).alias("catalogue_records"),
        F.count_if(F.col("place.source") == 1).alias("export_records"))
