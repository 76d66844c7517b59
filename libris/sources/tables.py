"""Declared schemas and readers for the raw tables.

Every table is read with its declared columns only, in declared order,
so Parquet column pruning starts at the scan and extra columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Declared columns of each raw table, in order, with their Spark SQL types.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "books": [
        ("isbn", "string"), ("book_title", "string"), ("book_author", "string"),
        ("year_of_publication", "string"), ("publisher", "string"),
        ("image_url_s", "string"), ("image_url_m", "string"), ("image_url_l", "string"),
        ("line_no", "bigint"),
    ],
    "users": [("user_id", "bigint"), ("location", "string"), ("age", "double")],
    "ratings": [("user_id", "bigint"), ("isbn", "string"), ("book_rating", "string"),
                ("rated_at", "timestamp")],
    "export_lines": [("file_name", "string"), ("line_no", "bigint"), ("raw", "binary")],
    "rec_requests": [
        ("request_id", "bigint"), ("requested_at", "timestamp"), ("kind", "string"),
        ("user_id", "bigint"), ("seed_isbn", "string"), ("title_keyword", "string"),
        ("top_n", "int"), ("n_neighbors", "int"),
    ],
    "ranked_lists": [("user_id", "bigint"), ("isbns", "array<string>")],
    "relevant_sets": [("user_id", "bigint"), ("isbns", "array<string>")],
}

#: Source spellings of the canonical column names (CSV exports use these headers).
ALIASES: dict[str, dict[str, str]] = {
    "books": {"ISBN": "isbn", "Book-Title": "book_title", "Book-Author": "book_author",
              "Year-Of-Publication": "year_of_publication", "Publisher": "publisher",
              "Image-URL-S": "image_url_s", "Image-URL-M": "image_url_m",
              "Image-URL-L": "image_url_l"},
    "users": {"User-ID": "user_id", "Location": "location", "Age": "age"},
    "ratings": {"User-ID": "user_id", "ISBN": "isbn", "Book-Rating": "book_rating"},
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def canonical(df: DataFrame, name: str) -> DataFrame:
    """Rename source spellings once, check declared columns, cast and order them."""
    renames = {src: dst for src, dst in ALIASES.get(name, {}).items() if src in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    missing = [c for c, _ in SCHEMAS[name] if c not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared columns {missing}")
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with its declared columns."""
    return canonical(spark.read.parquet(table_path(base, name)), name)


def books(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "books")


def users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "users")


def ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_lines")


def rec_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rec_requests")
