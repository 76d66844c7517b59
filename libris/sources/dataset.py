"""Load the three core tables, each from the first candidate location that holds it."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from libris.sources.csv_files import read_csv_smart
from libris.sources.tables import SCHEMAS, canonical

CORE_TABLES = ["books", "ratings", "users"]

#: File names a location may hold for each table, tried in order: the Parquet
#: table, then the comma-separated export of the original dataset.
FILE_NAMES = {"books": ["books.parquet", "Books.csv"], "ratings": ["ratings.parquet", "Ratings.csv"],
              "users": ["users.parquet", "Users.csv"]}


def default_candidates(base: str) -> list[str]:
    """The raw folder, then the sample folder, then the base folder itself."""
    return [os.path.join(base, "data", "raw"), os.path.join(base, "data", "sample"), base]


def _read_exported(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a comma-separated table and add what it leaves out: the order of books, and rating times."""
    exported = read_csv_smart(spark, path, position="line_no" if name == "books" else None)
    return exported.withColumn("rated_at", F.lit(None).cast("timestamp")) if name == "ratings" else exported


def _try_read(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    for file_name in FILE_NAMES[name]:
        path = os.path.join(location, file_name)
        try:
            if file_name.endswith(".csv"):
                return _read_exported(spark, path, name)
            return spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue
            raise
    return None


def find_dataset(spark: SparkSession, candidates: list[str] | dict[str, list[str]]
                 ) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Books, ratings and users with canonical columns, and the location that each was found in.

    Each table is read from its first candidate location that holds it. Fails naming the table when
    none does, or when a declared column is missing.
    """
    loaded, found = {}, {}
    for name in CORE_TABLES:
        places = candidates[name] if isinstance(candidates, dict) else candidates
        for location in places:
            df = _try_read(spark, location, name)
            if df is not None:
                loaded[name], found[name] = canonical(df, name), location
                break
        else:
            raise FileNotFoundError(f"no candidate location holds table {name!r}: {places}")
    return loaded, found


def load_dataset(spark: SparkSession, candidates: list[str] | dict[str, list[str]]
                 ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables of :func:`find_dataset` and a log of ``(table_name, location, rows, columns)``."""
    loaded, found = find_dataset(spark, candidates)
    rows = [(name, location, loaded[name].count(), len(SCHEMAS[name])) for name, location in found.items()]
    return loaded, spark.createDataFrame(rows, "table_name string, location string, rows bigint, columns int")
