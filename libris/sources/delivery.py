"""Load a whole delivery from its files: the comma-separated tables and older semicolon exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from libris.functions.parsing import null_tokens
from libris.operators.cleaning import clean_books, clean_ratings
from libris.session import materialize
from libris.sources import legacy
from libris.sources.dataset import find_dataset
from libris.sources.text_lines import numbered_lines

RATINGS_FILE, BOOKS_FILE, USERS_FILE = "Ratings.csv", "Books.csv", "Users.csv"


def _name_within(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """The path of a file relative to the delivery's folder, as it is written on disk."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    length = len(files.makeQualified(root).toUri().getPath().rstrip("/"))
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), length + 2, 1 << 30)


def legacy_lines(spark: SparkSession, folder: str, legacy_folder: str) -> DataFrame:
    """The stored lines of all exports below ``folder/legacy_folder``: file_name, line_no, raw."""
    lines = numbered_lines(spark, f"{folder}/{legacy_folder}")
    return lines.select(_name_within(spark, folder, F.col("file_path")).alias("file_name"), "line_no", "raw")


def load_delivered_files(spark: SparkSession, folder: str, out: str, legacy_folder: str = "legacy") -> DataFrame:
    """All explicit ratings of a delivery: ``(source, user_id, isbn, rating)``.

    ``folder`` holds Books.csv, Ratings.csv and Users.csv, and in ``legacy_folder`` any number of
    semicolon-separated exports. Fails naming the table if one of the three is missing, and on any
    fractional number in an export. Each file is read as Latin-1 if it is not valid UTF-8. ``source``
    is the file's name within the folder. Rows of Ratings.csv that are equal count once; records
    that recur elsewhere all stay.

    Writes three Parquet tables to new folders below ``out``: ``books`` and ``users`` of all files
    with their source, and ``malformed_lines``, the file and number of each line of an export that
    has too many fields.
    """
    tables, _ = find_dataset(spark, [folder])
    parsed = materialize(legacy.parse_legacy_lines(legacy.decode_legacy_files(legacy_lines(spark, folder, legacy_folder))))
    legacy.require_whole_numbers(parsed)

    def source(name: str) -> Column:
        return F.lit(name).alias("source")

    books = clean_books(tables["books"]).select(source(BOOKS_FILE), "isbn", "book_title", "book_author", "year", "publisher")
    older = legacy.strict_books(parsed).select(
        F.col("file_name").alias("source"), "isbn", F.col("title").alias("book_title"), F.col("author").alias("book_author"),
        F.col("year").cast("double").alias("year"), "publisher")
    books.unionByName(older).write.parquet(f"{out}/books")
    users = tables["users"].select(source(USERS_FILE), "user_id", "location", "age")
    users.unionByName(legacy.strict_users(parsed).select(
        F.col("file_name").alias("source"), "user_id", "location", F.col("age").cast("double").alias("age"))).write.parquet(f"{out}/users")
    legacy.malformed_lines(parsed).write.parquet(f"{out}/malformed_lines")

    delivered = clean_ratings(tables["ratings"].withColumn("isbn", null_tokens("isbn")))
    exported = legacy.strict_ratings(parsed).where(F.col("rating").between(1, 10))
    return delivered.select(source(RATINGS_FILE), "user_id", "isbn", "rating").unionByName(exported.select(
        F.col("file_name").alias("source"), "user_id", "isbn", F.col("rating").cast("double").alias("rating")))
