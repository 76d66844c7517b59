"""Text files as numbered lines, and comma-separated records over several lines.

Files are read in splits, so a large file is no single task. A line knows its split and its place
in it; the numbers of lines per split, one thin row each, then give the line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from libris.session import materialize

LATIN1 = "ISO-8859-1"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a file, or of all files under a folder, as bytes without the line feed.

    Returns file_path, line_no (from 1 in each file), position (from 1 over all files in order of
    their paths) and raw. Fails if the path does not exist.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    stored = materialize(lines.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("raw")))
    splits = stored.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))

    def before(order: Window) -> Column:
        return F.coalesce(F.sum("lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first") + 1

    offsets = splits.select("file_path", "split", before(Window.partitionBy("file_path").orderBy("split")).alias("in_file"),
                            before(Window.orderBy("file_path", "split")).alias("in_all"))
    return stored.join(offsets, ["file_path", "split"]).select(
        "file_path", (F.col("place") + F.col("in_file")).alias("line_no"),
        (F.col("place") + F.col("in_all")).alias("position"), "raw")


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw`` by ``text``; a file is Latin-1 as a whole if any of its lines is not valid UTF-8."""
    latin = lines.where(~F.is_valid_utf8(F.col("raw").cast("string"))).select("file_path").distinct()
    marked = lines.join(latin.withColumn("latin", F.lit(True)), "file_path", "left")
    text = F.when(F.col("latin"), F.decode("raw", LATIN1)).otherwise(F.col("raw").cast("string"))
    return marked.withColumn("text", text).drop("raw", "latin")


def joined_records(lines: DataFrame) -> DataFrame:
    """Join lines that a quoted field spans into one record: file_path, line_no, position, text.

    A record goes on as long as its double quotes are not balanced; one that never ends is its
    first line alone. Only lines of such records are shuffled. A carriage return that ends a record
    is dropped.
    """
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    uneven = materialize(lines.where(quotes % 2 == 1).select("file_path", "line_no"))
    records = lines.select("file_path", "line_no", "position", "text")
    if not uneven.isEmpty():
        # Every second uneven line ends what the one before it began. Blocks of lines are numbered
        # by themselves and then by the counts of earlier blocks, so no file is one task.
        block = F.floor(F.col("line_no") / 1_000_000).alias("block")
        counts = uneven.groupBy("file_path", block).agg(F.count(F.lit(1)).alias("n"))
        earlier = F.sum("n").over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        ranked = uneven.withColumn("block", block).join(
            counts.select("file_path", "block", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["file_path", "block"])
        rank = F.col("earlier") + F.row_number().over(Window.partitionBy("file_path", "block").orderBy("line_no"))
        spans = ranked.withColumn("span", F.floor((rank + 1) / 2)).groupBy("file_path", "span").agg(
            F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        inside = materialize(spans.select("file_path", "first", F.explode(F.sequence("first", "last")).alias("line_no")))
        parts = F.sort_array(F.collect_list(F.struct("line_no", "position", "text")))
        joined = records.join(inside, ["file_path", "line_no"]).groupBy("file_path", "first").agg(parts.alias("parts"))
        records = records.join(inside, ["file_path", "line_no"], "left_anti").unionByName(joined.select(
            "file_path", F.col("first").alias("line_no"), F.col("parts")[0]["position"].alias("position"),
            F.array_join(F.col("parts")["text"], "\n").alias("text")))
    returns = F.contains(F.col("text"), F.lit("\r"))
    return records.withColumn("text", F.when(returns, F.regexp_replace("text", "\r$", "")).otherwise(F.col("text")))
