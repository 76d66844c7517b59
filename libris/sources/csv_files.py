"""Comma-separated files: reading them in parallel, and faithful writing."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from libris.sources.text_lines import decoded_lines, joined_records, numbered_lines

#: Stands for "no value" while reading, so that quoted empty text is not taken for null.
_NO_VALUE = "\u0000"


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return joined_records(decoded_lines(numbered_lines(spark, path)))


def _fields(schema: T.StructType, sep: str = ",") -> Column:
    """The fields of a record, as a struct with the names _0, _1 and so on."""
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NO_VALUE, "maxCharsPerColumn": "-1"}
    return F.from_csv("text", ", ".join(f"_{i} {f.dataType.simpleString()}" for i, f in enumerate(schema)), options)


def _text_fields(records: DataFrame, schema: T.StructType, sep: str) -> DataFrame:
    """``(position, ...)``: the fields of each record as text columns.

    Starting the CSV parser costs far more than reading a short line. So it only gets the records
    with a quote, a line break or a null character; all others are split at the separator.
    """
    read = records.withColumn("special", F.col("text").rlike(r'["\r\n\x00]')).select(
        "position", F.when(F.col("special"), _fields(schema, sep)).alias("parsed"),
        F.when(~F.col("special"), F.split("text", re.escape(sep), -1)).alias("parts"))
    fields = [F.coalesce(f"parsed._{i}", F.nullif(F.get("parts", F.lit(i)), F.lit(""))).alias(f"_{i}")
              for i in range(len(schema))]
    # As rows of an array, so that later filters do not take each line apart once more.
    return read.select("position", F.inline(F.array(F.struct(*fields))))


def read_csv_smart(spark: SparkSession, path: str, sep: str = ",", position: str | None = None) -> DataFrame:
    """Read a CSV file, or a folder of them, with a header and every column as text.

    A file is UTF-8, or Latin-1 as a whole when any line is not valid UTF-8. Quotes are doubled
    inside quoted fields, which may hold line breaks; large files are still read in parallel. An
    empty field is null and a quoted empty one is empty text. Missing last fields are null, and
    fields beyond the header are dropped. Empty lines are left out. Columns take their names from
    the first header. ``position`` names a further column for the place of each row, ascending in
    file order.
    """
    records = _read_records(spark, path)
    first = records.where("line_no = 1").orderBy("position").select(F.regexp_replace("text", "^\ufeff", "")).first()
    if first is None:
        raise ValueError(f"{path} has no header")
    names = next(csv.reader([first[0]], delimiter=sep))
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    rows = _text_fields(records.where("line_no > 1 and text <> ''"), schema, sep)
    columns = [F.col(f"_{i}").alias(name) for i, name in enumerate(names)]
    if position:
        columns.append(F.col("position").alias(position))
    return rows.select(*columns)


def _field(name: str) -> Column:
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated UTF-8 with a header in every file, to a new folder.

    Fields with a comma, quote, line break or outer white space are quoted, inner quotes
    doubled. Null is an empty field and empty text a quoted one, so both can be read back.
    (Spark's own CSV writer leaves a lone carriage return unquoted.)
    """
    header = ",".join('"' + name.replace('"', '""') + '"' if any(c in name for c in '",\r\n') else name
                      for name in df.columns)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], names=["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=["value"])

    lines = df.select(F.concat_ws(",", *map(_field, df.columns)).alias("value"))
    lines.mapInArrow(with_header, "value string").write.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with the table's schema.

    An empty line is a row too: that of a table whose only column is null.
    """
    records = _read_records(spark, path).where("line_no > 1").withColumn("fields", _fields(schema))
    return records.select(*[F.col(f"fields._{i}").alias(f.name) for i, f in enumerate(schema)])
