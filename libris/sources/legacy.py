"""Legacy semicolon exports stored as raw lines: decode, parse and load strictly.

Input rows are ``(file_name, line_no, raw)``: the bytes of one stored line.
Decoding, splitting and type checks are column expressions; the only
per-file facts (encoding, header) are small aggregates joined back to the
lines, so a large file is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.functions.parsing import null_tokens, plain_decimal, strip_ws
from libris.session import materialize

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

# One field with the ';' before it (the line gets one in front, so that no match is empty): a
# quoted run, with quotes doubled inside and possibly cut at the line end, or any text up to the
# next separator. Possessive quantifiers keep the matcher from recursing on long fields.
_FIELD = r';("(?:[^"]++|"")*+(?:"[^;]*+|\z)|[^;]*+)'


def decode_legacy_files(lines: DataFrame) -> DataFrame:
    """One text line per stored line; a file is UTF-8 unless any line is not valid UTF-8.

    One trailing carriage return is dropped before decoding; nothing else is
    trimmed. Latin-1 maps every byte, so no replacement character appears.
    """
    body = F.expr("CASE WHEN length(raw) > 0 AND substring(raw, -1, 1) = X'0D' "
                  "THEN substring(raw, 1, length(raw) - 1) ELSE raw END")
    stripped = lines.select("file_name", "line_no", body.alias("body"))
    valid = F.is_valid_utf8(F.col("body").cast("string"))
    per_file = (stripped.groupBy("file_name")
                        .agg(F.bool_and(valid).alias("_utf8"))
                        .select("file_name", F.when(F.col("_utf8"), F.lit(UTF8))
                                            .otherwise(F.lit(LATIN1)).alias("encoding")))
    joined = stripped.join(per_file, "file_name")
    text = F.when(F.col("encoding") == UTF8, F.decode("body", UTF8)).otherwise(F.decode("body", LATIN1))
    return joined.select("file_name", "line_no", "encoding", text.alias("text"))


def split_fields(text: F.Column) -> F.Column:
    """Split a line on ';' outside double quotes and unquote each field."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_FIELD), 1)
    inner = r'^"((?:[^"]++|"")*+)"?'
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, inner, "$1"), F.lit('""'), F.lit('"'))).otherwise(f))


def parse_legacy_lines(decoded: DataFrame) -> DataFrame:
    """Fields of every non-header, non-empty line, checked against the file's header.

    A line with more fields than the header is 'malformed' (fields null);
    one with fewer is 'ok' and padded with nulls.
    """
    headers = (decoded.groupBy("file_name")
                      .agg(F.min_by("text", "line_no").alias("_h"), F.min("line_no").alias("_first"))
                      .select("file_name", split_fields(F.col("_h")).alias("header"), "_first"))
    body = (decoded.join(headers, "file_name")
                   .where((F.col("line_no") != F.col("_first")) & (F.col("text") != "")))
    fields = split_fields(F.col("text"))
    extra = F.size("header") - F.size("_f")
    padded = F.when(extra > 0, F.concat("_f", F.array_repeat(F.lit(None).cast("string"), extra))) \
        .otherwise(F.col("_f"))
    return (body.withColumn("_f", fields)
                .select("file_name", "line_no", "header",
                        F.when(extra >= 0, padded).alias("fields"),
                        F.when(extra >= 0, F.lit("ok")).otherwise(F.lit("malformed")).alias("status")))


def field(name: str) -> F.Column:
    """The value of header column ``name`` in ``fields``; null when the header lacks it."""
    return F.get(F.col("fields"), F.array_position("header", F.lit(name)).cast("int") - 1)


#: Header names of the fields that must hold whole numbers.
WHOLE_NUMBERS = ["User-ID", "Age", "Year", "Book-Rating", "Rating"]


def integral(col: F.Column, what: str) -> F.Column:
    """Parse a trimmed decimal; null when unparseable; a fractional value fails the job."""
    v = plain_decimal(null_tokens(col))
    return F.when(v % 1 == 0, v.cast("long")).when(
        v.isNotNull(), F.raise_error(F.concat(F.lit(f"fractional {what}: "), col)).cast("long"))


def require_whole_numbers(parsed: DataFrame) -> None:
    """Fail, naming the line, if any numeric field of a well-formed line has a fraction.

    This looks at every line, also at those that are dropped later for another field.
    """
    fractions = [F.when(plain_decimal(null_tokens(field(name))) % 1 != 0, F.concat(F.lit(f"{name} "), field(name)))
                 for name in WHOLE_NUMBERS]
    found = (parsed.where(F.col("status") == "ok").select("file_name", "line_no", F.coalesce(*fractions).alias("value"))
             .where(F.col("value").isNotNull()).limit(1).collect())
    if found:
        raise ValueError(f"fractional {found[0].value} in {found[0].file_name}, line {found[0].line_no}")


def _kind(kind: str) -> F.Column:
    header = F.col("header")
    if kind == "ratings":
        return F.array_contains(header, "Book-Rating") | F.array_contains(header, "Rating")
    if kind == "users":
        return F.array_contains(header, "User-ID") & ~_kind("ratings") & ~F.array_contains(header, "ISBN")
    return F.array_contains(header, "Title")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside for having more fields than their header."""
    return parsed.where(F.col("status") == "malformed").select("file_name", "line_no")


def strict_ratings(parsed: DataFrame) -> DataFrame:
    """Ratings records with integral ids and ratings and a non-blank trimmed ISBN."""
    rows = parsed.where((F.col("status") == "ok") & _kind("ratings"))
    rating_text = F.when(F.array_contains("header", "Book-Rating"), field("Book-Rating")) \
        .otherwise(field("Rating"))
    isbn = F.nullif(strip_ws(null_tokens(field("ISBN"))), F.lit(""))
    out = rows.select(integral(field("User-ID"), "user id").alias("user_id"), isbn.alias("isbn"),
                      integral(rating_text, "rating").alias("rating"), "file_name", "line_no")
    return out.where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
                     & F.col("rating").isNotNull())


def strict_users(parsed: DataFrame) -> DataFrame:
    rows = parsed.where((F.col("status") == "ok") & _kind("users"))
    out = rows.select(integral(field("User-ID"), "user id").alias("user_id"),
                      null_tokens(field("Location")).alias("location"),
                      integral(field("Age"), "age").alias("age"), "file_name", "line_no")
    return out.where(F.col("user_id").isNotNull())


def strict_books(parsed: DataFrame) -> DataFrame:
    rows = parsed.where((F.col("status") == "ok") & _kind("books"))
    isbn = F.nullif(strip_ws(null_tokens(field("ISBN"))), F.lit(""))

    def known(name):
        return F.coalesce(null_tokens(field(name)), F.lit("Unknown"))

    out = rows.select(isbn.alias("isbn"), known("Title").alias("title"), known("Author").alias("author"),
                      integral(field("Year"), "year").alias("year"), known("Publisher").alias("publisher"),
                      "file_name", "line_no")
    return out.where(F.col("isbn").isNotNull())


def legacy_strict_load(lines: DataFrame, users_path: str, books_path: str) -> tuple[DataFrame, DataFrame]:
    """Decode, parse and strictly load legacy exports; fail on any fractional number.

    Writes the users and books tables as Parquet to new folders and returns ``(ratings, malformed)``: the surviving rating records and the
    skipped lines with their file and line number.
    """
    parsed = materialize(parse_legacy_lines(decode_legacy_files(lines)))
    require_whole_numbers(parsed)
    strict_users(parsed).write.parquet(users_path)
    strict_books(parsed).write.parquet(books_path)
    return strict_ratings(parsed), malformed_lines(parsed)
