"""Streaming restarts, idempotent upserts and legacy export decoding."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from libris.operators import cleaning
from libris.sources import legacy, tables
from libris.streaming import ingest, upserts
from tests.helpers import assert_same


def _split_into_files(df, folder, parts):
    """Write the rows as several Parquet files, so a stream sees several batches."""
    df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts))) \
      .repartition(parts, "_b").drop("_b").write.mode("overwrite").parquet(folder)


def test_ingest_survives_a_stop_and_restart(spark, root):
    raw = tables.ratings(spark, os.path.join(root, "odd"))
    work = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(work, "source")
    _split_into_files(raw, source, 4)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    ingest.ingest_clean_ratings(spark, source, table, checkpoint, files_per_batch=1, stop_after_batches=2)
    final = ingest.ingest_clean_ratings(spark, source, table, checkpoint, files_per_batch=1)
    expected = cleaning.clean_ratings(raw)
    assert_same([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_daily_counts_take_late_rows(spark, root):
    raw = tables.ratings(spark, os.path.join(root, "odd"))
    work = tempfile.mkdtemp(prefix="daily-")
    source = os.path.join(work, "source")
    _split_into_files(raw, source, 3)
    final = ingest.daily_counts_stream(spark, source, os.path.join(work, "state"),
                                       os.path.join(work, "checkpoint"), files_per_batch=1)
    clean = cleaning.clean_ratings(raw).where(F.col("rated_at").isNotNull())
    expected = (clean.groupBy(ingest.utc_day("rated_at").alias("day"))
                     .agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("readers"),
                          F.avg("rating").alias("mean_rating")))
    assert_same([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_rating_cell_upsert_is_idempotent(spark, root):
    raw = tables.ratings(spark, os.path.join(root, "odd"))
    first, second = raw.where(F.col("rated_at") < "2021-01-01"), raw.where(~(F.col("rated_at") < "2021-01-01")
                                                                            | F.col("rated_at").isNull())
    store = tempfile.mkdtemp(prefix="cells-")
    upserts.upsert_rating_cells(second, store, 0)
    upserts.upsert_rating_cells(first, store, 1)
    once = upserts.upsert_rating_cells(first, store, 2)
    expected = (cleaning.clean_ratings(raw).groupBy("user_id", "isbn")
                .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"), F.avg("rating").alias("r")))
    assert_same([tuple(r) for r in once.collect()], [tuple(r) for r in expected.collect()])


def test_catalogue_upsert_keeps_smallest_line(spark, root):
    raw = tables.books(spark, os.path.join(root, "odd"))
    store = tempfile.mkdtemp(prefix="catalogue-")
    late, early = raw.where("line_no > 500"), raw.where("line_no <= 500")
    upserts.upsert_catalogue(late, store, 0)
    upserts.upsert_catalogue(early, store, 1)
    final = upserts.upsert_catalogue(late, store, 2)
    expected = cleaning.clean_books(raw)
    assert_same([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


# The export lines below are made up for the test.
def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def test_decoding_is_per_file_and_reversible(spark):
    rows = [("a.csv", 1, b'"ISBN";"Title"'), ("a.csv", 2, "007;café".encode("latin-1")),
            ("a.csv", 3, b'x;y\r'),
            ("b.csv", 1, b'"ISBN";"Title"'), ("b.csv", 2, "008;café".encode("utf-8") + b"\r"),
            ("b.csv", 3, b"")]
    out = {(r["file_name"], r["line_no"]): (r["encoding"], r["text"])
           for r in legacy.decode_legacy_files(_lines(spark, rows)).collect()}
    assert out[("a.csv", 2)] == ("ISO-8859-1", "007;café")
    assert out[("a.csv", 3)] == ("ISO-8859-1", "x;y")
    assert out[("b.csv", 2)] == ("UTF-8", "008;café")
    assert out[("b.csv", 3)] == ("UTF-8", "")
    for (name, line), (enc, text) in out.items():
        raw = dict(((n, ln), b) for n, ln, b in rows)[(name, line)]
        assert text.encode("latin-1" if enc == "ISO-8859-1" else "utf-8") == raw.removesuffix(b"\r")


def test_parsing_quotes_padding_and_malformed(spark):
    rows = [("r.csv", 1, b'"User-ID";"ISBN";"Book-Rating"'),
            ("r.csv", 2, b'"3";"007";"5"'),
            ("r.csv", 3, b'"3.0";"\t0451";"0"'),
            ("r.csv", 4, b'"4";"a;b ""q""";"7";"extra"'),
            ("r.csv", 5, b'"x";"1";"1"'),
            ("r.csv", 6, b'"5";"  "'),
            ("r.csv", 7, b'')]
    parsed = legacy.parse_legacy_lines(legacy.decode_legacy_files(_lines(spark, rows)))
    by_line = {r["line_no"]: (r["fields"], r["status"]) for r in parsed.collect()}
    assert by_line[2] == (["3", "007", "5"], "ok")
    assert by_line[4] == (None, "malformed")
    assert by_line[6] == (["5", "  ", None], "ok")
    assert 7 not in by_line and 1 not in by_line
    ratings = legacy.strict_ratings(parsed).orderBy("line_no").collect()
    assert [(r["user_id"], r["isbn"], r["rating"]) for r in ratings] == [(3, "007", 5), (3, "0451", 0)]
    assert [tuple(r) for r in legacy.malformed_lines(parsed).collect()] == [("r.csv", 4)]


def test_fractional_ids_fail_the_job(spark):
    rows = [("r.csv", 1, b'"User-ID";"ISBN";"Book-Rating"'), ("r.csv", 2, b'"3.5";"1";"5"')]
    parsed = legacy.parse_legacy_lines(legacy.decode_legacy_files(_lines(spark, rows)))
    with pytest.raises(Exception, match="fractional"):
        legacy.strict_ratings(parsed).collect()
