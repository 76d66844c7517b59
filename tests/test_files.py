"""Files in and out: comma-separated exports, legacy exports and published tables."""

import os

import pytest

from libris.operators.cleaning import clean_ratings
from libris.sources import legacy
from libris.sources.csv_files import read_csv, read_csv_smart, write_csv
from libris.sources.dataset import load_dataset


def parsed(spark, text):
    lines = [("f.csv", i + 1, line.encode()) for i, line in enumerate(text.split("\n"))]
    frame = spark.createDataFrame(lines, "file_name string, line_no bigint, raw binary")
    return legacy.parse_legacy_lines(legacy.decode_legacy_files(frame))


def test_empty_legacy_fields_keep_their_place(spark):
    rows = parsed(spark, 'a;b;c\n;b;c\n;;c\n;;\na;"";"x;""y"""\n"open;b').orderBy("line_no").collect()
    assert [r.fields for r in rows] == [["", "b", "c"], ["", "", "c"], ["", "", ""], ["a", "", 'x;"y"'],
                                        ["open;b", None, None]]


@pytest.mark.parametrize("text", [
    "User-ID;ISBN;Rating\nx;1;3.5", "User-ID;ISBN;Rating\n1; ;3.5", "User-ID;Age\nx;30.5",
    "ISBN;Title;Author;Year;Publisher\n;t;a;1999.5;p"])
def test_a_fraction_fails_the_load_even_in_a_dropped_row(spark, tmp_path, text):
    lines = spark.createDataFrame([("f.csv", i, line.encode()) for i, line in enumerate(text.split("\n"))],
                                  "file_name string, line_no bigint, raw binary")
    with pytest.raises(ValueError, match="fractional"):
        legacy.legacy_strict_load(lines, str(tmp_path / "users"), str(tmp_path / "books"))
    assert not os.listdir(tmp_path)


def test_strict_load_writes_users_and_books(spark, tmp_path):
    files = {"u.csv": "User-ID;Age\n1;30.0\n2;NULL\nx;4", "v.csv": "User-ID;Location;Age\n3;town;",
             "b.csv": "ISBN;Title;Author;Year;Publisher\n 01 ;T;NULL;1999;\n;lost;a;1;p",
             "r.csv": "User-ID;ISBN;Rating\n1;01;0\n1;01;7\n1;;7"}
    lines = [(name, i + 1, line.encode()) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    ratings, malformed = legacy.legacy_strict_load(
        spark.createDataFrame(lines, "file_name string, line_no bigint, raw binary"),
        str(tmp_path / "users"), str(tmp_path / "books"))
    assert sorted((r.user_id, r.isbn, r.rating) for r in ratings.collect()) == [(1, "01", 0), (1, "01", 7)]
    assert malformed.isEmpty()
    users = spark.read.parquet(str(tmp_path / "users")).orderBy("user_id").collect()
    assert [(r.user_id, r.location, r.age) for r in users] == [(1, None, 30), (2, None, None), (3, "town", None)]
    books = spark.read.parquet(str(tmp_path / "books")).collect()
    assert [(r.isbn, r.title, r.author, r.year, r.publisher) for r in books] == [
        ("01", "T", "Unknown", 1999, "Unknown")]


def test_published_text_comes_back_unchanged(spark, tmp_path):
    rows = [(1, " lead", None), (2, "tail ", ""), (3, "a\rb", "x"), (4, "a\nb", 'q"q'), (5, "", "z"), (6, "\\", "a,b"),
            (7, "a\r\nb", '\\"'), (8, "\t", '"'), (9, None, None)]
    frame = spark.createDataFrame(rows, "id int, `a,b` string, b string").repartition(3)
    write_csv(frame, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), frame.schema).collect())) == rows


def test_comma_separated_dataset(spark, tmp_path):
    (tmp_path / "Books.csv").write_bytes(
        "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L\n"
        '002,"Été, ""deux""\nlignes",A,1999,P,,,\n001,B,C,x,D,,,\n'.encode("latin-1"))
    (tmp_path / "Ratings.csv").write_text("User-ID,ISBN,Book-Rating\n1,002,7\n2,001,0\n1,001,x\n")
    (tmp_path / "Users.csv").write_text('User-ID,Location,Age\n1,"a, b",NULL\n2,,31\n')
    tables, log = load_dataset(spark, [str(tmp_path / "missing"), str(tmp_path)])
    assert {r.table_name: (r.rows, r.columns) for r in log.collect()} == {
        "books": (2, 9), "ratings": (3, 4), "users": (2, 3)}
    books = tables["books"].orderBy("line_no").collect()
    assert [(b.isbn, b.book_title) for b in books] == [("002", 'Été, "deux"\nlignes'), ("001", "B")]
    assert [tuple(u) for u in tables["users"].orderBy("user_id").collect()] == [(1, "a, b", None), (2, None, 31.0)]
    assert {(r.user_id, r.isbn, r.book_rating, r.rated_at) for r in tables["ratings"].collect()} == {
        (1, "002", "7", None), (2, "001", "0", None), (1, "001", "x", None)}
    os.remove(tmp_path / "Users.csv")
    with pytest.raises(FileNotFoundError, match="users"):
        load_dataset(spark, [str(tmp_path)])


def test_lines_with_and_without_quotes_are_split_alike(spark, tmp_path):
    lines = ["1||a b|", "2|  |x", "3", "4|b|c|d|too many", "|||", "5|.|\\|'"]
    (tmp_path / "t.csv").write_text("\n".join(["k|l|m|m.n", *lines, '6|""|"a|b"|"c""d"']) + "\r\n")
    rows = [tuple(r) for r in read_csv_smart(spark, str(tmp_path / "t.csv"), "|", "place").orderBy("place").collect()]
    assert [r[:4] for r in rows] == [
        ("1", None, "a b", None), ("2", "  ", "x", None), ("3", None, None, None), ("4", "b", "c", "d"),
        (None, None, None, None), ("5", ".", "\\", "'"), ("6", "", "a|b", 'c"d')]


def test_later_filters_do_not_parse_lines_again(spark, tmp_path):
    (tmp_path / "Ratings.csv").write_text('user_id,isbn,book_rating,rated_at\n1,"a,b",7,\n2,b,0,\n3,c, 9 ,\n')
    ratings = clean_ratings(read_csv_smart(spark, str(tmp_path / "Ratings.csv")))
    assert {(r.user_id, r.isbn, r.rating) for r in ratings.collect()} == {("1", "a,b", 7.0), ("3", "c", 9.0)}
    assert ratings._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
