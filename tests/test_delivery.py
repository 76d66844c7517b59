"""Reading files by path: line numbers over splits, records over lines, and a whole delivery."""

import csv
import os
import random

import pytest

from libris.sources.csv_files import read_csv_smart
from libris.sources.delivery import load_delivered_files
from libris.sources.text_lines import numbered_lines


@pytest.fixture
def small_splits(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    rng = random.Random(4)
    files = {f"é {n}+%41.txt": [bytes(rng.choices(b"ab;\r\xff ", k=rng.randint(0, 90))) for _ in range(100 + n)] for n in range(3)}
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(lines) + b"\n")
    found = numbered_lines(spark, str(tmp_path)).orderBy("position").collect()
    assert [bytes(r.raw) for r in found] == [line for name in sorted(files) for line in files[name]]
    assert [r.line_no for r in found] == [n + 1 for name in sorted(files) for n in range(len(files[name]))]
    assert [r.position for r in found] == list(range(1, len(found) + 1))


def test_records_over_several_lines_and_splits(spark, tmp_path, small_splits):
    rng = random.Random(5)
    texts = ["plain", "", 'say "x"', "a,b", "two\nlines", "x\n\n\ny\n", "cr\rlf\r\nend", "é", "\\", " padded ", '"', "long " * 200]
    rows = [[str(n), rng.choice(texts), rng.choice(texts)] for n in range(150)]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\r\n")
        writer.writerows([["id", "a.b", "c,d"], *rows])
    found = read_csv_smart(spark, str(tmp_path / "t.csv"), position="at").orderBy("at").collect()
    assert found[0].asDict().keys() == {"id", "a.b", "c,d", "at"}
    assert [list(r)[:3] for r in found] == rows


def test_one_bad_byte_makes_the_whole_file_latin(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes('a,b\n"é",1\n'.encode() + b"\xe9,\n,2,3\nx\n")
    found = read_csv_smart(spark, str(tmp_path / "t.csv"), position="at").orderBy("at").collect()
    assert [tuple(r)[:2] for r in found] == [("Ã©", "1"), ("é", None), (None, "2"), ("x", None)]
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="header"):
        read_csv_smart(spark, str(tmp_path / "empty.csv"))


def write_delivery(folder):
    (folder / "Books.csv").write_text(
        "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L\n"
        '01,"A ""tale"",\nlonger",X,1999,P,,,\n01,again,X,1999,P,,,\n')
    (folder / "Ratings.csv").write_text(
        "User-ID,ISBN,Book-Rating\n1,01,7\n1,01,7\n1,01,7.0\n2,NULL,5\n2, 01,5\n2,01,0\n,01,5\n3,01,x\n")
    (folder / "Users.csv").write_bytes('User-ID,Location,Age\n1,"Orléans, fr",\n'.encode("latin-1"))
    old = folder / "legacy" / "set 1"
    old.mkdir(parents=True)
    (old / "Users.csv").write_bytes(b'"User-ID";"Location";"Age"\r\n"9";"town";"NULL"\r\n')
    (old / "Books.csv").write_text("ISBN;Title;Author;Year;Publisher\n02;T;NULL;1990;\n")
    (old / "Ratings+1.csv").write_text("User-ID;ISBN;Rating\n1;01;7\n1;01;7\n1;01;0\n1;01;7;extra\n\n9.0; 02 ;10\n")


def test_a_delivery_becomes_one_table_of_ratings(spark, tmp_path):
    write_delivery(tmp_path)
    found = load_delivered_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    old = "legacy/set 1/Ratings+1.csv"
    assert sorted(map(tuple, found)) == [
        ("Ratings.csv", 1, "01", 7.0), ("Ratings.csv", 1, "01", 7.0), ("Ratings.csv", 2, " 01", 5.0),
        (old, 1, "01", 7.0), (old, 1, "01", 7.0), (old, 9, "02", 10.0)]

    def stored(name):
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / name)).collect()))

    assert stored("malformed_lines") == [(old, 5)]
    assert stored("users") == [("Users.csv", 1, "Orléans, fr", None), ("legacy/set 1/Users.csv", 9, "town", None)]
    assert stored("books") == [("Books.csv", "01", 'A "tale",\nlonger', "X", 1999.0, "P"),
                               ("legacy/set 1/Books.csv", "02", "T", "Unknown", 1990.0, "Unknown")]


@pytest.mark.parametrize("name", ["Books", "Ratings", "Users"])
def test_a_missing_file_is_named(spark, tmp_path, name):
    write_delivery(tmp_path)
    os.remove(tmp_path / f"{name}.csv")
    with pytest.raises(FileNotFoundError, match=name.lower()):
        load_delivered_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
