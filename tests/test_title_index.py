"""Keywords find the same titles through the index as by trying every pattern on every title."""

import pytest
from pyspark.sql import functions as F

from libris.operators.title_index import matching_titles

TITLES = ["The Red Bolt", "the red  bolt", "THE REDDEST", "Été rouge", "ÉTÉ", "C++ primer (Vol. 2)", "a.b.c", "", None,
          "İstanbul nights", "diſtant", "Kelvin scale", "straße", "STRASSE", "ab", "bolts and reds", "color colour", "x" * 3000]
#: Made up for the test, with patterns whose plain text is optional.
KEYWORDS = ["red", "Red B", "red *bolt", "reds?", "redz?", "redz*bolt", "(red|bolt)", "blue|rou", "été", "é", "", ".", "C++", "C\\+\\+",
            "(Vol. 2)", "Vol. 2", "*", "?", "[", "istan", "distant", "kelvin", "strasse", "straße", "colou?r", "colou{0,1}r", "^the", "bolt$",
            "nothing here", "a.b", "\\Qred\\E", "xxx+", "the red b", None, "reddes{1}t", "(?-i)RED"]


@pytest.fixture(scope="module")
def tables(spark):
    titles = spark.createDataFrame([(f"B{n}", title, n) for n, title in enumerate(TITLES)], "isbn string, book_title string, line_no int")
    return titles, spark.createDataFrame([(k,) for k in KEYWORDS], "keyword string")


def test_index_finds_what_all_comparisons_find(spark, tables):
    titles, keywords = tables
    pattern = spark.sparkContext._jvm.java.util.regex.Pattern
    expected = set()
    for keyword in KEYWORDS:
        try:
            compiled = pattern.compile("(?iu)" + keyword)
        except Exception:  # null, or not a pattern
            continue
        expected |= {(keyword, f"B{n}", n) for n, title in enumerate(TITLES) if title is not None and compiled.matcher(title).find()}
    found = [tuple(r) for r in matching_titles(titles, keywords).collect()]
    assert set(found) == expected and len(found) == len(expected) > 60


def test_plain_keywords_need_no_comparison_of_all_pairs(spark, tables, capsys):
    matching_titles(tables[0], tables[1].where(F.col("keyword").isin("red", "Vol. 2", "colou?r"))).explain()
    assert "NestedLoop" not in capsys.readouterr().out
