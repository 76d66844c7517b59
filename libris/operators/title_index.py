"""Find the titles that many keywords match, without comparing every keyword with every title.

Keywords are regular expressions. Most hold some plain text that every match must contain, so
titles are indexed by their sequences of three characters. A keyword looks only at the titles with
its rarest sequence, and the pattern itself then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from libris.session import materialize

#: Characters other than A-Z that match a letter from A to Z when case is ignored, and that letter.
_FOLDED = ("ſKİı", "skii")
#: Plain characters that a match must contain as they are: what follows must not make the last optional.
_PLAIN = r"([A-Za-z0-9 ]{3,})(?=[A-Za-z0-9 ][*?{]|[^A-Za-z0-9 *?{]|$)"
#: Signs of patterns whose plain text may be optional, as in groups and alternatives.
_BRANCHES = r"[|(\[\\]"


def valid_pattern(col: Column) -> Column:
    """True when the text compiles as a Java regular expression."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), col).isNotNull()


def _sequences(text: Column) -> Column:
    """The distinct sequences of three characters in ``text``, case ignored."""
    folded = F.lower(F.translate(text, *_FOLDED))
    starts = F.when(F.length(folded) >= 3, F.sequence(F.lit(1), F.length(folded) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(folded, i, 3)))


def matching_titles(titles: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, isbn, line_no)`` for every title in which a keyword is found.

    ``titles`` holds isbn, book_title and line_no, ``keywords`` the distinct keywords: Unicode
    patterns that ignore case. Invalid ones match nothing, nor do null titles. Keywords without
    three plain characters in a row are compared with every title.
    """
    titles = titles.where(F.col("book_title").isNotNull()).select("isbn", "book_title", "line_no")
    plain = F.when(~F.col("keyword").rlike(_BRANCHES), F.regexp_extract_all("keyword", F.lit(_PLAIN), 1))
    known = materialize(keywords.where(F.col("keyword").isNotNull() & valid_pattern(F.col("keyword"))).select(
        "keyword", F.array_distinct(F.flatten(F.transform(F.coalesce(plain, F.array().cast("array<string>")), _sequences)))
        .alias("sequences")))
    found = F.regexp_like(F.col("book_title"), F.concat(F.lit("(?iu)"), F.col("keyword")))

    postings = materialize(titles.select("isbn", F.explode(_sequences(F.col("book_title"))).alias("sequence")))
    counts = postings.groupBy("sequence").agg(F.count(F.lit(1)).alias("titles"))
    rarest = (known.select("keyword", F.explode("sequences").alias("sequence")).join(counts, "sequence", "left")
              .groupBy("keyword").agg(F.min_by("sequence", F.struct(F.coalesce("titles", F.lit(0)), "sequence")).alias("sequence")))
    matches = rarest.join(postings, "sequence").join(titles, "isbn").where(found).select("keyword", "isbn", "line_no")
    others = known.where(F.size("sequences") == 0)
    if others.isEmpty():
        return matches
    return matches.unionByName(others.join(titles, found).select("keyword", "isbn", "line_no"))
