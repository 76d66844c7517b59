"""Ranking keys and per-group top-k.

Scores and similarities are ranked on their value rounded to 9 decimals,
ties broken by ascending id, so different summation orders across
partitions can never reorder a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

RANK_DECIMALS = 9


def rank_value(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, RANK_DECIMALS)


def top_per_group(df: DataFrame, group: str | list[str], value: str, tie: str, n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by value descending, then ``tie`` ascending.

    ``row_number`` followed by a ``<= n`` filter is planned as a
    WindowGroupLimit on both sides of the shuffle, so a hot group is cut
    to ``n`` rows per input partition before it is exchanged.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(rank_value(value).desc(), F.col(tie).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))
