"""Small helpers for column expressions and bounded joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from libris.session import materialize

#: Rows up to which a stored lookup table is sent to every executor.
MAX_BROADCAST_ROWS = 20_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression used inside a lambda is otherwise computed again for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def positions(first: int, last: Column) -> Column:
    """The integers from ``first`` to ``last``; none when ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Store ``table`` and mark it for broadcast only if it has at most ``max_rows`` rows.

    A larger table is joined by a shuffle on the join key.
    """
    stored = materialize(table)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
