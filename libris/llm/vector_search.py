"""Exact search for the vectors with the largest inner products, by MaxScore.

Every dimension is a search term, and its column of components is the term's posting list. The
most that a term can add to a query's score is known from the largest and smallest component. Terms
that together cannot reach the score of the k-th best vector so far are optional: no vector can win
through them alone. So only the postings of the other, essential terms are traversed in full. The
optional terms are looked up term by term for the vectors that can still compete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.llm.vectors import component_matrix
from libris.session import materialize

#: Vectors in one shard, and queries that meet it in one task.
SHARD_ROWS, QUERY_ROWS = 4096, 2048
#: Vectors of a shard that are scored in full, to find a first threshold.
OPENING = 256
#: Optional terms that are looked up between two looks at the threshold.
LOOKED_UP = 8


def _best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; ties go to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class Shard:
    """The posting lists of some vectors, one row of ``postings`` for each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.postings, self.ids = np.ascontiguousarray(vectors.T), ids
        self.high, self.low = self.postings.max(axis=1), self.postings.min(axis=1)

    def search(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best vectors, without the one at place ``own``."""
        opening = query @ self.postings[:, :OPENING]
        if own is not None and own < len(opening):
            opening = np.delete(opening, own)
        most = np.maximum(np.maximum(query * self.high, query * self.low), 0)
        order = np.argsort(most, kind="stable")
        # reach[i]: the most that the i least important terms add together.
        reach = np.concatenate([[0], np.cumsum(most[order])])
        optional, threshold = 0, None
        if len(opening) >= k:
            threshold = np.partition(opening, -k)[-k]
            optional = max(int(np.searchsorted(reach, threshold, "left")) - 1, 0)
        essential = order[optional:]
        scores = query[essential] @ self.postings[essential]
        places = np.arange(len(scores))
        if own is not None:
            places = np.delete(places, own)
        while True:
            if threshold is not None:
                places = places[scores[places] + reach[optional] >= threshold]
            if not optional:
                break
            terms = order[max(optional - LOOKED_UP, 0):optional]
            scores[places] += query[terms] @ self.postings[terms[:, None], places]
            optional -= len(terms)
        best = places[_best_of(scores[places], self.ids[places], k)]
        return best, scores[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each row that ``is_query`` selects.

    Reads ``vec_id`` and whole-number ``components``; every row but the query's own is a candidate.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query
    with fewer candidates gets them all. Rows without an id take no part. Rows that repeat an id are
    rows of their own: each is a candidate for the others, and each gets its own list if selected.
    Scores must fit 64 bits. Queries and vectors meet in blocks of bounded size, one task each.
    """
    stored = materialize(vectors.where(F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "components", is_query.alias("asks")))
    sizes = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"),
                       F.max(F.size("components")).alias("width")).first()
    shards, blocks, width = -(-sizes.rows // SHARD_ROWS), -(-sizes.queries // QUERY_ROWS), sizes.width or 0

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked = component_matrix(queries.column("components"), width)
        held = component_matrix(rows.column("components"), width)
        kind = np.result_type(asked, held) if asked.dtype == held.dtype else np.int64
        ids, places = rows.column("vec_id").to_numpy(), {row: i for i, row in enumerate(rows.column("row").to_pylist())}
        shard, found = Shard(held.astype(kind), ids), []
        for query, row in zip(asked.astype(kind), queries.column("row").to_pylist()):
            found.append(shard.search(query, k, places.get(row)))
        counts = [len(best) for best, _ in found]
        best, scores = (np.concatenate(parts) if parts else np.zeros(0) for parts in zip(*found))
        return pa.table({"row": np.repeat(queries.column("row").to_numpy(), counts),
                         "query_id": np.repeat(queries.column("vec_id").to_numpy(), counts),
                         "vec_id": ids[best], "score": scores.astype(np.int64)})

    def part(count: int, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "row"), F.lit(max(count, 1))).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))

    queries = stored.where("asks").withColumn("block", part(blocks, "query")).withColumn("shard", each(shards))
    rows = stored.withColumn("shard", part(shards, "vector")).withColumn("block", each(blocks))
    pairs = (queries.select("block", "shard", "row", "vec_id", "components").groupBy("block", "shard")
             .cogroup(rows.select("block", "shard", "row", "vec_id", "components").groupBy("block", "shard"))
             .applyInArrow(lambda a, b: search(a, b) if len(a) and len(b) else _NOTHING,
                           "row long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


_NOTHING = pa.table({name: pa.array([], pa.int64()) for name in ("row", "query_id", "vec_id", "score")})
