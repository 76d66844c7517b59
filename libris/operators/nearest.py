"""The nearest vectors of a sparse table by cosine, without a table of pairs.

Vectors are dealt into blocks. A task gets one block and, of a part of all vectors, the cells that
share a feature with it; it returns only the best few vectors for each of its own. So what is
shuffled and kept grows with the cells, not with the pairs.

A feature that very many vectors have makes nearly all pairs, and most of those share nothing else.
Such a pair can only be among the best ``n`` if the other vector is one of the ``n + 1`` that weigh
this feature most. So for the most frequent feature of a vector only these are looked up, and all
others are found by the vector's other features. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from libris.functions.ranking import RANK_DECIMALS
from libris.session import materialize

#: Blocks of vectors that look for neighbours, and cells of the vectors that they meet in one task.
BLOCKS, PART_CELLS = 32, 3_000_000
#: Products that a task holds at once.
STEP_PRODUCTS = 4_000_000


def numbered(*columns: pa.ChunkedArray) -> tuple[pa.Array, ...]:
    """The distinct values of some columns, ascending, and the places of each column's values in them."""
    coded = pa.chunked_array([chunk for c in columns for chunk in c.chunks], columns[0].type).combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    found = places[coded.indices.to_numpy()]
    return coded.dictionary.take(pa.array(order)), *np.split(found, np.cumsum([len(c) for c in columns])[:-1])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def first_of_each(keys: np.ndarray, n: int) -> np.ndarray:
    """Which rows are among the first ``n`` of their key; equal keys follow each other."""
    places = np.arange(len(keys))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return places - np.maximum.accumulate(np.where(new, places, 0)) < n


class _Postings:
    """The cells of some vectors by feature: in the order of their vectors, and by falling weight."""

    def __init__(self, vector: np.ndarray, feature: np.ndarray, rating: np.ndarray, norm: np.ndarray, features: int):
        order = np.lexsort((vector, feature))
        self.size = len(norm)
        self.keys, self.ratings = feature[order] * self.size + vector[order], rating[order]
        self.counts = np.bincount(feature, minlength=features)
        self.starts = np.cumsum(self.counts) - self.counts
        weight = rating / norm[vector]
        order = np.lexsort((vector, -weight, feature))
        self.vector, self.rating, self.weight, self.feature = vector[order], rating[order], weight[order], feature[order]

    def heaviest(self, n: int, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``n`` vectors that weigh each feature most, with those less than ``margin`` behind them.

        Of equal weights the first ``n`` vectors count. Also gives the start and length of each feature's list.
        """
        last = self.weight[np.minimum(self.starts + n, self.starts + self.counts)[self.feature] - 1]
        kept = first_of_each(np.cumsum(np.concatenate([[0], (np.diff(self.weight) != 0) | (np.diff(self.feature) != 0)])), n)
        kept &= self.weight >= last - margin
        counts = np.bincount(self.feature[kept], minlength=len(self.counts))
        return self.vector[kept], np.cumsum(counts) - counts, counts

    def rating_of(self, feature: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """The ratings of the given cells, 0 where there is none."""
        keys = feature * self.size + vector
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.ratings[found], 0.0)


def best(own: np.ndarray, other: np.ndarray, similarity: np.ndarray, n: int) -> np.ndarray:
    """The rows of the ``n`` most similar others of each vector, ties by the other's place."""
    order = np.lexsort((other, -np.round(similarity, RANK_DECIMALS), own))
    return order[first_of_each(own[order], n)]


def _nearest(left: pa.Table, right: pa.Table, n: int, most: int | None) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Vectors of ``left``, their ``n`` nearest in ``right`` and the similarities."""
    ids, own, vector = numbered(left.column(0), right.column(0))
    names, feature, shared = numbered(left.column(1), right.column(1))
    (rating, own_norm), (other_rating, other_norm) = ([t.column(c).to_numpy() for c in ("rating", "norm")] for t in (left, right))
    norm = np.ones(len(ids))
    norm[own], norm[vector] = own_norm, other_norm
    postings = _Postings(vector, shared, other_rating, norm, len(names))
    heavy, heavy_starts, heavy_counts = postings.heaviest(n + 1, 10.0**-RANK_DECIMALS / (rating / own_norm).min())

    order = np.lexsort((feature, -postings.counts[feature], own))
    own, feature, rating = own[order], feature[order], rating[order]
    frequent = first_of_each(own, 1)
    ends = np.append(np.flatnonzero(frequent), len(own))
    compared = postings.counts if most is None else np.minimum(postings.counts, most)
    work = np.append(0, np.cumsum(np.where(frequent, heavy_counts[feature], compared[feature])))[ends]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    first = 0
    while first < len(ends) - 1:
        last = max(int(np.searchsorted(work, work[first] + STEP_PRODUCTS, "right")) - 1, first + 1)
        cells, begins = slice(ends[first], ends[last]), ends[first:last]
        mine, features, ratings, top = own[cells], feature[cells], rating[cells], frequent[cells]
        place = np.cumsum(top) - 1
        lengths = compared[features[~top]]
        rows = ranges(postings.starts[features[~top]], lengths)
        likely = heavy[ranges(heavy_starts[features[top]], heavy_counts[features[top]])]
        keys = np.concatenate([np.repeat(place[~top], lengths) * len(ids) + postings.vector[rows],
                               np.repeat(place[top], heavy_counts[features[top]]) * len(ids) + likely])
        products = np.concatenate([np.repeat(ratings[~top], lengths) * postings.rating[rows], np.zeros(len(likely))])
        first = last
        if not len(keys):
            continue
        order = np.argsort(keys, kind="stable")
        keys, runs = np.unique(keys[order], return_index=True)
        dots = np.add.reduceat(products[order], runs)
        who, other = keys // len(ids), keys % len(ids)
        differs = other != mine[top][who]
        who, other, dots = who[differs], other[differs], dots[differs]
        dots += ratings[top][who] * postings.rating_of(features[top][who], other)
        if most is not None:
            # Sums are incomplete where lists were cut: the most promising vectors are compared in full.
            kept = best(who, other, dots / (norm[mine[top][who]] * norm[other]), 4 * n)
            who, other = who[kept], other[kept]
            sizes = np.diff(np.append(begins, cells.stop))[who]
            rows, pair = ranges((begins - cells.start)[who], sizes), np.repeat(np.arange(len(who)), sizes)
            dots = np.bincount(pair, ratings[rows] * postings.rating_of(features[rows], other[pair]), len(who))
        similarity = np.minimum(dots / (norm[mine[top][who]] * norm[other]), 1.0)
        kept = np.flatnonzero(similarity > 0)
        kept = kept[best(who[kept], other[kept], similarity[kept], n)]
        found.append((mine[top][who[kept]], other[kept], similarity[kept]))
    if not found:
        return ids[:0], ids[:0], np.zeros(0)
    own, other, similarity = (np.concatenate(column) for column in zip(*found))
    return ids.take(pa.array(own)), ids.take(pa.array(other)), similarity


def nearest_vectors(cells: DataFrame, entity: str, feature: str, other: str, n: int,
                    targets: DataFrame | None = None, most: int | None = None) -> DataFrame:
    """``(entity, other, similarity)``: at least the ``n`` nearest other vectors of each by cosine.

    ``cells`` holds ``(entity, feature, rating)`` with one row per cell and ratings above 0. Vectors
    that share nothing are left out, so lists may be short; they may also be longer than ``n``, and
    have no order. ``targets`` limits the vectors that get a list. With ``most``, the search is
    approximate: only so many vectors that weigh a feature most are found by it.
    """
    norms = cells.groupBy(entity).agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    stored = materialize(cells.join(norms, entity).select(entity, feature, "rating", "norm"))
    parts = max(-(-stored.count() // PART_CELLS), 1)
    left = stored if targets is None else stored.join(targets.select(entity).distinct(), entity, "left_semi")
    left = left.withColumn("block", F.pmod(F.xxhash64(entity), F.lit(BLOCKS)))
    right = stored.join(left.select(feature, "block").distinct(), feature).select(
        *[F.col(name).alias(name) for name in [*stored.columns, "block"]],
        F.pmod(F.xxhash64(F.lit(1), entity), F.lit(parts)).alias("part"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    kind = dict(cells.dtypes)[entity]

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table({entity: own.column(entity)[:0], other: own.column(entity)[:0], "similarity": pa.array([], pa.float64())})
        return pa.table(dict(zip((entity, other, "similarity"), _nearest(own, others, n, most))))

    return (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
            .applyInArrow(search, f"{entity} {kind}, {other} {kind}, similarity double"))
