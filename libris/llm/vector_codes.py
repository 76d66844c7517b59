"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

A vector is cut into equal consecutive parts, and each part position has a codebook of at most 256
entries. The nearest entry is found by Orchard's search. Every entry has a list of all entries,
nearest first. The search walks the list of the best entry so far; as soon as it meets a better
one, it jumps to that entry's list. Entries beyond twice the current distance cannot be nearer,
so it stops there. Entries that were visited before are not measured again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from libris.llm.vectors import component_matrix

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: List places that a search looks at in one step.
STRIP = 32
#: Vectors that are searched for together.
GROUP = 1024


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position: ``entries[part, entry]`` is a row of whole numbers."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        """Components of a whole vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, column: pa.Array) -> list[np.ndarray]:
        """The vectors of an Arrow list column, cut into their parts."""
        return np.split(component_matrix(column, self.width), self.entries.shape[0], axis=1)


class NeighbourLists:
    """The entries of one codebook, and for each of them all entries, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.norms = entries, (entries ** 2).sum(axis=1)
        apart = np.stack([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)
        # Full strips: the lists are filled up with their own first entry.
        short = -len(entries) % STRIP
        self.near = np.pad(self.near, ((0, 0), (0, short)), mode="wrap")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each point; ties go to the lower index."""
        size = len(self.entries)
        best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        norms = (points ** 2).sum(axis=1)
        distance = norms + self.norms[0] - 2 * points @ self.entries[0]
        visited = np.zeros((len(points), size), bool)
        visited[:, 0] = True
        walking = np.arange(len(points))
        while len(walking):
            strips = self.near[best[walking, None], place[walking, None] + np.arange(STRIP)]
            place[walking] += STRIP
            new = ~visited[walking[:, None], strips].all(axis=1)
            at, strips = walking[new], strips[new]
            visited[at[:, None], strips] = True
            products = np.matmul(self.entries[strips], points[at, :, None])[:, :, 0]
            gaps = norms[at, None] + self.norms[strips] - 2 * products
            least = gaps.min(axis=1)
            found = np.where(gaps == least[:, None], strips, size).min(axis=1)
            better = (least < distance[at]) | ((least == distance[at]) & (found < best[at]))
            jumped = at[better]
            best[jumped], distance[jumped], place[jumped] = found[better], least[better], 0
            walking = walking[place[walking] < size]
            walking = walking[self.apart[best[walking], place[walking]] <= 4 * distance[walking]]
        return best, distance


def _first_codebooks(vectors: DataFrame) -> Codebooks:
    """The parts of the vectors with the smallest ids; of rows that share an id, the least vector."""
    width = vectors.agg(F.max(F.size("components"))).first()[0] or 0
    ids = vectors.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(ENTRIES)
    first = (vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("components").alias("components"))
             .orderBy("vec_id").collect())
    entries = np.zeros((len(first), -(-max(width, 1) // PARTS) * PARTS), np.int64)
    for entry, row in zip(entries, first):
        entry[:len(row.components)] = row.components
    return Codebooks(np.stack(np.split(entries, PARTS, axis=1)))


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the mean of the parts nearest to it, rounded down."""
    size, length = books.entries.shape[1:]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(entries) for entries in books.entries]
        counts, totals = np.zeros((PARTS, size), np.int64), np.zeros((PARTS, size, length), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                for part, points in enumerate(books.parts(batch.column(0).slice(first, GROUP))):
                    found, _ = lists[part].nearest(points)
                    order = np.argsort(found, kind="stable")
                    used, starts, numbers = np.unique(found[order], return_index=True, return_counts=True)
                    counts[part, used] += numbers
                    totals[part, used] += np.add.reduceat(points[order], starts).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "count", "total"])

    per_task = vectors.select("components").mapInArrow(sums, "part long, entry long, count long, total array<long>")
    total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(length)]).alias("total")
    entries = books.entries.copy()
    for row in per_task.groupBy("part", "entry").agg(F.sum("count").alias("count"), total).collect():
        entries[row.part, row.entry] = np.array(row.total, np.int64) // row["count"]
    return Codebooks(entries)


def train_codebooks(vectors: DataFrame) -> Codebooks:
    """Learn codebooks from all vectors: ``vec_id`` and whole-number ``components``.

    They start as the parts of the vectors with the 256 smallest ids (all, if fewer). Each of four
    rounds assigns all parts to their nearest entries and moves every entry to the mean of its
    parts; entries without parts stay. Only the codebooks and their sums reach the driver. Rows
    without an id count in the rounds but give no first entry. Without any id there are no
    entries, and nothing can be encoded.
    """
    books = _first_codebooks(vectors)
    for _ in range(ROUNDS if books.entries.size else 0):
        books = _improved(vectors, books)
    return books


def encoded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``components`` by ``code`` (one byte a part) and ``error`` (squared distance to the original).

    All other columns are kept, but for older ones named code or error.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(entries) for entries in books.entries]
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                rows = batch.slice(first, GROUP)
                found = [lists[part].nearest(points) for part, points in enumerate(books.parts(rows.column(0)))]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in found).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    names=[*rows.schema.names[1:], "code", "error"])

    kept = vectors.drop("code", "error")
    others = [name for name in kept.columns if name != "components"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.select(*others).dtypes)
    usable = kept if books.entries.size else kept.limit(0)
    return usable.select("components", *others).mapInArrow(codes, f"{schema}, code binary, error long")


def decoded(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``code`` by the ``components`` that it stands for; all other columns are kept."""

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, len(books.entries))
            vectors = np.concatenate([books.entries[part, code[:, part]] for part in range(len(books.entries))], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(list(vectors), pa.list_(pa.int64()))],
                                             names=[*batch.schema.names[1:], "components"])

    others = [name for name in codes.columns if name not in ("code", "components")]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in codes.select(*others).dtypes)
    return codes.select("code", *others).mapInArrow(components, f"{schema}, components array<long>")
