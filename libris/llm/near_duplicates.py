"""Find near-copies of documents with SetSketch registers.

A document is the set of its runs of five words. Its sketch has ``REGISTERS`` registers; each
holds, on an exponential scale of base ``SCALE``, the smallest of the random exponential
values that the set's members draw for it. Registers of two documents agree about as often as
their members do, so documents that agree on all registers of a band become candidates. Bands
are long and many: documents that merely share a passage hardly ever meet in one. The
registers that agree, lead and trail then give a likelihood estimate of the similarity of each
candidate pair, and pairs that may reach the threshold are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.llm.components import connected_components
from libris.llm.text_hashing import chunks, mix, shingle_sets
from libris.session import materialize

SHINGLE = 5
#: Least similarity of linked documents, in percent of the union of their sets.
PERCENT = 75

REGISTERS = 256
#: Bands, and the registers that each draws at random. A pair at the threshold misses all bands
#: with a chance of about one in 3,000, a closer one far less often.
BANDS, BAND = 100, 8
_BAND_BITS = 127
_BAND_REGISTERS = np.random.default_rng(5).permuted(np.tile(np.arange(REGISTERS), (BANDS, 1)), axis=1)[:, :BAND]
SCALE = 1.001
RATE = 20.0
LARGEST = (1 << 16) - 1
#: Estimates this far below the threshold (nearly four standard deviations) need no confirmation.
MARGIN = 0.1

#: Documents, or members of their sets, that one task compares with as many others.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1_000_000


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of sets of 64-bit hashes, one row per set.

    A member's values for all registers are the arrivals of one random process, each landing in
    a random register. They come in ascending order, so a member stops as soon as its next
    arrival is larger than all minima of its set; large sets cost little more than one arrival
    per member.
    """
    members = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full((len(sets), REGISTERS), np.inf)
    flat, arrival, step = least.reshape(-1), np.zeros(len(members)), 0
    while len(members):
        step += 1
        draw = mix(members + np.uint64(step * 0xD1342543DE82EF95 & (1 << 64) - 1))
        uniform = ((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        arrival = arrival - np.log(uniform) / (RATE * REGISTERS)
        register = (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(flat, owners * REGISTERS + register, arrival)
        going = arrival < least.max(axis=1)[owners]
        members, owners, arrival = members[going], owners[going], arrival[going]
    levels = np.floor(1 - np.log(least) / np.log(SCALE))
    return np.clip(np.where(np.isfinite(least), levels, 0), 0, LARGEST).astype("<u2")


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
        for first, part in chunks(texts):
            sets = shingle_sets(part, SHINGLE)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in sketch(sets)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "registers"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band: the bucket it falls into, with the band in its low bits."""
    salts = mix(np.arange(BAND, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            registers = np.frombuffer(b"".join(part.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
            buckets = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], part.num_rows, axis=0)
            for salt, register in zip(salts, _BAND_REGISTERS.T):
                buckets = mix(buckets) + registers[:, register] * salt
            buckets = mix(buckets) & np.uint64(~_BAND_BITS & (1 << 64) - 1) | np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(part.column("doc_id").to_numpy(), BANDS)),
                pa.array(buckets.reshape(-1).view(np.int64))], names=["doc_id", "bucket"])


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets of known sizes, from their registers.

    Per register, one set leads, the other leads or both agree; the similarity that makes the
    observed numbers of the three most likely is found on a grid.
    """
    lead, trail = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(share_a / share_b, share_b / share_a)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    leads, trails = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
    likelihood = (lead * np.log(leads) + trail * np.log(trails)
                  + (REGISTERS - lead - trail) * np.log(np.clip(1 - leads - trails, 1e-12, 1)))
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            registers = [np.frombuffer(b"".join(part.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                         for c in ("registers_a", "registers_b")]
            sizes = [part.column(c).to_numpy().astype(float) for c in ("size_a", "size_b")]
            likely = estimate_similarity(*registers, *sizes) >= PERCENT / 100 - MARGIN
            yield part.select(["a", "b"]).filter(pa.array(likely))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            part = batch.slice(first, 200)
            texts = part.column("text_a").to_pylist() + part.column("text_b").to_pylist()
            place = {text: i for i, text in enumerate(dict.fromkeys(texts))}
            sets = [s for _, held in chunks(list(place)) for s in shingle_sets(held, SHINGLE)]
            linked = []
            for text_a, text_b in zip(texts[:part.num_rows], texts[part.num_rows:]):
                a, b = sets[place[text_a]], sets[place[text_b]]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                               F.col("registers").alias(f"registers_{name}"))

    likely = materialize(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely, "a long, b long"))
    with_texts = (likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return materialize(with_texts.mapInArrow(_confirmed, "a long, b long"))


def _opposed(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Deal the rows of each group that has several components into comparisons.

    ``rows`` holds doc_id, component and the group. Only rows outside a group's largest component
    (``outside``) have to be compared with all others, so a group that is nearly joined is cheap
    however large it is. Both sides are cut into blocks of about ``most`` in weight, and each two
    blocks meet under one ``meeting``.
    """
    components = rows.groupBy(group, "component").agg(F.sum(weight).alias("weight"))
    groups = components.groupBy(group).agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"),
        F.ceil(F.sum("weight") / most).alias("all_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / most).alias("outside_blocks")).where("parts > 1").drop("parts")
    placed = rows.join(groups, group)

    def dealt(table: DataFrame, outside: bool) -> DataFrame:
        own, other = ("outside_blocks", "all_blocks") if outside else ("all_blocks", "outside_blocks")
        block = F.pmod(F.xxhash64("doc_id"), F.greatest(own, F.lit(1)))
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(other) - 1, F.lit(0))))
        met = table.withColumns({"own": block, "outside": F.lit(outside)}).withColumn("met", others)
        meeting = ("own", "met") if outside else ("met", "own")
        return met.select(*rows.columns, "outside", F.struct(group, *[F.col(c).alias(n) for c, n in zip(meeting, "xy")]).alias("meeting"))

    return dealt(placed.where("component <> largest"), True).unionByName(dealt(placed, False))


def _joining_pairs(rows: pa.Table, similar: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Pairs that join components, as few as it takes, for the rows of one meeting.

    ``similar(i, others)`` tells which of ``others`` are similar to row ``i``; all are places in the
    table. A pair is only asked for while its two components are apart.
    """
    ids, label = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy().copy()
    outside = rows.column("outside").to_numpy(zero_copy_only=False)
    everyone, found = np.flatnonzero(~outside), []
    for i in np.flatnonzero(outside):
        others = everyone[label[everyone] != label[i]]
        linked = others[similar(i, others)]
        _, first = np.unique(label[linked], return_index=True)
        for j in linked[first]:
            found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
            label[label == label[j]] = label[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _likely_pairs(rows: pa.Table) -> pa.Table:
    """Joining pairs by their registers."""
    registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    return _joining_pairs(rows, lambda i, others: (registers[others] == registers[i]).mean(axis=1) >= PERCENT / 100 - MARGIN)


def _true_pairs(rows: pa.Table) -> pa.Table:
    """Joining pairs by their full sets. An index from members to sets counts what each two share."""
    sets = [s for _, held in chunks(rows.column("text").to_pylist()) for s in shingle_sets(held, SHINGLE)]
    sizes = np.array([len(s) for s in sets])
    members, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        first, last = np.searchsorted(members, sets[i], "left"), np.searchsorted(members, sets[i], "right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[places], minlength=len(sets))[others]
        return 100 * shared >= PERCENT * (sizes[i] + sizes[others] - shared)

    return _joining_pairs(rows, similar)


def _remaining_links(buckets: DataFrame, links: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that join all components that ``links`` leave apart although they hold similar sets.

    Likely pairs first gather the components into clusters: within a bucket, a pair counts only if
    it joins two components, so their number grows with the documents and not with their pairs.
    Whatever is similar and shares a bucket is then in one cluster, whose full sets are compared.
    """
    labels = materialize(connected_components(links)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id").alias("component")
    rows = buckets.join(labels, "doc_id", "left").select("bucket", "doc_id", component)
    opposed = _opposed(rows, "bucket", F.lit(1), BLOCK_ROWS).join(sketches.select("doc_id", "registers"), "doc_id")
    likely = opposed.groupBy("meeting").applyInArrow(_likely_pairs, "a long, b long")
    clusters = materialize(connected_components(links.unionByName(likely))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = clusters.join(labels, "doc_id", "left").join(sketches.select("doc_id", "n_shingles"), "doc_id").select(
        "cluster", "doc_id", component, "n_shingles")
    compared = _opposed(members, "cluster", F.col("n_shingles"), BLOCK_SHINGLES).join(texts, "doc_id")
    return materialize(compared.groupBy("meeting").applyInArrow(_true_pairs, "a long, b long"))


def _components(buckets: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Labels (node, component) that links between members of shared buckets lead to.

    First each member is compared with the smallest one of its bucket, which connects groups of
    near-copies without pairing them all. Then components that are still apart are compared, so no
    link is lost.
    """
    first = buckets.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    stars = buckets.join(first, "bucket").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    links = _links(stars.distinct(), sketches, texts)
    return connected_components(links.unionByName(_remaining_links(buckets, links, sketches, texts)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are near-copies of each other, directly or through others.

    Reads doc_id and text; other columns are ignored. Words are runs between ASCII white space,
    A-Z in lower case. Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id of its group) and kept (true for that document). A text of fewer than five
    words is compared as a whole; a null, empty or blank one is linked with nothing.
    """
    sketches = materialize(documents.select("doc_id", "text").mapInArrow(
        _sketched, "doc_id long, n_shingles long, set_key binary, registers binary"))
    filled = sketches.where("n_shingles > 0")
    # Equal sets are one class from here on, stood for by their smallest document.
    classes = materialize(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")))
    in_bands = classes.select("doc_id", "registers").mapInArrow(_banded, "doc_id long, bucket long")
    beside = Window.partitionBy("bucket").orderBy("doc_id")
    alone = F.lag("doc_id").over(beside).isNull() & F.lead("doc_id").over(beside).isNull()
    buckets = materialize(in_bands.withColumn("alone", alone).where("not alone").select("bucket", "doc_id"))
    texts = materialize(documents.select("doc_id", "text").join(buckets.select("doc_id").distinct(), "doc_id"))
    representatives = classes.select("set_key", "doc_id").join(
        _components(buckets, classes, texts).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(representatives, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without all but the first of each group."""
    repeated = near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns)
