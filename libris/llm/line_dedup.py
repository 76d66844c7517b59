"""Find and remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Two lines are similar when they share at least ``PERCENT`` of
their united words. Words are ordered from rare to frequent; similar lines then must share one
of their first few words (the prefix), so only lines that do are paired, and only if their
lengths and the places of that word still allow enough common words. A 64-bit signature then
bounds how many words two lines can share, which rules out nearly all chance pairs. Lines that
are left are compared word for word. No similar pair is missed, and none is ever listed: tasks
return the number of links of every line, so what is shuffled grows with the lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from libris.llm.columns import broadcast_if_small
from libris.llm.text_hashing import chunks, mix, run_hashes, word_hashes, word_sets
from libris.session import materialize

PERCENT = 85

#: Frequent words that each task reports, and that are ranked in all. Any order of words gives
#: the same result; ranking the frequent ones keeps them out of prefixes.
REPORTED_WORDS = 1 << 17
RANKED_WORDS = 1 << 20

#: What identifies a meeting: a prefix word, and the two blocks of its lines that are compared.
MEETING = ("word", "x", "y")
#: Words in a block of lines, and what a line counts besides its words.
BLOCK_WEIGHT, LINE_WEIGHT = 1 << 18, 100
#: Words, or pairs of lines, that a task compares in one step.
COMPARED_AT_ONCE = 1 << 19


def _frequent_words(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, sorted, and their rank (0 is the least frequent)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(np.concatenate([words, *[w for w, _ in waiting]]), return_inverse=True)
            return found, np.bincount(place, np.concatenate([counts, *[n for _, n in waiting]]), len(found)).astype(np.int64)

        for batch in batches:
            for _, part in chunks(batch.column("text").to_pylist()):
                waiting.append(np.unique(run_hashes(word_hashes(part)[0], 1), return_counts=True))
                size += len(waiting[-1][0])
                if size > 8 * REPORTED_WORDS:
                    (words, counts), waiting, size = merged(), [], 0
                if len(words) > 16 * REPORTED_WORDS:
                    top = np.sort(np.argpartition(counts, -8 * REPORTED_WORDS)[-8 * REPORTED_WORDS:])
                    words, counts = words[top], counts[top]
        words, counts = merged()
        top = np.argsort(-counts, kind="stable")[:REPORTED_WORDS]
        yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(counts[top])],
                                         names=["word", "uses"])

    ranked = (documents.select("text").mapInArrow(counted, "word long, uses long").groupBy("word")
              .agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(RANKED_WORDS).select("word").toArrow())
    words = ranked.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], (len(words) - 1 - order).astype(np.int64)


def _rarity(words: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Rank of each word among the frequent ones, -1 for any other."""
    if not len(frequent):
        return np.full(len(words), -1)
    order = np.argsort(words)  # a sorted search reads the table once, from front to back
    ordered, found = words[order], np.empty(len(words), np.int64)
    place = np.minimum(np.searchsorted(frequent, ordered), len(frequent) - 1)
    found[order] = np.where(frequent[place] == ordered, rank[place], -1)
    return found


def _line_table(documents: DataFrame) -> DataFrame:
    """All lines with a word: doc_id, line_no, words, line_key (equal for equal sets), signature, prefix.

    Each word flips one of the 64 bits of the signature.
    """
    frequent, rank = _frequent_words(documents)
    table = documents.sparkSession.sparkContext.broadcast((frequent, rank))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, part in chunks(batch.column("text").to_pylist()):
                split = [text.split(b"\n") for text in part]
                counts = np.array([len(found) for found in split])
                line_no = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                words, bounds = word_sets([line for found in split for line in found])
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                # Words from rare to frequent within each line; unranked ones come first, by hash.
                owner, rarity = np.repeat(np.arange(len(sizes)), sizes), _rarity(words, *table.value)
                prefix = sizes - (sizes * PERCENT + 99) // 100 + 1  # all but the fewest words that must be shared
                taken = np.arange(len(words)) - bounds[owner] < prefix[owner]
                by_rarity = words[np.argsort(owner * (2 * RANKED_WORDS) + rarity, kind="stable")][taken]
                flips = np.uint64(1) << (words >> np.uint64(58))
                signature = np.bitwise_xor.reduceat(flips, bounds[filled]) if len(filled) else flips
                keys = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                        for a, b in zip(bounds[filled].tolist(), bounds[filled + 1].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids[first:first + len(part)], counts)[filled]),
                    pa.array(line_no[filled].astype(np.int32)), pa.array(sizes[filled].astype(np.int32)),
                    pa.array(keys, pa.binary()), pa.array(signature.view(np.int64)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(prefix[filled])]).astype(np.int32),
                                             by_rarity.view(np.int64))],
                    names=["doc_id", "line_no", "words", "line_key", "signature", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(
        lines, "doc_id long, line_no int, words int, line_key binary, signature long, prefix array<long>")


def _dealt(classes: DataFrame) -> DataFrame:
    """One row for every prefix word of a line and every meeting in which the line is compared there.

    The lines of a crowded word are cut into blocks, and each two blocks meet once. In a meeting,
    a line is compared with those whose block ``own`` it came to see (``other``).
    """
    marked = classes.select("line.*", "words", "signature", F.posexplode("prefix").alias("place", "word"))
    crowded = marked.groupBy("word").agg(F.ceil(F.sum(F.col("words") + LINE_WEIGHT) / BLOCK_WEIGHT).cast("int").alias("blocks"))
    placed = marked.join(broadcast_if_small(crowded.where("blocks > 1")), "word", "left")
    last = F.coalesce("blocks", F.lit(1)) - 1
    met = placed.withColumn("own", F.pmod(F.xxhash64("doc_id", "line_no"), last + 1).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), last)))
    return met.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).drop("blocks")


def _side_by_side(rows: DataFrame) -> DataFrame:
    """The rows with those of each meeting next to each other in one partition."""
    return rows.repartition(*MEETING).sortWithinPartitions(*MEETING)


class _Meetings:
    """Rows of whole meetings, and all pairs of rows that are to be compared."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.starts = _meeting_starts(rows)
        sizes = np.diff(np.append(self.starts, rows.num_rows))
        self.number = np.repeat(np.arange(len(sizes)), sizes)
        self.first, self.partners = self.starts[self.number], sizes[self.number]

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy()

    def runs(self, cost: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of rows whose pairs fit into memory, given what a pair of each row costs."""
        total, begin = np.cumsum(self.partners * cost), 0
        while begin < len(total):
            spent = total[begin - 1] if begin else 0
            end = max(int(np.searchsorted(total, spent + COMPARED_AT_ONCE, "right")), begin + 1)
            yield begin, end
            begin = end

    def pairs(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row of the range beside every row of its meeting, and whether the two are to be compared."""
        a = np.repeat(np.arange(begin, end), self.partners[begin:end])
        b = _counted_up(self.first[begin:end], self.partners[begin:end])
        own, other = self.column("own"), self.column("other")
        return a, b, (own[a] == other[b]) & (a != b)


def _counted_up(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``counts[i]`` numbers for every ``i``."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _meeting_starts(rows: pa.Table) -> np.ndarray:
    new = np.ones(rows.num_rows, bool)
    new[1:] = np.any([np.diff(rows.column(c).to_numpy()) != 0 for c in MEETING], axis=0)
    return np.flatnonzero(new)


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows, cut between meetings instead of within them."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            cut = int(_meeting_starts(rows)[-1])
            if cut:
                yield rows.slice(0, cut)
            held = rows.slice(cut)
    if held is not None:
        yield held


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that may be similar to another one of their meeting."""
    for rows in _whole_meetings(batches):
        met = _Meetings(rows)
        met = _Meetings(rows.filter(pa.array(met.partners > 1)))
        words, place, signature = (met.column(c) for c in ("words", "place", "signature"))
        chosen = np.zeros(met.rows.num_rows, bool)
        for begin, end in met.runs(np.ones(len(chosen), np.int64)):
            a, b, compared = met.pairs(begin, end)
            a, b = a[compared], b[compared]
            total = words[a] + words[b]
            # The first word that both have in common has only the words from there on to share. Bits that
            # differ between the signatures come from words that only one of the lines has.
            by_place = np.minimum(words[a] - place[a], words[b] - place[b])
            by_signature = (total - np.bitwise_count(signature.view(np.uint64)[a] ^ signature.view(np.uint64)[b])) // 2
            chosen[a[(100 + PERCENT) * np.minimum(by_place, by_signature) >= PERCENT * total]] = True
        yield from met.rows.filter(pa.array(chosen)).select([*MEETING, "own", "other", "doc_id", "line_no", "place"]).to_batches()


class _CommonWords:
    """Counts the words that rows of the same meeting have in common, by an index from words to rows."""

    def __init__(self, met: _Meetings, words: np.ndarray, bounds: np.ndarray):
        self.met, self.bounds = met, bounds
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        keys = mix(words ^ mix(met.number.astype(np.uint64))[self.owner])
        order = np.argsort(keys)
        self.holders, ordered = self.owner[order], keys[order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        uses = np.diff(np.append(starts, len(ordered)))
        self.at, self.uses = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        self.at[order], self.uses[order] = np.repeat(starts, uses), np.repeat(uses, uses)

    def counts(self, begin: int, end: int) -> np.ndarray:
        """For the pairs of ``met.pairs(begin, end)``, in their order."""
        partners = self.met.partners[begin:end]
        offset = np.cumsum(partners) - partners - self.met.first[begin:end]
        held = slice(self.bounds[begin], self.bounds[end])
        holders = self.holders[_counted_up(self.at[held], self.uses[held])]
        return np.bincount(np.repeat(offset[self.owner[held] - begin], self.uses[held]) + holders, minlength=partners.sum())


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row the number of similar rows in its meeting, and whether one of them comes earlier.

    Lines with several prefix words in common meet at each of them and are counted at the first.
    """
    for rows in _whole_meetings(batches):
        met = _Meetings(rows)
        texts = [text.encode("utf-8", "surrogatepass") for text in rows.column("text").to_pylist()]
        words, bounds = word_sets(texts)
        before = rows.column("before").combine_chunks()
        skipped = np.append(0, np.cumsum(before.value_lengths().to_numpy()))
        shared = _CommonWords(met, words, bounds)
        sooner = _CommonWords(met, before.flatten().to_numpy().view(np.uint64), skipped)
        sizes, doc_id, line_no = np.diff(bounds), met.column("doc_id"), met.column("line_no")
        links, earlier = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), bool)
        for begin, end in met.runs(sizes):
            a, b, compared = met.pairs(begin, end)
            common = shared.counts(begin, end)
            similar = compared & (100 * common >= PERCENT * (sizes[a] + sizes[b] - common))
            if not similar.any():
                continue
            similar &= sooner.counts(begin, end) == 0
            a, b = a[similar], b[similar]
            links += np.bincount(a, minlength=len(links))
            earlier[a[(doc_id[b] < doc_id[a]) | (doc_id[b] == doc_id[a]) & (line_no[b] < line_no[a])]] = True
        yield from rows.select(["doc_id", "line_no"]).append_column("links", pa.array(links)).append_column(
            "earlier", pa.array(earlier)).filter(pa.array(links > 0)).to_batches()


def _line_id(doc_id: Column, line_no: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), line_no.alias("line_no"))


def similar_lines(documents: DataFrame) -> DataFrame:
    """Every line with a word, its class, its similar lines, and whether it stays.

    Reads doc_id and text; other columns are ignored, and a null text has no lines. Lines are
    numbered from 0 and compared by their words between white space, A-Z in lower case. Returns
    doc_id, line_no, first_doc_id and first_line_no (the first line with the same words),
    n_links (different sets of words similar to this one) and kept: false for a line that
    repeats, or is similar to, any earlier line, in order of doc_id and line_no.
    """
    lines = materialize(_line_table(documents))
    classes = materialize(lines.groupBy("line_key").agg(
        F.min(_line_id(F.col("doc_id"), F.col("line_no"))).alias("line"), F.first("words").alias("words"),
        F.first("signature").alias("signature"), F.first("prefix").alias("prefix")))
    promising = materialize(_side_by_side(_dealt(classes)).mapInArrow(
        _promising, "word long, x int, y int, own int, other int, doc_id long, line_no int, place int"))
    wanted = promising.select("doc_id", "line_no").distinct().join(
        classes.select("line.*", "prefix"), ["doc_id", "line_no"])
    texts = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    texts = materialize(texts.join(wanted, ["doc_id", "line_no"]))
    met = promising.join(texts, ["doc_id", "line_no"]).withColumn("before", F.slice("prefix", F.lit(1), F.col("place")))
    links = _side_by_side(met.drop("prefix", "place")).mapInArrow(
        _linked, "doc_id long, line_no int, links long, earlier boolean")
    counts = links.groupBy(_line_id(F.col("doc_id"), F.col("line_no")).alias("line")).agg(
        F.sum("links").alias("n_links"), F.max("earlier").alias("earlier"))
    judged = classes.select("line_key", "line").join(counts, "line", "left")
    out = lines.select("doc_id", "line_no", "line_key").join(judged, "line_key")
    first = (F.col("line.doc_id") == F.col("doc_id")) & (F.col("line.line_no") == F.col("line_no"))
    return out.select("doc_id", "line_no", F.col("line.doc_id").alias("first_doc_id"),
                      F.col("line.line_no").alias("first_line_no"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      (first & ~F.coalesce("earlier", F.lit(False))).alias("kept"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without the lines that repeat earlier ones."""
    removed = (similar_lines(documents).where("not kept").groupBy("doc_id")
               .agg(F.collect_set("line_no").alias("__removed")))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.join(removed, "doc_id", "left").withColumn("text", text).select(*documents.columns)
