"""Find benchmark passages inside training documents by winnowing.

A text is cut into lower-case words. Every run of ``GRAM`` words is hashed, and of every
``WINDOW`` neighbouring hashes the smallest is kept as a fingerprint. ``SPAN = GRAM + WINDOW - 1``
words hold exactly ``WINDOW`` runs, so two texts that share ``SPAN`` words also share a
fingerprint inside them. Documents are joined with the benchmark on fingerprints only, and
each hit is then extended to the whole span and compared word by word, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from libris.llm.columns import bind, broadcast_if_small, positions

GRAM = 8
WINDOW = 6
SPAN = GRAM + WINDOW - 1

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything but digits, lower-case ASCII letters and characters beyond ASCII separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The low bits of a hash make room for the place of its run, modulo 8.
_PLACE = 7


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    lowered = F.translate(text, _UPPER, _UPPER.lower())
    return F.coalesce(F.array_remove(F.split(lowered, _SEPARATORS), ""), F.array().cast("array<string>"))


def _key(value: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE).cast("long"))


def _run_hashes(tokens: Column) -> Column:
    """One hash per run of ``GRAM`` words, its low bits replaced by the run's place."""
    return bind(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(
            positions(1, F.size(hashes) - GRAM + 1),
            lambda i: _key(F.xxhash64(F.slice(hashes, i, GRAM))) + i.bitwiseAND(F.lit(_PLACE)),
        ),
    )


def fingerprints(tokens: Column, every_word: bool = False) -> Column:
    """``array<struct<place, key>>``: the smallest run hash of each window, each place once.

    With ``every_word`` the hashes of the single words are added. They are the anchors of
    benchmark items that are shorter than ``SPAN`` words.
    """
    chosen = bind(
        _run_hashes(tokens),
        lambda runs: F.transform(
            F.array_distinct(F.transform(
                positions(1, F.size(runs) - WINDOW + 1),
                lambda j: j + F.pmod(
                    F.array_min(F.slice(runs, j, WINDOW)).bitwiseAND(F.lit(_PLACE).cast("long")).cast("int") - j,
                    F.lit(_PLACE + 1)),
            )),
            lambda place: F.struct(place.alias("place"), _key(F.get(runs, place - 1)).alias("key")),
        ),
    )
    if not every_word:
        return chosen
    single = F.transform(tokens, lambda w, i: F.struct((i + 1).alias("place"), _key(F.xxhash64(w)).alias("key")))
    return F.concat(chosen, single)


def benchmark_spans(benchmark: DataFrame) -> DataFrame:
    """The distinct spans of the benchmark: their words and the items that hold them.

    Every ``SPAN`` consecutive words of an item are a span; a shorter item is one span as a
    whole, and an item without words has none.
    """
    tokens = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    starts = positions(1, F.greatest(F.size("tokens") - SPAN + 1, F.lit(1)))
    spans = tokens.select("item_id", "tokens", F.explode(starts).alias("start"))
    return (spans.select("item_id", F.slice("tokens", F.col("start"), SPAN).alias("span"))
            .groupBy("span").agg(F.collect_set("item_id").alias("items")))


def _anchored(spans: DataFrame) -> DataFrame:
    """One row per fingerprint key with all spans that it stands for.

    A span of full length is found by its smallest run hash, wherever that occurs in it (equal
    runs may repeat); a shorter one by its longest word.
    """
    runs = spans.withColumn("runs", F.transform(_run_hashes(F.col("span")), _key))
    least = F.array_min("runs")
    whole = F.filter(F.transform("runs", lambda key, i: F.struct(i.alias("offset"), key.alias("key"))),
                     lambda run: run["key"] == least)
    longest = F.array_max(F.transform("span", lambda w, i: F.struct(F.length(w), i.alias("offset"), w.alias("word"))))
    short = F.array(F.struct(longest["offset"].alias("offset"), _key(F.xxhash64(longest["word"])).alias("key")))
    anchors = F.when(F.size("span") == SPAN, whole).otherwise(short)
    return (runs.select("span", "items", F.explode(anchors).alias("anchor"))
            .groupBy(F.col("anchor.key").alias("key"))
            .agg(F.collect_list(F.struct(F.col("anchor.offset").alias("offset"), "span", "items")).alias("spans")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds a benchmark span: its hit words and the items.

    Columns: doc_id, n_hit (words inside any occurrence of a span), items (sorted item ids).
    """
    spans = benchmark_spans(benchmark)
    has_short = not spans.where(F.size("span") < SPAN).isEmpty()
    lookup = broadcast_if_small(_anchored(spans))
    tokens = documents.select("doc_id", words(F.col("text")).alias("tokens"))
    marked = tokens.select("doc_id", "tokens", F.explode(fingerprints(F.col("tokens"), has_short)).alias("print"))
    # Each fingerprint takes along just the words that a span around it can cover.
    place = F.col("print.place")
    first = F.greatest(place - SPAN + 1, F.lit(1))
    found = marked.select("doc_id", place.alias("place"), F.col("print.key").alias("key"),
                          (place - first + 1).alias("at"),
                          F.slice("tokens", first, place - first + SPAN).alias("around"))

    def occurs(candidate: Column) -> Column:
        start = F.col("at") - candidate["offset"]
        return (start >= 1) & (F.slice("around", F.greatest(start, F.lit(1)), F.size(candidate["span"]))
                               == candidate["span"])

    matched = found.join(lookup, "key").select("doc_id", "place", F.filter("spans", occurs).alias("spans"))
    spans_of = F.transform("spans", lambda s: F.struct(
        (F.col("place") - s["offset"]).alias("start"),
        (F.col("place") - s["offset"] + F.size(s["span"])).alias("end")))
    per_document = (matched.where(F.size("spans") > 0)
                    .select("doc_id", spans_of.alias("hits"), F.col("spans.items").alias("items"))
                    .groupBy("doc_id")
                    .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
                         F.sort_array(F.array_distinct(F.flatten(F.flatten(F.collect_set("items"))))).alias("items")))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda so_far, hit: F.struct(
            (so_far["words"] + F.greatest(hit["end"] - F.greatest(hit["start"], so_far["end"]), F.lit(0)))
            .alias("words"),
            F.greatest(hit["end"], so_far["end"]).alias("end")),
        lambda so_far: so_far["words"])
    return per_document.select("doc_id", covered.alias("n_hit"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """Judge every document: contaminated when spans cover at least one word in ``one_in``.

    Reads doc_id and text of ``documents`` and item_id and text of ``benchmark``; other columns
    are ignored. Returns one row per document: doc_id, n_words, n_hit, items, contaminated. A
    null, empty or wordless text has no words and is clean; an empty benchmark leaves every
    document clean. An item without an id counts for hit words but is not listed.
    """
    lengths = documents.select("doc_id", F.size(F.array_remove(
        F.split(F.col("text"), _SEPARATORS.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")), "")).alias("n_words"))
    judged = lengths.join(benchmark_hits(documents, benchmark), "doc_id", "left")
    n_words, n_hit = F.greatest(F.coalesce("n_words", F.lit(0)), F.lit(0)).cast("long"), F.coalesce("n_hit", F.lit(0))
    return judged.select(
        "doc_id", n_words.alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= n_words)).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    found = contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
