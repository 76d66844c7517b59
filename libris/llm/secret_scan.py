"""Find credentials in texts: known formats, and strings that look random.

Known formats are regular expressions. Other candidates are long runs that mix letters and
digits; a window slides over each, and the Shannon entropy of the window is kept up to date by
the counts of the one character that enters and the one that leaves. A candidate whose most
random window reaches the limit of its character class is reported, unless the allow-list
explains it or a known format already covers it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.llm.columns import positions

#: Known formats in order of report: a pattern, and what a match must satisfy to count.
FORMATS: dict[str, tuple[str, str]] = {
    "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+)""",
               r"""^(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,})$"""),
    "access": (r"AKIA[A-Z0-9]{12,}", r"^AKIA[A-Z0-9]{12,}$"),
    "hex": (r"[0-9a-f]{32,}", r"^[0-9a-f]{32,}$"),
}
ENTROPY = "entropy"

#: Characters in the sliding window, and so the shortest string judged by its entropy.
WINDOW = 20
_RUN = "A-Za-z0-9+/_-"
#: Whole runs of the candidate alphabet that hold a digit; the look-behind keeps the search linear.
CANDIDATE = rf"(?<![{_RUN}])(?=[A-Za-z+/_-]*+[0-9])[{_RUN}]{{{WINDOW},}}"

#: Bits per character that a window must reach, by character class (the first class that fits).
CLASS_LIMITS: list[tuple[str, str, float]] = [
    ("hexadecimal", r"^[0-9a-fA-F]+$", 3.0),
    ("one case", r"^([a-z0-9+/_-]+|[A-Z0-9+/_-]+)$", 3.6),
    ("mixed case", r".", 3.8),
]
#: Strings that are random or long for a harmless reason.
ALLOWED = [
    r"^[0-9_+/-]+$",                                                      # numbers, dates, telephone numbers
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",              # UUIDs
    r"(?i)(example|sample|dummy|placeholder|changeme|x{6,})",             # placeholders
    r"^/?[A-Za-z0-9_-]{1,16}(/[A-Za-z0-9_-]{1,16}){2,}/?$",               # paths
    r"^[A-Za-z]{1,19}([_/+-][A-Za-z]{1,19})*[_/+-]?[0-9]{1,4}$",          # numbered identifiers
]


def _matches(text: Column, pattern: str) -> Column:
    """The matches in order, each with the characters between it and the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    return F.when(text.rlike(pattern), F.arrays_zip(found.alias("value"), gaps.alias("gap")))


def _located(texts: DataFrame) -> DataFrame:
    """All matches with their kind, rank, start and end in code points, end exclusive."""
    patterns = {kind: pattern for kind, (pattern, _) in FORMATS.items()} | {ENTROPY: CANDIDATE}
    per_kind = [F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                         _matches(F.col("text"), pattern).alias("found"))
                for rank, (kind, pattern) in enumerate(patterns.items())]
    rows = (texts.select("doc_id", F.explode(F.array(*per_kind)).alias("of"))
            .where(F.col("of.found").isNotNull())
            .select("doc_id", "of.rank", "of.kind", F.posexplode("of.found").alias("place", "match"))
            # the text after the last match comes back as a gap without a value
            .select("doc_id", "rank", "kind", "place", "match.gap", F.col("match.value").alias("value"))
            .where(F.col("value").isNotNull()))
    before = Window.partitionBy("doc_id", "rank").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    return (rows.withColumn("end", end.cast("long"))
            .withColumn("start", F.col("end") - F.length("value")))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    With ``c`` the count of a character in the window, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``; only that sum is updated as the window moves.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])

    def slide(chars: Column) -> Column:
        def count(kept: Column, char: Column) -> Column:
            return F.size(kept) - F.size(F.array_remove(kept, char))

        def change(kept: Column, char: Column) -> Column:
            n = count(kept, char)
            return F.get(weight, n + 1) - F.get(weight, n)

        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + F.get(weight, count(first, c)))

        def step(state: Column, i: Column) -> Column:
            kept = F.slice(chars, i - window + 1, window - 1)
            moved = (state["sum"] + change(kept, F.get(chars, i - 1)) - change(kept, F.get(chars, i - window - 1)))
            return F.struct(moved.alias("sum"), F.least(state["least"], moved).alias("least"))

        return F.aggregate(positions(window + 1, F.size(chars)),
                           F.struct(total.alias("sum"), total.alias("least")), step,
                           lambda state: F.lit(math.log2(window)) - state["least"] / window)

    return F.transform(F.array(F.split(value, "")), slide)[0]


def _reported(rows: DataFrame) -> DataFrame:
    value = F.col("value")
    known = F.lit(False)
    for kind, (_, rule) in FORMATS.items():
        known = known | ((F.col("kind") == kind) & value.rlike(rule))
    limit = F.coalesce(*[F.when(value.rlike(pattern), F.lit(bits)) for _, pattern, bits in CLASS_LIMITS])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    random = F.when(~allowed, peak_entropy(value) >= limit).otherwise(F.lit(False))
    return rows.where(F.when(F.col("kind") == ENTROPY, random).otherwise(known))


def secret_spans(documents: DataFrame) -> DataFrame:
    """Every reported span: doc_id, rank (order of kinds), kind, start, end, value.

    Reads doc_id and text; other columns are ignored. Null and empty texts have no spans. Spans
    count code points from 0, ends exclusive. Matches of one kind never overlap; those of
    different known formats may. An entropy span that overlaps a known one is left out.
    """
    spans = _reported(_located(documents.select("doc_id", "text")))
    order = Window.partitionBy("doc_id").orderBy("start", "rank")
    is_known = F.col("kind") != ENTROPY
    earlier = F.max(F.when(is_known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(is_known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    covered = (F.coalesce(earlier, F.lit(0)) > F.col("start")) | (F.coalesce(later, F.col("end")) < F.col("end"))
    return (spans.withColumn("covered", covered & ~is_known).where(~F.col("covered"))
            .select("doc_id", "rank", "kind", "start", "end", "value"))
