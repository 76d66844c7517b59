"""Mix sources to target shares of tokens by entropy balancing.

Each document gets a rate, the expected number of copies. Of all rates that meet the token
target of every source, entropy balancing takes those closest to "every document once"
(smallest relative entropy). They have the form ``min(MAX_COPIES, exp(tilt * size))`` with one
tilt per source, the root of a monotone equation, which Newton steps find. Rates depend on
source and size alone, so each step reads a table of sizes and never the documents. The rates
are then rounded to whole copies, and what rounding leaves of a source's target is settled with
documents that fit into the gap, the longest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.session import materialize

MAX_COPIES = 3
NEWTON_STEPS = 100
#: Relative error of a source's tokens at which the steps end.
TOLERANCE = 1e-6
#: Documents ranked by one task when equal sizes share out their copies.
RANKED_TOGETHER = 20_000

_TOKENS = r"[\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.greatest(F.size(F.array_remove(F.split(text, _TOKENS), "")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A join key that also matches documents without a source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add the token target of every source to a table of source and source_size.

    Sources in code point order, null last, weigh ``weights`` in turn and share all tokens. No
    target exceeds ``MAX_COPIES`` times its source; what is cut off goes to the others by
    weight. Sources are few beside documents, so one task ranks them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = (sources.withColumn("rank", rank)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("rank") - 1) % len(weights) + 1))
               .withColumn("cap", F.col("source_size") * F.lit(float(MAX_COPIES))))
    # Sources with the least room per weight reach their cap first. The first one that stays
    # below its cap, once those before it are full, sets the level for itself and the rest.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    full = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = (weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
              .withColumn("place", F.row_number().over(by_room)))
    first_open = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level")))
    return (levels.withColumn("level", first_open.over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
            .select(*sources.columns, "target"))


def _tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt of every source, by Newton steps on the logarithm of its expected tokens.

    Each step sums over all sizes in parallel. A step that leaves the bracket around the root
    is replaced by the middle of the bracket, so the steps converge for every target between
    nothing and ``MAX_COPIES`` times the source.
    """
    spread = sizes.groupBy("key").agg(F.min("size").alias("shortest"))
    at_cap = F.log(F.lit(float(MAX_COPIES))) / F.col("shortest")
    state = materialize(
        targets.join(spread, "key").where(F.col("target") > 0)
        .select("key", "target", F.lit(0.0).alias("tilt"), F.lit(False).alias("done"),
                (-(F.abs(F.log(F.col("source_size") / F.col("target"))) + 1) / F.col("shortest")).alias("low"),
                at_cap.alias("high")))
    for _ in range(NEWTON_STEPS):
        rate = F.exp(F.col("tilt") * F.col("size"))
        tokens = F.col("documents") * F.col("size")
        sums = (sizes.join(state, "key").groupBy("key", "target", "tilt", "low", "high").agg(
            F.sum(tokens * F.least(rate, F.lit(float(MAX_COPIES)))).alias("expected"),
            F.sum(F.when(rate < MAX_COPIES, tokens * F.col("size") * rate).otherwise(0.0)).alias("slope")))
        gap = F.log(F.col("expected") / F.col("target"))
        moved = (sums.withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(gap < 0, F.col("high")).otherwise(F.col("tilt")))
                 .withColumn("newton", F.col("tilt") - gap * F.try_divide("expected", "slope")))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        done = F.abs(gap) < TOLERANCE
        state = materialize(moved.select(
            "key", "target", "low", "high", done.alias("done"),
            F.when(done, F.col("tilt")).when(inside, F.col("newton")).otherwise(middle).alias("tilt")))
        if state.where(~F.col("done")).isEmpty():
            return state.select("key", "tilt")
    raise RuntimeError(f"a source is still off its target after {NEWTON_STEPS} steps")


def mixture(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Whole copies of every document that bring each source to its token target.

    Reads doc_id, text and source; other columns are ignored. Returns one row per document:
    doc_id, size, source_size, target, rate, copies (0 to ``MAX_COPIES``). Documents without
    words get no copies; a null source is a source of its own. No randomness is involved.
    """
    sized = materialize(documents.select("doc_id", "source", text_size(F.col("text")).alias("size"))
                        .withColumn("key", _source_key(F.col("source"))))
    sizes = materialize(sized.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("documents")))
    sources = sizes.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialize(source_targets(sources, weights))
    worded = sizes.where(F.col("size") > 0)
    rate = F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size")))
    rated = worded.join(_tilts(worded, targets), "key").withColumn("rate", rate)
    copies = _dealt_copies(sized.where(F.col("size") > 0), _settled(_whole_copies(rated), targets))
    wordless = (sized.where(F.col("size") == 0)
                .select("doc_id", "key", "size", F.lit(0.0).alias("rate"), F.lit(0).cast("long").alias("copies")))
    return (copies.unionByName(wordless).join(targets, "key")
            .select("doc_id", "size", "source_size", "target", "rate", "copies"))


def _whole_copies(rated: DataFrame) -> DataFrame:
    """Round the copies of each source and size by a running total in order of size."""
    expected = F.col("documents") * F.col("rate")
    upto = F.sum(expected).over(Window.partitionBy("key").orderBy("size")) + 0.5
    return rated.withColumn("upto", F.floor(upto)).withColumn("copies", F.col("upto") - F.lag("upto", 1, 0).over(
        Window.partitionBy("key").orderBy("size"))).select("key", "size", "documents", "rate", F.least(
            "copies", F.col("documents") * MAX_COPIES).alias("copies"))


def _settled(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add or take away copies so that each source comes as near to its target as sizes allow.

    A source is walked through once, from long documents to short ones, as a list of its
    different sizes; that list is no longer than the longest document.
    """
    change = "array<struct<size:bigint,change:bigint>>"

    def settle(state: Column, item: Column) -> Column:
        room = F.when(state["gap"] > 0, item["documents"] * MAX_COPIES - item["copies"]).otherwise(item["copies"])
        moved = F.least(room, F.floor(F.abs(state["gap"]) / item["size"])) * F.signum(state["gap"]).cast("long")
        return F.struct(
            (state["gap"] - moved * item["size"]).alias("gap"),
            F.when(moved != 0, F.concat(state["changes"], F.array(F.struct(item["size"].alias("size"),
                                                                          moved.alias("change")))))
            .otherwise(state["changes"]).alias("changes"))

    sizes = F.sort_array(F.collect_list(F.struct("size", "copies", "documents")), asc=False)
    per_source = (classes.groupBy("key").agg(sizes.alias("sizes"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
                  .join(targets, "key"))
    start = F.struct((F.col("target") - F.col("taken")).alias("gap"), F.array().cast(change).alias("changes"))
    changes = (per_source.select("key", F.explode(F.aggregate("sizes", start, settle, lambda s: s["changes"])).alias("c"))
               .select("key", "c.size", "c.change"))
    return classes.join(changes, ["key", "size"], "left").select(
        "key", "size", "documents", "rate", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def _dealt_copies(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """Deal the copies of each source and size evenly to its documents, in a fixed order.

    Many documents may share a source and size (copies of one text, say), so they are ranked in
    groups of bounded size, each starting where the group before it ends.
    """
    group = ["key", "size", "group"]
    placed = sized.select("doc_id", "key", "size").join(classes, ["key", "size"]).withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / RANKED_TOGETHER)))
    earlier = Window.partitionBy("key", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*group).agg(F.count(F.lit(1)).alias("members"))
               .select(*group, F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("offset")))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy(*group).orderBy("doc_id"))

    def upto(rank: Column) -> Column:
        return F.floor(rank * F.col("copies") / F.col("documents"))

    return (placed.join(offsets, group).withColumn("rank", rank)
            .select("doc_id", "key", "size", "rate", (upto(F.col("rank")) - upto(F.col("rank") - 1)).alias("copies")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, each repeated as often as the mixture takes it."""
    copies = mixture(documents).where(F.col("copies") > 0).select("doc_id", "copies")
    return (documents.join(copies.withColumnRenamed("copies", "__copies"), "doc_id")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
            .select(*documents.columns))
