"""Top-n lists that are filled with zero-valued entries when short.

A dense ranking ranks zero values too: a list with fewer than ``n``
non-zero candidates is completed by the smallest ids that are neither
excluded nor already listed. The fillers are found without a cross join:
every id of the universe gets its ascending position once, and each group
with a short list probes only the first ``2n + (its excluded count)``
positions, which are guaranteed to hold enough admissible ids. Full lists,
nearly all of them, take no part in this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.functions.ranking import top_per_group
from libris.session import checkpoint_root, materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def positions(ids: DataFrame, col: str) -> DataFrame:
    """``(col, pos)``: 1-based ascending positions of the distinct values of ``col``.

    Values are range-partitioned and sorted inside each partition; a row's
    position is its index in its partition plus the sizes of the earlier
    partitions. The ranged table is checkpointed, so partition contents
    stay fixed between the count and the lookup; only one count per
    partition reaches the driver.
    """
    checkpoint_root(ids.sparkSession)
    ranged = (ids.select(col).where(F.col(col).isNotNull()).distinct()
                 .repartitionByRange(col).sortWithinPartitions(col)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = sorted((r["_p"], r["n"]) for r in
                    ranged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p, n in counts:
        offsets += [F.lit(p), F.lit(total)]
        total += n
    offset = F.create_map(*offsets)[part] if offsets else F.lit(0)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return ranged.select(col, (local + offset + 1).alias("pos"))


def top_n_padded(groups: DataFrame, candidates: DataFrame, universe_pos: DataFrame,
                 excluded: DataFrame, group: str, item: str, value: str, n: int) -> DataFrame:
    """Top ``n`` per group by ``value`` (rounded) desc then ``item`` asc, zero-padded.

    groups       -- ``(group)``: every group that gets a list
    candidates   -- ``(group, item, value)`` rows with non-zero value, none excluded
    universe_pos -- ``(item, pos)`` from :func:`positions`
    excluded     -- ``(group, item)`` pairs that may never appear
    Returns ``(group, rank, item, value)`` with ``min(n, admissible items)`` rows per group.
    """
    best = materialize(top_per_group(candidates.select(group, item, value), group, value, item, n))
    full = best.where(F.col("rank") == n).select(group)
    short = materialize(groups.select(group).distinct().join(full, group, "left_anti"))
    ranked = best.select(group, "rank", item, value)
    if short.isEmpty():
        return ranked
    excluded = excluded.join(short, group, "left_semi")
    ex_counts = excluded.groupBy(group).agg(F.count(F.lit(1)).alias("_e"))
    probes = (short.join(ex_counts, group, "left")
                    .select(group, F.explode(F.sequence(
                        F.lit(1), F.lit(2 * n) + F.coalesce("_e", F.lit(0)).cast("int"))).alias("pos")))
    fillers = (probes.join(universe_pos.select(F.col(universe_pos.columns[0]).alias(item), "pos"), "pos")
                     .join(excluded.select(group, item), [group, item], "left_anti")
                     .select(group, item, F.lit(0.0).alias(value)))
    merged = (best.join(short, group, "left_semi").select(group, item, value).unionByName(fillers)
                  .groupBy(group, item).agg(F.max(value).alias(value)))
    padded = top_per_group(merged, group, value, item, n).select(group, "rank", item, value)
    return ranked.join(full, group, "left_semi").unionByName(padded)
