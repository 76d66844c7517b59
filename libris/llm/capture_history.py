"""Merge the capture indexes of many archives into one global history.

Each archive's index is a run, sorted by URL key, time and page. The keys are cut into ranges,
and each range is merged from its part of all runs by a loser tree, which finds the next record
with one comparison per level. Ranges follow each other, so the result is in order as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

ORDER = ["url_key", "captured_at", "page_id"]


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge runs of (key, value) sorted by key; equal keys come in order of their runs.

    The leaves are the heads of the runs. Every inner node remembers the run that lost there, so
    after a run advances, only the matches on its path to the root are played again.
    """
    count = len(runs)
    heads = [0] * count

    def beats(a: int, b: int) -> bool:
        if heads[b] >= len(runs[b]):
            return heads[a] < len(runs[a]) or a < b
        return heads[a] < len(runs[a]) and (runs[a][heads[a]][0], a) < (runs[b][heads[b]][0], b)

    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][heads[best]]
        heads[best] += 1
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merged_history(captures: DataFrame) -> DataFrame:
    """All captures in global order, with ``place`` ascending from the first to the last.

    Reads rows with an archive and the columns of ``ORDER``. Ranges include time and page in
    their bounds, so the captures of one very popular URL spread over several tasks. A task
    holds the index rows of its range, never any page.
    """
    columns = captures.columns
    keys, run = [columns.index(name) for name in ORDER], columns.index("archive")
    kinds = captures.select(*columns).schema

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[run], []).append((tuple(row[k] for k in keys), row))
            schema = batch.schema
        if not runs:
            return
        rows = [row for _, row in merge_runs([runs[name] for name in sorted(runs)])]
        first = TaskContext.get().partitionId() << 33
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, f.type) for c, f in zip(zip(*rows), schema)), pa.array(range(first, first + len(rows)))],
            names=[*schema.names, "place"])

    # Runs come sorted out of the shuffle: by archive first, and in order within it.
    ranged = captures.repartitionByRange(*ORDER).sortWithinPartitions("archive", *ORDER)
    described = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kinds)
    return ranged.mapInArrow(merged, f"{described}, place long")
