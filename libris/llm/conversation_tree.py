"""The tree of all beginnings that conversations share, with totals over every subtree.

A node is a distinct sequence of first turns; its parent lacks the last of them. Subtree totals come
from a centroid decomposition of the parent edges, so the number of steps grows with the logarithm
of the data and not with the length of a conversation. In each piece of the forest, the nodes that
hold at least half of the piece's weight form one path down from its top. The lowest of them is the
centroid. What lies below it, itself included, is summed up and added along that path. Then the
piece is cut above and below the centroid, which leaves pieces of at most half the weight.

Pieces above ``PIECE_ROWS`` are cut by Spark, all at once in each round. The smaller ones are
finished inside tasks, many together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.session import materialize

#: Turns below the top of a piece that one task may hold.
PIECE_ROWS = 10_000
#: Range of conversation ids whose text is joined before it is hashed.
ID_BLOCK = 1000


def _hash(salt: int, *parts: str) -> Column:
    return F.xxhash64(F.lit(salt), *parts)


def _paths(conversations: DataFrame) -> DataFrame:
    """One thin row per turn: the node that it leads to, the node's parent and the first node.

    A node is named by 128 bits that combine the hashes of all turns up to it with their places.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    thin = turns.select("conv_id", "turn", "role", F.length("text").cast("long").alias("chars"),
                        _hash(1, "role", "text").alias("x"), _hash(2, "role", "text").alias("y"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "x", "y")
    placed = thin.withColumn("depth", F.row_number().over(order).cast("long"))
    hashed = placed.withColumns({"x": _hash(1, "depth", "x", "y"), "y": _hash(2, "depth", "x", "y")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.struct(F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"))
    return hashed.withColumns({
        "node": node, "piece": F.struct(F.first("x").over(so_far).alias("x"), F.first("y").over(so_far).alias("y")),
        "rest": F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("depth"),
    }).select("conv_id", "depth", "node", "piece", "chars", "rest",
              F.struct(F.col("node.x").bitwiseXOR(F.col("x")).alias("x"),
                       F.col("node.y").bitwiseXOR(F.col("y")).alias("y")).alias("parent"))


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node once, named by its smallest member and its depth, with its own values."""
    nodes = materialize(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("piece").alias("piece"), F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars"),
        F.sum(F.col("rest") + 1).alias("weight")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return materialize(nodes.join(children, "node", "left").join(above, "parent", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("chars")}))


def _cut_large_pieces(nodes: DataFrame, paths: DataFrame, piece_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut pieces until each has at most ``piece_rows``; returns what is left and the centroids.

    ``leaves_below`` and ``saved_below`` hold what was added to a node from pieces cut off below it.
    """
    ancestors = paths.select("conv_id", F.col("depth").alias("below_depth"), F.col("node").alias("branch"),
                             F.col("parent").alias("branch_parent"))
    open_nodes = nodes.select("conv_id", "depth", "parent_conv_id", "node", "piece", "weight", "leaves", "saved",
                              F.lit(0).cast("long").alias("leaves_below"), F.lit(0).cast("long").alias("saved_below"))
    columns, small, finished = open_nodes.columns, [], []
    while True:
        weights = materialize(open_nodes.groupBy("piece").agg(F.max("weight").alias("whole")).where(
            F.col("whole") > piece_rows))
        small.append(open_nodes.join(weights, "piece", "left_anti").select(columns))
        if weights.isEmpty():
            break
        held = open_nodes.join(weights, "piece").withColumn("on_path", 2 * F.col("weight") >= F.col("whole"))
        centroids = held.where("on_path").groupBy("piece").agg(
            F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centroid"))
        located = held.join(centroids, "piece").withColumn("below_depth", F.col("centroid.depth") + 1).join(
            ancestors, ["conv_id", "below_depth"], "left")
        is_centroid = F.col("node") == F.col("centroid.node")
        below = F.coalesce((F.col("depth") > F.col("centroid.depth")) & (F.col("branch_parent") == F.col("centroid.node")),
                           F.lit(False))
        located = materialize(located.withColumns({"is_centroid": is_centroid, "below": below}))
        sums = located.where("below or is_centroid").groupBy("piece").agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        added = F.col("on_path").cast("long")
        cut = materialize(located.join(sums, "piece").withColumns({
            "leaves_below": F.col("leaves_below") + added * F.col("more_leaves"),
            "saved_below": F.col("saved_below") + added * F.col("more_saved"),
            "weight": F.col("weight") - F.when(F.col("on_path") & ~F.col("is_centroid"), F.col("centroid.weight")).otherwise(0),
            "piece": F.when(F.col("below"), F.col("branch")).otherwise(F.col("piece"))}))
        finished.append(cut.where("is_centroid").select("conv_id", "depth", F.col("leaves_below").alias("n_leaves"),
                                                        F.col("saved_below").alias("saved_tokens")))
        open_nodes = cut.where("not is_centroid").select(columns)
    left = small[0]
    for more in small[1:]:
        left = left.unionByName(more)
    return left, finished


def _tops(parent: np.ndarray) -> np.ndarray:
    """The highest ancestor of every node; ``parent`` is -1 at the top of a piece."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    while True:
        higher = top[top]
        if (higher == top).all():
            return top
        top = higher


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per node) over all subtrees, by centroid decomposition.

    ``weight`` must be positive and at every node exceed the sum of its children's.
    """
    totals, nodes = np.zeros_like(values), np.arange(len(parent))
    parent, weight = parent.copy(), weight.copy()
    while len(nodes):
        top = _tops(parent)
        path = nodes[2 * weight[nodes] >= weight[top[nodes]]]
        centroid = np.full(len(parent), -1)
        centroid[top[path[np.argsort(depth[path], kind="stable")]]] = path[np.argsort(depth[path], kind="stable")]
        centroid = centroid[top]
        found = np.unique(centroid[nodes])
        parent[found] = -1
        inside = nodes[_tops(parent)[nodes] == centroid[nodes]]
        sums = np.zeros_like(values)
        np.add.at(sums, centroid[inside], values[inside])
        totals[path] += sums[centroid[path]]
        higher = path[path != centroid[path]]
        weight[higher] -= weight[centroid[higher]]
        removed = np.zeros(len(parent), bool)
        removed[found] = True
        parent[removed[parent] & (parent >= 0)] = -1
        nodes = nodes[~removed[nodes]]
    return totals


def _finish_pieces(rows: pa.Table) -> pa.Table:
    """Totals of all nodes of some whole pieces."""
    conv_id, depth, parent_conv_id, x, y, weight = (
        rows.column(c).fill_null(-1).to_numpy() for c in ("conv_id", "depth", "parent_conv_id", "x", "y", "weight"))
    place = {key: i for i, key in enumerate(zip(conv_id.tolist(), depth.tolist()))}
    parent = np.array([place.get(key, -1) for key in zip(parent_conv_id.tolist(), (depth - 1).tolist())], np.int64)
    parent[(x[parent] != x) | (y[parent] != y)] = -1  # the parent belongs to another piece
    values = np.stack([rows.column(c).to_numpy() for c in ("leaves", "saved")], axis=1)
    totals = subtree_totals(parent, depth, weight, values)
    return pa.table({"conv_id": conv_id, "depth": depth,
                     "n_leaves": totals[:, 0] + rows.column("leaves_below").to_numpy(),
                     "saved_tokens": totals[:, 1] + rows.column("saved_below").to_numpy()})


def _totals(nodes: DataFrame, paths: DataFrame, piece_rows: int) -> DataFrame:
    left, finished = _cut_large_pieces(nodes, paths, piece_rows)
    groups = -(-nodes.count() // piece_rows) or 1
    totals = (left.select("*", "piece.x", "piece.y").drop("piece", "node")
              .groupBy(F.pmod(F.xxhash64("x", "y"), F.lit(groups)))
              .applyInArrow(_finish_pieces, "conv_id long, depth long, n_leaves long, saved_tokens long"))
    for centroids in finished:
        totals = totals.unionByName(centroids)
    return totals


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of the ids (``conv_id``) that end there, ascending and comma-joined.

    Ids are joined in blocks first, so even a node where very many end is a few rows, read in order
    and hashed one by one.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.select("node.x", "node.y", "block", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "block")
    return ordered.mapInArrow(digests, "x long, y long, ends_sha256 string").select(
        F.struct("x", "y").alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())],
                                      names=["x", "y", "ends_sha256"])


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """All distinct beginnings of conversations, with what their subtrees hold.

    Reads conv_id, turn, role and text. Turns go by number, null first; those with equal numbers
    by role and then in a fixed order of their texts. A null role or text is empty, and rows
    without a conv_id are left out. ``ids`` may name further conversations (``conv_id``) that have
    no turns. Without any conversation there are no rows.

    Returns one row per node, the empty beginning included: conv_id (its smallest member), depth
    (turns), parent_conv_id, n_convs (members), n_children, n_leaves (nodes without children in
    its subtree), saved_tokens (characters that the subtree stores once instead of once per
    member) and ends_sha256 (digest of the ids of the conversations that end at this node).
    """
    paths = materialize(_paths(conversations))
    nodes = _nodes(paths)
    inner = (nodes.join(_totals(nodes, paths, piece_rows), ["conv_id", "depth"])
             .join(_end_digests(paths.where("rest = 0").select("node", "conv_id")), "node", "left"))
    everyone = paths.where("depth = 1").select("conv_id", F.lit(False).alias("empty"))
    if ids is not None:
        silent = ids.where("conv_id is not null").select("conv_id").distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.unionByName(silent.withColumn("empty", F.lit(True)))
    first = inner.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                         F.sum("saved_tokens").alias("saved_tokens"))
    nothing_said = _end_digests(everyone.where("empty").select(
        F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")).alias("node"), "conv_id"))
    top = (everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
           .join(first, how="cross").join(nothing_said, how="left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "ends_sha256"))
    smallest = F.broadcast(top.select(F.col("conv_id").alias("smallest")))  # one row
    below = inner.join(smallest, how="cross").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.col("smallest")).otherwise(F.col("parent_conv_id")))
    return below.select(top.columns).unionByName(top).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
