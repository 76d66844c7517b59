"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from libris.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list (a, b) with the smallest id it is connected to.

    Returns node, component. Alternates two steps until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. Every step is a
    minimum per node and a join, so a node with very many edges is no bottleneck, and the
    number of rounds grows with the logarithm of the longest path.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        stars = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
