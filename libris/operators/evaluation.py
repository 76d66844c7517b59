"""Evaluation: seeded split, mean baselines, RMSE and hold-out ranking metrics."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window, functions as F

from libris.operators.recommend import recommend_for_users
from libris.session import materialize

DEFAULT_TEST_SIZE, DEFAULT_SEED = 0.2, 42
LIKED_RATING = 7
MODEL_NAMES = ["Global Mean", "User Mean", "Item Mean"]

_ROW = ["user_id", "isbn", "rating", "rated_at"]


def _row_hash(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in _ROW])


def _cut(counts: list[tuple[int, int]], needed: int) -> tuple[int, int]:
    """Bucket where the running count reaches ``needed``, and how many rows it must give."""
    seen = 0
    for bucket, n in counts:
        if seen + n >= needed:
            return bucket, needed - seen
        seen += n
    raise ValueError("not enough rows")


def train_test_split(explicit: DataFrame, test_size: float = DEFAULT_TEST_SIZE,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows as test rows, chosen by a seeded hash.

    Rows are ordered by a 64-bit hash of (seed, row values). The cut point is
    found with two 65536-bucket histograms of the hash's leading bits (partial
    aggregates; only bucket counts reach the driver); only the rows sharing
    the cut's 32-bit prefix, a vanishing fraction, are ranked exactly. No
    global sort or single-task step over the data is needed, and the choice
    does not depend on partitioning.
    """
    keyed = materialize(explicit.select(*_ROW).withColumn("_h", _row_hash(seed)))
    n = keyed.count()
    m = ceil(Fraction(str(test_size)) * n)
    if m <= 0 or m >= n:
        return keyed.select(*_ROW, F.lit(m >= n and n > 0).alias("is_test"))
    top = F.shiftright("_h", 48)
    mid = F.shiftright("_h", 32).bitwiseAND(0xFFFF)
    c1 = sorted(tuple(r) for r in keyed.groupBy(top.alias("b")).count().collect())
    b1, r1 = _cut(c1, m)
    c2 = sorted(tuple(r) for r in keyed.where(top == b1).groupBy(mid.alias("b")).count().collect())
    b2, r2 = _cut(c2, r1)
    edge = (top == b1) & (mid == b2)
    below = (top < b1) | ((top == b1) & (mid < b2))
    rest = keyed.where(~edge).select(*_ROW, below.alias("is_test"))
    # The edge holds about n / 2**32 rows: a bounded single-partition ranking.
    order = Window.orderBy("_h", *_ROW)
    tail = (keyed.where(edge).withColumn("_rn", F.row_number().over(order))
                 .select(*_ROW, (F.col("_rn") <= r2).alias("is_test")))
    return rest.unionByName(tail)


def baseline_predictions(split: DataFrame) -> DataFrame:
    """Global, reader and book training means as predictions for each test row."""
    train = split.where(~F.col("is_test"))
    g = train.agg(F.avg("rating")).scalar()
    user_means = train.groupBy("user_id").agg(F.avg("rating").alias("_um"))
    item_means = train.groupBy("isbn").agg(F.avg("rating").alias("_im"))
    test = (split.where(F.col("is_test"))
                 .join(user_means, "user_id", "left")
                 .join(item_means, "isbn", "left")
                 .select("user_id", "isbn", "rating", "is_test",
                         g.alias("pred_global"),
                         F.coalesce("_um", g).alias("pred_user"),
                         F.coalesce("_im", g).alias("pred_item")))
    nothing = F.lit(None).cast("double")
    trained = train.select("user_id", "isbn", "rating", "is_test", nothing.alias("pred_global"),
                           nothing.alias("pred_user"), nothing.alias("pred_item"))
    return test.unionByName(trained)


def baseline_rmse(predictions: DataFrame) -> DataFrame:
    """RMSE of the three baselines over test rows, with train and test row counts."""
    is_test = F.col("is_test")

    def rmse(col):
        return F.sqrt(F.avg(F.when(is_test, F.pow(F.col("rating") - F.col(col), 2))))

    return predictions.agg(rmse("pred_global").alias("rmse_global_mean"),
                           rmse("pred_user").alias("rmse_user_mean"),
                           rmse("pred_item").alias("rmse_item_mean"),
                           F.count_if(~is_test).alias("train_rows"),
                           F.count_if(is_test).alias("test_rows"))


def rmse_leaderboard(rmse: DataFrame) -> DataFrame:
    """The three RMSE values in long form, best first; ties keep the model order."""
    long = rmse.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(name).alias("model"), F.col(col).alias("rmse"))
        for i, (name, col) in enumerate(zip(MODEL_NAMES, ["rmse_global_mean", "rmse_user_mean",
                                                          "rmse_item_mean"]))])).alias("m")).select("m.*")
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), "_order")  # three rows
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "model", "rmse")


def evaluation_users(capped: DataFrame, max_eval_users: int = 200, min_rows: int = 3) -> DataFrame:
    """The first ``max_eval_users`` readers by id with at least ``min_rows`` capped rows."""
    return (capped.groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("rating") >= LIKED_RATING).alias("liked_rows"))
                  .where(F.col("rows") >= min_rows)
                  .orderBy("user_id").limit(max_eval_users))


def holdout_items(capped: DataFrame, eval_users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One liked book per evaluation reader, drawn by a seeded hash over the liked rows."""
    liked = (capped.where(F.col("rating") >= LIKED_RATING)
                   .join(eval_users.select("user_id"), "user_id", "left_semi"))
    # Equal rows are told apart by their number, so each row has a draw of its own.
    copies = Window.partitionBy(*_ROW).orderBy("user_id")
    liked = liked.withColumn("_copy", F.row_number().over(copies))
    draw = F.struct(F.when(F.col("_copy") == 1, _row_hash(seed)).otherwise(
        F.xxhash64(_row_hash(seed), "_copy")).alias("h"), F.col("isbn"))
    return (liked.groupBy("user_id")
                 .agg(F.min_by("isbn", draw).alias("isbn")))


def holdout_evaluation(matrix: DataFrame, capped: DataFrame, books_clean: DataFrame, k: int = 10,
                       max_eval_users: int = 200, remove_holdout: bool = True,
                       seed: int = DEFAULT_SEED, n_neighbors: int = 20) -> DataFrame:
    """Hide each held-out liked book, recommend again and count returns in the top ``k``.

    With ``remove_holdout`` every held-out cell leaves the matrix at once,
    before similarity is computed; without it the result reproduces the
    unmasked evaluation, where held-out books are excluded as rated.
    """
    held = materialize(holdout_items(capped, evaluation_users(capped, max_eval_users), seed))
    reduced = matrix.join(held, ["user_id", "isbn"], "left_anti") if remove_holdout else matrix
    reduced = materialize(reduced)
    targets = held.select("user_id").join(reduced.select("user_id").distinct(), "user_id", "left_semi")
    recs = materialize(recommend_for_users(reduced, books_clean, targets, top_n=k,
                                           n_neighbors=n_neighbors))
    hits = recs.join(held, ["user_id", "isbn"], "left_semi")
    evaluated = targets.agg(F.count(F.lit(1))).scalar()
    hit_count = hits.agg(F.count(F.lit(1))).scalar()
    spark = matrix.sparkSession
    return spark.range(1).select(
        F.lit(k).cast("int").alias("k"),
        evaluated.alias("evaluated_users"),
        hit_count.alias("hits"),
        F.coalesce(F.try_divide(hit_count, evaluated * k), F.lit(0.0)).cast("double").alias("precision_at_k"),
        F.coalesce(F.try_divide(hit_count, evaluated), F.lit(0.0)).cast("double").alias("hit_rate_at_k"))


def precision_at_k(ranked_lists: DataFrame, relevant_sets: DataFrame, k: int = 10) -> DataFrame:
    """Precision@K and hit rates from ranked lists and relevant sets.

    Both tables hold ``(user_id, isbns)``, the lists best first. Readers in
    both count, also with an empty or null list. The first ``k`` entries are
    taken as they stand and each reader adds ``k`` to the precision
    denominator; a reader's hits are the distinct relevant books among them,
    so ``hits_per_reader`` may exceed 1. All shares are 0 without readers.
    """
    listed = ranked_lists.select("user_id", F.slice("isbns", 1, k).alias("top"))
    joined = listed.join(relevant_sets.select("user_id", F.col("isbns").alias("relevant")), "user_id")
    found = F.size(F.array_compact(F.array_intersect("top", "relevant")))
    hits = F.greatest(F.coalesce(found, F.lit(0)), F.lit(0))  # the size of a null list is -1 in some settings
    counts = joined.select(hits.alias("hits")).agg(
        F.count(F.lit(1)).alias("readers"), F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"),
        F.count_if(F.col("hits") > 0).alias("hit"))

    def share(part: str, whole: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(F.col(part), whole), F.lit(0.0)).cast("double")

    return counts.select(
        F.lit(k).cast("int").alias("k"), "readers", "hits",
        share("hits", F.col("readers") * k).alias("precision_at_k"),
        share("hits", F.col("readers")).alias("hits_per_reader"),
        share("hit", F.col("readers")).alias("hit_rate_at_k"))


PRECISION_AT_K_SQL = """
WITH hits AS (
  SELECT coalesce(len(list_filter(list_distinct(r.isbns[1:10]), lambda x: list_contains(s.isbns, x))), 0) AS n
  FROM ranked_lists r JOIN relevant_sets s USING (user_id))
SELECT CAST(10 AS INT) AS k, count(*) AS readers, CAST(coalesce(sum(n), 0) AS BIGINT) AS hits,
       coalesce(sum(n) / nullif(count(*) * 10, 0), 0.0) AS precision_at_k,
       coalesce(sum(n) / nullif(count(*), 0), 0.0) AS hits_per_reader,
       coalesce(count(*) FILTER (n > 0) / nullif(count(*), 0), 0.0) AS hit_rate_at_k
FROM hits
"""
