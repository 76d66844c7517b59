"""End-to-end jobs: the batch run, the analysis report, KPIs and CSV publishing.

Shared intermediates (explicit ratings, capped rows, the matrix, features
and clusters) are materialized once per run in the checkpoint folder and
reused by every table that needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from libris.operators import cleaning, evaluation, matrix as mx, profiling, recommend as rec
from libris.operators import segmentation as seg
from libris.plans.results import complete_run, new_run
from libris.session import materialize
from libris.sources import tables
from libris.sources.csv_files import write_csv


class Run:
    """The shared, materialized steps of one run over a folder of tables."""

    def __init__(self, spark: SparkSession, base: str, n_clusters: int = 4, n_components: int = 20,
                 seed: int = 42):
        self.spark = spark
        self.raw = {"books": tables.books(spark, base), "ratings": tables.ratings(spark, base),
                    "users": tables.users(spark, base)}
        self.books = materialize(cleaning.clean_books(self.raw["books"]))
        self.explicit = materialize(cleaning.clean_ratings(self.raw["ratings"]))
        self.capped = materialize(mx.capped_ratings(self.explicit))
        self.matrix = materialize(mx.cells(self.capped))
        self.n_clusters, self.n_components, self.seed = n_clusters, n_components, seed
        self._segments = self._rmse = None
        self._holdouts = {}

    def seed_user(self):
        return self.matrix.agg(F.min("user_id")).first()[0]

    def recommendations(self) -> DataFrame:
        user = self.seed_user()
        if user is None:
            return rec.recommend_for_users(self.matrix, self.books, self.matrix.select("user_id").limit(0))
        return rec.recommend_for_user(self.matrix, self.books, user)

    def rmse(self) -> DataFrame:
        if self._rmse is None:
            split = evaluation.train_test_split(self.explicit, seed=self.seed)
            self._rmse = materialize(evaluation.baseline_rmse(evaluation.baseline_predictions(split)))
        return self._rmse

    def segments(self):
        """``(features, clusters, silhouette values, components)``; empty when no readers."""
        if self._segments is None:
            svd = seg.truncated_svd(self.matrix, self.n_components)
            feats = materialize(seg.svd_features(svd))
            clusters = materialize(seg.kmeans_segments(feats, self.n_clusters, self.seed))
            values = materialize(seg.silhouette_values(feats.join(clusters, "user_id")))
            components = svd.components
            self._segments = (feats, clusters, values, components)
        return self._segments

    def cluster_summary(self) -> DataFrame:
        feats, clusters, values, components = self.segments()
        readers = clusters.agg(F.count(F.lit(1))).scalar()
        return self.spark.range(1).select(
            readers.alias("readers"), F.lit(components).cast("int").alias("components"),
            F.least(F.lit(self.n_clusters), readers).cast("int").alias("clusters"),
            values.agg(F.avg("silhouette")).scalar().alias("silhouette"))

    def holdout(self, remove: bool = True) -> DataFrame:
        if remove not in self._holdouts:
            self._holdouts[remove] = materialize(evaluation.holdout_evaluation(
                self.matrix, self.capped, self.books, remove_holdout=remove, seed=self.seed))
        return self._holdouts[remove]


def kpi_report(run: Run) -> DataFrame:
    """Nine decision-support indicators as (kpi, value)."""
    rmse = run.rmse()
    best = rmse.select(F.least("rmse_global_mean", "rmse_user_mean", "rmse_item_mean")).scalar()
    holdout = run.holdout()
    _, _, values, _ = run.segments()
    pairs = [
        ("books", run.books.agg(F.count(F.lit(1))).scalar()),
        ("users", run.raw["users"].agg(F.count(F.lit(1))).scalar()),
        ("explicit_ratings", run.explicit.agg(F.count(F.lit(1))).scalar()),
        ("matrix_users", run.matrix.agg(F.count_distinct("user_id")).scalar()),
        ("matrix_books", run.matrix.agg(F.count_distinct("isbn")).scalar()),
        ("best_rmse", best),
        ("silhouette", values.agg(F.avg("silhouette")).scalar()),
        ("precision_at_10", holdout.select("precision_at_k").scalar()),
        ("hit_rate_at_10", holdout.select("hit_rate_at_k").scalar()),
    ]
    one = run.spark.range(1)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("kpi"), value.cast("double").alias("value")) for name, value in pairs
    ])).alias("k")).select("k.*")
    return rows


def _write(df: DataFrame, path: str) -> int:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def batch_run(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Load, clean, build the matrix once, recommend, score baselines, segment, write.

    Writes ``recommendations`` (only when the matrix has a reader),
    ``evaluation_rmse`` and ``user_clusters`` under ``out_dir`` and returns
    ``(table_name, rows)`` per table written. The segmentation summary with
    the silhouette score is written beside them, under ``silhouette``. The
    tables replace those of earlier runs; see :mod:`libris.plans.results`.
    """
    run, out = Run(spark, base), new_run(spark, out_dir)
    run.raw["users"].agg(F.count(F.lit(1))).first()
    counts = []
    if run.seed_user() is not None:
        counts.append(("recommendations", _write(run.recommendations(), os.path.join(out, "recommendations"))))
    counts.append(("evaluation_rmse", _write(run.rmse(), os.path.join(out, "evaluation_rmse"))))
    _, clusters, _, _ = run.segments()
    counts.append(("user_clusters", _write(clusters, os.path.join(out, "user_clusters"))))
    _write(run.cluster_summary(), os.path.join(out, "silhouette"))
    complete_run(spark, out)
    return _report(spark, counts)


def notebook_tables(run: Run) -> dict[str, DataFrame]:
    """The analysis report's result tables, by name."""
    _, clusters, _, _ = run.segments()
    return {
        "quality": profiling.quality_report(run.raw),
        "top_books": profiling.top_items(run.explicit, run.books),
        "rmse_results": evaluation.rmse_leaderboard(run.rmse()),
        "precision_hit_rate": run.holdout(),
        "user_clusters": clusters,
        "cluster_interpretation": seg.cluster_top_items(clusters, run.capped, run.books),
        "dss_kpis": kpi_report(run),
        "recommendations_example": run.recommendations(),
    }


def notebook_report(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Profile, clean, rank, build the matrix, recommend, evaluate, segment, publish KPIs.

    Each table is written as Parquet under ``out_dir``; the recommendation
    example is written only when it has rows. Returns ``(table_name, rows)``.
    The tables replace those of earlier runs; see :mod:`libris.plans.results`.
    """
    run, out = Run(spark, base), new_run(spark, out_dir)
    counts = []
    for name, df in notebook_tables(run).items():
        if name == "recommendations_example" and df.isEmpty():
            continue
        counts.append((name, _write(df, os.path.join(out, name))))
    complete_run(spark, out)
    return _report(spark, counts)


def publish_results_csv(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV under ``out_dir``; skip an empty recommendations table.

    Returns ``(table_name, rows, written)``. The tables replace those of earlier runs; see
    :mod:`libris.plans.results`.
    """
    spark = next(iter(named.values())).sparkSession
    out, rows = new_run(spark, out_dir), []
    for name, df in named.items():
        flat = df.select(*[F.to_json(F.col(c)).alias(c) if df.schema[c].dataType.typeName() in
                           ("array", "struct", "map") else F.col(c) for c in df.columns])
        stored = materialize(flat)
        count = stored.count()
        skipped = name.startswith("recommendations") and not count
        if not skipped:
            write_csv(stored, os.path.join(out, name))
        rows.append((name, count, not skipped))
    complete_run(spark, out)
    return spark.createDataFrame(rows, "table_name string, rows bigint, written boolean")
