"""Named jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding ``books.parquet``, ``ratings.parquet``,
``users.parquet``, ``export_lines.parquet`` and ``rec_requests.parquet``.
Every job reads whole tables and derives everything else with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from libris.operators import book_numbers, cleaning, comparison, evaluation, matrix as mx, profiling, recommend as rec
from libris.operators import approx, approximate_neighbors, segmentation as seg, similarity as sim
from libris.operators import everyone, merged_catalogue, rating_model
from libris.plans import report, results, serving
from libris.session import materialize, results_path, scratch_path
from libris.sources import dataset, legacy, tables
from libris.streaming import ingest, requests


# --- shared steps -----------------------------------------------------------

def explicit_ratings(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_ratings(tables.ratings(spark, base))


def catalogue(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_books(tables.books(spark, base))


def stored_explicit_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Explicit ratings written once, for jobs that read them several times.

    The support filter and caps read the rows three times each; storing them
    once keeps the raw scan and the de-duplication shuffle from repeating.
    """
    return materialize(explicit_ratings(spark, base))


def default_matrix(spark: SparkSession, base: str, **caps) -> DataFrame:
    return materialize(mx.rating_matrix(stored_explicit_ratings(spark, base), **caps))


def _with_seeds(spark: SparkSession, base: str):
    """The materialized default matrix, the catalogue and the default seeds row."""
    m, books = default_matrix(spark, base), materialize(catalogue(spark, base))
    return m, books, rec.default_seeds(m, books).first()


# --- cleaning ---------------------------------------------------------------

def clean_books(spark: SparkSession, base: str) -> DataFrame:
    return catalogue(spark, base)


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    return explicit_ratings(spark, base)


# --- matrix -----------------------------------------------------------------

def min_support_filter(spark: SparkSession, base: str) -> DataFrame:
    return mx.min_support_filter(stored_explicit_ratings(spark, base))


def top_activity_cap(spark: SparkSession, base: str) -> DataFrame:
    return mx.capped_ratings(stored_explicit_ratings(spark, base))


def rating_matrix(spark: SparkSession, base: str) -> DataFrame:
    return default_matrix(spark, base)


def rating_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    return mx.rating_matrix_wide(default_matrix(spark, base))


# --- similarity and recommendation -----------------------------------------

def item_similarity(spark: SparkSession, base: str) -> DataFrame:
    return sim.item_similarity(default_matrix(spark, base))


def user_similarity(spark: SparkSession, base: str) -> DataFrame:
    return sim.user_similarity(default_matrix(spark, base))


def user_similarity_corner(spark: SparkSession, base: str) -> DataFrame:
    return sim.user_similarity_corner(default_matrix(spark, base))


def user_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return rec.user_neighbors(default_matrix(spark, base))


def neighbor_scores(spark: SparkSession, base: str) -> DataFrame:
    m = default_matrix(spark, base)
    return rec.neighbor_scores(m, rec.user_neighbors(m))


def default_seeds(spark: SparkSession, base: str) -> DataFrame:
    return rec.default_seeds(default_matrix(spark, base), catalogue(spark, base))


def recommend_for_user(spark: SparkSession, base: str) -> DataFrame:
    m, books, seeds = _with_seeds(spark, base)
    if seeds["seed_user"] is None:
        return rec.recommend_for_users(m, books, m.select("user_id").limit(0))
    return rec.recommend_for_user(m, books, seeds["seed_user"])


def recommend_for_users(spark: SparkSession, base: str) -> DataFrame:
    return rec.recommend_for_users(default_matrix(spark, base), catalogue(spark, base))


def recommend_for_users_uncapped(spark: SparkSession, base: str) -> DataFrame:
    m = default_matrix(spark, base, max_users=None, max_books=None)
    return rec.recommend_for_users(m, catalogue(spark, base))


def similar_items(spark: SparkSession, base: str) -> DataFrame:
    m, books, seeds = _with_seeds(spark, base)
    seed = spark.createDataFrame([(seeds["seed_isbn"],)], "isbn string")
    return rec.similar_items(m, books, seed)


def similar_items_all(spark: SparkSession, base: str) -> DataFrame:
    return rec.similar_items(default_matrix(spark, base), catalogue(spark, base))


def title_search(spark: SparkSession, base: str) -> DataFrame:
    m, books, seeds = _with_seeds(spark, base)
    keyword = seeds["seed_keyword"]
    if keyword is None:
        return rec.title_search(m, books, "", literal=True).limit(0)
    return rec.title_search(m, books, keyword)


def similar_by_title(spark: SparkSession, base: str) -> DataFrame:
    m, books, seeds = _with_seeds(spark, base)
    return rec.similar_by_title(m, books, seeds["seed_keyword"])


# --- profiling --------------------------------------------------------------

def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"books": tables.books(spark, base), "ratings": tables.ratings(spark, base),
            "users": tables.users(spark, base)}


def table_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiling.table_summary(raw_tables(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.quality_report(raw_tables(spark, base))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.missing_profile(raw_tables(spark, base))


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.rating_distribution(explicit_ratings(spark, base))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profiling.rating_histogram(explicit_ratings(spark, base))


def user_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.user_activity_counts(explicit_ratings(spark, base))


def item_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.item_activity_counts(explicit_ratings(spark, base))


def item_popularity(spark: SparkSession, base: str) -> DataFrame:
    return profiling.item_popularity(explicit_ratings(spark, base), catalogue(spark, base))


def top_items(spark: SparkSession, base: str) -> DataFrame:
    return profiling.top_items(explicit_ratings(spark, base), catalogue(spark, base))


def orphan_ratings_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.orphan_ratings_report(explicit_ratings(spark, base), tables.books(spark, base),
                                           tables.users(spark, base))


def conflicting_ratings(spark: SparkSession, base: str) -> DataFrame:
    return profiling.conflicting_ratings(explicit_ratings(spark, base))


# --- evaluation -------------------------------------------------------------

def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.train_test_split(explicit_ratings(spark, base))


def baseline_predictions(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.baseline_predictions(train_test_split(spark, base))


def baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.baseline_rmse(baseline_predictions(spark, base))


def rmse_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.rmse_leaderboard(baseline_rmse(spark, base))


def evaluation_users(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.evaluation_users(top_activity_cap(spark, base))


def holdout_items(spark: SparkSession, base: str) -> DataFrame:
    capped = top_activity_cap(spark, base)
    return evaluation.holdout_items(capped, evaluation.evaluation_users(capped))


def _holdout(spark: SparkSession, base: str, remove: bool) -> DataFrame:
    capped = materialize(top_activity_cap(spark, base))
    return evaluation.holdout_evaluation(mx.cells(capped), capped, catalogue(spark, base),
                                         remove_holdout=remove)


def holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    return _holdout(spark, base, True)


def holdout_evaluation_unmasked(spark: SparkSession, base: str) -> DataFrame:
    return _holdout(spark, base, False)


def precision_at_k(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.precision_at_k(tables.read_table(spark, base, "ranked_lists"),
                                     tables.read_table(spark, base, "relevant_sets"))


def predict_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rating_model.predict_ratings(train_test_split(spark, base))


def recommender_comparison(spark: SparkSession, base: str) -> DataFrame:
    return comparison.recommender_comparison(train_test_split(spark, base))


# --- catalogue and demand ---------------------------------------------------

def link_ratings_to_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return book_numbers.link_ratings_to_catalogue(explicit_ratings(spark, base), catalogue(spark, base))


def merge_catalogues(spark: SparkSession, base: str) -> DataFrame:
    """One record per book; malformed export lines are written beside earlier runs' under ``merged-catalogue``."""
    parsed = materialize(parse_legacy_lines(spark, base))
    run = results.new_run(spark, results_path(spark, "merged-catalogue"))
    legacy.malformed_lines(parsed).write.parquet(run + "/malformed")
    results.complete_run(spark, run)
    # Stored, so that the many uses of a book number's digits do not split the line again each time.
    exported = materialize(merged_catalogue.export_book_records(parsed))
    return merged_catalogue.merge_catalogues(tables.books(spark, base), exported)


def recommend_for_every_reader(spark: SparkSession, base: str) -> DataFrame:
    explicit, books = stored_explicit_ratings(spark, base), materialize(catalogue(spark, base))
    m = materialize(mx.rating_matrix(explicit, max_users=None, max_books=None))
    return everyone.recommend_for_every_reader(tables.users(spark, base), explicit, books, rec.recommend_for_users(m, books))


def item_based_recommendations(spark: SparkSession, base: str) -> DataFrame:
    m = default_matrix(spark, base, max_users=None, max_books=None)
    return comparison.item_based_recommendations(m, catalogue(spark, base))


def purchase_priorities(spark: SparkSession, base: str) -> DataFrame:
    explicit, books = stored_explicit_ratings(spark, base), materialize(catalogue(spark, base))
    m = materialize(mx.rating_matrix(explicit, max_users=None, max_books=None))
    return comparison.purchase_priorities(explicit, books, rec.recommend_for_users(m, books))


# --- segmentation -----------------------------------------------------------

def svd_spectrum(spark: SparkSession, base: str) -> DataFrame:
    return seg.svd_spectrum(spark, seg.truncated_svd(default_matrix(spark, base)))


def _features(spark: SparkSession, base: str, **caps):
    m = default_matrix(spark, base, **caps)
    svd = seg.truncated_svd(m)
    return m, svd, materialize(seg.svd_features(svd))


def svd_features(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base)[2]


def _segments(spark: SparkSession, base: str, **caps):
    m, svd, feats = _features(spark, base, **caps)
    clusters = materialize(seg.kmeans_segments(feats))
    return m, svd, feats, clusters


def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return _segments(spark, base)[3]


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    return seg.cluster_sizes(kmeans_segments(spark, base))


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    _, _, feats, clusters = _segments(spark, base)
    return seg.silhouette_values(feats.join(clusters, "user_id"))


def approx_silhouette_sampled(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette over sampled readers, segmented without the activity caps."""
    _, _, feats, clusters = _segments(spark, base, max_users=None, max_books=None)
    labelled = materialize(feats.join(clusters, "user_id"))
    values = seg.silhouette_values(labelled, seg.sample_anchors(labelled))
    return values.agg(F.count(F.lit(1)).alias("anchors"),
                      F.avg("silhouette").alias("silhouette_estimate"))


def segment_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles of all active readers' segments; the segment of each is written under ``segments``."""
    explicit = stored_explicit_ratings(spark, base)
    m = materialize(mx.rating_matrix(explicit, max_users=None, max_books=None))
    clusters = seg.kmeans_segments(materialize(seg.svd_features(seg.truncated_svd(m))))
    run = results.new_run(spark, results_path(spark, "segments"))
    clusters.write.parquet(run + "/readers")
    results.complete_run(spark, run)
    return everyone.segment_profiles(spark.read.parquet(run + "/readers"), explicit, tables.users(spark, base))


def cluster_top_items(spark: SparkSession, base: str) -> DataFrame:
    clusters = kmeans_segments(spark, base)
    return seg.cluster_top_items(clusters, top_activity_cap(spark, base), catalogue(spark, base))


def cluster_users(spark: SparkSession, base: str) -> DataFrame:
    """Segmentation summary; the reader-to-cluster table is written to a run folder."""
    run = report.Run(spark, base)
    _, clusters, _, _ = run.segments()
    clusters.write.parquet(scratch_path(spark, "user_clusters"))
    return run.cluster_summary()


# --- reports and publishing ------------------------------------------------

def kpi_report(spark: SparkSession, base: str) -> DataFrame:
    return report.kpi_report(report.Run(spark, base))


def library_batch_run(spark: SparkSession, base: str) -> DataFrame:
    return report.batch_run(spark, base, results_path(spark, "batch-run"))


def library_notebook_report(spark: SparkSession, base: str) -> DataFrame:
    return report.notebook_report(spark, base, results_path(spark, "report"))


def publish_results_csv(spark: SparkSession, base: str) -> DataFrame:
    named = report.notebook_tables(report.Run(spark, base))
    return report.publish_results_csv(named, results_path(spark, "published"))


# --- sources ---------------------------------------------------------------

def load_dataset(spark: SparkSession, base: str) -> DataFrame:
    return dataset.load_dataset(spark, dataset.default_candidates(base))[1]


def decode_legacy_files(spark: SparkSession, base: str) -> DataFrame:
    return legacy.decode_legacy_files(tables.export_lines(spark, base))


def parse_legacy_lines(spark: SparkSession, base: str) -> DataFrame:
    return legacy.parse_legacy_lines(decode_legacy_files(spark, base))


def legacy_strict_load(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "legacy")
    ratings, malformed = legacy.legacy_strict_load(tables.export_lines(spark, base),
                                                   out + "/users", out + "/books")
    malformed.write.parquet(out + "/malformed")
    return ratings


# --- serving ---------------------------------------------------------------

def serve_recommendation_requests(spark: SparkSession, base: str) -> DataFrame:
    return serving.serve_requests(default_matrix(spark, base), materialize(catalogue(spark, base)),
                                  tables.rec_requests(spark, base))


# --- approximate estimators ------------------------------------------------

def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return approx.distinct_counts(explicit_ratings(spark, base))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_items(explicit_ratings(spark, base))


# --- streaming -------------------------------------------------------------

def ratings_stream_clean_ingest(spark: SparkSession, base: str) -> DataFrame:
    run = scratch_path(spark, "ratings-ingest")
    return ingest.ingest_clean_ratings(spark, tables.table_path(base, "ratings"), run + "/table",
                                       run + "/checkpoint")


def streaming_item_popularity(spark: SparkSession, base: str) -> DataFrame:
    run = scratch_path(spark, "item-popularity")
    return ingest.item_popularity_stream(spark, tables.table_path(base, "ratings"), run + "/state",
                                         run + "/checkpoint", catalogue(spark, base))


def streaming_daily_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    run = scratch_path(spark, "daily-counts")
    return ingest.daily_counts_stream(spark, tables.table_path(base, "ratings"), run + "/state",
                                      run + "/checkpoint")


def stream_recommendation_requests(spark: SparkSession, base: str) -> DataFrame:
    run = scratch_path(spark, "request-stream")
    return requests.answer_request_stream(spark, tables.table_path(base, "rec_requests"),
                                          default_matrix(spark, base), materialize(catalogue(spark, base)),
                                          run + "/results", run + "/checkpoint")


def approx_similar_items_uncapped(spark: SparkSession, base: str) -> DataFrame:
    m = default_matrix(spark, base, max_users=None, max_books=None)
    out = approximate_neighbors.approximate_similar_items(m)
    return rec.attach_metadata(out.withColumnRenamed("isbn", "seed_isbn").withColumnRenamed("other_isbn", "isbn"),
                               catalogue(spark, base)).select(*rec.SIMILAR_COLUMNS)


def approx_user_neighbors_uncapped(spark: SparkSession, base: str) -> DataFrame:
    m = default_matrix(spark, base, max_users=None, max_books=None)
    return approximate_neighbors.approximate_user_neighbors(m)
