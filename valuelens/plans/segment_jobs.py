"""Jobs over feature scaling and segmentation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import SegmentRules
from valuelens.operators import clustering, features
from valuelens.plans.snapshot_jobs import rfm_scored_customers
from valuelens.sources.tables import centroids
from valuelens.sources.workspace import new_dir, reliable

SEGMENTS = SegmentRules()


def rfm_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """[R, F, M] of each scored customer with complete measures."""
    return features.feature_vectors(rfm_scored_customers(spark, data_dir))


def rfm_standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized R, F, M (sample deviation)."""
    return features.rfm_standard(rfm_scored_customers(spark, data_dir))


def rfm_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F, M rescaled to 0-1."""
    return features.rfm_minmax(rfm_scored_customers(spark, data_dir))


def published_centres(spark: SparkSession, data_dir: str) -> list[clustering.Centre]:
    """The published centres, named by value rank."""
    named = clustering.name_centres_by_rank(centroids(spark, data_dir), SEGMENTS)
    return clustering.collect_centres(named, rules=SEGMENTS, name_col="segment")


def assign_segments_given_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest published centre and its squared distance for every scaled customer."""
    centres = published_centres(spark, data_dir)
    return clustering.assign_nearest(rfm_minmax_scaled(spark, data_dir), centres).select(
        "user_id", "cluster_label", "distance")


def name_segments_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published centres named high_value, core, general, at_risk by value rank."""
    return clustering.name_centres_by_rank(centroids(spark, data_dir), SEGMENTS).select(
        "cluster_id", "rank_score", "segment")


def segment_table_given_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column segment table with segments from the published centres."""
    return clustering.segment_table(rfm_scored_customers(spark, data_dir), published_centres(spark, data_dir))


def name_segments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment names from the fixed id mapping instead of the centre ranking."""
    seg = segment_table_given_centroids(spark, data_dir)
    return seg.select("user_id", "cluster_label",
                      clustering.segment_by_id(F.col("cluster_label"), SEGMENTS).alias("segment"))


def kmeans_fit_segments(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit four-cluster k-means on the 0-1 measures; centres with their sizes.

    The fitted model and the scaling bounds it was fitted under are saved (to
    ``model_dir`` or a fresh workspace folder) so later runs can assign
    customers without refitting; see ``assign_segments_with_saved_model``.
    """
    model_dir = model_dir or new_dir(spark, "kmeans_model")
    complete = reliable(features.complete_measures(rfm_scored_customers(spark, data_dir)))
    bounds = features.minmax_bounds(complete, features.RFM_FEATURES).collect()[0]
    spark.createDataFrame([bounds]).coalesce(1).write.mode("errorifexists").parquet(f"{model_dir}/scaling")
    points = features.minmax_with_bounds(complete, features.RFM_FEATURES, features.NORM_COLUMNS, bounds.asDict())
    model = clustering.fit_kmeans(points, rules=SEGMENTS)
    model.save(f"{model_dir}/kmeans")
    sizes = clustering.cluster_sizes_with_centres(points, clustering.model_centres(model), spark)
    return _small_result(spark, sizes)


def assign_with_saved_model(spark: SparkSession, scored: DataFrame, model_dir: str) -> DataFrame:
    """Segment scored customers with a model saved by ``kmeans_fit_segments``.

    Customers are scaled with the saved bounds, not with bounds of the new
    data, so the same customer gets the same point as at fitting time.
    """
    bounds = spark.read.parquet(f"{model_dir}/scaling").collect()[0].asDict()
    points = features.minmax_with_bounds(features.complete_measures(scored), features.RFM_FEATURES,
                                         features.NORM_COLUMNS, bounds)
    centres = clustering.with_rank_names(spark, clustering.model_centres(KMeansModel.load(f"{model_dir}/kmeans")),
                                         SEGMENTS)
    labelled = clustering.assign_nearest(points, centres)
    return labelled.select("user_id", "cluster_label",
                           clustering.segment_name(F.col("cluster_label"), centres).alias("segment"), "distance")


def assign_segments_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Segment every scaled customer with a saved k-means model (fitting and saving one first if none is given)."""
    if model_dir is None:
        model_dir = new_dir(spark, "kmeans_model")
        kmeans_fit_segments(spark, data_dir, model_dir)
    return assign_with_saved_model(spark, rfm_scored_customers(spark, data_dir), model_dir)


def _small_result(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a result of a few rows (one per centre or per k) on the driver."""
    return spark.createDataFrame(df.collect(), df.schema)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Within-cluster cost and non-empty clusters of k-means fits for k = 2..8.

    The centres of every fit are kept as ``centres`` (with their ``k``) under ``run_dir``.
    """
    run_dir = run_dir or new_dir(spark, "kmeans_by_k")
    points = reliable(rfm_minmax_scaled(spark, data_dir))
    fits = clustering.fits_by_k(points, range(2, 9), SEGMENTS)
    centres = [clustering.centres_frame(spark, c).withColumn("k", F.lit(k)) for k, c in fits.items()]
    reduce(DataFrame.unionByName, centres).coalesce(1).write.parquet(f"{run_dir}/centres")
    return _small_result(spark, clustering.cost_by_k(points, fits))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the customers assigned to the published centres."""
    centres = published_centres(spark, data_dir)
    labelled = clustering.assign_nearest(rfm_minmax_scaled(spark, data_dir), centres, distance=None)
    return clustering.silhouette(labelled)
