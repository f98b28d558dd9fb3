"""Approximate queries that trade a small error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import estimates, silhouette, sketches
from tallyspan.operators.partitioning import ensure_min_parallelism
from tallyspan.plans.inputs import (
    documents,
    features,
    read_labeled_features,
    probes,
    records,
)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per source and overall, without materializing the vocabulary."""
    return sketches.approx_vocabulary(documents(spark, data_dir), "source")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of the corpus) without counting the full vocabulary."""
    return sketches.approx_frequent_words(documents(spark, data_dir), share=0.001)


def approx_distinct_ids_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's record count and approximate number of distinct record ids."""
    return sketches.approx_distinct_ids_per_class(records(spark, data_dir))


def approx_mean_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean pairwise distance within each class and across all points."""
    by_class = estimates.approx_mean_distance(
        read_labeled_features(spark, data_dir), ["label"]
    )
    overall = estimates.approx_mean_distance(features(spark, data_dir))
    return by_class.selectExpr("'class' as scope", "*").union(
        overall.selectExpr("'all'", "null", "*")
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise distance percentiles, which help interpret a diameter or radius."""
    percentiles = [1, 5, 25, 50, 75, 95, 99]
    return estimates.approx_distance_quantiles(features(spark, data_dir), percentiles)


def approx_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score (-1 to 1) of each probe's cluster."""
    points = ensure_min_parallelism(features(spark, data_dir))
    scores = silhouette.approx_silhouette(points, probes(spark, data_dir))
    return scores.withColumnRenamed("center_id", "probe_id")
