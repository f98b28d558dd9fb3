"""Queries for center selection, coreset construction and clustering."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import clusters, density, outliers, traversal
from tallyspan.plans.inputs import FEED_DIM, features, feed, probes, read_set_members
from tallyspan.workspace import checkpoint, store


def k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 32 farthest-first centers and report the covering radius after each."""
    centers = traversal.k_center(features(spark, data_dir), 32)
    return centers.selectExpr("pick", "id as point_id", "radius")


def k_center_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 additional centers, using the probes as the initial centers."""
    new_centers = traversal.extend_centers(
        features(spark, data_dir), probes(spark, data_dir), 16
    )
    return new_centers.selectExpr("pick", "id as point_id", "gap")


def k_center_until_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers until the feed's covering radius is at most a fifth of its initial value."""
    centers = traversal.select_centers_until_radius(feed(spark, data_dir), shrink=5)
    return centers.selectExpr("pick", "id as point_id", "radius")


def k_center_from_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 centers from a 64-bucket coreset, with their covering radius over all points."""
    centers = traversal.k_center_from_coreset(
        features(spark, data_dir), 50, n_buckets=64
    )
    return centers.selectExpr("pick", "id as point_id", "radius")


def k_center_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 centers with a small covering radius, allowing 1% of the points as outliers."""
    points = features(spark, data_dir)
    centers = outliers.k_center_with_outliers(
        points, 16, z=math.ceil(points.count() / 100)
    )
    return centers.withColumnRenamed("id", "point_id")


def k_center_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to 16 centers, store the assignments and summarize each cluster."""
    centers = checkpoint(traversal.k_center(features(spark, data_dir), 16))
    assignments = clusters.assign_to_centers(
        features(spark, data_dir, "label"), centers
    )
    return clusters.describe_clusters(
        store(assignments.drop("vec"), "clusters"), centers
    )


def set_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select farthest-first centers for each point set, using that set's ``k``."""
    members = read_set_members(spark, data_dir, "k").where("k >= 1")
    centers = traversal.farthest_first(members, "k", ["set_id", "k"])
    return centers.selectExpr("set_id", "pick", "id as point_id", "radius")


def coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset with 16 representatives from each of 64 buckets."""
    representatives = traversal.coreset(features(spark, data_dir), 16, n_buckets=64)
    return representatives.selectExpr("bucket", "pick", "id as point_id")


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 32 representatives per feed, each with its cluster's size (weight) and radius."""
    representatives = traversal.build_weighted_coreset(
        feed(spark, data_dir, "feed"), 32, ["feed"]
    )
    return representatives.selectExpr(
        "feed", "pick", "id as point_id", "weight", "radius"
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters and noise. Core points need 4 neighbors within distance 1."""
    clustered = density.density_clusters(
        feed(spark, data_dir), FEED_DIM, radius=1, min_neighbors=4
    )
    return clustered.withColumnRenamed("id", "point_id")
