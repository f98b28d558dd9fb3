"""Queries for the diameter (maximum pairwise distance) of a point set."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import diameter, matching
from tallyspan.operators.sampling import exclude_by_id
from tallyspan.operators.traversal import farthest_first
from tallyspan.plans.distances import EMBEDDING_PAIRS_SQL
from tallyspan.plans.inputs import (
    EMBEDDINGS_SQL,
    embeddings,
    features,
    read_labeled_features,
)


def diameter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact diameter of the embeddings and the ids of the farthest pair."""
    return diameter.diameter_exact(embeddings(spark, data_dir))


DIAMETER_SQL = f"""
    SELECT (SELECT count(*) FROM {EMBEDDINGS_SQL}) AS n_points,
           coalesce(sqrt(max(d2)), 0) AS diameter, max(id_a) AS id_a, max(id_b) AS id_b
    FROM (FROM {EMBEDDING_PAIRS_SQL} ORDER BY d2 DESC, id_a, id_b LIMIT 1)"""


def diameter_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2-approximation of the diameter from 32 randomly sampled points."""
    return diameter.diameter_sampled(features(spark, data_dir), 32)


def diameter_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2-approximation of the diameter from 8 farthest-first centers."""
    return diameter.diameter_k_center(features(spark, data_dir), 8)


def diameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sampled and k-center estimates to the exact diameter as k doubles, to tune k."""
    return diameter.diameter_sweep(features(spark, data_dir), [2, 4, 8, 16, 32])


def class_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact diameter of each class."""
    return diameter.diameter_exact(read_labeled_features(spark, data_dir), ["label"])


def farthest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the farthest pair after excluding 4 farthest-first centers."""
    points = features(spark, data_dir)
    return matching.find_farthest_pair(exclude_by_id(points, farthest_first(points, 4)))
