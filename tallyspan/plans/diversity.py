"""Diversity maximization queries that select mutually distant points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyspan.operators import diversity, matching
from tallyspan.operators.incremental import DailyCoresets
from tallyspan.plans.inputs import (
    embeddings,
    features,
    read_labeled_features,
    read_set_members,
)
from tallyspan.workspace import generate_unique_path


def maximize_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 diverse embeddings by matching on a 4-bucket coreset, with their mean distance."""
    selected = diversity.maximize_diversity(embeddings(spark, data_dir), 8, n_buckets=4)
    return selected.selectExpr("pick", "id as vec_id", "mean_distance")


def diverse_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 9 points by greedy matching over the full point set."""
    selected = matching.diverse_subset(features(spark, data_dir), 9)
    return selected.selectExpr("pick", "id as point_id", "pair_dist")


def set_diverse_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select points from each point set by greedy matching, using that set's ``k``."""
    members = read_set_members(spark, data_dir, "k").where("k >= 1")
    selected = matching.diverse_subset(members, "k", ["set_id", "k"])
    return selected.selectExpr("set_id", "pick", "id as point_id", "mean_distance")


def class_diverse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 6 diverse representatives of each class from its 16-bucket coreset."""
    points = read_labeled_features(spark, data_dir)
    selected = diversity.maximize_diversity(points, 6, n_buckets=16, by=["label"])
    return selected.selectExpr("label", "pick", "id as point_id")


def diversity_local_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 points by local search until no swap significantly improves their mean distance."""
    selected = diversity.local_search(features(spark, data_dir), 10)
    return selected.selectExpr("slot", "id as point_id", "mean_distance")


def diversity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate coreset-based diversity for three subset sizes and three bucket counts."""
    return diversity.diversity_sweep(
        features(spark, data_dir), [4, 8, 16], [16, 64, 256]
    )


def diversity_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the diversity of 16 points selected by random sampling, k-center and matching."""
    return diversity.compare_methods(features(spark, data_dir), 16, n_buckets=64)


def coreset_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 16-point coreset per day, then select 16 diverse points across all days."""
    coresets = DailyCoresets(spark, generate_unique_path(spark, "daily-coresets"))
    coresets.store(
        features(spark, data_dir, "seen_at").withColumn("day", to_date("seen_at")), 16
    )
    return coresets.choose(16).selectExpr("pick", "id as point_id", "day", "n_stored")
