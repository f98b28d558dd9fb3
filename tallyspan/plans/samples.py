"""Queries that randomly sample points."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import sampling
from tallyspan.operators.classes import class_count
from tallyspan.plans.inputs import (
    SAMPLE_ORDER_SQL,
    FEATURES_SQL,
    features,
    read_labeled_features,
)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 100 points."""
    sample = sampling.sample_exact(features(spark, data_dir), 100)
    return sample.selectExpr("draw", "id as point_id")


SAMPLE_SQL = f"""
    SELECT (row_number() OVER (ORDER BY {SAMPLE_ORDER_SQL}))::INT AS draw, id AS point_id
    FROM {FEATURES_SQL} QUALIFY draw <= 100"""


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of exactly 20 points per class, with each class's size."""
    points = read_labeled_features(spark, data_dir)
    sample = sampling.sample_exact(points, 20, ["label"]).join(
        class_count(points), "label"
    )
    return sample.selectExpr("label", "draw", "id as point_id", "n as class_size")


SAMPLE_PER_CLASS_SQL = f"""
    SELECT label, (row_number() OVER (PARTITION BY label ORDER BY {SAMPLE_ORDER_SQL}))::INT AS draw,
           id AS point_id, count(*) OVER (PARTITION BY label) AS class_size
    FROM {FEATURES_SQL} WHERE label IS NOT NULL QUALIFY draw <= 20"""


def without_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that remain after excluding a 100-point sample."""
    points = features(spark, data_dir, "label")
    remaining = sampling.exclude_by_id(points, sampling.sample_exact(points, 100))
    return remaining.selectExpr("id as point_id", "label")


WITHOUT_SAMPLE_SQL = f"""
    SELECT id AS point_id, label FROM {FEATURES_SQL} ORDER BY {SAMPLE_ORDER_SQL} OFFSET 100"""
