"""Novelty detection: flag points that fall outside the clusters of the training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.operators.clusters import assign_to_centers
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.points import require_more_than_k_points
from tallyspan.operators.traversal import build_weighted_coreset


def fit(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit ``k`` farthest-first centers with their cluster ``radius``. Needs over ``k`` points."""
    require_more_than_k_points(points, k)
    return build_weighted_coreset(points, k, seed=seed)


def score(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest ``center_id``, the ``dist`` to it, and ``is_novel`` (``dist > radius``)."""
    radii = model.selectExpr("pick", "id as center_id", "radius")
    scored = join_lookup(
        assign_to_centers(points, model), radii, ["pick"], spread_by="id"
    )
    is_novel = col("dist") > col("radius")
    return scored.select(
        *points.columns, "center_id", "dist", is_novel.alias("is_novel")
    )
