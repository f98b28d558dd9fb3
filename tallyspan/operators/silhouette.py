"""Silhouette scores (Rousseeuw, 1987) in linear time."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.functions.vectors import distance, mean_vector
from tallyspan.kernels.silhouette import own_and_other
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.nearest import assign_nearest_center, score_against_targets
from tallyspan.operators.points import get_dimension
from tallyspan.operators.sampling import sample_exact
from tallyspan.workspace import checkpoint, persisted


def approx_silhouette(
    points: DataFrame,
    centers: DataFrame,
    tolerance: float = 0.005,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``center_id``, ``n_points`` and the mean ``silhouette`` of each non-empty cluster.

    Every point is scored. Its mean distance to a cluster is estimated from a sample and corrected
    using exact cluster-wide averages. The sample size quadruples until no cluster's score changes
    by more than ``tolerance``, or until every cluster is fully sampled. A point scores 0 if it is
    in a singleton cluster or if there is only one cluster.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be above 0, got {tolerance}")
    assigned = assign_nearest_center(points.select("id", "vec"), centers)
    with persisted(assigned.select("id", "vec", "center_id")) as members:
        cluster_stats = checkpoint(_compute_cluster_stats(members))
        max_cluster_size = cluster_stats.agg(F.max("n")).first()[0] or 0
        sample_size = math.ceil(1 / tolerance)
        scores = _score(members, cluster_stats, sample_size, seed)
        while sample_size < max_cluster_size:
            sample_size *= 4
            previous_scores = scores.selectExpr("center_id", "silhouette as rough")
            scores = _score(members, cluster_stats, sample_size, seed)
            delta = F.abs(col("silhouette") - col("rough"))
            if (
                scores.join(previous_scores, "center_id")
                .where(delta > tolerance)
                .isEmpty()
            ):
                break
        return scores


def _score(
    members: DataFrame, cluster_stats: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    sampled = sample_exact(members, sample_size, ["center_id"], seed)
    ordered_vecs = sort_array(collect_list(struct("draw", "vec")))["vec"]
    cluster_samples = sampled.groupBy(col("center_id").alias("id")).agg(
        ordered_vecs.alias("sample")
    )
    targets = checkpoint(cluster_stats.join(cluster_samples, "id"))
    output_specs = {
        "own": ("double", F.min("own")),
        "other": ("double", F.min("other")),
    }
    scored = score_against_targets(
        members, targets, own_and_other, output_specs, members.columns, part_rows=8
    )
    score = expr("nanvl(ifnull(try_divide(other - own, greatest(own, other)), 0), 0)")
    agg_exprs = [count("*").alias("n_points"), avg(score).alias("silhouette")]
    return checkpoint(scored.groupBy("center_id").agg(*agg_exprs))


def _compute_cluster_stats(members: DataFrame) -> DataFrame:
    """Compute each cluster's size, centroid (``vec``), and mean radius and direction from it."""
    dim = get_dimension(members)
    centroids = checkpoint(
        members.groupBy("center_id").agg(mean_vector("vec", dim).alias("mean"))
    )
    direction_exprs = [
        f"if(radius > 0, (vec[{i}] - mean[{i}]) / radius, 0)" for i in range(dim)
    ]
    averages = (
        join_lookup(members, centroids, ["center_id"], "id")
        .withColumn("radius", distance("vec", "mean", dim))
        .withColumn("direction", expr(f"array({', '.join(direction_exprs)})"))
        .groupBy("center_id")
        .agg(
            count("*").alias("n"),
            avg("radius").alias("radius"),
            mean_vector("direction", dim).alias("direction"),
        )
    )
    cluster_stats = centroids.join(averages, "center_id")
    return cluster_stats.withColumnsRenamed({"center_id": "id", "mean": "vec"})
