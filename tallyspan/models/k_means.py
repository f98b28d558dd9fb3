"""Lloyd's k-means with caller-supplied initial centers. Center ids are preserved."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from tallyspan.functions.vectors import mean_vector, sum_vector
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import find_nearest_or_farthest
from tallyspan.operators.nearest import assign_nearest_center, collect_block_if_small
from tallyspan.operators.packing import packed
from tallyspan.operators.points import get_dimension
from tallyspan.settings import require_at_least
from tallyspan.workspace import persisted, store


def fit(points: DataFrame, centers: DataFrame, iterations: int) -> DataFrame:
    """Iteratively update each center to the mean of its points and return the final centers.

    Ties are broken by lowest id. Centers of empty clusters are left unchanged.
    """
    require_at_least(0, iterations=iterations)
    points = points.select("id", "vec")
    centers = centers.select("id", "vec")
    if (local_centers := collect_block_if_small(centers)) is None:
        return _fit_distributed(points, centers, iterations)
    if not local_centers:
        return centers
    new_centers = pa.table(
        {
            "id": local_centers.ids,
            "vec": list(_fit_broadcast(points, local_centers.vecs, iterations)),
        }
    )
    return points.sparkSession.createDataFrame(new_centers)


def evaluate(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each center's ``n_points`` and ``cost`` (within-cluster sum of squared distances)."""
    clusters = _group_by_nearest_center(points, centers)
    totals = clusters.agg(count("*").alias("n_points"), F.sum("d2").alias("cost"))
    return centers.join(totals, "id", "left").fillna(0, ["n_points", "cost"])


def _group_by_nearest_center(points: DataFrame, centers: DataFrame) -> GroupedData:
    return assign_nearest_center(points, centers).groupBy(col("center_id").alias("id"))


def _fit_broadcast(
    points: DataFrame, centers: np.ndarray, iterations: int
) -> np.ndarray:
    """Fit centers that are small enough to broadcast, aggregating only per-block partial sums."""

    def compute_partial_sums(block: Block):
        assignments, _ = find_nearest_or_farthest(block.vecs, centers)
        center_indices, assignments, counts = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        totals = np.column_stack(
            [np.bincount(assignments, column) for column in block.vecs.T]
        )
        return list(zip(center_indices, counts, totals))

    agg_exprs = [F.sum("n"), sum_vector("total", centers.shape[1])]
    with packed(points) as blocks:
        for _ in range(iterations):
            udf = block_udf(
                compute_partial_sums,
                "array<struct<place: bigint, n: bigint, total: array<double>>>",
            )
            clusters = (
                blocks.table.select(inline(udf("points")))
                .groupBy("place")
                .agg(*agg_exprs)
            )
            new_centers = centers.copy()
            for center_index, n, total in clusters.collect():
                new_centers[center_index] = np.divide(total, n)
            if np.array_equal(new_centers, centers):
                break
            centers = new_centers
    return centers


def _fit_distributed(
    points: DataFrame, centers: DataFrame, iterations: int
) -> DataFrame:
    """Fit centers that are too large to broadcast, keeping them in a DataFrame throughout."""
    mean = mean_vector("vec", get_dimension(centers)).alias("mean")
    with persisted(points):
        for _ in range(iterations):
            means = _group_by_nearest_center(points, centers).agg(mean)
            new_centers = centers.join(means, "id", "left").selectExpr(
                "id", "ifnull(mean, vec) as vec"
            )
            centers = store(new_centers, "k-means-step")
    return centers
