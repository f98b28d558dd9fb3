"""Mean point-to-cluster distances for silhouette scores."""

import numpy as np
import pyarrow as pa

from tallyspan.kernels.block import Block, to_matrix
from tallyspan.kernels.distances import iter_approx_squared_distances, squared_distances


def own_and_other(block: Block, clusters: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean intra-cluster and nearest-cluster distances (inf if undefined)."""
    cluster_ids = block.field("center_id").to_numpy()
    intra_dists, inter_dists = np.full((2, len(block)), np.inf)
    vecs = np.asfortranarray(block.vecs)
    for centroid, cluster in zip(clusters.vecs, clusters.structs.take(clusters.rows)):
        is_member = cluster_ids == cluster["id"].as_py()
        # The distance to the centroid is a lower bound on the mean distance to the cluster.
        lower_bounds = np.sqrt(squared_distances(vecs, centroid))
        is_candidate = ~is_member & (lower_bounds < inter_dists)
        means = np.maximum(
            _mean_distances(block.vecs[is_candidate], centroid, cluster),
            lower_bounds[is_candidate],
        )
        inter_dists[is_candidate] = np.fmin(inter_dists[is_candidate], means)
        if (n := cluster["n"].as_py()) > 1:
            intra_dists[is_member] = (
                _mean_distances(block.vecs[is_member], centroid, cluster) * n / (n - 1)
            )
    return intra_dists, inter_dists


def _mean_distances(
    vecs: np.ndarray, centroid: np.ndarray, cluster: pa.StructScalar
) -> np.ndarray:
    """Estimate mean distances to a cluster from its sample.

    The sample is reweighted to match the cluster's mean direction, which corrects uneven sampling
    of dense regions. The residual in mean radius then accounts for outliers the sample missed.
    """
    if not len(vecs):
        return np.empty(0)
    sample = to_matrix(cluster["sample"].values)
    radii = np.sqrt(squared_distances(sample, centroid))
    directions = np.nan_to_num(
        (sample - centroid) / np.where(radii > 0, radii, 1)[:, None]
    )
    residual = np.array(cluster["direction"].as_py()) - directions.mean(axis=0)
    directions -= directions.mean(axis=0)
    gram = directions.T @ directions + np.eye(len(centroid))
    weights = 1 / len(sample) + directions @ np.linalg.solve(gram, residual)
    means = [
        np.sqrt(d2, out=d2) @ weights
        for _, d2 in iter_approx_squared_distances(vecs, sample)
    ]
    return np.maximum(
        np.concatenate(means) + (cluster["radius"].as_py() - radii @ weights), 0
    )
