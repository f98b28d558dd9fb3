"""Robust k-center clustering, which may leave points uncovered so outliers do not become centers.

Candidates are sampled in rounds, each from the points farthest from the earlier candidates, until
no points remain (Mettu and Plaxton, 2004). This ensures that even small clusters get candidates.
The greedy disk cover of Charikar et al. (2001) selects the centers among them, using weights that
account for every point. The radius is then computed exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.kernels.block import block_udf
from tallyspan.kernels.cover import best_cover
from tallyspan.operators.blocks import ROW_INDICES_SCHEMA, take, explode_blocks
from tallyspan.operators.clusters import assign_to_centers
from tallyspan.operators.nearest import assign_nearest_center
from tallyspan.operators.packing import pack_blocks
from tallyspan.operators.points import require_more_than_k_points
from tallyspan.operators.ranking import find_nth_largest
from tallyspan.operators.sampling import sample_exact
from tallyspan.settings import require_at_least
from tallyspan.workspace import checkpoint, persisted, store

_SAMPLE_SIZE = 256
_RINGS_PER_DOUBLING = 4


def k_center_with_outliers(
    points: DataFrame, k: int, z: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``k`` centers and the smallest ``radius`` at which they cover all but ``z`` points.

    Each row has the center's selection order (``pick``), its ``id`` and the ``n_points`` it covers.
    ``n_outliers``, at most ``z``, counts all points beyond the radius. Requires more than ``k``
    points.
    """
    require_at_least(0, z=z)
    require_more_than_k_points(points, k)
    points = points.select("id", "vec")
    center_indices = block_udf(best_cover, ROW_INDICES_SCHEMA)("points", lit(k), lit(z))
    selected = _build_weighted_summary(points, k, seed).withColumn(
        "points", take("points", center_indices)
    )
    centers = checkpoint(explode_blocks(selected, (), "pick"))

    with persisted(
        assign_to_centers(points, centers).select("pick", "dist")
    ) as assigned:
        radius = lit(find_nth_largest(assigned, "dist", z + 1) or 0.0)
        covered_counts = assigned.where(col("dist") <= radius).groupBy("pick").count()
        center_stats = centers.join(covered_counts, "pick", "left").select(
            "pick",
            "id",
            coalesce("count", lit(0)).alias("n_points"),
            radius.alias("radius"),
            assigned.agg(count_if(col("dist") > radius)).scalar().alias("n_outliers"),
        )
        return checkpoint(center_stats)


def _build_weighted_summary(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Build one block of candidates, each with a distance histogram of the points assigned to it.

    ``weights`` holds each bin's point count and ``gaps`` its maximum distance. Tracking distances
    prevents a distant outlier from being counted as part of its nearest cluster.
    """
    candidates = checkpoint(_sample_candidates(points, max(_SAMPLE_SIZE, 8 * k), seed))
    ring = floor(_RINGS_PER_DOUBLING * log2("dist"))
    by_ring = assign_nearest_center(points, candidates).groupBy(
        col("center_id").alias("id"), ring
    )
    by_candidate = by_ring.agg(
        expr("struct(max(dist) as gap, count(*) as weight) as ring")
    ).groupBy("id")
    weighted = candidates.join(
        by_candidate.agg(collect_list("ring").alias("rings")), "id", "left"
    )
    summary = weighted.selectExpr(
        "id", "vec", "rings.gap as gaps", "rings.weight as weights"
    )
    return pack_blocks(summary, rows=(n := candidates.count()), at_most=n).table


def _sample_candidates(points: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the points and recurse on the farthest quarter, giving O(log n) candidates."""
    sample = checkpoint(
        sample_exact(points, sample_size, seed=seed).select("id", "vec")
    )
    if sample.count() < sample_size:
        return sample
    with persisted(assign_nearest_center(points, sample)) as assigned:
        threshold = assigned.agg(percentile_approx("dist", 0.75, 1000)).scalar()
        remaining = store(
            assigned.where(col("dist") > threshold).select("id", "vec"),
            "unserved-points",
        )
    return sample.union(_sample_candidates(remaining, sample_size, seed))
