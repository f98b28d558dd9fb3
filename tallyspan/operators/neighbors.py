"""Exact farthest-neighbor search for every point."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from tallyspan.functions.vectors import distance, median_vector
from tallyspan.kernels.distances import MARGIN, TINY_DISTANCE
from tallyspan.operators.nearest import assign_farthest_target
from tallyspan.operators.points import get_dimension
from tallyspan.operators.sampling import sample_exact
from tallyspan.settings import get_limits
from tallyspan.workspace import checkpoint, persisted

# Rings are log-scale radius bins. At this resolution, all doubles fit in under 66,000 rings.
_RINGS_PER_DOUBLING = 64
_SHELL_GROWTH = 8
# Results are exact for any center. A median of distinct vectors is robust to outliers and duplicates.
_CENTER_SAMPLE_SIZE = 1024


def find_farthest_neighbors(points: DataFrame) -> DataFrame:
    """Return each point's ``id`` with the ``far_id`` and ``dist`` of its farthest neighbor.

    Ties are broken by lowest id. If there is only one point, ``far_id`` and ``dist`` are null.

    Farthest neighbors lie far from the center, so the search scans concentric shells from the
    outside in. A point is resolved once the triangle inequality rules out all remaining shells.
    Unresolved points are compared against the next, larger shell.
    """
    points, dim = points.select("id", "vec"), get_dimension(points)
    sample = sample_exact(points, _CENTER_SAMPLE_SIZE).groupBy("vec").count()
    n_sampled, center = sample.agg(F.sum("count"), median_vector("vec", dim)).collect()[
        0
    ]
    if (n_sampled or 0) < 2:
        return points.selectExpr("id", "bigint(null) as far_id", "double(null) as dist")

    ring_sql = f"floor({_RINGS_PER_DOUBLING} * log2(least(greatest(radius, 1e-150), 1e155))) as ring"
    with_radius = points.withColumn("radius", distance("vec", lit(center), dim))
    with persisted(with_radius.selectExpr("*", ring_sql)) as with_ring:
        resolved = reduce(DataFrame.union, _resolve_by_shell(with_ring))

    # A point is its own best match only if it has the lowest id and all points coincide.
    second_lowest_id = resolved.where("best.id != id").agg(F.min("id")).scalar()
    far_id = when(expr("best.id = id"), second_lowest_id).otherwise(col("best.id"))
    return resolved.select(
        "id", far_id.alias("far_id"), expr("sqrt(abs(best.minus_d2)) as dist")
    )


def _resolve_by_shell(points: DataFrame) -> Iterator[DataFrame]:
    """Yield the points resolved by each shell, with their ``best`` match."""
    unresolved = points.withColumn(
        "best", lit(None).cast("struct<minus_d2: double, id: bigint>")
    )
    best_match = expr("least(best, struct(-d2 as minus_d2, far_id as id))")
    for inner_ring, outer_ring, max_remaining_radius in _compute_shells(points):
        shell = points.where(col("ring").between(inner_ring, outer_ring))
        targets = checkpoint(shell.groupBy("vec").agg(F.min("id").alias("id")))
        upper_bound = (col("radius") + max_remaining_radius) * MARGIN + TINY_DISTANCE
        is_resolved = isnull(upper_bound) | (expr("sqrt(-best.minus_d2)") > upper_bound)
        matched = (
            assign_farthest_target(unresolved, targets)
            .withColumn("best", best_match)
            .withColumn("done", is_resolved)
        )
        matched = checkpoint(
            matched.selectExpr(
                "id", "radius", "best", "done", "if(done, null, vec) vec"
            )
        )
        yield matched.where("done")
        if (unresolved := matched.where("not done").drop("done")).isEmpty():
            return


def _compute_shells(points: DataFrame) -> list[tuple[int, int, float | None]]:
    """Return ``(inner_ring, outer_ring, max_remaining_radius)`` per shell, outermost first."""
    rings = points.groupBy("ring").agg(
        count("*").alias("n"), F.max("radius").alias("radius")
    )
    rings = sorted(rings.collect(), reverse=True)
    target_size = max(1, get_limits(points.sparkSession).block_rows // 16)
    shells = []
    outer_ring = rings[0].ring
    shell_size = 0
    for ring, next_ring in zip(rings, rings[1:]):
        shell_size += ring.n
        if shell_size + next_ring.n > target_size:
            shells.append((ring.ring, outer_ring, next_ring.radius))
            outer_ring = next_ring.ring
            shell_size = 0
            target_size = _SHELL_GROWTH * target_size
    return [*shells, (rings[-1].ring, outer_ring, None)]
