"""Farthest-first traversal (Gonzalez, 1985) and the coresets built from it.

A traversal starts at a seeded random point and repeatedly adds the unselected point farthest from
its nearest center, breaking ties by lowest id. The first k centers cover all points within twice
the optimal radius. Results match the sequential algorithm exactly, but take only a few passes over
the data instead of one per center: each pass verifies an entire candidate sequence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyspan.functions.randomness import DEFAULT_SEED, random_sort_key
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import find_nearest_or_farthest
from tallyspan.kernels.traversal import traversal_rivals, traverse
from tallyspan.operators.blocks import (
    SELECTION_SCHEMA,
    ROW_INDICES_SCHEMA,
    Blocks,
    group_columns,
    explode_blocks,
)
from tallyspan.operators.nearest import assign_nearest_center
from tallyspan.operators.packing import packed
from tallyspan.operators.points import require_more_than_k_points
from tallyspan.settings import require_at_least
from tallyspan.workspace import checkpoint


def traverse_blocks(
    blocks: Blocks,
    k: int | str,
    seed: int | None = DEFAULT_SEED,
    first_id: int | None = None,
) -> DataFrame:
    """Run a farthest-first traversal and return one row per group.

    ``points`` holds the selected centers, and ``distances`` their gaps followed by the final radius.
    With neither a seed nor a ``first_id``, the first center is selected by the same rule as the rest.
    """
    n_centers = blocks.count_column(k)
    start_id = lit(first_id).cast("long")
    if first_id is None and seed is not None:
        keyed_ids = transform(
            "points.id", lambda id_: struct(random_sort_key(id_, seed), id_.alias("id"))
        )
        start_id = coalesce(get("guess", 0)["id"], array_min(keyed_ids)["id"])
    return blocks.converge(
        block_udf(traverse, SELECTION_SCHEMA)("points", n_centers, start_id),
        block_udf(traversal_rivals, ROW_INDICES_SCHEMA)(
            "points", n_centers, start_id, "guess", blocks.budget()
        ),
    )


def explode_centers(traversals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the result of ``traverse_blocks`` into one row per center."""
    gap = get("distances", col("pick") - 1).alias("gap")
    return explode_blocks(
        traversals, by, "pick", gap, get("distances", col("pick")).alias("radius")
    )


def farthest_first(
    points: DataFrame,
    k: int | str,
    by: Sequence[str] = (),
    seed: int | None = DEFAULT_SEED,
    at_most: int | None = None,
) -> DataFrame:
    """Select ``k`` centers per group in farthest-first order, or all points if there are fewer.

    ``k`` is a number or the name of one of the ``by`` columns. The result adds ``pick``, the 1-based
    selection order; ``gap``, the distance to the nearest earlier center; and ``radius``, the group's
    covering radius once this center is added. ``at_most`` is a known upper bound on group size.
    """
    with packed(points, by, at_most) as blocks:
        return explode_centers(traverse_blocks(blocks, k, seed), by)


def k_center(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, first_id: int | None = None
) -> DataFrame:
    """Select ``k`` centers, starting at ``first_id`` or at random. Requires more than ``k`` points."""
    require_more_than_k_points(points, k)
    if first_id is None:
        return farthest_first(points, k, seed=seed)
    if points.where(col("id") == first_id).isEmpty():
        raise ValueError(f"no point has the id {first_id}")
    with packed(points) as blocks:
        return explode_centers(traverse_blocks(blocks, k, first_id=first_id))


def extend_centers(points: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Select ``k`` additional centers by continuing the traversal from existing ``centers``.

    If ``centers`` is empty, the point with the lowest id is selected first and its ``gap`` is null.
    """
    if centers.isEmpty():
        new_centers = farthest_first(points, k, seed=None)
        return new_centers.withColumn("gap", when(col("pick") > 1, col("gap")))
    # The kernels initialize each point's squared distance to its nearest center from start_d2.
    assigned = assign_nearest_center(points, centers).select(
        *points.columns, col("d2").alias("start_d2")
    )
    return farthest_first(assigned, k, seed=None).drop("start_d2")


def select_centers_until_radius(
    points: DataFrame, shrink: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select centers until the radius is at most the first center's radius divided by ``shrink``.

    In ``d`` dimensions this takes at most ``(2 * shrink + 1) ** d`` centers, regardless of input size.
    """
    require_at_least(1, shrink=shrink)
    radii = F.slice("distances", 2, size("points"))
    within_target = transform(
        radii, lambda radius: radius <= get("distances", 1) / shrink
    )
    k = 32
    with packed(points) as blocks:
        while True:
            traversal = traverse_blocks(blocks, k, seed)
            traversal = traversal.withColumn(
                "needed", array_position(within_target, True)
            )
            if traversal.where("needed = 0").isEmpty():
                return explode_centers(
                    traversal.withColumn("points", F.slice("points", 1, "needed"))
                )
            k *= 2


def coreset(
    points: DataFrame,
    k: int,
    n_buckets: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a coreset of at most ``n_buckets * k`` points by selecting ``k`` per id ``bucket``."""
    require_at_least(1, k=k, n_buckets=n_buckets)
    bucketed = points.withColumn("bucket", pmod("id", n_buckets).cast("int"))
    return farthest_first(bucketed, k, [*by, "bucket"], seed).drop("gap", "radius")


def k_center_from_coreset(
    points: DataFrame, k: int, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``k`` centers from a coreset and add their covering ``radius`` over all points."""
    coreset_points = coreset(points, k, n_buckets, seed=seed).select(*points.columns)
    centers = checkpoint(
        farthest_first(coreset_points, k, seed=seed, at_most=k * n_buckets)
    )
    radius = assign_nearest_center(points, centers).agg(F.max("dist")).scalar()
    return centers.drop("gap").withColumn("radius", radius)


def build_weighted_coreset(
    points: DataFrame, k: int, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``k`` centers per group, each representing the points nearest to it.

    ``weight`` counts the points assigned to a center, and ``radius`` is their maximum distance from
    it. Ties go to the earliest selected center.
    """

    def compute_center_stats(block: Block, center_block: Block):
        center_indices, d2 = find_nearest_or_farthest(
            block.vecs, center_block.as_given().vecs
        )
        max_d2 = np.zeros(len(center_block))
        np.maximum.at(max_d2, center_indices, d2)
        return np.bincount(center_indices, minlength=len(center_block)), np.sqrt(max_d2)

    stats_expr = block_udf(
        compute_center_stats, "weight array<bigint>, radius array<double>"
    )("points", "picks")
    with packed(points.select(*by, "id", "vec"), by) as blocks:
        centers = checkpoint(
            traverse_blocks(blocks, k, seed).selectExpr("group", "points as picks")
        )
        partial_stats = (
            blocks.attach(centers)
            .table.select("group", "picks", stats_expr.alias("tally"))
            .select("group", "picks", "tally.*")
            .select("group", posexplode(arrays_zip("picks", "weight", "radius")))
        )
        totals = partial_stats.groupBy("group", "pos", "col.picks").agg(
            F.sum("col.weight").alias("weight"), F.max("col.radius").alias("radius")
        )
        selection_order = (col("pos") + 1).alias("pick")
        return blocks.detach(
            totals.select(
                *group_columns(by), "picks.*", selection_order, "weight", "radius"
            )
        )
