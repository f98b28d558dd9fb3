"""Exact pairwise distances and statistics within each group.

The computation is inherently quadratic, so it is split into tiles of bounded size. For large
datasets, see ``estimates`` for linear-time alternatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnull,
    least,
    lit,
    size,
    try_divide,
    when,
)

from tallyspan.functions.vectors import distance
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import distance_sum_and_max
from tallyspan.operators.blocks import group_columns, join_tiles
from tallyspan.operators.packing import assign_blocks, pack_tiles
from tallyspan.settings import get_limits


def compute_pairwise_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distance matrix as one ``dist`` row per pair with ``id_a < id_b``.

    This is the only operator that materializes pairs as rows, since they are its output.
    """
    block_rows = min(1024, get_limits(points.sparkSession).block_rows)
    assigned, max_blocks = assign_blocks(
        points.select(*by, "id", "vec"), by, block_rows
    )
    pairs = join_tiles(assigned, "point", by, max_blocks).where(
        "low < high or point.id < other.id"
    )
    dist = distance("point.vec", "other.vec")
    for dim in (2, 3):
        unrolled_dist = distance("point.vec", "other.vec", dim)
        dist = when(size("point.vec") == dim, unrolled_dist).otherwise(dist)
    return pairs.select(
        *group_columns(by),
        least("point.id", "other.id").alias("id_a"),
        greatest("point.id", "other.id").alias("id_b"),
        dist.alias("dist"),
    )


def compute_pair_statistics(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points``, ``n_pairs``, ``diameter`` and ``mean_distance`` for each group.

    Distances are aggregated within tiles and never materialized as rows. With fewer than two
    points, the diameter is 0 and the mean is null.
    """
    block_rows = min(4096, get_limits(points.sparkSession).block_rows)
    tiles = pack_tiles(points.select(*by, "id", "vec"), by, block_rows).table
    diagonal_size = when(isnull("others"), size("points")).alias("n")
    group_stats = (
        tiles.select(
            *group_columns(by),
            diagonal_size,
            aggregate_tile_distances("points", "others").alias("tile"),
        )
        .groupBy(*by)
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_points"),
            coalesce(F.max("tile.max"), lit(0.0)).alias("diameter"),
            F.sum("tile.sum").alias("total"),
        )
        .withColumn("n_pairs", expr("n_points * (n_points - 1) div 2"))
    )
    mean_distance = try_divide("total", "n_pairs").alias("mean_distance")
    return group_stats.select(*by, "n_points", "n_pairs", "diameter", mean_distance)


def aggregate_tile_distances(*block_columns: str) -> Column:
    """Return the ``sum`` and ``max`` of the distances between two block columns, or within one."""

    def aggregate_distances(block: Block, other: Block | None = None):
        return distance_sum_and_max(block.vecs, other.vecs if other else None)

    return block_udf(aggregate_distances, "sum double, max double")(*block_columns)
