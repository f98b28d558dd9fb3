"""Linear-time approximations of all-pairs distance statistics.

Every point is sampled equally often. This avoids the error that simple random sampling introduces
by over- or undersampling distant outliers.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
)

from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import squared_distances
from tallyspan.operators.blocks import group_columns
from tallyspan.operators.packing import pack_blocks
from tallyspan.operators.pairs import aggregate_tile_distances
from tallyspan.operators.partitioning import coalesce_splits
from tallyspan.settings import require_at_least

# Sampled distances are reduced to at least this many order statistics to compute the quantiles.
_MIN_STATISTICS = 20_000


def approx_mean_distance(
    points: DataFrame, by: Sequence[str] = (), block_rows: int = 2048
) -> DataFrame:
    """Return each group's ``n_points`` and a ``mean_distance`` estimated within random blocks.

    The mean is exact for a single-block group, null for a single point, and otherwise typically
    within 0.01%. Increasing ``block_rows`` reduces the error at a proportionally higher cost.
    """
    require_at_least(2, block_rows=block_rows)
    blocks = pack_blocks(points.select(*by, "id", "vec"), by, block_rows).table
    distance_sum = aggregate_tile_distances("points")["sum"]
    block_sums = blocks.select(
        *group_columns(by), size("points").alias("n"), distance_sum.alias("total")
    )
    return block_sums.groupBy(*by).agg(
        expr("ifnull(sum(n), 0) as n_points"),
        expr("sum(try_divide(2 * total, n - 1)) / sum(nullif(n, 1)) as mean_distance"),
    )


def approx_distance_quantiles(
    points: DataFrame,
    percentiles: Sequence[int],
    block_rows: int = 2048,
    min_pairs: int = 2_100_000,
) -> DataFrame:
    """Estimate pairwise distance percentiles as rows of ``pct``, ``dist`` and ``n_points``.

    Each random block of ``block_rows`` points is treated as a circular array. Each point is paired
    with enough successors (at least one) to yield ``min_pairs`` pairs. The rank error is typically
    below 0.1%. Returns no rows if there are no pairs.
    """
    require_at_least(2, block_rows=block_rows, min_pairs=min_pairs)

    def compute_order_statistics(block: Block, n_blocks: int):
        n = len(block)
        rng = np.random.default_rng(abs(int(block.ids[0])))
        circular_vecs = np.asfortranarray(np.tile(rng.permutation(block.vecs), (2, 1)))
        shifts = range(1, min(n // 2, 1 + min_pairs // (n * n_blocks)) + 1)
        # A shift of exactly n / 2 yields every pair twice, so keep only the first half.
        d2 = [
            squared_distances(circular_vecs[:n], circular_vecs[s : s + n])[
                : s if 2 * s == n else n
            ]
            for s in shifts
        ]
        d2 = np.sort(np.concatenate([[], *d2]))
        n_statistics = min(len(d2), max(64, _MIN_STATISTICS // n_blocks))
        return np.sqrt(
            d2[
                (
                    (np.arange(n_statistics) + rng.random()) * len(d2) // n_statistics
                ).astype(int)
            ]
        )

    blocks = pack_blocks(points.select("id", "vec"), rows=block_rows).table
    statistics = block_udf(compute_order_statistics, "array<double>")(
        "points", "n_blocks"
    )
    exploded = blocks.select(size("points").alias("n"), posexplode_outer(statistics))
    summary = coalesce_splits(exploded).agg(
        percentile_approx("col", [pct / 100 for pct in percentiles]).alias("dist"),
        expr("sum(if(ifnull(pos, 0) = 0, n, 0)) as n_points"),
    )
    return summary.withColumn("pct", lit(list(percentiles))).select(
        inline(arrays_zip("pct", "dist")), "n_points"
    )
