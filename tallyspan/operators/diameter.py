"""The exact diameter D of a point set, and two approximations that lie between D/2 and D."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.functions.vectors import pair_distances
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import find_nearest_or_farthest
from tallyspan.operators.blocks import Blocks, group_columns, group_key
from tallyspan.operators.matching import (
    find_farthest_pair,
    find_farthest_pair_in_blocks,
)
from tallyspan.operators.nearest import assign_farthest_target
from tallyspan.operators.packing import packed
from tallyspan.operators.points import require_more_than_k_points
from tallyspan.operators.sampling import sample_exact, exclude_by_id
from tallyspan.operators.traversal import k_center, traverse_blocks
from tallyspan.settings import require_at_least
from tallyspan.workspace import checkpoint


def diameter_exact(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``n_points``, ``diameter`` and farthest pair ``id_a < id_b``.

    With fewer than two points the diameter is 0 and the ids are null.
    """
    with packed(points.select(*by, "id", "vec"), by) as blocks:
        block_sizes = blocks.table.select(*group_columns(by), size("points").alias("n"))
        pairs_and_sizes = find_farthest_pair_in_blocks(blocks).unionByName(
            block_sizes, allowMissingColumns=True
        )
        return blocks.detach(
            pairs_and_sizes.groupBy(*by).agg(
                coalesce(F.sum("n"), lit(0)).alias("n_points"),
                coalesce(F.max("dist"), lit(0.0)).alias("diameter"),
                F.max("id_a").alias("id_a"),
                F.max("id_b").alias("id_b"),
            )
        )


def diameter_sampled(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Estimate the diameter as the maximum distance from ``k`` sampled points to the rest.

    Returns one row with ``diameter``, ``sample_id`` and ``other_id``. Requires more than ``k``
    points.
    """
    require_more_than_k_points(points, k)
    points = points.select("id", "vec")
    sample = checkpoint(sample_exact(points, k, seed=seed))
    distances = assign_farthest_target(exclude_by_id(points, sample), sample).drop(
        "vec"
    )
    farthest = distances.orderBy(desc("d2"), "far_id", "id").limit(1)
    return farthest.selectExpr(
        "sqrt(d2) as diameter", "far_id as sample_id", "id as other_id"
    )


def diameter_k_center(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute the diameter of ``k`` farthest-first centers. Requires more than ``k`` points.

    Returns one row with ``diameter`` and ``id_a < id_b``, which are 0 and null for a single center.
    """
    pair = find_farthest_pair(k_center(points.select("id", "vec"), k, seed), at_most=k)
    return pair.selectExpr(
        "ifnull(max(dist), 0) as diameter", "max(id_a) id_a", "max(id_b) id_b"
    )


def diameter_sweep(
    points: DataFrame, k_values: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Both estimates and the exact value, for each of ``ks`` that is below the number of points.

    Smaller samples and traversals are prefixes of the largest, so each is computed only once.
    """
    require_at_least(1, k=min(k_values))
    points = points.select("id", "vec")
    k_values = sorted(set(k_values))
    with packed(points) as blocks:
        sampled = sampled_diameters(
            blocks, sample_exact(points, k_values[-1], seed=seed), k_values
        )
        centers = traverse_blocks(blocks, k_values[-1], seed).withColumn(
            "k", explode(lit(k_values))
        )
        exact_diameter = find_farthest_pair_in_blocks(blocks).select("dist").scalar()
    center_diameter = array_max(pair_distances(F.slice("points.vec", 1, "k")))
    return sampled.join(centers, "k").select(
        "k",
        "sampled_diameter",
        coalesce(center_diameter, lit(0.0)).alias("center_diameter"),
        exact_diameter.alias("exact_diameter"),
    )


def sampled_diameters(
    blocks: Blocks, sampled_points: DataFrame, k_values: list[int]
) -> DataFrame:
    """Compute ``sampled_diameter`` over ``blocks`` per ``k``, using the first ``k`` samples."""

    def max_squared_distances(block: Block, sample: Block):
        results = []
        for k in k_values:
            sample_prefix = sample.as_given()[:k]
            if unsampled := block[~np.isin(block.ids, sample_prefix.ids)]:
                results.append(
                    (
                        k,
                        find_nearest_or_farthest(
                            sample_prefix.vecs, unsampled.vecs, farthest=True
                        )[1].max(),
                    )
                )
        return results

    sorted_sample = sort_array(collect_list(struct("draw", "id", "vec"))).alias(
        "sample"
    )
    sample = checkpoint(
        sampled_points.agg(sorted_sample).select(group_key(()), "sample")
    )
    max_d2_per_k = block_udf(
        max_squared_distances, "array<struct<k: int, d2: double>>"
    )("points", "sample")
    block_maxima = blocks.attach(sample).table.select(inline(max_d2_per_k))
    return blocks.detach(
        block_maxima.groupBy("k").agg(sqrt(F.max("d2")).alias("sampled_diameter"))
    )
