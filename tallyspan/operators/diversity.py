"""Diversity maximization: select k points with a large mean pairwise distance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftleft,
    sort_array,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.functions.vectors import mean_pair_distance, pair_distances
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.exchange import exchange_rivals, improve_by_swaps
from tallyspan.operators.blocks import (
    SELECTION_SCHEMA,
    ROW_INDICES_SCHEMA,
    explode_blocks,
)
from tallyspan.operators.matching import diverse_subset
from tallyspan.operators.packing import packed
from tallyspan.operators.sampling import sample_exact
from tallyspan.operators.traversal import coreset, farthest_first
from tallyspan.settings import require_at_least
from tallyspan.workspace import checkpoint


def maximize_diversity(
    points: DataFrame,
    k: int,
    n_buckets: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` diverse points per group by matching within a coreset (Indyk et al., 2014).

    Adds a 1-based ``pick`` and the ``mean_distance`` of the group's selected points.
    """
    return match_coreset(coreset(points, k, n_buckets, by, seed), k, k * n_buckets, by)


def match_coreset(
    coreset_points: DataFrame, k: int | str, at_most: int, by: Sequence[str] = ()
) -> DataFrame:
    """Greedily match coresets of up to ``at_most`` points, breaking ties by bucket, then pick."""
    sort_key = shiftleft(col("bucket").cast("long"), 32) + col("pick")
    rekeyed = coreset_points.withColumns({"_id": col("id"), "id": sort_key}).drop(
        "bucket", "pick"
    )
    selected = diverse_subset(rekeyed, k, by, at_most)
    return selected.withColumn("id", col("_id")).drop("_id", "pair_dist")


def local_search(
    points: DataFrame, k: int, by: Sequence[str] = (), tolerance: float = 1e-4
) -> DataFrame:
    """Select ``k`` points per group such that no single swap within the group improves them.

    A swap is an improvement if the relative increase in mean distance exceeds ``tolerance``.
    Adds ``slot`` (1-based, in id order) and ``mean_distance``.
    """
    require_at_least(1, k=k)
    require_at_least(1e-12, tolerance=tolerance)

    def find_local_optimum(block: Block, initial_subset: Block | None):
        return improve_by_swaps(block, k, initial_subset, tolerance).rows, []

    solve_udf = block_udf(find_local_optimum, SELECTION_SCHEMA)
    candidates_udf = block_udf(exchange_rivals, ROW_INDICES_SCHEMA)
    with packed(points, by) as blocks:
        subsets = blocks.converge(
            solve_udf("points", "guess"),
            candidates_udf("points", lit(k), "guess", lit(tolerance), blocks.budget()),
        )
    scored = subsets.withColumn("mean_distance", mean_pair_distance(col("points.vec")))
    return explode_blocks(scored, by, col("pick").alias("slot"), "mean_distance")


def diversity_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    bucket_counts: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate ``maximize_diversity`` for each combination of ``k`` and ``n_buckets``.

    Returns the ``coreset_size`` and ``mean_distance`` of each combination.

    A smaller k's coreset is a prefix of the largest one's, so each bucket is traversed only once.
    Bucket counts are processed sequentially so that only one copy of the points is cached at a
    time.
    """
    require_at_least(1, k=min(k_values), n_buckets=min(bucket_counts))
    k_col = explode(lit(sorted(set(k_values)))).alias("k")
    n_buckets_col = explode(lit(sorted(set(bucket_counts)))).alias("n_buckets")
    param_cols = ["k", "n_buckets"]

    def build_largest_coreset(n_buckets: int) -> DataFrame:
        coreset_points = coreset(
            points.select("id", "vec"), max(k_values), n_buckets, seed=seed
        )
        return coreset_points.withColumn("n_buckets", lit(n_buckets))

    largest_coresets = checkpoint(
        reduce(DataFrame.union, map(build_largest_coreset, sorted(set(bucket_counts))))
    )
    coresets = largest_coresets.select("*", k_col).where("pick <= k")
    scores = match_coreset(
        coresets, "k", max(k_values) * max(bucket_counts), param_cols
    ).where("pick = 1")
    coreset_sizes = coresets.groupBy(*param_cols).agg(count("*").alias("coreset_size"))
    param_grid = (
        points.sparkSession.range(1, numPartitions=1)
        .select(k_col)
        .select("k", n_buckets_col)
    )
    return (
        param_grid.join(coreset_sizes, param_cols, "left")
        .join(scores.select(*param_cols, "mean_distance"), param_cols, "left")
        .fillna(0, "coreset_size")
    )


def compare_methods(
    points: DataFrame, k: int, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``mean_distance`` and ``min_distance`` of the ``k`` points each ``method`` selects."""
    points = points.select("id", "vec")

    def score(method: str, selected: DataFrame) -> DataFrame:
        return selected.agg(sort_array(collect_list("vec")).alias("vecs")).select(
            lit(method).alias("method"),
            mean_pair_distance(col("vecs")).alias("mean_distance"),
            array_min(pair_distances(col("vecs"))).alias("min_distance"),
        )

    return (
        score("random", sample_exact(points, k, seed=seed))
        .union(score("k_center", farthest_first(points, k, seed=seed)))
        .union(score("two_round", maximize_diversity(points, k, n_buckets, seed=seed)))
    )
