"""Greedy matching (Hassin, Rubinstein and Tamir, 1997): repeatedly match the farthest unused pair.

The result is exact, but few pairs are compared. Groups that span multiple blocks are pruned first,
using the triangle inequality to discard points that cannot be far enough from any other. Pruning
repeats as long as it halves the point count. Only the points that cannot be pruned, such as points
on a sphere, are then compared across all pairs of blocks.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
)

from tallyspan.functions.vectors import distance, mean_pair_distance
from tallyspan.kernels import matching, sieve
from tallyspan.kernels.block import block_udf
from tallyspan.operators.blocks import (
    SELECTION_SCHEMA,
    ROW_INDICES_SCHEMA,
    Blocks,
    choose,
    group_columns,
    take,
    explode_blocks,
)
from tallyspan.operators.packing import cached, pack_blocks, pack_tiles, packed
from tallyspan.workspace import checkpoint

_PRUNING_BOUNDS_SCHEMA = (
    "marks array<int>, pivots array<int>, middle array<double>, floor double"
)


def diverse_subset(
    points: DataFrame, k: int | str, by: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Select ``k`` diverse points per group, with a mean distance of at least half the optimum.

    ``k`` is an integer or the name of one of the ``by`` columns. Each pair lists its lower id
    first, and ties are broken by lowest ids. If ``k`` is odd, the last point is the one with the
    lowest remaining id. Groups of ``k`` or fewer points are returned in full, in id order.

    Adds a 1-based ``pick``, ``pair_dist`` (null for an unpaired point) and the ``mean_distance`` of
    the group's subset.
    """
    with packed(points, by, at_most) as blocks:
        subsets = match_blocks(blocks, k)
    scored = subsets.withColumn("mean_distance", mean_pair_distance(col("points.vec")))
    pair_dist = get("distances", col("pick") - 1).alias("pair_dist")
    return explode_blocks(scored, by, "pick", pair_dist, "mean_distance")


def find_farthest_pair(
    points: DataFrame, by: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Return the farthest pair ``id_a < id_b`` and its ``dist`` for each group.

    Ties are broken by lowest ids. Groups with fewer than two points are omitted.
    """
    with packed(points.select(*by, "id", "vec"), by, at_most) as blocks:
        return find_farthest_pair_in_blocks(blocks)


def find_farthest_pair_in_blocks(blocks: Blocks) -> DataFrame:
    """Compute ``find_farthest_pair`` for points that are already packed into blocks."""
    # A single-point group has no second point, so explode drops its row.
    pairs = match_blocks(blocks, 2).withColumn(
        "second", explode(F.slice("points", 2, 1))
    )
    a, b = get("points", 0), col("second")
    return pairs.select(
        *group_columns(blocks.by),
        a["id"].alias("id_a"),
        b["id"].alias("id_b"),
        distance(a["vec"], b["vec"]).alias("dist"),
    )


def match_blocks(blocks: Blocks, k: int | str) -> DataFrame:
    """Return one row per group with the ordered matched ``points`` and their pair ``distances``."""
    k_col = blocks.count_column(k)
    return choose(
        _reduce_to_candidates(blocks, k_col),
        block_udf(matching.match, SELECTION_SCHEMA)("points", k_col),
    )


def _reduce_to_candidates(blocks: Blocks, k: Column) -> DataFrame:
    """Reduce each group to a single block that yields the same matching as the full group."""
    if not blocks.is_split:
        return blocks.table
    single_block_groups = blocks.table.where("n_blocks = 1").select(
        "group", take("points", _select_candidates(k))
    )
    pruned = _prune_points(blocks.where("n_blocks > 1"), k).union(single_block_groups)
    candidates = checkpoint(explode_blocks(pruned, blocks.by))
    repacked = pack_blocks(candidates, blocks.by)
    if 2 * repacked.widest > blocks.widest:
        return _merge_tile_candidates(pack_tiles(candidates, blocks.by), k)
    with cached(repacked):
        return _reduce_to_candidates(repacked, k)


def _prune_points(blocks: Blocks, k: Column) -> DataFrame:
    """Return ``group`` and a pruned set of ``points`` that yields the same matching.

    The first pass finds landmarks, whose own matching gives a lower bound on the relevant
    distances. The second computes the extents of the other points, and the third drops those that
    cannot belong to a pair above the lower bound.
    """
    landmark_candidates = blocks.reduce(
        block_udf(sieve.outline, ROW_INDICES_SCHEMA)("points", k, blocks.budget())
    )
    bounds = landmark_candidates.withColumn(
        "frame", block_udf(sieve.frame, _PRUNING_BOUNDS_SCHEMA)("points", k)
    ).select(
        "group",
        take("points", "frame.marks").alias("marks"),
        take("points", "frame.pivots").alias("pivots"),
        "frame.middle",
        "frame.floor",
    )
    blocks = blocks.attach(checkpoint(bounds))
    input_cols = ["points", "marks", "pivots", "middle"]

    extents = block_udf(sieve.extents, "array<double>")(*input_cols)
    max_extents = (
        blocks.table.select("group", posexplode(extents).alias("place", "reach"))
        .groupBy("group", "place")
        .agg(F.max("reach").alias("reach"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("place", "reach")))["reach"].alias("reach"))
    )
    blocks = blocks.attach(checkpoint(max_extents))

    candidate_indices = block_udf(sieve.survivors, ROW_INDICES_SCHEMA)(
        *input_cols, "reach", "floor", k
    )
    return blocks.table.select(
        "group", take("points", candidate_indices).alias("points")
    )


def _merge_tile_candidates(tiles: Blocks, k: Column) -> DataFrame:
    """Merge the candidate points from all tiles into one block per group."""
    gather_sql = (
        "transform(rows, i -> ifnull(get(points, i), get(others, i - size(points))))"
    )
    tile_candidates = (
        tiles.table.withColumn("rows", _select_candidates(k, "others"))
        .withColumn("points", expr(gather_sql))
        .drop("rows", "others")
    )
    return replace(tiles, table=tile_candidates).reduce(_select_candidates(k))


def _select_candidates(k: Column, *other_cols: str) -> Column:
    return block_udf(matching.contenders, ROW_INDICES_SCHEMA)(k, "points", *other_cols)
