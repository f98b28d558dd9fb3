"""Comparing every point with a second set of points, the targets.

Targets that pass the size check travel to the points, which are not shuffled. Larger sets of
targets are cut into parts, and an equi-join brings each block of points to each part.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from tallyspan.functions.vectors import squared_distance
from tallyspan.kernels.block import Block, block_udf
from tallyspan.kernels.distances import find_nearest_or_farthest
from tallyspan.operators.blocks import Blocks
from tallyspan.operators.joins import fits_broadcast, join_compute_heavy
from tallyspan.operators.packing import assign_blocks, pack_blocks
from tallyspan.operators.points import get_dimension
from tallyspan.operators.ranking import get_top_k_rows


def assign_nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the nearest center's id as ``center_id`` (ties: lowest), with ``d2`` and ``dist``.

    Without centers there are no rows.
    """
    merged = expr("min_by(center_id, (d2, center_id))")
    scores = {"center_id": ("bigint", merged), "d2": ("double", F.min("d2"))}
    assigned = score_against_targets(
        points, centers.select("id", "vec"), _nearest, scores
    )
    return assigned.withColumn("dist", sqrt("d2"))


def assign_farthest_target(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the farthest target's id as ``far_id`` (ties: lowest), with ``d2``."""
    merged = expr("min_by(far_id, (-d2, far_id))")
    scores = {"far_id": ("bigint", merged), "d2": ("double", F.max("d2"))}
    return score_against_targets(points, targets.select("id", "vec"), _farthest, scores)


def find_farthest_points(
    points: DataFrame, centers: DataFrame, k: int = 1
) -> DataFrame:
    """The ``k`` points farthest from their nearest center. The first gives the covering radius."""
    assigned = assign_nearest_center(points, centers).drop("vec", "d2")
    return get_top_k_rows(assigned, k, [desc("dist"), "id"])


def compute_cross_distances(points: DataFrame, probes: DataFrame) -> DataFrame:
    """One row per point and probe: the point's columns, ``probe_id``, ``d2`` and ``dist``."""
    probes = probes.select("id", "vec")
    if fits_broadcast(probes):
        met = points.withColumn(
            "targets", probes.agg(collect_list(struct("*"))).scalar()
        )
    else:
        met = _join_target_chunks(
            *assign_blocks(points, (), 4096), pack_blocks(probes, rows=256)
        )
        met = met.select("point.*", "targets")
    d2 = squared_distance("vec", "probe.vec", get_dimension(probes))
    pairs = met.select(*points.columns, explode("targets").alias("probe"))
    measured = pairs.select(
        *points.columns, col("probe.id").alias("probe_id"), d2.alias("d2")
    )
    return measured.withColumn("dist", sqrt("d2"))


def score_against_targets(
    points: DataFrame,
    targets: DataFrame,
    kernel: Callable[[Block, Block], Sequence[np.ndarray]],
    scores: dict[str, tuple[str, Column]],
    uses: Sequence[str] = ("id", "vec"),
    part_rows: int | None = None,
) -> DataFrame:
    """Add to every point the values that ``kernel(points, targets)`` computes for it.

    ``scores`` gives each value a name, a type and the aggregate that merges its results for
    several parts of the targets. The kernel sees the point columns in ``uses``.
    """
    if (side := collect_block_if_small(targets)) is not None:
        names = list(scores)

        def score(structs: pa.Array) -> pa.Array:
            with np.errstate(over="ignore", invalid="ignore"):
                return pa.StructArray.from_arrays(
                    kernel(Block.of(structs), side), names
                )

        score.__name__ = kernel.__name__
        udf = arrow_udf(
            score, ", ".join(f"{name} {kind}" for name, (kind, _) in scores.items())
        )
        scored = points.where(lit(len(side) > 0)).withColumn(
            "_score", udf(struct(*uses))
        )
        return scored.select(*points.columns, "_score.*")

    def score_block(block: Block, part: Block):
        return block.ids, *kernel(block, part)

    blocks = pack_blocks(points.select(*uses))
    met = _join_target_chunks(
        blocks.table, blocks.widest, pack_blocks(targets, rows=part_rows)
    )
    arrays = ", ".join(f"{name} array<{kind}>" for name, (kind, _) in scores.items())
    udf = block_udf(score_block, f"id array<bigint>, {arrays}")
    partial = met.select(udf("points", "targets").alias("score")).select("score.*")
    per_point = partial.select(inline(arrays_zip("id", *scores))).groupBy("id")
    return points.join(
        per_point.agg(*[agg.alias(name) for name, (_, agg) in scores.items()]), "id"
    )


def collect_block_if_small(targets: DataFrame) -> Block | None:
    """The targets as one block that tasks can carry, or None if they fail the size check."""
    if not fits_broadcast(targets):
        return None
    return Block.of(targets.toArrow().to_struct_array().combine_chunks()).by_id()


def _nearest(block: Block, targets: Block) -> tuple[np.ndarray, np.ndarray]:
    targets = targets.first_copies(1)
    places, d2 = find_nearest_or_farthest(block.vecs, targets.vecs)
    return targets.ids[places], d2


def _farthest(block: Block, targets: Block) -> tuple[np.ndarray, np.ndarray]:
    targets = targets.first_copies(1)
    _, first, copy_of = np.unique(
        block.vector_keys(), return_index=True, return_inverse=True
    )
    places, d2 = find_nearest_or_farthest(
        block.vecs[first], targets.vecs, farthest=True
    )
    return targets.ids[places][copy_of], d2[copy_of]


def _join_target_chunks(numbered: DataFrame, n_blocks: int, parts: Blocks) -> DataFrame:
    """Each row of ``numbered`` once per part, with that part's points as ``targets``."""
    left = numbered.selectExpr("*", f"explode(sequence(0, {parts.widest - 1})) as part")
    right = parts.table.selectExpr(
        f"explode(sequence(0, {n_blocks - 1})) as block",
        "block as part",
        "points as targets",
    )
    return join_compute_heavy(left, right, ["block", "part"], n_blocks * parts.widest)
