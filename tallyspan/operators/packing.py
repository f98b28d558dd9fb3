"""Pack points into ``Blocks``, either with one shuffle or within their existing partitions."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tallyspan.functions.randomness import random_bucket
from tallyspan.operators.blocks import Blocks, group_columns, group_key
from tallyspan.operators.joins import join_lookup, get_shuffle_partitions
from tallyspan.settings import Limits, get_limits, splits_of_at_most
from tallyspan.workspace import checkpoint, persisted

_POINT_OVERHEAD_BYTES = 48
# Approximate ratio of a point's size in a block to its size in a compressed file.
_FILE_EXPANSION = 4
# Skip the shuffle if partition-local blocks would reach at least this average fill ratio.
_MIN_FILL = 1 / 8
# For parallelism, a group with at least this many blocks gets at least this many tile sides.
_MIN_SIDES = 4
_MAX_TILE_TASKS = 100_000


class _BlockSizeStats(NamedTuple):
    """Statistics on the number of blocks required per group.

    ``widest`` is the maximum block count, and ``oversized`` lists groups that need multiple blocks.
    ``fill_in_place`` is the mean size, in blocks, of one group within one input partition.
    ``n_bytes`` is the total size of all groups, if it was measured.
    """

    widest: int
    oversized: DataFrame | None = None
    fill_in_place: float = 0.0
    n_bytes: int = 0


def pack_blocks(
    points: DataFrame,
    by: Sequence[str] = (),
    rows: int | None = None,
    at_most: int | None = None,
) -> Blocks:
    """Randomly split each group into as few blocks as its size allows, numbered from 0.

    ``rows`` overrides the session's block size. ``at_most`` is a known upper bound on group size,
    which may avoid the pass that computes the sizes.
    """
    keyed = _key_by_group(points, by)
    return _pack_with_shuffle(keyed, by, _compute_size_stats(keyed, by, rows, at_most))


def pack_tiles(
    points: DataFrame, by: Sequence[str] = (), rows: int | None = None
) -> Blocks:
    """Split each group into multi-block chunks (sides) and build one row (tile) per pair of sides.

    A tile holds ``points`` and ``others``, which is null when a side is paired with itself.
    ``n_blocks`` and ``block`` refer to tiles. Each point is shuffled once per side, so sides are
    as large as a task allows.
    """
    keyed = _key_by_group(points, by)
    stats = _compute_size_stats(keyed, by, rows, None)
    if stats.widest == 1:
        blocks = _pack_with_shuffle(keyed, by, stats)
        return replace(
            blocks, table=blocks.table.withColumn("others", blocks.no_points())
        )
    spark = points.sparkSession
    blocks_per_side = get_limits(spark).tile_blocks
    max_sides = max(-(-stats.widest // blocks_per_side), min(stats.widest, _MIN_SIDES))
    n_sides = expr(
        f"int(greatest(ceil(n_blocks / {blocks_per_side}), least(n_blocks, {_MIN_SIDES})))"
    )
    side_id = random_bucket(n_sides, "point.id")
    with_side = _with_block_id(keyed, stats).withColumns({"n": n_sides, "own": side_id})
    replicated = with_side.selectExpr(
        "*", "explode(sequence(0L, n - 1)) as partner"
    ).selectExpr(
        "group",
        "n * (n + 1L) div 2 as n_blocks",
        "least(own, partner) * n + greatest(own, partner) as block",
        "own = partner as alone",
        "if(own <= partner, point, null) as point",
        "if(own > partner, point, null) as other",
    )
    n_tiles = max_sides * (max_sides + 1) // 2
    tile_columns = ["group", "n_blocks", "block"]
    # Use more partitions than tiles so that tiles rarely hash to the same partition.
    n_partitions = max(get_shuffle_partitions(spark), min(4 * n_tiles, _MAX_TILE_TASKS))
    partition_keys = ["group", "block"] if by else ["block"]
    tiles = replicated.repartition(n_partitions, *partition_keys).groupBy(
        *tile_columns, "alone"
    )
    tiles = tiles.agg(
        collect_list("point").alias("a"), collect_list("other").alias("b")
    )
    non_empty_tiles = tiles.where("size(a) > 0 and (alone or size(b) > 0)")
    columns = [*tile_columns, "a as points", "if(alone, null, b) as others"]
    return Blocks(non_empty_tiles.selectExpr(*columns), tuple(by), n_tiles)


def assign_blocks(
    points: DataFrame, by: Sequence[str], rows: int
) -> tuple[DataFrame, int]:
    """Return each ``point`` with its ``pack_blocks`` assignment, and the maximum ``n_blocks``."""
    keyed = _key_by_group(points, by)
    stats = _compute_size_stats(keyed, by, rows, None)
    return _with_block_id(keyed, stats), stats.widest


def packed(
    points: DataFrame, by: Sequence[str] = (), at_most: int | None = None
) -> AbstractContextManager[Blocks]:
    """Pack blocks for multiple passes, caching them within the context if any group is split.

    Ungrouped points and points in a few large groups are not shuffled. File splits and shuffle
    partitions are sized so that a task gets at most roughly the session's ``task_bytes``.
    """
    keyed = _key_by_group(points, by)
    if not by and at_most is None:
        return _pack_without_shuffle(keyed, by)
    stats = _compute_size_stats(keyed, by, None, at_most)
    if stats.widest > 1 and stats.fill_in_place >= _MIN_FILL:
        return _pack_without_shuffle(keyed, by)
    return cached(_pack_with_shuffle(keyed, by, stats))


@contextmanager
def cached(blocks: Blocks) -> Iterator[Blocks]:
    """Cache ``blocks`` within the context if any group is split; otherwise one pass is enough."""
    with persisted(blocks.table) if blocks.is_split else nullcontext():
        yield blocks


def _key_by_group(points: DataFrame, by: Sequence[str]) -> DataFrame:
    point = struct(*[name for name in points.columns if name not in by])
    return points.select(group_key(by), point.alias("point"))


def _compute_size_stats(
    table: DataFrame, by: Sequence[str], rows: int | None, at_most: int | None
) -> _BlockSizeStats:
    limits = get_limits(table.sparkSession)
    limits = replace(limits, block_rows=rows or limits.block_rows)
    if at_most is not None and at_most <= limits.block_rows:
        return _BlockSizeStats(widest=1)
    block_count = _estimate_block_count(limits, n_points="1", vec="point.vec")
    total_bytes = expr(_estimate_total_bytes_sql(n_points="1", vec="point.vec")).alias(
        "room"
    )
    if not by:
        max_blocks, n_bytes = table.agg(ceil(block_count), total_bytes).collect()[0]
        return _BlockSizeStats(max_blocks or 1, n_bytes=n_bytes or 0)
    grouped = table.withColumn("task", spark_partition_id()).groupBy("group")
    with _task_sized_splits(table.sparkSession):
        group_stats = checkpoint(
            grouped.agg(block_count, total_bytes, F.max("task").alias("last_task"))
        )
    totals = group_stats.selectExpr(
        "ceil(max(need))", "avg(need) / (max(last_task) + 1)", "sum(room)"
    )
    max_blocks, fill_ratio, n_bytes = totals.first()
    oversized = group_stats.where("need > 1").selectExpr(
        "group", "ceil(need) as n_blocks"
    )
    return _BlockSizeStats(max_blocks or 1, oversized, fill_ratio or 0.0, n_bytes or 0)


def _task_sized_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file splits to a size that one task can sort and cache."""
    return splits_of_at_most(spark, -(-get_limits(spark).task_bytes // _FILE_EXPANSION))


def _estimate_total_bytes_sql(n_points: str, vec: str) -> str:
    return f"sum({n_points} * (8L * size({vec}) + {_POINT_OVERHEAD_BYTES}))"


def _estimate_block_count(limits: Limits, n_points: str, vec: str) -> Column:
    """Build an aggregate of the blocks needed for rows of ``n_points`` vectors sized like ``vec``."""
    bytes_sql = _estimate_total_bytes_sql(n_points, vec)
    count_sql = f"greatest(sum({n_points}) / {limits.block_rows}, {bytes_sql} / {limits.block_bytes})"
    return expr(count_sql).alias("need")


def _with_block_id(table: DataFrame, stats: _BlockSizeStats) -> DataFrame:
    if stats.widest > 1 and stats.oversized is not None:
        table = join_lookup(table, stats.oversized, ["group"], "point.id", "left")
        table = table.fillna(1, "n_blocks")
    else:
        table = table.withColumn("n_blocks", lit(stats.widest).cast("long"))
    return table.withColumn(
        "block", random_bucket(col("n_blocks"), "point.id", "n_blocks")
    )


def _pack_with_shuffle(
    table: DataFrame, by: Sequence[str], stats: _BlockSizeStats
) -> Blocks:
    spark = table.sparkSession
    assigned = _with_block_id(table, stats)
    n_partitions = -(-stats.n_bytes // get_limits(spark).task_bytes)
    if n_partitions > get_shuffle_partitions(spark):
        partition_keys = ["group", "block"] if by else ["block"]
        assigned = assigned.repartition(n_partitions, *partition_keys)
    blocks = assigned.groupBy("group", "n_blocks", "block")
    return Blocks(
        blocks.agg(collect_list("point").alias("points")), tuple(by), stats.widest
    )


@contextmanager
def _pack_without_shuffle(table: DataFrame, by: Sequence[str]) -> Iterator[Blocks]:
    """Build cached blocks without a shuffle, merging them if the points fit in a single block."""
    spark = table.sparkSession
    with persisted(_split_partitions_into_blocks(table, by)) as blocks:
        block_count = _estimate_block_count(
            get_limits(spark), n_points="size(points)", vec="points[0].vec"
        )
        group_stats = blocks.groupBy(*group_columns(by)).agg(
            count("*").alias("n"), block_count
        )
        with _task_sized_splits(spark):
            max_blocks, required_blocks = group_stats.selectExpr(
                "max(n)", "ceil(ifnull(sum(need), 0))"
            ).first()
        if required_blocks <= 1 or max_blocks == 1:
            merged_points = flatten(collect_list("points")).alias("points")
            blocks = checkpoint(
                blocks.groupBy("group").agg(
                    F.min("block").alias("block"), merged_points
                )
            )
            max_blocks = 1
        blocks = blocks.coalesce(
            max(required_blocks, spark.sparkContext.defaultParallelism)
        )
        yield Blocks(
            blocks.withColumn("n_blocks", lit(max_blocks).cast("long")),
            tuple(by),
            max_blocks,
        )


def _split_partitions_into_blocks(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each partition into blocks at group boundaries and at the block size limit."""
    limits = get_limits(table.sparkSession)
    max_rows = limits.block_rows
    max_bytes = limits.block_bytes

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            rows_per_block = max(
                1, min(max_rows, max_bytes * len(batch) // batch.nbytes)
            )
            run_ends = [
                pc.run_end_encode(key).run_ends.to_pylist()
                for key in batch["group"].flatten()
            ]
            group_bounds = pairwise(sorted({0}.union(*run_ends)))
            offsets = [
                start
                for bounds in group_bounds
                for start in range(*bounds, rows_per_block)
            ]
            yield from (
                _to_block_batch(batch[start:end]) for start, end in pairwise(offsets)
            )
            pending = [batch[offsets[-1] :]]
        yield from map(_to_block_batch, pending)

    group_field, point_field = table.schema.toNullable()
    schema = StructType([group_field]).add("points", ArrayType(point_field.dataType))
    # Also sort by id so that a retried task rebuilds identical blocks.
    blocks = table.sortWithinPartitions(*group_columns(by), "point.id").mapInArrow(
        split_into_blocks, schema
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _to_block_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    points = pa.ListArray.from_arrays([0, len(rows)], rows["point"])
    return pa.record_batch({"group": rows["group"][:1], "points": points})
