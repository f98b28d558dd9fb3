"""Blocks of points: the bounded unit of work for the point-set operators.

A group that fits in one block is processed by a single kernel call. Larger groups are split across
blocks, and therefore across tasks, however skewed the data is. Blocks are built by ``packing``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    first,
    flatten,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from tallyspan.functions.randomness import random_bucket
from tallyspan.operators.joins import join_compute_heavy, join_lookup, null_safe_join
from tallyspan.settings import get_limits, require_at_least
from tallyspan.workspace import checkpoint

# Kernel return types: row indices within a block, and an ordered selection of points.
ROW_INDICES_SCHEMA = "array<int>"
SELECTION_SCHEMA = "struct<rows: array<int>, distances: array<double>>"

_BLOCK_COLUMNS = ("group", "n_blocks", "block", "points")


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one row per block.

    ``group`` is a struct of the ``by`` columns, and ``points`` is an array of structs with all
    other input columns. ``block`` identifies a block within its group, ``n_blocks`` is an upper
    bound on the group's block count, and ``widest`` is the maximum ``n_blocks``.
    """

    table: DataFrame
    by: tuple[str, ...]
    widest: int

    @property
    def is_split(self) -> bool:
        return self.widest > 1

    def where(self, condition: str) -> "Blocks":
        return replace(self, table=self.table.where(condition))

    def attach(self, per_group: DataFrame) -> "Blocks":
        """Join each block to its group's row in ``per_group``, dropping unmatched groups."""
        if not self.by:
            # Broadcast the single row, since every task needs it.
            return replace(
                self, table=null_safe_join(self.table, broadcast(per_group), ["group"])
            )
        return replace(
            self, table=join_lookup(self.table, per_group, ["group"], "block")
        )

    def detach(self, result: DataFrame) -> DataFrame:
        """Checkpoint ``result`` if needed, so it does not rely on the cache ``packed`` releases."""
        return checkpoint(result) if self.is_split else result

    def no_points(self) -> Column:
        """Return a null literal with the data type of ``points``."""
        return lit(None).cast(self.table.schema["points"].dataType)

    def count_column(self, k: int | str) -> Column:
        """Return the number of points to select, given a constant or a ``by`` column name."""
        if isinstance(k, str):
            return col("group")[k]
        require_at_least(1, k=k)
        return lit(k)

    def budget(self) -> Column:
        """Return how many points a block may keep in ``reduce`` to avoid oversized merged blocks."""
        limits = get_limits(self.table.sparkSession)
        capacity_sql = f"least({limits.block_rows}, {limits.block_bytes} div (8 * size(points[0].vec)))"
        return expr(
            f"least({capacity_sql} div least(n_blocks, {limits.fan_in}), size(points) div 4)"
        )

    def reduce(self, keep_indices: Column) -> DataFrame:
        """Tree-reduce to one block per group, pruning to ``keep_indices`` before each merge."""
        fan_in = get_limits(self.table.sparkSession).fan_in
        passthrough_aggs = [
            first(name).alias(name)
            for name in self.table.columns
            if name not in _BLOCK_COLUMNS
        ]
        pruned = take("points", keep_indices)
        merged = flatten(collect_list("points")).alias("points")
        n_parents = ceil(col("n_blocks") / fan_in)
        parent_keys = [
            n_parents.alias("n_blocks"),
            random_bucket(n_parents, "block", "n_blocks").alias("block"),
        ]
        df, max_blocks = self.table, self.widest
        while max_blocks > 1:
            df = df.withColumn("points", pruned)
            df = df.groupBy("group", *parent_keys).agg(merged, *passthrough_aggs)
            max_blocks = -(-max_blocks // fan_in)
        return df

    def converge(self, selection: Column, candidate_indices: Column) -> DataFrame:
        """Iterate each group's selection to a fixed point. The output schema matches ``choose``.

        Both expressions read the previous selection from the ``guess`` column, initially null.
        ``candidate_indices`` identifies the points in a block that could change it, and
        ``selection`` selects from the candidates of all blocks. A group has converged when its
        selection is unchanged. Each iteration scans the unconverged groups once and shuffles only
        their candidates.
        """
        initial = replace(self, table=self.table.withColumn("guess", self.no_points()))
        if not self.is_split:
            return choose(initial.table, selection)
        candidates = (
            initial.where("n_blocks > 1")
            .reduce(candidate_indices)
            .withColumn("done", lit(False))
        )
        unsplit = initial.table.where("n_blocks = 1").withColumn("done", lit(True))
        state = checkpoint(choose(candidates.unionByName(unsplit), selection, "done"))
        converged = state.where("done")
        while not (pending := state.where("not done")).isEmpty():
            candidates = self.attach(
                pending.selectExpr("group", "points as guess")
            ).reduce(candidate_indices)
            state = choose(candidates, selection, "guess").withColumn(
                "done", expr("points.id = guess.id")
            )
            state = checkpoint(state.drop("guess"))
            converged = converged.unionByName(state.where("done"))
        return converged.drop("done")


def join_tiles(
    df: DataFrame, column: str, by: Sequence[str], max_blocks: int
) -> DataFrame:
    """Self-join each row of block ``low`` to its group's rows in every block ``high >= low``.

    The right side's ``column`` is added as ``other``. Each tile (block pair) is a separate join key
    with bounded work, so a large group is distributed across the cluster.
    """
    left = df.selectExpr(
        "*", "block low", "explode(sequence(block, int(n_blocks - 1))) high"
    )
    right = df.selectExpr("*", "explode(sequence(0, block)) low", "block high")
    join_keys = ["group", "low", "high"] if by else ["low", "high"]
    right_values = right.select(*join_keys, col(column).alias("other"))
    return join_compute_heavy(left, right_values, join_keys, n_keys=max_blocks**2 // 2)


def take(points_column: str, indices: Column | str) -> Column:
    """Return the elements of the array ``points_column`` at the kernel-provided ``indices``."""
    return transform(indices, lambda index: get(points_column, index))


def choose(df: DataFrame, selection: Column, *extra_columns: str) -> DataFrame:
    """Apply a ``SELECTION_SCHEMA`` result. Return ``group``, ordered ``points`` and ``distances``."""
    selected_points = take("points", "choice.rows").alias("points")
    return df.withColumn("choice", selection).select(
        "group", selected_points, "choice.distances", *extra_columns
    )


def explode_blocks(
    df: DataFrame, by: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Explode blocks to one row per point, with ``by``, the point's fields and ``extra_columns``.

    ``extra_columns`` may reference the block's other columns and ``pick``, the point's 1-based
    position in the block.
    """
    exploded = df.select("*", posexplode_outer("points").alias("place", "point"))
    numbered = exploded.where("place is not null").selectExpr("*", "place + 1 as pick")
    return numbered.select(*group_columns(by), "point.*", *extra_columns)


def group_key(by: Sequence[str]) -> Column:
    """Build the ``group`` struct from the ``by`` columns."""
    return struct(*by or [lit(0)]).alias("group")


def group_columns(by: Sequence[str]) -> list[Column]:
    """Extract the ``by`` columns from the ``group`` struct."""
    return [col("group")[name].alias(name) for name in by]
