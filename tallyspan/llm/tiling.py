"""Split the pairwise comparisons within a group of any size into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from tallyspan.functions.randomness import random_bucket
from tallyspan.operators.joins import get_shuffle_partitions


def assign_chunks(
    members: DataFrame, in_core: Column, n_core: Column, chunk_size: int
) -> DataFrame:
    """Bucket groups of ``n`` members by ``id`` into numbered chunks of up to about ``chunk_size``.

    A group's core is the ``n_core`` members that need no comparison with each other, such as a
    cluster of duplicates. If the group needs several chunks, the core gets its own, numbered after
    the first ``n_outer``. Adds ``piece`` (the chunk index), ``n_outer`` and ``n_pieces``.
    """
    n_separated = when(col("n") > chunk_size, n_core).otherwise(0)
    n_outer_chunks, n_core_chunks = (
        ceil(n_rows / chunk_size).cast("int")
        for n_rows in (col("n") - n_separated, n_separated)
    )
    chunk = when(
        in_core & (n_core_chunks > 0),
        n_outer_chunks + random_bucket(n_core_chunks, "id"),
    )
    chunk = chunk.otherwise(random_bucket(n_outer_chunks, "id"))
    return members.withColumns(
        {
            "piece": chunk,
            "n_outer": n_outer_chunks,
            "n_pieces": n_outer_chunks + n_core_chunks,
        }
    )


def with_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles: chunk pairs ``low <= high``, except core-core pairs."""
    partner_chunks = expr("sequence(0, if(piece < n_outer, n_pieces, n_outer) - 1)")
    tile_columns = {
        "low": least("piece", "partner"),
        "high": greatest("piece", "partner"),
    }
    return (
        members.withColumn("partner", explode(partner_chunks))
        .withColumns(tile_columns)
        .drop("partner")
    )


def collect_groups(
    df: DataFrame, group_keys: list[str], *fields: str, dealt_by: str | None = None
) -> DataFrame:
    """Collect each bounded group into one row, with its ``fields`` in the struct array ``members``.

    The partition count is fixed because Spark would otherwise coalesce partitions by data size
    rather than compute cost. Groups with the same value in the key column ``dealt_by`` share a
    partition.
    """
    partition_keys = [dealt_by] if dealt_by else group_keys
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), *partition_keys
    )
    return repartitioned.groupBy(*group_keys).agg(
        collect_list(struct(*fields)).alias("members")
    )
