"""Top-k selection and row numbering without shuffling an entire table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    nanvl,
    raise_error,
    spark_partition_id,
)

from tallyspan.operators.joins import join_lookup
from tallyspan.operators.partitioning import coalesce_splits
from tallyspan.settings import get_limits, require_at_least
from tallyspan.workspace import checkpoint

_HISTOGRAM_BINS = 4096


def get_top_k_rows(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    place: str = "pos",
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based rank in ``place``."""
    require_at_least(1, k=k)

    def limit_per_group(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(place, row_number).where(col(place) <= k)

    if not by:
        # The unpartitioned window only processes the k rows returned by the distributed top-k.
        row_number = F.row_number().over(Window.orderBy(*order_by))
        return (
            coalesce_splits(df)
            .orderBy(*order_by)
            .limit(k)
            .withColumn(place, row_number)
        )
    # Up to this threshold, Spark already limits each group to k rows per task before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", spark_partition_id()), *by, "_task"
        ).drop("_task")
    return limit_per_group(df, *by)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], place: str = "pos"
) -> DataFrame:
    """Add a global 1-based row number using a distributed sort on ``order_by``."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    return assign_consecutive_index(
        checkpoint(sorted_df), ["_range"], "_serial", place, start=1
    )


def assign_consecutive_index(
    df: DataFrame, run_keys: Sequence[str], seq_column: str, place: str, start: int
) -> DataFrame:
    """Replace ``run_keys`` and ``seq_column`` with a single consecutive index.

    ``run_keys`` order the runs of rows, such as file splits, and ``seq_column`` increments by one
    within each run. The cumulative sum processes only one row per run. ``df`` is read twice, so it
    must be materialized: a run missing from the first read raises an error.
    """
    run_stats = df.groupBy(*run_keys).agg(
        count("*").alias("n"), F.min(seq_column).alias("lowest")
    )
    n_preceding = F.sum("n").over(Window.orderBy(*run_keys)) - col("n")
    offsets = checkpoint(
        run_stats.select(
            *run_keys, (n_preceding + start - col("lowest")).alias("_shift")
        )
    )
    offset = coalesce(
        "_shift", raise_error("the rows changed while they were being numbered")
    )
    with_offsets = join_lookup(df, offsets, run_keys, seq_column, "left")
    return with_offsets.withColumn(place, col(seq_column) + offset).drop(
        *run_keys, seq_column, "_shift"
    )


def find_nth_largest(df: DataFrame, column: str, n: int) -> float | None:
    """Return the exact ``n``-th largest value, or None if there are fewer than ``n`` rows.

    Values must be non-negative. While ``n`` is too large for a top-k, a histogram narrows the
    search to the bin containing the target value.
    """
    values = df.select(col(column).alias("value"))
    agg_exprs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("n"),
    ]
    current_bin = values.agg(*agg_exprs).first()
    if n > current_bin.n:
        return None
    while (
        n > get_limits(df.sparkSession).block_rows
        and current_bin.low < current_bin.high
    ):
        normalized = nanvl(
            (col("value") - current_bin.low) / (current_bin.high - current_bin.low),
            lit(1),
        )
        bins = (
            values.groupBy(floor(_HISTOGRAM_BINS * normalized))
            .agg(*agg_exprs)
            .collect()
        )
        for current_bin in sorted(bins, reverse=True):
            if n <= current_bin.n:
                break
            n -= current_bin.n
        values = values.where(col("value").between(current_bin.low, current_bin.high))
    if current_bin.low == current_bin.high:
        return current_bin.low
    return values.orderBy(desc("value")).offset(n - 1).first().value
