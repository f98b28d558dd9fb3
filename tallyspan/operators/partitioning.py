"""Assign rows to buckets and partitions, and profile the resulting skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
)

from tallyspan.functions.randomness import DEFAULT_SEED, random_bucket
from tallyspan.settings import require_at_least

MAX_PARTIAL_RESULTS = 16_384


def count_records(rows: DataFrame) -> DataFrame:
    """Return a single row with the record count ``n``."""
    return rows.agg(count("*").alias("n"))


def rebalance(rows: DataFrame, n_partitions: int, cache: bool = False) -> DataFrame:
    """Repartition the rows evenly and add each row's ``partition_no``."""
    require_at_least(1, n_partitions=n_partitions)
    repartitioned = rows.repartition(n_partitions).withColumn(
        "partition_no", spark_partition_id()
    )
    return repartitioned.persist() if cache else repartitioned


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, shuffling only if the input has fewer partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def coalesce_splits(rows: DataFrame) -> DataFrame:
    """Cap the partition count of a very large input without shuffling or dropping rows.

    This bounds the number of partial results, such as top-k lists or sketches, in a final merge.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(MAX_PARTIAL_RESULTS, 2 * parallelism))


def bucket_by_id(rows: DataFrame, id_column: str, n_buckets: int) -> DataFrame:
    """Add a non-negative ``bucket`` column, computed as the id modulo ``n_buckets``."""
    require_at_least(1, n_buckets=n_buckets)
    return rows.withColumn("bucket", pmod(id_column, n_buckets).cast("int"))


def bucket_random(
    rows: DataFrame, key: Sequence[str], n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly random ``bucket``. The ``key`` columns must uniquely identify a row."""
    require_at_least(1, n_buckets=n_buckets)
    return rows.withColumn("bucket", random_bucket(n_buckets, *key, seed=seed))


def compute_partition_sizes(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Rebalance the rows and return the row count ``n`` for each ``partition_no``.

    Each of the ``n_partitions`` output rows also has the overall ``n_records`` and ``max_size``.
    """
    counts = (
        rebalance(rows, n_partitions).groupBy("partition_no").agg(count("*").alias("n"))
    )
    global_window = Window.partitionBy()
    return merge_partition_counts(counts, n_partitions).withColumns(
        {
            "n_records": F.sum("n").over(global_window),
            "max_size": F.max("n").over(global_window),
        }
    )


def merge_partition_counts(counts: DataFrame, n_partitions: int) -> DataFrame:
    """Sum partial counts ``n`` per ``partition_no``, with 0 for empty partitions."""
    zero_counts = counts.sparkSession.range(n_partitions, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    grouped = (
        counts.select("partition_no", "n").union(zero_counts).groupBy("partition_no")
    )
    return grouped.agg(F.sum("n").alias("n"))


def max_partition_size(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Return a single row with ``max_size``, the largest partition's row count after rebalancing."""
    return compute_partition_sizes(rows, n_partitions).agg(F.max("n").alias("max_size"))


def profile_bucket_skew(
    rows: DataFrame, id_column: str, bucket_counts: Sequence[int]
) -> DataFrame:
    """Profile the skew of ``bucket_by_id`` for each bucket count ``k`` in a single pass.

    ``skew`` is the largest bucket size divided by the mean size; empty buckets count as size 0.
    """
    require_at_least(1, n_buckets=min(bucket_counts))
    exploded_k = explode(lit(sorted(set(bucket_counts)))).alias("k")
    observed_counts = (
        rows.select(id_column, exploded_k)
        .groupBy("k", pmod(id_column, "k").cast("int").alias("bucket"))
        .agg(count("*").alias("n"))
    )
    k_values = rows.sparkSession.range(1, numPartitions=1).select(exploded_k)
    zero_counts = k_values.selectExpr("k", "explode(sequence(0, k - 1))", "0L")
    bucket_sizes = (
        observed_counts.union(zero_counts)
        .groupBy("k", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    return bucket_sizes.groupBy("k").agg(
        F.min("n").alias("min_size"),
        F.max("n").alias("max_size"),
        min_by("bucket", struct(-col("n"), "bucket")).alias("fullest_bucket"),
        count_if(col("n") == 0).cast("int").alias("n_empty"),
        try_divide(F.max("n") * col("k"), F.sum("n")).alias("skew"),
    )
