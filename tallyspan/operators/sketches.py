"""Approximate counts using mergeable sketches, which avoid shuffling distinct values."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyspan.operators.partitioning import coalesce_splits
from tallyspan.operators.words import explode_words

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# Per-task frequent-word sketches are merged in this many parallel groups.
_MERGE_GROUPS = 1024


def approx_vocabulary(documents: DataFrame, group_column: str) -> DataFrame:
    """Return exact ``n_occurrences`` and estimated distinct ``n_words``, per group and overall.

    ``scope`` is the name of ``group_column``, or ``all`` for the grand total row.
    """
    grouped = explode_words(coalesce_splits(documents), group_column).groupBy(
        group_column
    )
    sketches = grouped.agg(
        count("*").alias("n"), _distinct_sketch("word").alias("sketch")
    )
    overall = sketches.selectExpr(
        "'all' scope", "ifnull(sum(n), 0) n", "hll_union_agg(sketch) sketch"
    )
    combined = sketches.withColumn("scope", lit(group_column)).unionByName(
        overall, allowMissingColumns=True
    )
    n_words = least(hll_sketch_estimate("sketch"), "n").alias("n_words")
    return combined.select(
        "scope", group_column, col("n").alias("n_occurrences"), n_words
    )


def approx_distinct_ids_per_class(records: DataFrame) -> DataFrame:
    """Return each label's exact ``n_records`` and approximate distinct id count, ``n_ids``."""
    estimate = hll_sketch_estimate(_distinct_sketch("record_id"))
    per_class = coalesce_splits(records).where("label is not null").groupBy("label")
    return per_class.agg(
        count("*").alias("n_records"), least(estimate, count("*")).alias("n_ids")
    )


def approx_frequent_words(documents: DataFrame, share: float) -> DataFrame:
    """Find all words with at least ``share`` of the ``total`` occurrences.

    Uses frequent-item sketches. The error in ``n`` is less than ``0.1 * share * total``, so no word
    with a true count below ``0.8 * share * total`` is returned.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, got {share}")
    # A sketch tracking m items has a count error below 3 / m of the occurrences it has processed.
    sketch_size = math.ceil(30 / share)
    sketch_sql = f"approx_top_k(word, {sketch_size}, {sketch_size})"
    # Store the exact total under a null sentinel word so it is computed in the same pass.
    total_sql = "array(struct(string(null) as item, count(*) as count))"
    word_counts = (
        explode_words(
            documents, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(expr(f"concat({total_sql}, {sketch_sql}) as items"))
        .selectExpr("inline(items) as (word, n)")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # At most this many words can reach the threshold, so the limit drops no qualifying word.
    top_words = word_counts.orderBy(desc("n")).limit(math.ceil(1.25 / share) + 1)
    total = F.max(when(isnull("word"), col("n"))).over(Window.partitionBy())
    is_frequent = isnotnull("word") & (col("n") >= 0.9 * share * col("total"))
    return top_words.withColumn("total", total).where(is_frequent)


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)
