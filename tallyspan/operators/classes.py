"""Exact counts of labelled records. Records with a null label are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, max_by, struct, when

from tallyspan.operators.joins import null_safe_join
from tallyspan.operators.partitioning import bucket_by_id, rebalance
from tallyspan.operators.ranking import with_global_row_number


def class_count(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the record count ``n`` for each group and ``label``."""
    return (
        records.where("label is not null")
        .groupBy(*by, "label")
        .agg(count("*").alias("n"))
    )


def class_count_by_bucket(records: DataFrame, n_buckets: int) -> DataFrame:
    """Return each label's count ``n`` per record id ``bucket`` and its ``total`` across buckets."""
    bucket_counts = class_count(
        bucket_by_id(records, "record_id", n_buckets), ["bucket"]
    )
    return bucket_counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("label"))
    )


def class_count_by_partition(records: DataFrame, n_partitions: int) -> DataFrame:
    """Run ``class_count`` after repartitioning evenly to balance the partial aggregation."""
    return class_count(rebalance(records.select("label"), n_partitions))


def with_class_position(counts: DataFrame) -> DataFrame:
    """Add ``pos``, the label's 1-based position in code point order."""
    return with_global_row_number(counts, ["label"])


def max_class_frequency(counts: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``n``, which is null if there are no classes."""
    return counts.agg(F.max("n").alias("n"))


def mark_most_frequent(counts: DataFrame) -> DataFrame:
    """Add ``most_frequent``, true for every class with the maximum ``n``."""
    return counts.withColumn(
        "most_frequent", col("n") == max_class_frequency(counts).scalar()
    )


def top_class(counts: DataFrame) -> DataFrame:
    """Return the row of the most frequent class, breaking ties by smallest label."""
    return counts.orderBy(desc("n"), "label").limit(1)


def top_label() -> Column:
    """Aggregate class counts to the most frequent non-null label (smallest on ties)."""
    return F.min(when(isnotnull("label"), struct(-col("n"), "label")))["label"]


def most_frequent_classes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's most frequent classes, with ``n_tied`` and the group's ``n_records``."""
    histogram = counts.groupBy(*by, "n").agg(count("*").alias("n_classes"))
    group_stats = histogram.groupBy(*by).agg(
        F.max("n").alias("n"),
        max_by("n_classes", "n").alias("n_tied"),
        F.sum(col("n") * col("n_classes")).alias("n_records"),
    )
    return null_safe_join(counts, group_stats, [*by, "n"])


def repeated_record_ids(records: DataFrame) -> DataFrame:
    """Return duplicate record ids with ``n_records``, distinct ``n_labels`` and ``top_label``."""
    per_id = class_count(records, ["record_id"]).groupBy("record_id")
    return per_id.agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_labels"),
        top_label().alias("top_label"),
    ).where("n_records > 1")
