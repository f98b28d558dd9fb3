"""Compute sorted class counts and partition sizes from files of labelled records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyspan.jobs.report import Report
from tallyspan.operators.classes import class_count, with_class_position, top_class
from tallyspan.operators.partitioning import (
    bucket_by_id,
    merge_partition_counts,
    rebalance,
    count_records,
)
from tallyspan.settings import require_one_of
from tallyspan.sources.parsing import get_valid_rows, parse_records
from tallyspan.sources.text_files import read_lines
from tallyspan.workspace import checkpoint

METHODS = ("bucket", "partition")


def partial_counts(
    lines: DataFrame, n_partitions: int, method: str, strict: bool = False
) -> DataFrame:
    """Count records per ``label`` and ``partition_no`` (an id bucket or a balanced partition)."""
    require_one_of(METHODS, method=method)
    records = get_valid_rows(parse_records(lines), strict)
    if method == "partition":
        return class_count(
            rebalance(records.select("label"), n_partitions), ["partition_no"]
        )
    partials = class_count(bucket_by_id(records, "record_id", n_partitions), ["bucket"])
    return partials.withColumnRenamed("bucket", "partition_no")


def run(
    spark: SparkSession,
    n_partitions: int,
    path: str,
    strict: bool = False,
    file_format: str = "text",
    method: str = "partition",
) -> Report:
    """Report class counts in code point order, and each partition's size in ``partitions``.

    ``most_frequent`` flags all classes with the highest count; ``is_top`` flags the first of them.
    Malformed lines are counted in ``n_skipped``, or fail the job if ``strict`` is set.
    """
    lines = read_lines(spark, path, "line", file_format)
    partials = checkpoint(partial_counts(lines, n_partitions, method, strict))
    partition_sizes = merge_partition_counts(partials, n_partitions)
    counts = with_class_position(partials.groupBy("label").agg(F.sum("n").alias("n")))

    global_stats = {
        "top": top_class(counts).select(struct("n", "pos")).scalar(),
        "sizes": partition_sizes.selectExpr(
            "struct(sum(n) as total, max(n) as largest)"
        ).scalar(),
        "n_lines": count_records(lines).scalar(),
    }
    result = counts.withColumns(global_stats).selectExpr(
        "label",
        "n",
        "pos",
        "n = top.n as most_frequent",
        "pos = top.pos as is_top",
        "sizes.total as n_records",
        "n_lines - sizes.total as n_skipped",
        "sizes.largest as max_partition_size",
    )
    tables = {
        "partitions": partition_sizes.sort("partition_no"),
        "result": result.sort("pos"),
    }
    return Report({"n_partitions": n_partitions, "method": method}, tables)
