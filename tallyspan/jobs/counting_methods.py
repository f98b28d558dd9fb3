"""Count words and classes with every method and check that the results match."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
)

from tallyspan.jobs import class_count, word_count
from tallyspan.jobs.report import Report
from tallyspan.sources.text_files import read_lines
from tallyspan.workspace import store


def run(
    spark: SparkSession,
    n_partitions: int,
    documents: str,
    records: str,
    file_format: str = "text",
) -> Report:
    """Report totals per ``program`` and ``method``. Raise if methods disagree on any item."""
    texts = read_lines(spark, documents, "text", file_format)
    lines = read_lines(spark, records, "line", file_format)

    def count_words(df: DataFrame, method: str) -> DataFrame:
        return word_count.count_words(df, n_partitions, method)

    def count_classes(df: DataFrame, method: str) -> DataFrame:
        return (
            class_count.partial_counts(df, n_partitions, method)
            .groupBy("label")
            .sum("n")
        )

    word_stats = _compare_methods("words", texts, word_count.METHODS, count_words)
    class_stats = _compare_methods("classes", lines, class_count.METHODS, count_classes)
    return Report(
        {"n_partitions": n_partitions}, {"result": word_stats.union(class_stats)}
    )


def _compare_methods(
    program: str,
    lines: DataFrame,
    methods: Sequence[str],
    count_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Compare the item counts from ``count_fn`` across methods and return one row per method."""
    observation = Observation()
    inputs = dict.fromkeys(methods, lines) | {
        methods[0]: _with_line_counter(lines, observation)
    }
    # Give each method its own bit flag so one pass can compare the methods and compute totals.
    bits = {method: 1 << i for i, method in enumerate(methods)}
    tagged_dfs = [
        count_fn(inputs[method], method).select(lit(bit), "*")
        for method, bit in bits.items()
    ]
    counts = store(
        reduce(DataFrame.union, tagged_dfs).toDF("vote", "item", "n"),
        f"{program}-counts",
    )
    method_masks = counts.groupBy("item", "n").agg(F.sum("vote").alias("votes"))
    summary = method_masks.agg(
        count("*").alias("n_items"),
        F.min(when(col("votes") != sum(bits.values()), col("item"))).alias("disputed"),
        array([_method_totals(method, bit) for method, bit in bits.items()]).alias(
            "totals"
        ),
    )
    summary = store(summary, f"{program}-summary")
    n_items, mismatched_item = summary.select("n_items", "disputed").first()
    if mismatched_item is not None:
        raise RuntimeError(
            f"the methods that count {program} disagree on {mismatched_item!r}"
        )

    # Spark prunes empty branches from the plan, along with their observed metrics.
    n_lines = (n_items and observation.get["n_lines"]) or lines.dropna().count()
    totals = summary.select(inline("totals"))
    return totals.select(
        lit(program).alias("program"),
        "method",
        lit(n_lines).cast("long").alias("n_lines"),
        *totals.drop("method").columns,
    )


def _method_totals(method: str, bit: int) -> Column:
    """Aggregate statistics for ``method`` over rows whose ``votes`` bitmask has ``bit`` set."""
    n = when(col("votes").bitwiseAND(bit) != 0, col("n"))
    return struct(
        lit(method).alias("method"),
        count(n).alias("n_items"),
        coalesce(F.sum(n), lit(0)).alias("n_occurrences"),
        min_by("item", when(n > 0, struct(-n, "item"))).alias("top_item"),
        coalesce(F.max(n), lit(0)).alias("top_n"),
    )


def _with_line_counter(lines: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that records the non-null line count as ``n_lines`` once read.

    A rerun task (e.g. after executor loss) would double count, so the metric is null in that case.
    """
    is_partition_start = monotonically_increasing_id() % (1 << 33) == 0
    tagged_df = lines.withColumn("task", when(is_partition_start, spark_partition_id()))
    ran_once = count("task") == size(collect_set("task"))
    n_lines = when(ran_once, count(*lines.columns)).alias("n_lines")
    return tagged_df.observe(observation, n_lines).drop("task")
