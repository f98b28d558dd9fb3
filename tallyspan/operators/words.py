"""Exact word counts and vocabularies.

Counts are aggregated map-side before any shuffle, so a frequent word costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    to_date,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.functions.text import lines, word_length, words
from tallyspan.operators.partitioning import bucket_random
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.settings import require_at_least


def split_lines(texts: DataFrame) -> DataFrame:
    """Split each multi-line ``text`` into one document per line."""
    return texts.withColumn("text", explode(lines("text")))


def explode_words(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode documents into one row per ``word`` occurrence, retaining ``extra_cols``."""
    return documents.select(*extra_cols, explode(words("text")).alias("word"))


def tokens(documents: DataFrame) -> DataFrame:
    """Tokenize documents into ``doc_id``, zero-based ``pos``, ``word`` and ``word_length``."""
    exploded = documents.select(
        "doc_id", posexplode(words("text")).alias("pos", "word")
    )
    return exploded.withColumn("word_length", word_length("word"))


def compute_term_counts(documents: DataFrame) -> DataFrame:
    """Return the count ``n`` of each distinct ``word`` in each document.

    Each document's words are sorted and run-length encoded within its row to avoid a shuffle.
    """
    boundaries_sql = """filter(sequence(0, size(sorted)),
                      i -> i = 0 or not get(sorted, i) <=> get(sorted, i - 1))"""
    run_lengths_sql = """transform(slice(edges, 2, size(edges)), (edge, run) ->
                        struct(sorted[edge - 1] as word, bigint(edge - edges[run]) as n))"""
    return (
        documents.select("doc_id", sort_array(words("text")).alias("sorted"))
        .withColumn("edges", expr(boundaries_sql))
        .select("doc_id", inline(expr(run_lengths_sql)))
    )


def word_count(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word`` in each group."""
    return explode_words(documents, *by).groupBy(*by, "word").agg(count("*").alias("n"))


def word_and_document_count(documents: DataFrame) -> DataFrame:
    """Return each word's occurrence count ``n`` and document frequency ``n_documents``."""
    return _count_flagged_words(_explode_flagged_words(documents), ["word"])


def word_count_salted(
    documents: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count words with a salted two-stage aggregation that spreads hot keys across buckets.

    All occurrences of a word in one document go to the same bucket. Returns ``n``,
    ``n_documents``, the ``n_buckets`` used and the ``largest_partial`` count for each word.
    """
    salted = bucket_random(
        _explode_flagged_words(documents, "doc_id"), ["doc_id", "word"], n_buckets, seed
    )
    partial_counts = _count_flagged_words(salted, ["word", "bucket"]).withColumnRenamed(
        "n", "partial"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("partial").alias("n"),
        F.sum("n_documents").alias("n_documents"),
        count("*").cast("int").alias("n_buckets"),
        F.max("partial").alias("largest_partial"),
    )


def word_count_by_document(documents: DataFrame) -> DataFrame:
    """Count words, pre-aggregating within each document."""
    return compute_term_counts(documents).groupBy("word").agg(F.sum("n").alias("n"))


def word_count_by_partition(documents: DataFrame, n_partitions: int) -> DataFrame:
    """Count words, pre-aggregating input splits assigned round-robin to logical partitions.

    Words are counted map-side, so only the counts are shuffled, not the document text.
    """
    require_at_least(1, n_partitions=n_partitions)
    assigned = documents.withColumn("partition_no", spark_partition_id() % n_partitions)
    return (
        word_count(assigned, ["partition_no"])
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def word_count_with_totals(documents: DataFrame, group_column: str) -> DataFrame:
    """Return each word's count ``n`` per ``group_column`` value and its overall ``total``."""
    counts = word_count(documents, [group_column])
    # Each window partition has at most one row per group, regardless of word frequency.
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy("word")))


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its count ``n`` and its ``word_length``."""
    return word_count(documents).withColumn("word_length", word_length("word"))


def summarize_vocabulary(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_documents``, ``n_occurrences`` and distinct ``n_words`` per group in one pass.

    ``avg_length_exact`` is the mean length of the distinct words and ``avg_length`` is its integer
    part. Both are null if the group has no words.
    """
    exploded = documents.where("text is not null").select(
        *by, posexplode_outer(words("text")).alias("pos", "word")
    )
    # Count each document once: at position 0, or at its null placeholder row if it has no words.
    counts = exploded.groupBy(*by, "word").agg(
        count("word").alias("n"), expr("count_if(ifnull(pos, 0) = 0)").alias("n_starts")
    )
    totals = counts.groupBy(*by).agg(
        coalesce(F.sum("n_starts"), lit(0)).alias("n_documents"),
        coalesce(F.sum("n"), lit(0)).alias("n_occurrences"),
        count("word").alias("n_words"),
        F.sum(word_length("word")).alias("length"),
    )
    avg_exprs = {
        "avg_length": "length div n_words",
        "avg_length_exact": "length / n_words",
    }
    return totals.withColumns(
        {name: expr(sql) for name, sql in avg_exprs.items()}
    ).drop("length")


def compute_word_length_histogram(documents: DataFrame) -> DataFrame:
    """Return the distinct ``n_words`` and total ``n_occurrences`` for each ``word_length``."""
    by_length = build_vocabulary(documents).groupBy("word_length")
    return by_length.agg(count("*").alias("n_words"), F.sum("n").alias("n_occurrences"))


def get_top_words(documents: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words with their cumulative share of all occurrences."""
    counts = word_count(documents)
    cumulative_count = F.sum("n").over(Window.orderBy("pos"))
    top_words = get_top_k_rows(counts, k, [desc("n"), "word"])
    coverage = cumulative_count / counts.agg(F.sum("n")).scalar()
    return top_words.select("pos", "word", "n", coverage.alias("coverage"))


def get_top_words_per_class(
    documents: DataFrame, classes: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most frequent words per ``label``, ignoring duplicate label assignments."""
    labels = classes.where("label is not null").select("doc_id", "label").distinct()
    counts = word_count(
        documents.select("doc_id", "text").join(labels, "doc_id"), ["label"]
    )
    return get_top_k_rows(counts, k, [desc("n"), "word"], ["label"]).select(
        "label", "pos", "word", "n"
    )


def compute_vocabulary_growth(documents: DataFrame, time_column: str) -> DataFrame:
    """Count distinct (``n_words``), new (``n_new``) and cumulative (``n_total``) words per day."""
    dated_docs = documents.where(isnotnull(time_column))
    daily_words = explode_words(
        dated_docs, to_date(time_column).alias("day")
    ).distinct()
    # In both windows, a partition has at most one row per day.
    is_new = col("day") == F.min("day").over(Window.partitionBy("word"))
    daily_counts = (
        daily_words.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(count("*").alias("n_words"), count_if("is_new").alias("n_new"))
    )
    return daily_counts.withColumn(
        "n_total", F.sum("n_new").over(Window.orderBy("day"))
    )


def _explode_flagged_words(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit a row per occurrence (``is_occurrence``), plus one per distinct word in a document."""
    return (
        documents.select(*extra_cols, words("text").alias("words"))
        .withColumn("n", size("words"))
        .selectExpr(
            *extra_cols, "n", "posexplode(concat(words, array_distinct(words)))"
        )
        .selectExpr(*extra_cols, "col as word", "pos < n as is_occurrence")
    )


def _count_flagged_words(flagged_words: DataFrame, by: Sequence[str]) -> DataFrame:
    return flagged_words.groupBy(*by).agg(
        expr("count_if(is_occurrence) as n"),
        expr("count_if(not is_occurrence) as n_documents"),
    )
