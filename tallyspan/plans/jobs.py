"""Queries that run the command-line jobs on the raw line tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.jobs import (
    class_count,
    counting_methods,
    diameter,
    diversity,
    isolation,
    word_count,
)
from tallyspan.plans.inputs import LINE_DIM, N_PARTITIONS, OCCURRENCES_SQL, RECORDS_SQL
from tallyspan.plans.words import WORD_LENGTHS_SQL
from tallyspan.sources.tables import read_table, table_path
from tallyspan.sources.text_files import write_documents
from tallyspan.workspace import generate_unique_path


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, vocabulary size and average word length."""
    path = table_path(data_dir, "doc_lines")
    return word_count.run(spark, N_PARTITIONS, path, file_format="parquet").result


CORPUS_SUMMARY_SQL = f"""
    SELECT (SELECT count(text) FROM doc_lines) AS n_documents, count(*) AS n_words,
           (sum(word_length) // count(*))::BIGINT AS avg_word_length
    FROM ({WORD_LENGTHS_SQL})"""


def class_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted class counts, the most frequent classes and the max size of 16 partitions."""
    path = table_path(data_dir, "class_lines")
    return class_count.run(spark, N_PARTITIONS, path, file_format="parquet").result


def diameter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact diameter and estimates from 16 random points and from 16 centers."""
    path = table_path(data_dir, "point_lines")
    return diameter.run(spark, path, k=16, dim=LINE_DIM, file_format="parquet").result


def diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 diverse points from a 64-bucket coreset and report their mean distance."""
    path = table_path(data_dir, "point_lines")
    report = diversity.run(
        spark, path, k=16, n_buckets=64, dim=LINE_DIM, file_format="parquet"
    )
    return report.result


def counting_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lines as text files, then count their words and classes with each method."""
    export_dir = generate_unique_path(spark, "exports")
    for table, column in (("doc_lines", "text"), ("class_lines", "line")):
        lines = read_table(spark, data_dir, table).select(column).toDF("text")
        write_documents(lines, f"{export_dir}/{table}")
    paths = f"{export_dir}/doc_lines", f"{export_dir}/class_lines"
    return counting_methods.run(spark, N_PARTITIONS, *paths).result


COUNTING_METHODS_SQL = f"""
    WITH counts AS (
        SELECT 'words' AS program, word AS item, count(*) AS n FROM {OCCURRENCES_SQL} GROUP BY ALL
        UNION ALL SELECT 'classes', label, count(*) FROM {RECORDS_SQL} GROUP BY label),
    runs AS (
        SELECT 'words' AS program, unnest(['document', 'salted', 'partition']) AS method,
               (SELECT count(text) FROM doc_lines) AS n_lines
        UNION ALL SELECT 'classes', unnest(['bucket', 'partition']),
               (SELECT count(line) FROM class_lines))
    SELECT program, method, n_lines, count(n) AS n_items,
           coalesce(sum(n), 0)::BIGINT AS n_occurrences,
           first(item ORDER BY n DESC, item) AS top_item, coalesce(max(n), 0) AS top_n
    FROM runs LEFT JOIN counts USING (program) GROUP BY program, method, n_lines"""


def isolated_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 8th-nearest-neighbor distances and the diameter excluding the most isolated 1%."""
    path = table_path(data_dir, "point_lines")
    return isolation.run(
        spark, path, m=8, share=0.01, dim=LINE_DIM, file_format="parquet"
    ).result
