"""Compute the document count and vocabulary size of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from tallyspan.functions.text import word_length
from tallyspan.jobs.report import Report
from tallyspan.operators import words
from tallyspan.settings import require_at_least, require_one_of
from tallyspan.sources.text_files import read_lines

METHODS = ("document", "salted", "partition")


def count_words(documents: DataFrame, n_partitions: int, method: str) -> DataFrame:
    """Return the count ``n`` per ``word``, pre-aggregated by document, salt bucket or partition."""
    require_at_least(1, n_partitions=n_partitions)
    require_one_of(METHODS, method=method)
    if method == "partition":
        return words.word_count_by_partition(documents, n_partitions)
    documents = documents.withColumn("doc_id", monotonically_increasing_id())
    if method == "document":
        return words.word_count_by_document(documents)
    return words.word_count_salted(documents, n_partitions).select("word", "n")


def run(
    spark: SparkSession,
    n_partitions: int,
    path: str,
    file_format: str = "text",
    method: str = "partition",
) -> Report:
    """Report ``n_documents``, distinct words (``n_words``) and their truncated average length."""
    documents = read_lines(spark, path, "text", file_format)
    vocab_stats = count_words(documents, n_partitions, method).agg(
        count("n").alias("n_words"), F.sum(word_length("word")).alias("length")
    )
    summary = vocab_stats.withColumn(
        "n_documents", documents.agg(count("text")).scalar()
    )
    result = summary.selectExpr(
        "n_documents", "n_words", "length div n_words as avg_word_length"
    )
    return Report({"n_partitions": n_partitions, "method": method}, {"result": result})
