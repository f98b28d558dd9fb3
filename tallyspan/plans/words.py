"""Word count and vocabulary queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyspan.operators import partitioning, words
from tallyspan.operators.incremental import WordCounts
from tallyspan.plans.inputs import (
    N_PARTITIONS,
    OCCURRENCES_SQL,
    WORD_LENGTH_SQL,
    WORD_LIST_SQL,
    documents,
)
from tallyspan.sources.tables import read_table
from tallyspan.workspace import generate_unique_path


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into words with their positions and lengths."""
    return words.tokens(documents(spark, data_dir))


TOKENS_SQL = f"""
    SELECT doc_id, pos::INT AS pos, word, {WORD_LENGTH_SQL} AS word_length
    FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS pos
          FROM (SELECT doc_id, {WORD_LIST_SQL} AS list FROM doc_lines))"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per document."""
    return words.compute_term_counts(documents(spark, data_dir))


TERM_COUNTS_SQL = (
    f"SELECT doc_id, word, count(*) AS n FROM {OCCURRENCES_SQL} GROUP BY ALL"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.word_count(documents(spark, data_dir))


def word_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the corpus by merging partial counts from 16 balanced partitions."""
    return words.word_count_by_partition(documents(spark, data_dir), N_PARTITIONS)


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {OCCURRENCES_SQL} GROUP BY word"


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using 16 random salt buckets and report each word's distribution across them."""
    corpus = partitioning.ensure_min_parallelism(documents(spark, data_dir))
    return words.word_count_salted(corpus, N_PARTITIONS)


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count per source, along with its corpus total."""
    return words.word_count_with_totals(documents(spark, data_dir), "source")


WORD_COUNT_BY_SOURCE_SQL = f"""
    SELECT source, word, count(*) AS n, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS total
    FROM {OCCURRENCES_SQL} GROUP BY source, word"""


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two incremental loads, split at 2025-03-13, into a word count table.

    The second load is submitted twice to exercise idempotency.
    """
    corpus = documents(spark, data_dir)
    is_before_cutoff = expr("ifnull(written_at < timestamp_ntz '2025-03-13', false)")
    counts = WordCounts(spark, generate_unique_path(spark, "word-counts"))
    for load_id, predicate in [
        (1, is_before_cutoff),
        (2, ~is_before_cutoff),
        (2, ~is_before_cutoff),
    ]:
        counts.merge(corpus.where(predicate), load_id)
    return counts.table.read()


WORD_COUNT_MERGE_SQL = f"""
    SELECT word, count(*) AS n, min(load) AS first_load, max(load) AS last_load
    FROM (SELECT word, if(written_at < '2025-03-13', 1, 2) AS load FROM {OCCURRENCES_SQL})
    GROUP BY word"""


def word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word with its length in UTF-16 code units."""
    return words.build_vocabulary(documents(spark, data_dir)).drop("n")


WORD_LENGTHS_SQL = (
    f"SELECT word, {WORD_LENGTH_SQL} AS word_length FROM ({WORD_COUNT_SQL})"
)


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words."""
    return words.summarize_vocabulary(documents(spark, data_dir)).select("n_words")


DISTINCT_WORDS_SQL = f"SELECT count(*) AS n_words FROM ({WORD_COUNT_SQL})"


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated and exact mean length of the distinct words."""
    summary = words.summarize_vocabulary(documents(spark, data_dir))
    return summary.select("avg_length", "avg_length_exact")


AVERAGE_WORD_LENGTH_SQL = f"""
    SELECT (sum(word_length) // count(*))::BIGINT AS avg_length,
           avg(word_length) AS avg_length_exact
    FROM ({WORD_LENGTHS_SQL})"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total occurrences for each word length."""
    return words.compute_word_length_histogram(documents(spark, data_dir))


WORD_LENGTH_HISTOGRAM_SQL = f"""
    SELECT {WORD_LENGTH_SQL} AS word_length, count(*) AS n_words, sum(n)::BIGINT AS n_occurrences
    FROM ({WORD_COUNT_SQL}) GROUP BY ALL"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their cumulative corpus coverage."""
    return words.get_top_words(documents(spark, data_dir), 100)


TOP_WORDS_SQL = f"""
    SELECT (row_number() OVER best)::INT AS pos, word, n,
           sum(n) OVER best / sum(n) OVER () AS coverage
    FROM ({WORD_COUNT_SQL}) WINDOW best AS (ORDER BY n DESC, word) QUALIFY pos <= 100"""


def top_words_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words for each document class."""
    classes = read_table(spark, data_dir, "doc_classes")
    return words.get_top_words_per_class(documents(spark, data_dir), classes, 50)


TOP_WORDS_PER_CLASS_SQL = f"""
    SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, word))::INT AS pos,
           word, n
    FROM (SELECT label, word, count(*) AS n
          FROM {OCCURRENCES_SQL}
          JOIN (SELECT DISTINCT doc_id, label FROM doc_classes) USING (doc_id)
          WHERE label IS NOT NULL GROUP BY ALL)
    QUALIFY pos <= 50"""


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize multi-line texts by language.

    Reports the line count, word count, vocabulary size and mean word length.
    """
    texts = read_table(spark, data_dir, "documents").select("lang", "text")
    lines = words.split_lines(partitioning.ensure_min_parallelism(texts))
    return words.summarize_vocabulary(lines, ["lang"]).withColumnRenamed(
        "n_documents", "n_lines"
    )


VOCABULARY_BY_LANGUAGE_SQL = rf"""
    WITH lines AS (SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS text
                   FROM documents),
    counts AS (SELECT lang, word, count(*) AS n, {WORD_LENGTH_SQL} AS units
               FROM (SELECT lang, unnest({WORD_LIST_SQL}) AS word FROM lines) GROUP BY lang, word)
    SELECT l.lang, n_lines, coalesce(sum(n), 0)::BIGINT AS n_occurrences, count(word) AS n_words,
           (sum(units) // count(word))::BIGINT AS avg_length, avg(units) AS avg_length_exact
    FROM (SELECT lang, count(*) AS n_lines FROM lines GROUP BY lang) l
    LEFT JOIN counts c ON l.lang IS NOT DISTINCT FROM c.lang GROUP BY ALL"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vocabulary growth."""
    return words.compute_vocabulary_growth(documents(spark, data_dir), "written_at")


VOCABULARY_GROWTH_SQL = f"""
    WITH seen AS (SELECT DISTINCT written_at::DATE AS day, word FROM {OCCURRENCES_SQL}
                  WHERE written_at IS NOT NULL),
    debuts AS (SELECT min(day) AS debut FROM seen GROUP BY word)
    SELECT day, count(*) AS n_words,
           (SELECT count(*) FROM debuts WHERE debut = day) AS n_new,
           (SELECT count(*) FROM debuts WHERE debut <= day) AS n_total
    FROM seen GROUP BY day"""
