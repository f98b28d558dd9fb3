"""Queries that bucket and repartition rows and profile the resulting distribution."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import partitioning
from tallyspan.plans.inputs import N_PARTITIONS, RECORDS_SQL, documents, records
from tallyspan.sources.tables import read_table
from tallyspan.workspace import store


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents with non-null text."""
    return partitioning.count_records(
        documents(spark, data_dir).where("text is not null")
    )


DOCUMENT_COUNT_SQL = "SELECT count(text) AS n FROM doc_lines"


def bucket_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each labeled record by its id modulo 16."""
    ids = records(spark, data_dir).select("line_id", "record_id")
    return partitioning.bucket_by_id(ids, "record_id", N_PARTITIONS)


ID_BUCKETS_SQL = f"""
    SELECT line_id, record_id, ((record_id % 16 + 16) % 16)::INT AS bucket FROM {RECORDS_SQL}"""


def bucket_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each raw line to one of 16 buckets."""
    lines = read_table(spark, data_dir, "class_lines").select("line_id", "source")
    return partitioning.bucket_random(lines, ["line_id"], N_PARTITIONS)


def bucket_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of bucketing by record id with 16, 61, 64 and 1024 buckets."""
    labeled_records = records(spark, data_dir)
    return partitioning.profile_bucket_skew(
        labeled_records, "record_id", [16, 61, 64, 1024]
    )


BUCKET_SKEW_PROFILE_SQL = f"""
    WITH buckets AS (SELECT k, unnest(range(k))::INT AS bucket
                     FROM (SELECT unnest([16, 61, 64, 1024]) AS k)),
    placed AS (SELECT record_id, k, (record_id % k + k) % k AS bucket
               FROM (SELECT record_id, unnest([16, 61, 64, 1024]) AS k FROM {RECORDS_SQL}))
    SELECT k, min(n) AS min_size, max(n) AS max_size,
           first(bucket ORDER BY n DESC, bucket) AS fullest_bucket, count_if(n = 0)::INT AS n_empty,
           max(n) * k / nullif(sum(n), 0) AS skew
    FROM (SELECT k, bucket, count(record_id) AS n
          FROM buckets LEFT JOIN placed USING (k, bucket) GROUP BY ALL)
    GROUP BY k"""


def rebalance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 balanced partitions and read it back."""
    corpus = documents(spark, data_dir).select("doc_id", "source", "text")
    return store(
        partitioning.rebalance(corpus, N_PARTITIONS), "rebalanced", ["partition_no"]
    )


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled records in each of 16 balanced partitions."""
    return partitioning.compute_partition_sizes(records(spark, data_dir), N_PARTITIONS)


def max_partition_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled records in the largest of 16 balanced partitions."""
    return partitioning.max_partition_size(records(spark, data_dir), N_PARTITIONS)
