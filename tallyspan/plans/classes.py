"""Queries over labeled records."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import classes
from tallyspan.operators.incremental import CurrentClasses
from tallyspan.plans.inputs import N_PARTITIONS, RECORDS_SQL, records
from tallyspan.sources.tables import read_table
from tallyspan.workspace import generate_unique_path


def class_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per class by merging partial counts from 16 balanced partitions."""
    return classes.class_count_by_partition(records(spark, data_dir), N_PARTITIONS)


CLASS_COUNT_SQL = f"SELECT label, count(*) AS n FROM {RECORDS_SQL} GROUP BY label"


def class_count_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per class in each of 16 record id buckets, along with the class totals."""
    return classes.class_count_by_bucket(records(spark, data_dir), N_PARTITIONS)


CLASS_COUNT_BY_BUCKET_SQL = f"""
    SELECT ((record_id % 16 + 16) % 16)::INT AS bucket, label, count(*) AS n,
           (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS total
    FROM {RECORDS_SQL} GROUP BY bucket, label"""


def class_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts with row numbers ordered by label."""
    return classes.with_class_position(classes.class_count(records(spark, data_dir)))


CLASS_COUNT_SORTED_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY label) AS pos FROM ({CLASS_COUNT_SQL})"""


def max_class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count of the largest class."""
    return classes.max_class_frequency(classes.class_count(records(spark, data_dir)))


MAX_CLASS_FREQUENCY_SQL = f"SELECT max(n) AS n FROM ({CLASS_COUNT_SQL})"


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent class and its count, breaking ties by label."""
    return classes.top_class(classes.class_count(records(spark, data_dir)))


TOP_CLASS_SQL = f"{CLASS_COUNT_SQL} ORDER BY n DESC, label LIMIT 1"


def most_frequent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent classes for each source, including ties."""
    counts = classes.class_count(records(spark, data_dir), ["source"])
    return classes.most_frequent_classes(counts, ["source"])


MOST_FREQUENT_CLASSES_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY source, n) AS n_tied,
           (sum(n) OVER (PARTITION BY source))::BIGINT AS n_records
    FROM (SELECT source, label, count(*) AS n FROM {RECORDS_SQL} GROUP BY ALL)
    QUALIFY n = max(n) OVER (PARTITION BY source)"""


def repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids and report whether their labels conflict."""
    return classes.repeated_record_ids(records(spark, data_dir))


REPEATED_RECORD_IDS_SQL = f"""
    SELECT record_id, sum(n)::BIGINT AS n_records, count(*) AS n_labels,
           first(label ORDER BY n DESC, label) AS top_label
    FROM (SELECT record_id, label, count(*) AS n FROM {RECORDS_SQL} GROUP BY ALL)
    GROUP BY record_id HAVING n_records > 1"""


def class_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches and a backfill, then return each document's latest class and its size."""
    change_log = read_table(spark, data_dir, "doc_classes")
    start = "timestamp_ntz '2025-03-07'"
    cutoff = "timestamp_ntz '2025-03-12'"
    batch_filters = [
        f"assigned_at >= {start} and assigned_at < {cutoff}",
        f"assigned_at >= {cutoff}",
        f"assigned_at < {start} or assigned_at is null",
    ]
    current_classes = CurrentClasses(
        spark, generate_unique_path(spark, "current-classes")
    )
    for batch_id, batch_filter in enumerate(batch_filters, 1):
        current_classes.upsert(change_log.where(batch_filter), batch_id)
    return current_classes.with_class_sizes().drop("assigned_at")


CURRENT_CLASSES_SQL = """
    SELECT doc_id, label, count(*) OVER (PARTITION BY label) AS class_size
    FROM (SELECT doc_id, first(label ORDER BY assigned_at DESC NULLS LAST, label) AS label
          FROM doc_classes WHERE label IS NOT NULL GROUP BY doc_id)"""
