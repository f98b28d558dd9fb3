"""Cleaning, holdout splitting and training-set sampling for binary document labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, lit, xxhash64

from tallyspan.operators.ranking import get_top_k_rows


def in_fold(doc_id: Column | str, fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for a null id."""
    id_bytes = concat(doc_id, lit("")).cast("binary")
    return (crc32(id_bytes) % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``id`` and ``label`` per document.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped.
    """
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("y")
    )
    min_max = [F.min("y").alias("label"), F.max("y").alias("highest")]
    per_id = (
        raw_labels.where("id is not null and y in (0, 1)").groupBy("id").agg(*min_max)
    )
    return per_id.where("label = highest").drop("highest")


def sample_per_label(labelled: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per ``label``, adding their 1-based rank as ``place``."""
    random_order = [xxhash64("id", lit(seed)), "id"]
    negatives, positives = (
        get_top_k_rows(
            labelled.where(col("label") == label), max_rows, random_order, place="place"
        )
        for label in (0, 1)
    )
    return negatives.union(positives)


def limit_to_budget(sample: DataFrame, cost_column: str, budget: int) -> DataFrame:
    """Keep each label's rows, in ``place`` order, while their cumulative cost fits ``budget``.

    Rows that exceed the budget on their own are skipped.
    """
    cumulative_cost = F.sum(cost_column).over(
        Window.partitionBy("label").orderBy("place")
    )
    eligible = sample.where(col(cost_column) <= budget).withColumn(
        "spent", cumulative_cost
    )
    return eligible.where(col("spent") <= budget).drop("spent")
