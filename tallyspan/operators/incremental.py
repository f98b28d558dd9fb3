"""Result tables maintained through incremental loads.

Earlier loads are never reprocessed, and each load writes only the rows for the keys it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr, greatest, least, lit

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.operators.classes import class_count
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.matching import diverse_subset
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.operators.traversal import farthest_first
from tallyspan.operators.words import word_count
from tallyspan.sources.stored_table import VersionedTable
from tallyspan.workspace import checkpoint


class WordCounts:
    """Running count ``n`` per word, with the ``first_load`` and ``last_load`` it appeared in."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, n bigint, first_load int, last_load int"
        self.table = VersionedTable(spark, path, schema, key=["word"])

    def merge(self, documents: DataFrame, load: int) -> None:
        """Merge a load's word counts. Idempotent per load, even when retried after a failure."""
        load_id = lit(load).cast("int")
        new_counts = word_count(documents).withColumnRenamed("n", "added")
        merged = new_counts.join(self.table.read(), "word", "left").select(
            "word",
            expr("added + ifnull(n, 0) as n"),
            least("first_load", load_id).alias("first_load"),
            greatest("last_load", load_id).alias("last_load"),
        )
        self.table.upsert(merged, load)


class CurrentClasses:
    """The latest class assignment for each document."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "doc_id bigint, label string, assigned_at timestamp_ntz"
        self.table = VersionedTable(spark, path, schema, key=["doc_id"])

    def upsert(self, assignments: DataFrame, load: int) -> None:
        """Upsert the latest label for each document.

        Null timestamps are treated as oldest, and ties are broken by smallest label. The result
        depends only on the rows, so loads can be replayed or arrive out of order.
        """
        updates = assignments.where("label is not null").select(self.table.schema.names)
        combined = updates.union(
            self.table.read().join(updates.select("doc_id").distinct(), "doc_id")
        )
        latest = get_top_k_rows(
            combined, 1, [desc_nulls_last("assigned_at"), "label"], ["doc_id"]
        )
        self.table.upsert(latest, load)

    def with_class_sizes(self) -> DataFrame:
        """Return the stored rows with ``class_size``, the number of documents with that label."""
        current = self.table.read()
        class_sizes = checkpoint(
            class_count(current).withColumnRenamed("n", "class_size")
        )
        return join_lookup(current, class_sizes, ["label"], spread_by="doc_id")


class DailyCoresets:
    """The first points of each ``day``'s farthest-first traversal, with their vectors."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "day date, pick int, id bigint, vec array<double>"
        self.table = VersionedTable(
            spark, path, schema, key=["day"], partition_by=["day"]
        )

    def store(self, points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> None:
        """Overwrite the coreset of every ``day`` in ``points``, leaving other days unchanged."""
        self.table.upsert(
            farthest_first(points.select("day", "id", "vec"), k, ["day"], seed)
        )

    def choose(self, k: int) -> DataFrame:
        """Select ``k`` diverse points from the stored coresets, whose row count is ``n_stored``."""
        stored = self.table.read().drop("pick")
        n_stored = stored.count()
        selected = diverse_subset(stored, k, at_most=n_stored)
        return selected.withColumn("n_stored", lit(n_stored).cast("long"))
