"""Running counts of words and classes.

Spark's state store holds the counts, and each micro-batch writes only the rows that it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.operators.classes import class_count, mark_most_frequent, top_label
from tallyspan.operators.words import word_and_document_count
from tallyspan.sources.parsing import get_valid_rows, parse_records, get_malformed_rows
from tallyspan.streaming.job import StreamingJob, upsert_changes


class WordCountStream(StreamingJob):
    """Counts occurrences and documents per word over a stream of ``text``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table(
            "counts", "word string, n bigint, n_documents bigint", "word"
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": upsert_changes(word_and_document_count(stream), self.counts)}

    def result(self) -> DataFrame:
        return self.counts.read()


class ClassCountStream(StreamingJob):
    """Counts records per class from raw ``line`` values. Malformed lines go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table("counts", "label string, n bigint", "label")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_records(stream)
        return {
            "counts": upsert_changes(
                class_count(get_valid_rows(parsed_df)), self.counts
            ),
            "quarantine": self._append_to("quarantine", get_malformed_rows(parsed_df)),
        }

    def result(self) -> DataFrame:
        return mark_most_frequent(self.counts.read())


class HourlyTopClassStream(StreamingJob):
    """Tracks the most frequent class per clock hour of ``written_at`` from raw ``line`` values.

    Each micro-batch upserts the results for the hours it affects, so late records update past
    hours. Counts never decrease, so an hour's new top class is either the previous one or a class
    that the micro-batch updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "day date, hour int, label string, n bigint, n_records bigint"
        self.tops = self._table("tops", schema, "day", "hour")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = get_valid_rows(parse_records(stream.where("written_at is not null")))
        # Also count each record under a null label to get the hourly total.
        hourly_labels = records.selectExpr(
            "date(written_at) day",
            "hour(written_at) hour",
            "explode(array(label, null)) label",
        )
        counts = hourly_labels.groupBy("day", "hour", "label").agg(
            count("*").alias("n")
        )
        return {"tops": upsert_changes(counts, self.tops, self._new_tops)}

    def result(self) -> DataFrame:
        return self.tops.read()

    def _new_tops(self, updated_counts: DataFrame) -> DataFrame:
        candidates = updated_counts.unionByName(self.tops.read().drop("n_records"))
        top_classes = candidates.groupBy("day", "hour").agg(
            top_label().alias("label"),
            expr("max(n) filter (where label is not null) as n"),
            expr("max(n) filter (where label is null) as n_records"),
        )
        return top_classes.where("n_records is not null")
