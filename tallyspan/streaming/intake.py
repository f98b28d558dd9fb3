"""Exactly-once ingestion of points from a queue with at-least-once delivery."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, make_dt_interval, when
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.vectors import is_finite_vector
from tallyspan.sources.tables import SCHEMAS
from tallyspan.streaming.job import StreamingJob
from tallyspan.workspace import find_paths


class PointIngestionStream(StreamingJob):
    """Deduplicates a point feed by ``point_id`` and routes rows to ``points`` or ``quarantine``.

    A message's ``status`` is ``invalid`` if its vector is malformed, ``undated`` if ``seen_at`` is
    null, ``late`` if it was sent more than ``late_after`` seconds after ``seen_at``, and ``ok``
    otherwise. Duplicates may arrive at any time, so the state store retains every ID. The two
    tables are partitions of a single sink, so the source is read once and each micro-batch commits
    both atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dim: int, late_after: int = 3600
    ):
        super().__init__(spark, folder)
        self.dim, self.late_after = dim, late_after

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = is_finite_vector("vec", self.dim)
        deadline = col("seen_at") + make_dt_interval(secs=lit(self.late_after))
        status = (
            when(~is_valid, "invalid")
            .when(isnull("seen_at"), "undated")
            .when(col("sent_at") > deadline, "late")
            .otherwise("ok")
        )
        classified_df = deduplicate_stream(stream, "point_id").withColumns(
            {
                "status": status,
                "shelf": when(is_valid, "points").otherwise("quarantine"),
            }
        )
        return {
            "messages": self._append_to("messages", classified_df).partitionBy("shelf")
        }

    def result(self) -> DataFrame:
        return self._stored().drop("shelf")

    def points(self) -> DataFrame:
        return self._stored().where("shelf = 'points'").drop("shelf")

    def quarantine(self) -> DataFrame:
        return self._stored().where("shelf = 'quarantine'").drop("shelf")

    def _stored(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"{SCHEMAS['point_feed']}, status string, shelf string"
        )
        return reader.parquet(*find_paths(self.spark, self.folder, "messages"))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. Each Arrow batch
    is deduplicated before the shuffle to limit skew if one message is redelivered indefinitely.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates([key])
