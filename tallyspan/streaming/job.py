"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyspan.settings import configured
from tallyspan.sources.stored_table import VersionedTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, including its subdirectories."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def upsert_changes(
    aggregated_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a sink that upserts each micro-batch's updated rows after applying ``transform``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_id):
            # The rows are committed, but a retried batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class StreamingJob(ABC):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's sinks, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's output tables."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        State grows with the stream, so it is kept in RocksDB unless the session configures another
        state store provider.
        """
        state_store_provider = self.spark.conf.get(STATE_STORE, None)
        with configured(self.spark, {} if state_store_provider else _ROCKSDB_CONF):
            return [
                sink.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger or {"processingTime": "0 seconds"})
                .start()
                for name, sink in self.sinks(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(self, name: str, schema: str, *key: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")
