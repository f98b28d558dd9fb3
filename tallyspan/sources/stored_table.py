"""A versioned Parquet table that commits each load exactly once."""

import uuid
from bisect import bisect
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from tallyspan.operators.joins import null_safe_join
from tallyspan.workspace import find_paths, make_folder

# Compact the table into a full snapshot after this many deltas to keep reads fast.
MAX_PARTIAL_VERSIONS = 16


class VersionedTable:
    """A table with one Parquet directory per version: a full snapshot or a delta of changed keys.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write has no
    effect, and the rows and load ID are committed atomically. Nothing is ever overwritten or
    deleted. Supports a single writer and any number of concurrent readers. The ``loads`` directory
    records the versions that each load has attempted to write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition_by = list(partition_by)

    def has_load(self, load: int | None) -> bool:
        """Return whether a write with this load ID has been committed."""
        attempts = (
            [] if load is None else find_paths(self.spark, self.path, f"loads/{load}/*")
        )
        return any(self._version(_basename(attempt), load) for attempt in attempts)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        snapshot, *deltas = [self._scan(path) for path in self._live().values()] or [
            self._scan()
        ]
        if not deltas:
            return snapshot
        versioned_deltas = [
            df.withColumn("_version", lit(i)) for i, df in enumerate(deltas)
        ]
        changes = reduce(DataFrame.unionByName, versioned_deltas)
        unchanged = null_safe_join(
            snapshot, changes.select(self.key), self.key, "left_anti"
        )
        if len(deltas) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            changes = changes.withColumn("_age", version_rank).where("_age = 1")
        return unchanged.union(changes.select(self.schema.names))

    def replace(self, rows: DataFrame, load: int | None = None) -> None:
        """Replace the table contents with ``rows``, unless this load is already committed."""
        if not self.has_load(load):
            self._write(rows, max(self._live(), default=0) + 1, "full", load)

    def upsert(self, rows: DataFrame, load: int | None = None) -> None:
        """Insert or replace all rows for each key in ``rows``, unless this load is committed."""
        if self.has_load(load):
            return
        if len(live_versions := self._live()) > MAX_PARTIAL_VERSIONS:
            self.replace(self.read())
            live_versions = self._live()
        self._write(
            rows,
            max(live_versions, default=0) + 1,
            "changes" if live_versions else "full",
            load,
        )

    def superseded(self) -> list[str]:
        """Return the version directories whose data files new reads no longer need.

        Their ``_SUCCESS`` markers still record which loads were committed.
        """
        return [
            self._version(version) for version in range(1, min(self._live(), default=1))
        ]

    def _write(
        self, rows: DataFrame, version: int, kind: str, load: int | None
    ) -> None:
        if load is not None:
            make_folder(self.spark, f"{self.path}/loads/{load}/{version}")
        writer = rows.select(self.schema.names).write.partitionBy(self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{version}/{kind}_{load}_{uuid.uuid4().hex[:8]}")

    def _version(self, version: int | str, load: int | str = "*") -> str | None:
        """Return the directory of ``version`` if a matching load committed it, otherwise None."""
        markers = find_paths(self.spark, self.path, f"{version}/*_{load}_*/_SUCCESS")
        return markers[0].removesuffix("/_SUCCESS") if markers else None

    def _live(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent deltas, keyed by version.

        Versions are contiguous, so a binary search finds the latest without listing the history.
        """
        upper_bound = 1
        while self._version(upper_bound):
            upper_bound *= 2
        latest = bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda n: not self._version(n),
        )
        live_versions = {}
        for version in range(latest, 0, -1):
            live_versions[version] = self._version(version)
            if _basename(live_versions[version]).startswith("full"):
                break
        return dict(reversed(live_versions.items()))

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
