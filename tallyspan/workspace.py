"""Helpers for checkpoints, intermediate tables and the shared file system that stores them."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyspan.settings import configured

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Makes Spark delete shuffle files when a query ends instead of at the next garbage collection.
_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a local session gets a temporary folder. A cluster has to name one, because
    its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="tallyspan-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. An already cached input stays cached."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def store(
    rows: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    parent: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table and return a DataFrame that reads it.

    The table is written under ``parent``, which defaults to the checkpoint directory.
    """
    spark = rows.sparkSession
    path = generate_unique_path(spark, prefix, parent)
    with configured(spark, {_SHUFFLE_FILE_CLEANUP: True}):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def find_stored_table(spark: SparkSession, prefix: str, parent: str) -> str | None:
    """Return the path of a completed ``store`` output with ``prefix`` under ``parent``, if any."""
    success_markers = find_paths(spark, parent, f"{prefix}-*/_SUCCESS")
    return min(success_markers).removesuffix("/_SUCCESS") if success_markers else None


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match a glob, on any file system Spark supports."""
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", directory)
    fs, path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
