"""Size limits from the session configuration, and argument validation."""

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.tallyspan.blockRows"
BLOCK_BYTES = "spark.tallyspan.blockBytes"
BROADCAST_BYTES = "spark.tallyspan.broadcastBytes"
FAN_IN = "spark.tallyspan.fanIn"
TASK_BYTES = "spark.tallyspan.taskBytes"
TILE_BLOCKS = "spark.tallyspan.tileBlocks"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class Limits:
    """Size limits for a single task or broadcast. They do not affect exact results."""

    block_rows: int
    block_bytes: int
    broadcast_bytes: int
    fan_in: int
    task_bytes: int
    tile_blocks: int


def get_limits(spark: SparkSession) -> Limits:
    """Read the limits from the session configuration, using defaults for unset keys."""

    def get_int_conf(key: str, default: int, least: int) -> int:
        value = int(spark.conf.get(key, str(default)))
        require_at_least(least, **{key: value})
        return value

    return Limits(
        block_rows=get_int_conf(BLOCK_ROWS, 16_384, least=1),
        block_bytes=get_int_conf(BLOCK_BYTES, 4 << 20, least=1),
        broadcast_bytes=get_int_conf(BROADCAST_BYTES, 32 << 20, least=0),
        fan_in=get_int_conf(FAN_IN, 32, least=2),
        task_bytes=get_int_conf(TASK_BYTES, 128 << 20, least=1),
        tile_blocks=get_int_conf(TILE_BLOCKS, 8, least=1),
    )


@contextmanager
def configured(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def splits_of_at_most(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Cap the file split size at ``n_bytes`` for scans started inside the context."""
    size, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(SPLIT_BYTES).lower()
    ).groups()
    current_bytes = int(size) * 1024 ** ["", *"kmgtp"].index(unit)
    with configured(spark, {SPLIT_BYTES: n_bytes} if n_bytes < current_bytes else {}):
        yield


def require_one_of(choices: Collection[str], **arguments: str) -> None:
    """Raise ``ValueError`` for the first argument that is not among ``choices``."""
    for name, value in arguments.items():
        if value not in choices:
            raise ValueError(f"{name} must be one of {tuple(choices)}, got {value!r}")


def require_at_least(least: float, **arguments: float | None) -> None:
    """Raise ``ValueError`` for the first argument that is None or below ``least``."""
    for name, value in arguments.items():
        if value is None or value < least:
            raise ValueError(f"{name} must be at least {least}, got {value}")
