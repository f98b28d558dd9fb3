"""Joins that keep partitions balanced when join keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyspan.functions.randomness import random_bucket
from tallyspan.settings import get_limits

_KEYS_PER_TASK = 8
_MAX_TASKS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    rows = df.select(struct("*").alias("row"))
    total_bytes = rows.selectExpr(
        f"sum({_estimate_size_sql('row', df.schema)})"
    ).collect()[0][0]
    return (total_bytes or 0) <= get_limits(df.sparkSession).broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or sort-merge join hint, based on the measured size of ``df``."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's copy of the join keys."""
    renamed = {name: f"_right_{name}" for name in on}
    join_condition = reduce(
        operator.and_, [col(a).eqNullSafe(col(b)) for a, b in renamed.items()]
    )
    return left.join(right.withColumnsRenamed(renamed), join_condition, how).drop(
        *renamed.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a lookup table with few rows per key (inner, left, semi or anti).

    Broadcasts the lookup if its measured size allows, and otherwise falls back to ``join_salted``.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), on, how)
    return join_salted(facts, lookup, on, spread_by, how, sizes)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys, deriving the salt from ``spread_by``.

    Only the lookup rows for hot keys are replicated. Pass ``sizes`` to skip the scan that counts
    the facts; it must contain some or all of the ``on`` columns and their fact row count as ``n``.
    """
    if sizes is None:
        sizes = facts.groupBy(*on).agg(count("*").alias("_rows"))
    else:
        sizes = sizes.withColumnRenamed("n", "_rows")
    # Identify keys by hash. A collision only salts an extra key, as the join compares full keys.
    key_fields = facts.select(sizes.drop("_rows").columns).schema.toNullable()
    key_hash = xxhash64(*[col(field.name).cast(field.dataType) for field in key_fields])
    salt_count = get_salt_count(
        "_key", sizes.select(key_hash, "_rows").toDF("key", "n")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_key", key_hash).withColumn("_salts", salt_count)
        return df.withColumn("_salt", salt).drop("_key", "_salts")

    facts = add_salt(facts, random_bucket(col("_salts"), spread_by))
    lookup = add_salt(lookup, F.expr("explode(sequence(0, _salts - 1))"))
    return null_safe_join(facts, lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def get_salt_count(key_col: str, sizes: DataFrame) -> Column:
    """Return the number of salt buckets, a power of two, for each integer key in ``key_col``.

    ``sizes`` contains each ``key`` and its row count ``n``. Keys that are not hot get one bucket.
    """
    n_slices = 4 * get_shuffle_partitions(sizes.sparkSession)
    required_salts = col("n") * n_slices / sizes.agg(F.sum("n")).scalar()
    # Fewer than `n_slices` keys can each exceed 1 / n_slices of the rows, which bounds the collect.
    hot_keys = sizes.withColumn("needed", required_salts).where("needed > 1")
    tiers = hot_keys.groupBy(F.expr("shiftleft(1, int(ceil(log2(needed))))"))
    tier_rows = tiers.agg(
        array_join(collect_set(col("key").cast("string")), ", ")
    ).collect()
    # Use a placeholder if there are no hot keys, so that the plan shape is independent of the data.
    cases = (
        f"when {key_col} in ({keys}) then {salt_count}"
        for salt_count, keys in tier_rows or [(2, "0")]
    )
    return F.expr(f"case {' '.join(cases)} else 1 end")


def join_compute_heavy(
    left: DataFrame, right: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Perform an inner join where the compute cost per key far exceeds the shuffle cost.

    The partition count scales with ``n_keys``. Spark would otherwise coalesce partitions by size.
    """
    n_partitions = max(
        get_shuffle_partitions(left.sparkSession),
        min(n_keys // _KEYS_PER_TASK, _MAX_TASKS),
    )
    return left.repartition(n_partitions, *on).join(
        right.repartition(n_partitions, *on).hint("merge"), list(on)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_size_sql(f"{expr}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType):
        payload_size = f"aggregate({expr}, 0L, (sum, item) -> sum + {_estimate_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        payload_size = f"16L * size({expr}) + octet_length(to_json({expr}))"
    else:
        return "8"
    return f"16L + ifnull({payload_size}, 0)"
