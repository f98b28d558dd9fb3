"""Exact-size sampling that is deterministic for a given seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyspan.functions.randomness import DEFAULT_SEED, random_sort_key
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.workspace import checkpoint


def sample_exact(
    rows: DataFrame, k: int, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` rows per group without replacement, or all rows if the group has fewer.

    Adds ``draw``, the 1-based sample position. The order is derived from ``id``, so a smaller
    sample is a prefix of a larger one.
    """
    keyed = rows.withColumn("_key", random_sort_key(col("id"), seed))
    return get_top_k_rows(keyed, k, ["_key", "id"], by, place="draw").drop("_key")


def exclude_by_id(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join with ``excluded`` on ``id``. Rows with equal values but different ids are kept."""
    return join_lookup(
        rows, checkpoint(excluded.select("id")), ["id"], "id", "left_anti"
    )
