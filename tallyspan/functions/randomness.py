"""Hash-based randomization that is deterministic across partitionings and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, pmod, xxhash64

# Default seed for all sampling and traversals.
DEFAULT_SEED = 1238164


def random_sort_key(row_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom sort key: the MD5 hex digest of ``<seed>:<id>``."""
    return md5(concat(lit(f"{seed}:"), row_id.cast("string")))


def random_bucket(
    n_buckets: Column | int, *key_cols: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash ``key_cols`` to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(n_buckets)).cast("int")
