"""Find exact duplicates with counting quotient filters and verify them byte by byte."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyspan.llm import quotient_filter
from tallyspan.llm.columns import (
    WHITE_SPACE,
    stashed_column,
    or_empty,
    stash_input_columns,
    restore_input_columns,
)
from tallyspan.llm.quotient_filter import QuotientFilter
from tallyspan.operators.joins import join_lookup, join_salted, get_shuffle_partitions
from tallyspan.workspace import store

# Number of fingerprints a task buffers before emitting filters, and the approximate shard limit.
_FILTER_ROWS = 1 << 21
_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 63,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are duplicates if they are identical after removing whitespace, and ``text_sha256`` is the
    digest of that normalized text. Each group keeps the text with the most code points, breaking
    ties by lowest id, nulls last. Null, empty and blank texts form one group. Identical rows are
    counted separately, and exactly one row per group is ``kept``. Empty input returns no rows.

    Only rows whose fingerprint occurs more than once are compared. Fewer ``fingerprint_bits`` make
    the filters smaller and send more rows to the comparison, but never change the result.
    """
    marked = _judge(docs, id_column, text_column, fingerprint_bits)
    return restore_input_columns(
        marked, **{name: col(name) for name in _RESULT_COLUMNS}
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 63,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as ``kept``, unchanged."""
    return restore_input_columns(
        _judge(docs, id_column, text_column, fingerprint_bits).where("kept")
    )


def repeated_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return each ``bits``-bit ``fingerprint`` that occurs more than once, with its count ``n``.

    Fingerprints are sharded by their high bits. Every partition builds a filter per shard, in which
    all occurrences of a fingerprint share one slot, and one task merges each shard's filters.
    """
    n_shards = max(get_shuffle_partitions(df.sparkSession), df.count() // _FILTER_ROWS)
    low_bits = max(1, bits - (n_shards - 1).bit_length())

    def build_filter_batch(buffer: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints = np.sort(np.concatenate(buffer)).astype(np.uint64)
        shards, starts = np.unique(fingerprints >> low_bits, return_index=True)
        parts = np.split(fingerprints & ((1 << low_bits) - 1), starts[1:])
        fields = zip(*(quotient_filter.build(part, low_bits) for part in parts))
        types = [pa.int32()] * 2 + [pa.binary()] * 4
        columns = [shards.astype(np.int64), *map(pa.array, fields, types)]
        return pa.record_batch(columns, names=["shard", *QuotientFilter._fields])

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= _FILTER_ROWS:
                yield build_filter_batch(buffer)
                buffer = []
        if buffer:
            yield build_filter_batch(buffer)

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = quotient_filter.build(np.empty(0, np.uint64), low_bits)
        for batch in batches:
            batch_filters = (
                QuotientFilter(**row) for row in batch.drop_columns("shard").to_pylist()
            )
            merged = quotient_filter.merge(chain([merged], batch_filters), low_bits)
        fingerprints, counts = (values.astype(np.int64) for values in merged.items())
        fingerprints |= key[0].as_py() << low_bits
        yield pa.record_batch(
            {"fingerprint": fingerprints[counts > 1], "n": counts[counts > 1]}
        )

    schema = f"shard bigint, {quotient_filter.SCHEMA}"
    filters = df.select("fingerprint").mapInArrow(build_filters, schema)
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint bigint, n bigint"
    )


def _judge(docs: DataFrame, id_column: str, text_column: str, bits: int) -> DataFrame:
    """Mark duplicates, returning the stashed input columns along with ``_RESULT_COLUMNS``."""
    if not 1 <= bits <= 63:
        raise ValueError(f"fingerprint_bits must be from 1 to 63, got {bits}")
    doc_id = stashed_column(id_column)
    text = or_empty(stashed_column(text_column))
    normalized = regexp_replace(text, f"{WHITE_SPACE}+", "")
    digests = {
        "fingerprint": shiftrightunsigned(xxhash64("content"), 64 - bits),
        "text_sha256": sha2("content", 256),
    }
    hashed = (
        stash_input_columns(docs)
        .withColumn("content", normalized)
        .withColumns(digests)
        .drop("content")
    )
    duplicate_counts = store(
        repeated_fingerprints(hashed, bits), "repeated-fingerprints"
    )

    def join_duplicate_keys(how: str) -> DataFrame:
        keys = duplicate_counts.select("fingerprint")
        return join_lookup(
            hashed, keys, ["fingerprint"], doc_id, how, sizes=duplicate_counts
        )

    # Once materialized, the serial number distinguishes rows that are identical in every column.
    candidates = join_duplicate_keys("left_semi").withColumn(
        "serial", monotonically_increasing_id()
    )
    candidates = store(candidates, "suspected-copies").withColumn("content", normalized)
    sort_key = struct(-length(text), doc_id.isNull(), doc_id.alias("id"), "serial")
    singleton_columns = {"keep_id": doc_id, "group_size": lit(1), "kept": lit(True)}
    singletons = join_duplicate_keys("left_anti").withColumns(singleton_columns)
    return _verify_candidates(candidates, sort_key, duplicate_counts).unionByName(
        singletons
    )


def _verify_candidates(
    candidates: DataFrame, sort_key: Column, sizes: DataFrame
) -> DataFrame:
    """Group candidates by full content and mark each group's lowest ``sort_key`` as ``kept``."""
    keys = ["fingerprint", "content"]
    group_size = count("*").alias("group_size")
    groups = candidates.groupBy(*keys).agg(F.min(sort_key).alias("best"), group_size)
    joined = join_salted(candidates, groups, keys, "serial", sizes=sizes)
    result_columns = {"keep_id": col("best.id"), "kept": expr("serial = best.serial")}
    return joined.withColumns(result_columns).drop("content", "serial", "best")
