from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.llm import queries, quotient_filter
from tallyspan.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    repeated_fingerprints,
)
from tests.llm.support import (
    assert_equals_sql,
    assert_keeps_other_columns,
    documents,
    words,
)

LONG_TEXT = "word " * 200_000
ROWS = [
    *[(5, "a b"), (3, "ab"), (9, "a\tb"), (None, "a\rb"), (4, "A b"), (6, "a\u00a0b")],
    *[
        (10, None),
        (11, ""),
        (12, " \x0b\x0c\n"),
        (13, "\U0001f600 "),
        (-14, "\U0001f600"),
    ],
    *[
        (20, "twice"),
        (20, "twice"),
        (20, "same id"),
        (None, "no id"),
        (30, LONG_TEXT),
        (31, LONG_TEXT + " "),
    ],
    *[(100 + i, f"text {i % 70}") for i in range(100)],
]


@given(st.integers(1, 63), st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_merged_filters_match_filter_built_from_all_values(bits, partitions):
    partitions = [np.array(values, np.uint64) % (1 << bits) for values in partitions]
    merged = quotient_filter.merge(
        [quotient_filter.build(values, bits) for values in partitions], bits
    )
    assert merged == quotient_filter.build(np.concatenate(partitions), bits)
    assert list(zip(*merged.items())) == sorted(
        Counter(np.concatenate(partitions)).items()
    )


def test_duplicate_fingerprints_use_one_slot():
    counting_filter = quotient_filter.build(np.full(1_000_000, 7, np.uint64), 40)
    assert len(counting_filter.remainders + counting_filter.counts) < 100
    assert counting_filter.items()[1].tolist() == [1_000_000]


def test_returns_only_repeated_fingerprints(spark):
    df = spark.range(1000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 999, id) as fingerprint"
    )
    assert repeated_fingerprints(df, 10).collect() == [(999, 334)]


@pytest.mark.parametrize("bits, limits", [(63, "spark"), (3, "cramped")])
def test_edge_case_rows_and_fingerprint_collisions(spark, request, bits, limits):
    request.getfixturevalue(limits)
    docs_df = documents(spark, ROWS).selectExpr("*", "'old' as KEPT")
    marked_df = mark_exact_duplicates(docs_df, fingerprint_bits=bits)
    rows = marked_df.collect()
    assert "KEPT" not in marked_df.columns
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert_keeps_other_columns(rows)
    groups = {}
    for row in rows:
        groups.setdefault("".join(words(row.text)), []).append(row)
    for content, group in groups.items():
        canonical = min(
            group,
            key=lambda row: (-len(row.text or ""), row.doc_id is None, row.doc_id),
        )
        assert [(row.doc_id, row.text) for row in group if row.kept] == [
            (canonical.doc_id, canonical.text)
        ]
        group_metadata = {
            (row.keep_id, row.group_size, row.text_sha256) for row in group
        }
        assert group_metadata == {
            (canonical.doc_id, len(group), sha256(content.encode()).hexdigest())
        }


def test_drop_removes_duplicates_and_preserves_columns(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, " b")])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir("sf0.01")
    assert_equals_sql(
        queries.exact_duplicates(spark, dataset_dir),
        queries.EXACT_DUPLICATES_SQL,
        dataset_dir,
    )
