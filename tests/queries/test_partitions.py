"""Test the invariants of queries whose partition or bucket assignment is unspecified."""

import math
from collections import Counter, defaultdict

from tallyspan.plans import jobs, partitions, words
from tests.support import brute_force as brute
from tests.support.tables import assert_same_rows


def is_balanced_partition(size, total):
    return abs(size - total / 16) <= 0.1 * total / 16 + 8


def test_bucket_random(tables):
    rows = tables.run(partitions.bucket_random)
    sources = tables.column("class_lines", "line_id", "source")
    assert_same_rows([row[:2] for row in rows], sources.items())
    groups = defaultdict(Counter)
    for row in rows:
        for group in (None, row.source, row.line_id % 16):
            groups[group][row.bucket] += 1
    for sizes in groups.values():
        total = sizes.total()
        assert set(sizes) <= set(range(16))
        assert all(
            abs(sizes[bucket] - total / 16) <= 1.5 * math.sqrt(total) + 3
            for bucket in range(16)
        )


def test_rebalance_lines(tables):
    rows = tables.run(partitions.rebalance_lines)
    input_rows = [
        (row["doc_id"], row["source"], row["text"]) for row in tables.rows("doc_lines")
    ]
    assert_same_rows([row[:3] for row in rows], input_rows)
    sizes = Counter(row.partition_no for row in rows)
    assert set(sizes) <= set(range(16))
    assert all(
        is_balanced_partition(sizes[partition_id], len(rows))
        for partition_id in range(16)
    )


def test_partition_sizes(tables):
    rows = tables.run(partitions.partition_sizes)
    total = len(tables.records)
    sizes = [row.n for row in rows]
    assert sorted(row.partition_no for row in rows) == list(range(16))
    assert sum(sizes) == total and all(
        is_balanced_partition(size, total) for size in sizes
    )
    assert {(row.n_records, row.max_size) for row in rows} == {(total, max(sizes))}
    tables.check(partitions.max_partition_size, [(max(sizes),)])


def test_word_count_salted(tables):
    tokenized_docs = [brute.words(document["text"]) for document in tables.documents]
    word_counts = Counter(word for document in tokenized_docs for word in document)
    doc_freqs = Counter(word for document in tokenized_docs for word in set(document))
    rows = tables.run(words.word_count_salted)
    assert_same_rows(
        [row[:3] for row in rows],
        [(word, word_counts[word], doc_freqs[word]) for word in word_counts],
    )
    for row in rows:
        assert (
            (16 if row.n_documents > 200 else 1)
            <= row.n_buckets
            <= min(16, row.n_documents)
        )
        assert row.n / row.n_buckets <= row.largest_partial <= row.n - row.n_buckets + 1


def test_class_count_job(tables):
    counts = Counter(label for _, label in tables.records)
    top_label, max_count = brute.top_label(counts.elements())
    totals = counts.total(), len(tables.rows("class_lines")) - counts.total()
    expected = [
        (
            label,
            counts[label],
            pos,
            counts[label] == max_count,
            label == top_label,
            *totals,
        )
        for pos, label in enumerate(sorted(counts), 1)
    ]
    rows = tables.run(jobs.class_count_job)
    assert [row[:-1] for row in rows] == expected
    for row in rows:
        assert row.max_partition_size >= row.n_records / 16
        assert is_balanced_partition(row.max_partition_size, row.n_records)
