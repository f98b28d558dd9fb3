import math
import random
from collections import Counter

import pytest

from tallyspan.llm import queries
from tallyspan.llm.mixing import mix_sources, plan_mix
from tests.llm.support import assert_keeps_other_columns, documents, words
from tests.support.frames import make_df, get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"


def compute_targets(sizes):
    """Compute per-source targets from cyclic weights, redistributing any excess over three epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
    for source, target in compute_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        rate = target / sizes[source] if sizes[source] else 0
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert math.floor(rate) <= row.copies <= min(3, math.ceil(rate))
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= 1.2 * max(
            row["size"] for row in source_rows
        )


def odd_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "", None, "\uffee", "\U0001f600"]
    sizes = [int(rng.lognormvariate(3, 1)) for _ in range(900)]
    rows = [(i, "w\t" * size, rng.choice(sources)) for i, size in enumerate(sizes)]
    rows += [
        (1000, None, "void"),
        (1001, " ", "void"),
        (1002, "one", "tiny"),
        (None, "no id", "a"),
    ]
    return [*rows, *rows[:5], (1003, "w " * 100_000, "hot")]


def test_edge_case_rows_match_targets_regardless_of_partitioning(spark, request):
    docs_df = documents(spark, odd_rows(), SCHEMA)
    rows = plan_mix(docs_df, (1, 2, 3)).collect()
    assert Counter(tuple(row[:3]) for row in rows) == Counter(odd_rows())
    assert all(row["size"] == len(words(row.text)) for row in rows)
    assert_matches_targets(rows)

    request.getfixturevalue("cramped")
    mixed = mix_sources(docs_df.repartition(7), (1, 2, 3))
    assert mixed.columns == docs_df.columns
    mixed = mixed.collect()
    assert_keeps_other_columns(mixed)
    planned_counts = Counter(tuple(row[:3]) for row in rows for _ in range(row.copies))
    assert Counter(tuple(row[:3]) for row in mixed) == planned_counts


def test_accepts_weights_dataframe(spark):
    docs_df = documents(
        spark, [(i, "one word", "abc"[i % 3]) for i in range(30)], SCHEMA
    )
    weights_df = make_df(
        spark, [("a", 1.0), ("b", 9.0), ("z", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, volume=0.8, max_epochs=2)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 4, "b": 20}


def test_empty_input(spark):
    assert mix_sources(documents(spark, [], SCHEMA), (1, 2, 3)).collect() == []


def test_query_matches_targets(spark, data_dir):
    result_df = queries.source_mix(spark, data_dir("sf0.01"))
    assert (
        "text" not in get_physical_plan(result_df).partition("Exchange")[0]
    ), "the texts are shuffled"
    rows = result_df.collect()
    assert_matches_targets(rows)
    assert all(row.taken == row.copies * row["size"] for row in rows)
