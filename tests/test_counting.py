"""Tests for word counts, class counts and partitioning on inputs that can be verified by hand."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyspan.functions.text import word_length, words
from tallyspan.operators import classes, partitioning, ranking, sketches
from tallyspan.operators import words as counting
from tallyspan.settings import configured
from tests.support.frames import (
    make_df,
    collect_single_row,
    get_physical_plan,
    count_shuffles,
)

EXPECTED_TOKENS = {
    "red fox red": ["red", "fox", "red"],
    "Red  fox,": ["Red", "", "fox,"],
    " fox ": ["", "fox"],
    "": [""],
    "   ": [],
    "a\tb": ["a\tb"],
    "a\U0001f600": ["a\U0001f600"],
    None: None,
}
WORD_COUNTS = {
    "": 3,
    "red": 2,
    "fox": 2,
    "Red": 1,
    "fox,": 1,
    "a\tb": 1,
    "a\U0001f600": 1,
}
RECORDS = [
    (0, "pear"),
    (1, "apple"),
    (2, "pear"),
    (3, "fig"),
    (3, "apple"),
    (-5, "Plum"),
]


@pytest.fixture
def documents(spark):
    return make_df(spark, enumerate(EXPECTED_TOKENS), "doc_id bigint, text string")


@pytest.fixture
def records(spark):
    return make_df(spark, RECORDS, "record_id bigint, label string")


def test_words_split_on_single_spaces(documents):
    assert dict(documents.select("text", words("text")).collect()) == EXPECTED_TOKENS


def test_word_length_counts_utf16_units(spark):
    lengths = {
        "": 0,
        "fox": 3,
        "\u00e9\u00e9\u00e9": 3,
        "\u6c34": 1,
        "a\U0001f600": 3,
        None: None,
    }
    df = make_df(spark, zip(lengths), "word string")
    assert dict(df.select("word", word_length("word")).collect()) == lengths


def test_word_count_methods_agree(documents):
    for counts_df in (
        counting.word_count(documents),
        counting.word_count_salted(documents, 3),
        counting.word_count_by_partition(documents, 3),
        counting.compute_term_counts(documents)
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
    ):
        assert dict(counts_df.select("word", "n").collect()) == WORD_COUNTS


def test_average_word_length_uses_distinct_words_and_truncates(documents):
    assert collect_single_row(counting.summarize_vocabulary(documents)) == (
        7,
        11,
        7,
        2,
        19 / 7,
    )
    assert collect_single_row(counting.summarize_vocabulary(documents.limit(0))) == (
        0,
        0,
        0,
        None,
        None,
    )


def test_split_lines_handles_lf_crlf_and_cr(spark):
    lines_df = counting.split_lines(
        make_df(spark, [("a\nb\r\nc\rd\n",)], "text string")
    )
    assert [row.text for row in lines_df.collect()] == ["a", "b", "c", "d", ""]


def test_counting_avoids_unnecessary_shuffles(documents):
    assert count_shuffles(counting.tokens(documents)) == 0
    assert count_shuffles(counting.compute_term_counts(documents)) == 0
    assert count_shuffles(counting.word_count(documents)) == 1


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    text_expr = "case when id % 50 = 0 then 'common' when id % 200 = 1 then 'scarce' else string(id) end"
    corpus_df = spark.range(200_000, numPartitions=7).selectExpr(f"{text_expr} as text")
    assert collect_single_row(sketches.approx_frequent_words(corpus_df, 0.01)) == (
        "common",
        pytest.approx(4000, abs=200),
        200_000,
    )


def test_classes_are_numbered_in_code_point_order(records):
    sorted_df = classes.with_class_position(
        classes.class_count_by_partition(records, 3)
    ).sort("pos")
    assert sorted_df.collect() == [
        ("Plum", 1, 1),
        ("apple", 2, 2),
        ("fig", 1, 3),
        ("pear", 2, 4),
    ]


def test_ties_for_most_frequent_class(records):
    counts_df = classes.class_count(records)
    assert collect_single_row(classes.max_class_frequency(counts_df)).n == 2
    assert collect_single_row(classes.top_class(counts_df)) == ("apple", 2)
    tied_rows = classes.most_frequent_classes(counts_df).collect()
    assert sorted(tied_rows) == [("apple", 2, 2, 6), ("pear", 2, 2, 6)]


def test_negative_ids_map_to_non_negative_buckets(records):
    buckets = partitioning.bucket_by_id(records, "record_id", 4).collect()
    assert [row.bucket for row in buckets] == [0, 1, 2, 3, 3, 3]


def test_empty_partitions_are_reported(records):
    sizes = partitioning.compute_partition_sizes(records, 8).collect()
    assert sorted(row.partition_no for row in sizes) == list(range(8))
    assert sum(row.n for row in sizes) == 6


def test_rebalance_can_cache(records):
    rebalanced_df = partitioning.rebalance(records, 3, cache=True)
    assert rebalanced_df.is_cached and rebalanced_df.rdd.getNumPartitions() == 3
    rebalanced_df.unpersist()


@pytest.mark.parametrize("count", [0, -1, None])
def test_rejects_invalid_partition_or_bucket_count(records, count):
    with pytest.raises(ValueError):
        partitioning.rebalance(records, count)
    with pytest.raises(ValueError):
        partitioning.bucket_by_id(records, "record_id", count)
    with pytest.raises(ValueError):
        partitioning.bucket_random(records, ["record_id"], count)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ranking.with_global_row_number(spark.range(1000), [desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {id_: 1000 - id_ for id_ in range(1000)}


def test_top_k_applies_group_limit_before_shuffle(records):
    plan = get_physical_plan(
        ranking.get_top_k_rows(records, 2, ["record_id"], ["label"])
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_top_k_coalesces_partitions_to_limit_partial_results(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_PARTIAL_RESULTS", 10)
    top_df = ranking.get_top_k_rows(
        spark.range(5000, numPartitions=500), 2, [desc("id")]
    )
    assert top_df.collect() == [
        (4999, 1),
        (4998, 2),
    ] and "Coalesce 10" in get_physical_plan(top_df)


def test_top_k_above_window_group_limit_threshold(spark):
    df = spark.range(9000).selectExpr("id", "id % 2 as odd")
    top_rows = ranking.get_top_k_rows(df, 1500, ["id"], ["odd"]).collect()
    assert sorted(top_rows) == [(id_, id_ % 2, id_ // 2 + 1) for id_ in range(3000)]


@pytest.mark.parametrize("n", [1, 65, 700, 1500, 2002, 2003])
def test_nth_largest(spark, cramped, n):
    rng = random.Random(0)
    values = [float("inf"), 1e12] + [rng.random() for _ in range(1000)] + [0.25] * 1000
    expected = [*sorted(values, reverse=True), None][n - 1]
    assert (
        ranking.find_nth_largest(make_df(spark, zip(values), "x double"), "x", n)
        == expected
    )
