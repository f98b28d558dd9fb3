import random
import re
from collections import Counter, defaultdict
from itertools import chain

import pytest

from tallyspan.llm import line_dedup, queries
from tallyspan.llm.line_dedup import remove_repeated_lines
from tallyspan.workspace import store
from tests.llm.support import (
    assert_equals_sql,
    assert_keeps_other_columns,
    documents,
    apply_random_edits,
    generate_text,
    meets_jaccard_threshold,
    words,
)
from tests.support.frames import get_physical_plan

# Cutoffs at or above which a hashed word is treated as frequent.
EVERY_WORD, NO_WORD = -(2**31), 2**31


def compute_expected(texts, percent):
    seen, result = [], {}
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, word_set in enumerate(set(words(line)) for line in lines):
            if any(
                meets_jaccard_threshold(word_set, previous, percent)
                for previous in seen
            ):
                removed.append(line_no)
            seen.append(word_set)
        deduplicated = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (None if text is None else deduplicated, len(lines), removed)
    return result


@pytest.mark.parametrize("percent, bits", [(80, 9), (50, 1)])
def test_edge_case_rows_match_brute_force(spark, percent, bits):
    rng = random.Random(percent)
    long_text = generate_text(rng, 20_000, vocabulary=10**6)
    texts = [None, "", "\n \n", "a b c d\r\nd\tc b a\nA B C D\na b c d e\n"]
    texts += ["a b c d e f", "z  z\nz"]
    for _ in range(60):
        texts.append(
            "\n".join(generate_text(rng, rng.randrange(14), 14) for _ in range(8))
        )
    for size in (30, 90, 300):
        line = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, line, rng.randrange(size // 5)) for _ in range(15)
        ]
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    rows = [*enumerate(texts), (3, texts[3]), (4, "a"), (None, "z\nz")]
    docs_df = documents(spark, rows)
    result = remove_repeated_lines(docs_df, percent / 100, counter_bits=bits).collect()
    actual = {row.doc_id: (row.text, row.n_lines, row.removed_lines) for row in result}
    assert len(result) == len(actual)
    assert actual == compute_expected(texts, percent) | {None: ("z\nz", 2, [])}
    assert_keeps_other_columns(result)


def test_near_duplicate_cluster_avoids_quadratic_pairs_and_python_udfs(
    spark, cramped, monkeypatch
):
    plans, pair_counts = [], []

    def store_spy(df, prefix):
        plans.append(get_physical_plan(df))
        stored_df = store(df, prefix)
        pair_counts.append(stored_df.count() if prefix == "line-pairs" else 0)
        return stored_df

    monkeypatch.setattr(line_dedup, "store", store_spy)
    rng = random.Random(3)
    line = generate_text(rng, 60)
    texts = [apply_random_edits(rng, line, 1) for _ in range(1500)]
    result_df = remove_repeated_lines(documents(spark, texts), counter_bits=12)
    assert [row.doc_id for row in result_df.collect() if row.text] == [0]
    assert sum(pair_counts) < 10 * len(texts)
    assert not re.search(
        r"\] AS masks", "".join(plans)
    ), "the rarity table is copied into rows"
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result_df)])
    )


def test_salting_splits_hot_word_and_replicates_probes_to_every_bucket(spark):
    probe_flag = line_dedup._PROBES
    index_flag = line_dedup._INDEXED
    roles = f"case when id = 0 then {probe_flag} when id < 3 then {probe_flag | index_flag} else {index_flag} end"
    entries_df = spark.range(2000).selectExpr(
        f"{2**31 - 1} word", "id", "0 line_no", f"{roles} roles"
    )
    posting_lists = defaultdict(list)
    probed_keys = defaultdict(set)
    for row in line_dedup._salt_hot_words(entries_df).collect():
        if row.roles & index_flag:
            posting_lists[row.word].append(row.id)
        if row.roles & probe_flag:
            probed_keys[row.id].add(row.word)
    assert max(map(len, posting_lists.values())) < 200
    assert sorted(chain(*posting_lists.values())) == list(range(1, 2000))
    assert probed_keys == dict.fromkeys(range(3), set(posting_lists))


@pytest.mark.parametrize("ratio", [(4, 5), (3, 10)])
def test_size_bucketing_preserves_all_candidate_pairs(spark, ratio):
    # Each line extends the previous one, so pairs at the threshold span every size bucket boundary.
    texts = [" ".join(f"w{i}" for i in range(size)) for size in range(1, 140)]
    lines_df = line_dedup._hashed_lines(
        documents(spark, texts).selectExpr("doc_id as id", "text")
    )
    distinct_df = line_dedup._distinct_lines(
        lines_df, line_dedup._build_frequency_ranks(lines_df, 10), 10, ratio
    )
    distinct_df = store(distinct_df.selectExpr("*", "id % 3 = 0 as settled"), "lines")
    unbucketed_pairs, bucketed_pairs = (
        set(line_dedup._prefix_pairs(distinct_df, first_frequent, ratio).collect())
        for first_frequent in (NO_WORD, EVERY_WORD)
    )
    assert unbucketed_pairs and bucketed_pairs == unbucketed_pairs


def test_frequent_word_join_keys_separate_lines_by_size(spark):
    prefix_expr = "transform(sequence(0, id div 5), place -> if(place = 0, 7, hash(id, place))) prefix"
    bitmap_exprs = (f"0L as {name}" for name in line_dedup._BITMAPS)
    lines_df = spark.range(1, 400).selectExpr(
        "id", "0 line_no", "int(id) size", "false settled", prefix_expr, *bitmap_exprs
    )
    sizes_by_key = defaultdict(list)
    for row in (
        line_dedup._prefix_entries(lines_df, EVERY_WORD, (4, 5))
        .where("rest = size")
        .collect()
    ):
        sizes_by_key[row.word].append(row["size"])
    assert all(max(sizes) < 2.5 * min(sizes) for sizes in sizes_by_key.values())


@pytest.mark.parametrize(
    "copies, n_frequent", [(line_dedup._FREQUENT_THRESHOLD - 1, 0), (500, 1)]
)
def test_classifies_frequent_words_by_count(spark, copies, n_frequent):
    docs_df = documents(spark, ["common\n" * copies, "rare"]).selectExpr(
        "doc_id as id", "text"
    )
    lines_df = line_dedup._hashed_lines(docs_df)
    ranks_df = line_dedup._build_frequency_ranks(lines_df, 8)
    distinct_lines = line_dedup._distinct_lines(lines_df, ranks_df, 8, (4, 5)).collect()
    first_frequent = ranks_df.first().first_frequent
    assert sum(row.prefix[0] >= first_frequent for row in distinct_lines) == n_frequent


def test_self_join_reuses_shuffle_exchange(spark, monkeypatch):
    plans = []

    def store_spy(df, prefix):
        if prefix == "line-pairs":
            df.collect()
            plans.append(get_physical_plan(df))
        return store(df, prefix)

    monkeypatch.setattr(line_dedup, "store", store_spy)
    remove_repeated_lines(
        documents(spark, ["a b c d e", "a b c d e f", "g h"]), counter_bits=3
    )
    assert "ReusedExchange" in plans[-1]


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, []), counter_bits=3).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.deduplicated_lines(spark, data_dir("sf0.001"))
    assert_equals_sql(result_df, queries.DEDUPLICATED_LINES_SQL, data_dir("sf0.001"))
