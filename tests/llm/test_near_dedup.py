import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.llm import near_dedup, queries
from tallyspan.llm.minhash import MinHash, count_shared_shingles
from tallyspan.llm.near_dedup import near_duplicates
from tests.llm.support import (
    assert_equals_sql,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    meets_jaccard_threshold,
    words,
)


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(1, len(tokens) - width + 1))
        if tokens
    }


def compute_expected(texts, width):
    sets = {id_: shingles(text, width) for id_, text in texts.items()}
    min_ids = find_connected_components(
        sets, lambda a, b: meets_jaccard_threshold(sets[a], sets[b])
    )
    return {(id_, len(sets[id_]), min_ids[id_], id_ == min_ids[id_]) for id_ in sets}


@given(st.lists(st.text("aAb\u00c9\u00e9 \n\x1c"), min_size=1), st.integers(1, 4))
def test_set_sizes_and_overlaps_are_exact(texts, width):
    sets = [shingles(text, width) for text in texts]
    shared_counts = count_shared_shingles([text.encode() for text in texts], width)
    assert shared_counts.tolist() == [[len(a & b) for b in sets] for a in sets]
    assert MinHash(width, 0.8, 0.99, 1).sketch(texts[0].encode())[0] == len(sets[0])


def test_higher_recall_requires_more_trees_and_lower_min_agreement():
    low_recall, high_recall = (MinHash(5, 0.8, recall, 1) for recall in (0.9, 0.9999))
    assert (
        low_recall.n_trees < high_recall.n_trees
        and low_recall.min_agreement > high_recall.min_agreement
    )
    assert MinHash(5, 1.0, 0.9999, 1).n_trees == 1


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = [None, "", " \n", "one", "ONE", "one two", "\u00c9", "\u00e9"]
    texts += [
        "x " * 9,
        "x " * 4,
        "x x",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    for _ in range(40):
        base = generate_text(rng, 43)
        texts += [
            base,
            f"{base} {generate_text(rng, 10)}",
            f"{generate_text(rng, 11)} {base}",
        ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (5, "a text that sorts first"),
        (None, "one"),
    ]
    result = near_duplicates(documents(spark, rows), shingle_words=4).collect()
    assert len(result) == len(texts) + 1
    assert set(result) == compute_expected(dict(enumerate(texts)), 4) | {
        (None, 1, None, True)
    }


def test_handles_clusters_chains_and_shared_passages_exceeding_leaf_size(
    spark, cramped, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 20_000)
    rng = random.Random(2)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, base, 1) for _ in range(300)] + chain + [base] * 50
    texts += [apply_random_edits(rng, base, 4) for _ in range(10)]
    texts += [f"{passage} {generate_text(rng, 100)}" for _ in range(100)]
    rng.shuffle(texts)
    result = near_duplicates(documents(spark, texts), leaf_size=32)
    assert set(result.collect()) == compute_expected(dict(enumerate(texts)), 5)


def spy_on_first_argument(monkeypatch, name):
    """Patch a ``near_dedup`` function and return a list that records each call's first argument."""
    captured, original = [], getattr(near_dedup, name)

    def spy(df, *args):
        captured.append(df)
        return original(df, *args)

    monkeypatch.setattr(near_dedup, name, spy)
    return captured


def test_texts_sharing_only_a_passage_are_filtered_before_tiling(spark, monkeypatch):
    tiling_inputs = spy_on_first_argument(monkeypatch, "with_tiles")
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    texts = [f"{passage} {generate_text(rng, 80)}" for _ in range(40)]
    texts.append(apply_random_edits(rng, texts[-1], 1))
    result = near_duplicates(documents(spark, texts))
    assert set(result.collect()) == compute_expected(dict(enumerate(texts)), 5)
    assert {row.id for row in tiling_inputs[0].collect()} <= {39, 40}


def test_retains_candidate_pair_dissimilar_to_node_leader():
    sketches = np.array([[1, 1, 1], [2, 2, 2], [2, 2, 3], [4, 4, 4], [1, 1, 5]])
    assert near_dedup._mark_close_to_leader(sketches[:4], True, 2) == [
        None,
        False,
        False,
        None,
    ]
    assert near_dedup._mark_close_to_leader(sketches, True, 2) == [
        True,
        False,
        False,
        None,
        True,
    ]
    assert near_dedup._mark_close_to_leader(sketches[:4], False, 2) == [
        True,
        False,
        False,
        False,
    ]


def test_deeper_levels_do_not_scan_full_sketch_table(spark, monkeypatch):
    level_dfs = spy_on_first_argument(monkeypatch, "_mark_crowds")
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    texts = [f"{passage} {generate_text(rng, 80)}" for _ in range(60)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[50:]] + [
        texts[7],
        None,
        "",
        " ",
    ]
    rows = [*enumerate(texts), (55, texts[55]), (56, None), (None, passage)]
    result = near_duplicates(documents(spark, rows), leaf_size=20).collect()
    assert len(result) == len(texts) + 1
    assert set(result) == compute_expected(dict(enumerate(texts)), 5) | {
        (None, 56, None, True)
    }
    first, *deeper = (
        any("shingle-sets" in path for path in df.inputFiles()) for df in level_dfs
    )
    assert first and deeper and not any(deeper)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "option", [{"threshold": 0}, {"recall": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_arguments(spark, option):
    with pytest.raises(ValueError, match=next(iter(option))):
        near_duplicates(documents(spark, []), **option)


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_documents(spark, data_dir("sf0.01"))
    assert_equals_sql(result, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir("sf0.01"))
