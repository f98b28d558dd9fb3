import random
from hashlib import sha256
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.llm import queries
from tallyspan.llm.bulk_pairs import pretokenize
from tallyspan.llm.byte_pairs import SPLIT_PATTERN, Span, Tokenizer
from tallyspan.llm.tokenizing import decode_ids, encode_texts, round_trip
from tests.llm.support import assert_keeps_other_columns, documents
from tests.support.frames import make_df, get_physical_plan, count_shuffles

TEXT_FRAGMENTS = [
    *"'slltve  \n\r\t\x1c\x85\u00a01\u0663.!\u00e9\u0301\u4e2d\U0001f600\x00",
    "ing",
    "aaa",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map(
    "".join
)
# Long enough that any batch containing it uses the vectorized encoding path.
FILLER_TEXT = "and so on " * 2000


@pytest.fixture(scope="module")
def library(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def deep_trees(tokenizer):
    return [Tokenizer(tokenizer.tokens, leaf_chars=n, leaf_bytes=n) for n in (1, 2, 5)]


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS | st.text(st.characters(max_codepoint=0x7FF)))
def test_encode_matches_tiktoken_across_leaf_sizes(deep_trees, library, text):
    for tokenizer in deep_trees:
        assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


@settings(deadline=None)
@given(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)
def test_spans_form_a_monoid(tokenizer, x, y, z):
    (a, b, c), join = map(tokenizer.span, (x, y, z)), tokenizer.join
    assert join(join(a, b), c) == join(a, join(b, c))
    assert join(Span(""), a) == a == join(a, Span(""))


@settings(deadline=None)
@given(st.binary())
def test_arbitrary_bytes_round_trip(tokenizer, data):
    assert tokenizer.decode(tokenizer.encode(data)) == data


@pytest.mark.parametrize(
    "letters", ["a", "acgt", " ", "=-", "0123456789", "\u4e2d\u6587"]
)
def test_encodes_long_runs_without_safe_split_points(tokenizer, library, letters):
    text = " " + "".join(random.Random(1).choices(letters, k=20_001)) + "x"
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("operator", [encode_texts, round_trip])
def test_unseen_words_are_merged_in_batches(spark, tokenizer, library, operator):
    merge_calls = spark.sparkContext.accumulator(0)

    class CountingTokenizer(Tokenizer):
        def _merge(self, data):
            merge_calls.add(1)
            return super()._merge(data)

    # Generate random words, nearly all of them distinct.
    random_choices = random.Random(1).choices
    words = ["".join(random_choices("etaoinshr\u00e9", k=9)) for _ in range(20_000)]
    rows = [
        (start, " ".join(words[start : start + 200]))
        for start in range(0, len(words), 200)
    ]
    result = operator(
        documents(spark, rows), CountingTokenizer(tokenizer.tokens)
    ).collect()
    expected = {doc_id: library.encode_ordinary(text) for doc_id, text in rows}
    assert {row.doc_id: row.token_ids for row in result} == expected
    assert 0 < merge_calls.value < len(words) / 10


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text() | st.text("'stremvld \n")))
def test_batch_pretokenization_matches_per_text_regex(texts):
    matches, offsets = pretokenize(texts)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected = [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        assert matches[start:end].to_pylist() == expected


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text() | st.binary()))
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    _, *batch_ids = tokenizer.encode_all([FILLER_TEXT, *texts])
    assert [ids.tolist() for ids in batch_ids] == [
        tokenizer.encode(t).tolist() for t in texts
    ]


@pytest.mark.parametrize("leaf_bytes", [1, 2, 6])
def test_vectorized_encoding_handles_any_merge_order_and_word_length(leaf_bytes):
    rng = random.Random(leaf_bytes)
    merged_tokens = [
        bytes(word) for size in range(2, 7) for word in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 80)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "ab")
        for size in range(1, 300)
    ]
    texts = [f"1{word}1" for word in words + [word.decode() for word in merged_tokens]]
    encoded = Tokenizer(tokens, leaf_bytes=leaf_bytes).encode_all(texts)
    assert [ids.tolist() for ids in encoded] == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_encode_all_consumes_input_lazily(tokenizer):
    texts = iter([FILLER_TEXT] * 1000)
    next(tokenizer.encode_all(texts))
    assert len(list(texts)) > 800


def test_handles_null_empty_duplicate_and_large_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "It's here"),
        (3, "It's here"),
        (None, "long text " * 100_000),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "0 as token_ids")
    two_step_df = decode_ids(encode_texts(docs_df, tokenizer), tokenizer)
    for result in (round_trip(docs_df, tokenizer).collect(), two_step_df.collect()):
        assert len(result) == len(rows)
        assert all(row.decoded == (row.text or "").encode() for row in result)
        assert all(
            row.token_ids == tokenizer.encode(row.text or "").tolist() for row in result
        )
        assert_keeps_other_columns(result)
    assert round_trip(documents(spark, []), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = make_df(
        spark, zip([None, [64], [-1], [10**6], [64, None]]), "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df, tokenizer).collect()]
    assert decoded == [b"", b"a", None, None, None]


def test_token_digests_match_tiktoken_in_single_pass(spark, data_dir, library):
    result_df = queries.token_digests(spark, data_dir("sf0.001"))
    assert (
        count_shuffles(result_df) == 0
        and get_physical_plan(result_df).count("encode_and_decode") == 1
    )
    expected = set()
    for doc in queries.read_corpus_table(
        spark, data_dir("sf0.001"), "documents"
    ).collect():
        ids = library.encode_ordinary(doc.text)
        serialized_ids = " ".join(map(str, ids))
        digests = [
            sha256(text.encode()).hexdigest() for text in (serialized_ids, doc.text)
        ]
        expected.add((doc.doc_id, len(ids), *digests))
    assert set(result_df.collect()) == expected
