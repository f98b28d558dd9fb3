"""Tests for the corpus CLI. All texts, chat turns and records are synthetic."""

import random

import pytest

from tallyspan.llm import warc
from tallyspan.llm.cli import main
from tests.llm.support import generate_text
from tests.llm.test_warc import make_response_record
from tests.support.frames import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        make_df(spark, rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path, table):
    def run_job(job, rows, schema, *args):
        main([job, table("source", rows, schema), str(tmp_path / "target"), *args])
        return sorted(spark.read.parquet(str(tmp_path / "target")).collect())

    return run_job


@pytest.mark.parametrize(
    "job, options, kept",
    [
        ("exact-dedup", [], ["a b c", "a b d", "x y"]),
        (
            "near-dedup",
            ["--threshold", "0.5", "--shingle-words", "1"],
            ["a b c", "x y"],
        ),
        ("line-dedup", ["--threshold", "0.5"], ["a b c", "", "", "x y"]),
    ],
)
def test_text_dedup_jobs(run, job, options, kept):
    rows = enumerate(["a b c", "a b c", "a b d", "x y"])
    assert [row.text for row in run(job, rows, DOCUMENTS_SCHEMA, *options)] == kept


def test_embedding_dedup_job(run):
    rows = enumerate([[1.0, 0.0], [1.0, 0.5], [0.0, 1.0]])
    result = run(
        "embedding-dedup",
        rows,
        "vec_id bigint, embedding array<float>",
        "--threshold=0.8",
    )
    assert [row.component_id for row in result] == [0, 0, 2]


@pytest.mark.parametrize("job", ["quality", "toxicity"])
def test_classifier_jobs(run, table, job):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 30) + " GROBNIK!!" * 9 * (i % 2), "en")
        for i in range(80)
    ]
    label_rows = [(i, 1 - i % 2, i % 2) for i in range(60)]
    labels_path = table("labels", label_rows, "doc_id bigint, quality int, toxic int")
    result = run(job, rows, f"{DOCUMENTS_SCHEMA}, lang string", labels_path)
    accepted_ids = [row.doc_id for row in result if job == "quality" or not row.flagged]
    assert accepted_ids == list(range(0, 80, 2))


def test_mix_job(run, table):
    weights_path = table("weights", [("books", 1.0)], "source string, weight double")
    rows = [(0, "a b", "books"), (1, "c d e f g h", "web")]
    result = run(
        "mix",
        rows,
        f"{DOCUMENTS_SCHEMA}, source string",
        weights_path,
        "--max-epochs",
        "2",
    )
    assert [row.doc_id for row in result] == [0, 0]


def test_tokenize_job(run, tokenizer):
    (row,) = run("tokenize", [(0, "some words")], DOCUMENTS_SCHEMA)
    assert row.token_ids == tokenizer.encode("some words").tolist()


def test_chat_trees_job(run):
    rows = [(i, 0, "user", "hi") for i in (1, 2)] + [
        (i, 1, "assistant", str(i)) for i in (1, 2)
    ]
    (tree,) = run(
        "chat-trees", rows, "conv_id bigint, turn int, role string, text string"
    )
    structure = sorted((node.conv_ids, node.parent) for node in tree.nodes)
    assert structure == [([], None), ([1], 0), ([2], 0)]


def test_derive_archives_job(spark, tmp_path):
    response_record = make_response_record(b"<p>visible")
    (tmp_path / "crawl.warc").write_bytes(response_record + b"stray\n")
    main(["derive-archives", str(tmp_path / "crawl.warc"), str(tmp_path / "out")])
    (metadata,), (conversion,) = (
        [
            warc.parse_record(row.record)
            for row in warc.read_archives(spark, str(path)).collect()
        ]
        for path in (tmp_path / "out/metadata", tmp_path / "out/conversion")
    )
    assert conversion[1] == b"visible"
    assert metadata[0].get("WARC-Concurrent-To") == conversion[0].get("WARC-Record-ID")
    (error_row,) = spark.read.parquet(str(tmp_path / "out/problems")).collect()
    assert (
        error_row.file.endswith("crawl.warc")
        and error_row.problem == "not a WARC record"
    )


def test_rejects_existing_target_and_invalid_option(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["exact-dedup", str(tmp_path), str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("line-dedup", [], DOCUMENTS_SCHEMA, "--threshold", "2")
    assert "threshold must be" in capsys.readouterr().err
