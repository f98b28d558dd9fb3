import random
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyspan.llm.queries import read_corpus_table
from tallyspan.workspace import store
from tests.llm.support import CONFLICTING_COLUMNS, apply_random_edits
from tests.support.frames import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    dataset_dir = data_dir("sf0.01")
    source_df, labels_df = (
        read_corpus_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = source_df.join(labels_df.where("quality = 1"), "doc_id").where(
        "n_chars > 3000"
    )
    first_text, *other_texts = [
        row.text for row in high_quality_df.orderBy("doc_id").collect()
    ]
    texts = [
        first_text + " ",
        apply_random_edits(random.Random(1), first_text, 1),
        "SPAM!! " * 300,
        None,
        "",
    ]
    injected_rows = [
        (-index, text, None, None, None) for index, text in enumerate(texts, 1)
    ]
    injected_rows += [injected_rows[0], (None, "\n".join(other_texts), "en", "long", 0)]
    docs_df = source_df.union(make_df(spark, injected_rows, SCHEMA)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(1))
    )

    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, dataset_dir), name)
        outputs[name] = docs_df.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}

    label_matches = [
        (row.doc_id in ids["quality"]) == row.quality for row in labels_df.collect()
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert -3 not in ids["quality"] and ids["quality"].count(-1) == 2
    assert ids["exact_dedup"].count(-1) == 1
    assert first_text not in [row.text for row in outputs["exact_dedup"]]
    assert (
        -2 in ids["near_dedup"]
        and -1 not in ids["near_dedup"]
        and None in ids["near_dedup"]
    )
    assert set(ids["mix_sources"]) < set(ids["near_dedup"]) < set(ids["exact_dedup"])
    assert len(ids["mix_sources"]) > len(set(ids["mix_sources"]))
    digests = [
        sha256((row.text or "").encode()).hexdigest() for row in outputs["mix_sources"]
    ]
    assert sorted(row.decoded_sha256 for row in outputs["tokenize"]) == sorted(digests)


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    spark.range(10).write.parquet(str(tmp_path / "documents.parquet"))
    args = [str(tmp_path), str(tmp_path / "out")]

    def set_filter_stages(**conditions):
        stages = [
            (
                name,
                lambda spark, docs_df, dataset_dir, condition=condition: docs_df.where(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(id < 8) is null"
    set_filter_stages(even="id % 2 = 0", small=failing_condition)
    with pytest.raises(PySparkException):
        corpus_pipeline.main(args)
    set_filter_stages(even=failing_condition, small="id < 5")
    corpus_pipeline.main(args)
    report = [line.split(" in ")[0] for line in capsys.readouterr().out.splitlines()]
    assert report == ["even: 5 rows", "small: 3 rows"]


def test_empty_input(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
