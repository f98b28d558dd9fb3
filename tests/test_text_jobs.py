"""Tests comparing job results on multi-file, multi-split text input and equivalent Parquet."""

import os
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspan.jobs import (
    class_count,
    counting_methods,
    diameter,
    diversity,
    word_count,
)
from tallyspan.settings import configured
from tallyspan.sources.tables import table_path
from tallyspan.sources.text_files import read_lines
from tests.support import brute_force as brute
from tests.support.frames import get_physical_plan
from tests.support.tables import assert_same_rows


def export_column(table, column, output_dir):
    source_path = table_path(f"{os.environ['TEST_DATA_DIR']}/sf0.001", table)
    lines = pq.read_table(source_path)[column].drop_null().to_pylist()
    (output_dir / "text").mkdir()
    for i, chunk in enumerate(batched(lines, len(lines) // 3)):
        (output_dir / "text" / f"{i}.txt").write_text(
            "".join(f"{line}\n" for line in chunk)
        )
    pq.write_table(
        pa.table({"line_id": range(len(lines)), column: lines}), output_dir / "parquet"
    )
    return lines


@pytest.mark.parametrize(
    "job, table, column, arguments",
    [
        (word_count, "doc_lines", "text", {"n_partitions": 4}),
        (class_count, "class_lines", "line", {"n_partitions": 4, "method": "bucket"}),
        (diameter, "point_lines", "line", {"k": 5}),
        (diversity, "point_lines", "line", {"k": 5, "n_buckets": 3}),
    ],
    ids=["words", "classes", "diameter", "diversity"],
)
def test_text_and_parquet_inputs_produce_same_result(
    spark, tmp_path, job, table, column, arguments
):
    lines = export_column(table, column, tmp_path)
    expected = job.run(
        spark, path=str(tmp_path / "parquet"), file_format="parquet", **arguments
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        report = job.run(spark, path=str(tmp_path / "text"), **arguments)
        assert_same_rows(report.result.collect(), expected.result.collect())
    if table == "point_lines":
        n_skipped = sum(
            not brute.is_valid(brute.parse_point(line), 3) for line in lines
        )
        assert (report.figures["dim"], report.figures["n_skipped"]) == (3, n_skipped)


def test_word_counts_are_aggregated_before_first_shuffle(spark, tmp_path):
    export_column("doc_lines", "text", tmp_path)
    documents_df = spark.read.text(str(tmp_path / "text")).toDF("text")
    report = word_count.run(spark, 7, str(tmp_path / "text"))
    for result_df in (
        word_count.count_words(documents_df, 7, "partition"),
        report.result,
    ):
        map_side_plan = get_physical_plan(result_df).rpartition("Exchange")[2]
        assert (
            "HashAggregate(keys=[partition_no" in map_side_plan
            and "SPARK_PARTITION_ID() % 7" in map_side_plan
        )


def test_comparison_raises_when_methods_disagree(spark, tmp_path, monkeypatch):
    def count_words_incorrectly(documents, n_partitions, method):
        return documents.selectExpr("text", f"{len(method)}L")

    (tmp_path / "one.txt").write_text("word\n")
    monkeypatch.setattr(word_count, "count_words", count_words_incorrectly)
    with pytest.raises(RuntimeError, match="disagree on 'word'"):
        counting_methods.run(spark, 2, str(tmp_path), str(tmp_path))


def test_comparison_reads_files_once_per_method(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_read_lines(*args):
        lines_df = read_lines(*args)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    (tmp_path / "one.txt").write_text("1 a\n2 a\nb\n")
    monkeypatch.setattr(counting_methods, "read_lines", spy_read_lines)
    rows = counting_methods.run(spark, 2, str(tmp_path), str(tmp_path)).result.collect()
    assert [row.n_lines for row in rows] == [3] * 5
    assert rows_read.value == 3 * 5


def test_recomputed_tasks_do_not_double_count_lines(spark, tmp_path, monkeypatch):
    original_count_words = word_count.count_words

    def count_words_after_range_repartition(documents, *args):
        # Spark runs the upstream tasks twice: to sample the range boundaries, then to shuffle.
        return original_count_words(documents.repartitionByRange(2, "text"), *args)

    (tmp_path / "one.txt").write_text("1 a\n2 a\nb\n")
    monkeypatch.setattr(word_count, "count_words", count_words_after_range_repartition)
    rows = counting_methods.run(spark, 2, str(tmp_path), str(tmp_path)).result.collect()
    assert [row.n_lines for row in rows] == [3] * 5


@pytest.mark.parametrize(
    "lines, words, classes",
    [
        ([], (0, 0, 0, None, 0), (0, 0, 0, None, 0)),
        ([None, "  "], (1, 0, 0, None, 0), (1, 0, 0, None, 0)),
        (
            ["1 b", "1 b", None, "", " ", "2  x", "3  x"],
            (6, 6, 11, "", 3),
            (6, 2, 4, "", 2),
        ),
    ],
    ids=["no lines", "no items", "odd lines"],
)
def test_comparison_handles_empty_null_and_duplicate_lines(
    spark, tmp_path, lines, words, classes
):
    column = pa.array(lines, pa.string())
    path = str(tmp_path / "lines")
    pq.write_table(pa.table({"text": column, "line": column}), path)
    rows = counting_methods.run(
        spark, 2, path, path, file_format="parquet"
    ).result.collect()
    expected = [("words", method, *words) for method in word_count.METHODS]
    expected += [("classes", method, *classes) for method in class_count.METHODS]
    assert sorted(rows) == sorted(expected)


def test_rejects_unknown_method(spark, tmp_path):
    for job in (word_count, class_count):
        with pytest.raises(ValueError, match="method must be one of"):
            job.run(spark, 2, str(tmp_path), method="abacus")
