"""End-to-end tests that run the jobs through the CLI on synthetic text files."""

import pytest

from tallyspan.cli import main

POINTS = "0,0\n3,0\n0,4\n3,4\n1,1\n12,5\n6,8\n9,1\n"
RECORDS = "0 pear\n1 apple\n2 pear\n3 fig ignored\n3 apple\n-5 Plum\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(command, content=""):
        (tmp_path / "input.txt").write_text(content)
        main(
            [
                arg.replace("FILE", str(tmp_path / "input.txt"))
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_job


@pytest.mark.parametrize("method", ["", "--method document", "--method salted"])
def test_word_count(run, method):
    report = run(f"word-count 3 FILE {method}", "red fox red\n   \nvixen\n")
    assert "n_documents=3, n_words=3, avg_word_length=3" in report


def test_class_count(run):
    report = run("class-count 3 FILE", RECORDS + "not a record\n")
    assert all(f"partition_no={partition}, n=2" in report for partition in range(3))
    assert [
        line.strip().split(", n_records")[0] for line in report.splitlines()[-4:]
    ] == [
        "label='Plum', n=1, pos=1, most_frequent=False, is_top=False",
        "label='apple', n=2, pos=2, most_frequent=True, is_top=True",
        "label='fig', n=1, pos=3, most_frequent=False, is_top=False",
        "label='pear', n=2, pos=4, most_frequent=True, is_top=False",
    ]
    assert "n_records=6, n_skipped=1, max_partition_size=2" in report


def test_class_count_bucketed_by_id(run):
    report = run("class-count 3 FILE --method bucket", RECORDS)
    assert all(
        f"partition_no={partition}, n={3 - partition}" in report
        for partition in range(3)
    )
    assert "label='pear', n=2" in report and "max_partition_size=3" in report


def test_counting_methods(run):
    report = run("counting-methods 2 FILE FILE", RECORDS)
    assert (
        report.count("n_lines=6, n_items=10, n_occurrences=13, top_item='3', top_n=2")
        == 3
    )
    assert (
        report.count("n_lines=6, n_items=4, n_occurrences=6, top_item='apple', top_n=2")
        == 2
    )


def test_isolated_points(run, spark, tmp_path):
    report = run(
        f"isolated-points FILE 1 0.4 --tables {tmp_path / 'out'}", POINTS + "x\n1,2,3\n"
    )
    assert "dim: 2\nn_points: 8\nn_skipped: 2" in report
    assert "n_kept: 5\nn_isolated: 3\nkept_diameter: 5.0" in report
    isolated_df = spark.read.parquet(str(tmp_path / "out" / "isolated"))
    assert sorted(row.id for row in isolated_df.collect()) == [5, 6, 7]


def test_diameter(run):
    report = run("diameter FILE 2 --strict", POINTS)
    for method in ("exact", "sampled", "k_center"):
        assert f"method='{method}', max_distance=13.0, n_points=8" in report
        assert f"time of {method}: " in report


def test_diversity_writes_to_output_directory(run, spark, tmp_path):
    report = run(f"diversity FILE 3 2 --output {tmp_path / 'out'}", POINTS)
    assert "k: 3\nn_buckets: 2\n" in report
    assert all(
        f"time of {step}: " in report for step in ("loading", "coreset", "matching")
    )
    selected = sorted(spark.read.parquet(str(tmp_path / "out" / "result")).collect())
    assert selected == [
        (*pick, 8, pytest.approx(9.902735)) for pick in [(1, 0), (2, 5), (3, 6)]
    ]


@pytest.mark.parametrize(
    "command, content, message",
    [
        ("", "", "required"),
        ("word-count 3", "", "required"),
        ("word-count 0 FILE", "", "at least 1"),
        ("word-count 2 FILE.missing", "", "does not exist"),
        ("word-count 2 FILE --method bucket", "", "invalid choice"),
        ("isolated-points FILE 8 0.1", POINTS, "below the number of points"),
        ("class-count -2 FILE", "", "at least 1"),
        ("diversity FILE 3", POINTS, "required"),
        ("diversity FILE 3 0", POINTS, "at least 1"),
        ("diameter FILE 8", POINTS, "below the number of points"),
        ("class-count 2 FILE --strict", RECORDS + "7\n", "no_class"),
        (
            "diameter FILE 2 --strict",
            POINTS + "1,2,3\n",
            "line 8 is malformed (bad_dimension)",
        ),
        ("diversity FILE 2 2 --strict", POINTS + "1,x\n", "bad_number"),
    ],
)
def test_rejects_invalid_arguments_and_input(run, capsys, command, content, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command, content)
    assert exc_info.value.code != 0 and message in capsys.readouterr().err


def test_rejects_table_missing_required_column(run, spark, tmp_path, capsys):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    with pytest.raises(SystemExit):
        run(f"word-count 2 {tmp_path / 'table'} --format parquet")
    assert "`text` cannot be resolved" in capsys.readouterr().err
