"""Command-line interface: ``python -m tallyspan.llm <job> SOURCE TARGET ...``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyspan.llm.byte_pairs import DEFAULT_RANKS, Tokenizer
from tallyspan.llm.chat_trees import build_trees
from tallyspan.llm.embedding_dedup import embedding_near_duplicates
from tallyspan.llm.exact_dedup import drop_exact_duplicates
from tallyspan.llm.line_dedup import remove_repeated_lines
from tallyspan.llm.mixing import mix_sources
from tallyspan.llm.near_dedup import drop_near_duplicates
from tallyspan.llm.quality import fit_quality
from tallyspan.llm.tokenizing import encode_texts
from tallyspan.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_by_language
from tallyspan.llm.warc_derivatives import derive_archives
from tallyspan.session import build_session
from tallyspan.workspace import exists, store


def _filter_by_quality(docs: DataFrame, labels: str, **options) -> DataFrame:
    return fit_quality(docs, docs.sparkSession.read.parquet(labels), **options).keep(
        docs
    )


def _flag_toxicity(docs: DataFrame, labels: str, **options) -> DataFrame:
    labels_df = docs.sparkSession.read.parquet(labels)
    scored = store(fit_toxicity(docs, labels_df).score(docs).drop("text"), "toxicity")
    return flag_by_language(scored, calibrate_thresholds(scored, labels_df, **options))


def _mix(docs: DataFrame, weights: str, **options) -> DataFrame:
    return mix_sources(docs, docs.sparkSession.read.parquet(weights), **options)


def _tokenize(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    return encode_texts(docs, Tokenizer.load(ranks)).drop("text")


def _build_chat_trees(
    turns: DataFrame, ranks: str | None = None, **options
) -> DataFrame:
    return build_trees(turns, Tokenizer.load(ranks), **options)


_ARGUMENTS = {
    "source": {"help": "a file or a folder of files"},
    "target": {"help": "a new folder for the result"},
    "labels": {
        "help": "a Parquet table of 'doc_id' and 'quality' or 'toxic', each 0 or 1"
    },
    "weights": {"help": "a Parquet table of 'source' and 'weight'"},
    "--reject-share": {
        "type": float,
        "help": "the share to drop (default: as the labels suggest)",
    },
    "--miss-cost": {
        "type": float,
        "help": "how many false alarms a missed toxic text is worth",
    },
    "--threshold": {"type": float, "help": "the least similarity of near copies"},
    "--shingle-words": {"type": int, "help": "words per shingle"},
    "--volume": {
        "type": float,
        "help": "the size of the mix as a multiple of the corpus",
    },
    "--max-epochs": {"type": float, "help": "how often a source may be taken in all"},
    "--ranks": {
        "help": f"a file of merge ranks (default: $TOKENIZER_DIR/{DEFAULT_RANKS})"
    },
    "--max-tokens": {
        "type": int,
        "help": "the size at which a tree takes no more conversations",
    },
}
# Parquet-to-Parquet jobs, as name -> (description, function, CLI arguments).
_TABLE_JOBS = {
    "quality": (
        "Drop low-quality documents",
        _filter_by_quality,
        ["labels", "--reject-share"],
    ),
    "toxicity": (
        "Score and flag toxic documents",
        _flag_toxicity,
        ["labels", "--miss-cost"],
    ),
    "exact-dedup": ("Drop copies of documents", drop_exact_duplicates, []),
    "near-dedup": (
        "Drop near copies",
        drop_near_duplicates,
        ["--threshold", "--shingle-words"],
    ),
    "line-dedup": ("Remove repeated lines", remove_repeated_lines, ["--threshold"]),
    "embedding-dedup": (
        "Group close embeddings",
        embedding_near_duplicates,
        ["--threshold"],
    ),
    "mix": (
        "Mix sources to their weights",
        _mix,
        ["weights", "--volume", "--max-epochs"],
    ),
    "tokenize": ("Replace texts by their token ids", _tokenize, ["--ranks"]),
    "chat-trees": (
        "Pack chats into prefix trees",
        _build_chat_trees,
        ["--ranks", "--max-tokens"],
    ),
}


def _run_table_job(
    job: Callable, spark: SparkSession, source: str, target: str, **options
) -> None:
    job(spark.read.parquet(source), **options).write.parquet(target)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyspan.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, summary: str, handler: Callable, arguments: Sequence[str] = ()
    ) -> None:
        # Suppress omitted options so that the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for argument in ["source", "target", *arguments]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    for name, (summary, job, arguments) in _TABLE_JOBS.items():
        add_command(name, summary, partial(_run_table_job, job), arguments)
    add_command(
        "derive-archives",
        "Derive metadata and plain text from web archives",
        derive_archives,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    handler = arguments.pop("run")
    spark = build_session("tallyspan")
    # Fail fast: Spark also rejects an existing target, but only after the work is done.
    if exists(spark, arguments["target"]):
        parser.exit(1, f"tallyspan: {arguments['target']} already exists\n")
    try:
        handler(spark, **arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"tallyspan: {error}\n")
