"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage except
the last preserves the input schema and row values; empty input produces empty output.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tallyspan.llm.byte_pairs import Tokenizer
from tallyspan.llm.exact_dedup import drop_exact_duplicates
from tallyspan.llm.mixing import mix_sources
from tallyspan.llm.near_dedup import drop_near_duplicates
from tallyspan.llm.quality import fit_quality
from tallyspan.llm.queries import (
    QUALITY_HOLD_OUT,
    SOURCE_WEIGHTS,
    read_corpus_table,
    training_labels,
)
from tallyspan.llm.tokenizing import round_trip
from tallyspan.session import build_session
from tallyspan.workspace import find_stored_table, store

# Executor heaps are fully grown by the last stage, leaving little memory for the Python workers.
_MAX_CACHE_ENTRIES = 80_000


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model.

    Null text is scored as empty, and duplicate rows get the same result. The model is trained on
    the labelled corpus in ``sf_dir``, so it can score any ``docs``.
    """
    labels = training_labels(spark, sf_dir, QUALITY_HOLD_OUT)
    return fit_quality(read_corpus_table(spark, sf_dir, "documents"), labels).keep(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null text has no tokens."""
    return round_trip(docs, Tokenizer.load(memo_entries=_MAX_CACHE_ENTRIES)).select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``output`` or the shared directory.

    Stages with a complete table in ``output`` are skipped, so an interrupted run can resume.
    Different input documents therefore require a different ``output``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output and (completed_path := find_stored_table(spark, name, output)):
            docs = spark.read.parquet(completed_path)
        else:
            docs = store(stage(spark, docs, sf_dir), name, parent=output)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        path = find_stored_table(spark, name, args.output)
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
