"""Toxicity scoring with a convolutional classifier and per-language threshold calibration."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    row_number,
    sequence,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.llm.columns import (
    elementwise_udf,
    stashed_column,
    stash_input_columns,
    restore_input_columns,
    to_utf8_bytes,
)
from tallyspan.llm.labels import binary_labels, sample_per_label, limit_to_budget
from tallyspan.llm.text_cnn import Network, hash_words, train
from tallyspan.operators.joins import join_lookup
from tallyspan.settings import require_at_least
from tallyspan.workspace import store

DEFAULT_THRESHOLD = 0.7

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    network: Network

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted`` (1 if ``score >= DEFAULT_THRESHOLD``, else 0).

        The score depends only on the full text, so identical texts and duplicate rows get the same
        score. Null and blank texts are scored as empty strings. Requires no shuffle, and the
        network has a fixed size of 17 MB.
        """
        network = self.network

        def score_text(text: pa.Scalar) -> float:
            return network.probability(hash_words(text.as_py()))

        scored = stash_input_columns(
            docs,
            score=elementwise_udf(score_text, "double")(to_utf8_bytes(text_column)),
        )
        is_toxic = (col("score") >= DEFAULT_THRESHOLD).cast("int")
        return restore_input_columns(scored, score=col("score"), predicted=is_toxic)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 8_000,
    max_bytes: int = 24 << 20,
    epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train a toxicity model on a random sample of labelled texts, without truncating them.

    The sample holds at most ``max_examples`` texts and ``max_bytes`` bytes, half of each per label.
    Null labels, conflicting labels, labels without a matching document and empty texts are ignored.
    Documents are deduplicated by id. Unless both labels are present, all texts get the same score,
    which is 0.5 if there are no labels at all.
    """
    require_at_least(2, max_examples=max_examples, max_bytes=max_bytes)
    texts = docs.select(id_column, to_utf8_bytes(text_column)).toDF("id", "text")
    sizes = (
        texts.groupBy("id")
        .agg(F.max(length("text")).alias("n_bytes"))
        .where("n_bytes > 0")
    )
    labelled = binary_labels(labels, id_column, label_column).join(sizes, "id")
    candidates = sample_per_label(
        store(labelled, "labelled-sizes"), max_examples // 2, seed
    )
    sample = limit_to_budget(candidates, "n_bytes", max_bytes // 2).select(
        "id", "label"
    )
    examples = texts.join(broadcast(sample), "id").groupBy("id", "label")
    table = examples.agg(F.max("text").alias("text")).toArrow().sort_by("id")
    hashed_texts = [hash_words(text.as_py()) for text in table["text"]]
    return ToxicityModel(train(hashed_texts, table["label"].to_pylist(), epochs, seed))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    language_column: str = "lang",
    miss_cost: float = 1.0,
    min_examples: int = 10,
) -> DataFrame:
    """Select a ``threshold`` for each ``language`` with at least ``min_examples`` of each label.

    The threshold minimizes the cost over all labelled rows, where a false positive costs 1 and a
    false negative costs ``miss_cost``. Ties go to the threshold nearest ``DEFAULT_THRESHOLD``, then
    to the lower one. Null is treated as its own language. Held-out labels give the best results.
    """
    scores = scored.select(id_column, language_column, "score").toDF(
        "id", "language", "score"
    )
    labelled = scores.join(binary_labels(labels, id_column, label_column), "id")
    binned = labelled.groupBy(
        "language", "label", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    )
    candidates = binned.count().withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    error_counts = candidates.groupBy("language", "step").agg(
        expr("sum(if(label = 0 and bin >= step, count, 0)) as false_alarms"),
        expr("sum(if(label = 1 and bin < step, count, 0)) as misses"),
        expr("least(sum(label * count), sum((1 - label) * count)) as n_rarer"),
    )
    cost = col("false_alarms") + miss_cost * col("misses")
    distance_to_default = F.abs(
        col("step") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(cost, distance_to_default, "step")
    )
    ranked = error_counts.where(col("n_rarer") >= min_examples).withColumn(
        "place", rank
    )
    thresholds = ranked.where("place = 1").select(
        "language", (col("step") / _THRESHOLD_STEPS).alias("threshold")
    )
    return store(thresholds, "toxicity-thresholds")


def flag_by_language(
    scored: DataFrame,
    thresholds: DataFrame,
    id_column: str = "doc_id",
    language_column: str = "lang",
) -> DataFrame:
    """Add the language's ``threshold`` (or the default) and ``flagged`` (``score >= threshold``)."""
    stashed = stash_input_columns(scored, language=col(language_column))
    joined = join_lookup(
        stashed, thresholds, ["language"], stashed_column(id_column), "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return restore_input_columns(
        joined, threshold=threshold, flagged=stashed_column("score") >= threshold
    )
