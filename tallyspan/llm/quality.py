"""Document quality scoring: Bradley-Terry strengths thresholded at a quantile of the corpus."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
)

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.llm.bradley_terry import Ranker, fit_ranker
from tallyspan.llm.columns import (
    elementwise_udf,
    stash_input_columns,
    restore_input_columns,
    to_utf8_bytes,
)
from tallyspan.llm.labels import binary_labels, sample_per_label
from tallyspan.llm.text_statistics import FEATURE_NAMES, text_statistics
from tallyspan.settings import require_at_least
from tallyspan.workspace import checkpoint

# The score of a document whose strength equals the cutoff.
PASS_SCORE = 0.3
MAX_PAIRS = 20_000

_PAIRS_PER_DOCUMENT = 4
# Quantiles come from a histogram of all strengths, with this many bins per unit of log-odds.
_BINS_PER_UNIT = 64


@dataclass(frozen=True)
class QualityModel:
    """A ranker, its strength cutoff, and the fraction of the training corpus below the cutoff."""

    ranker: Ranker
    cut: float
    rejected_share: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted`` (1 if ``score >= PASS_SCORE``, else 0).

        The score depends only on the full text, so identical texts and duplicate rows get the same
        score. Null and blank texts are scored as empty strings. Requires no shuffle.
        """
        passed = (col("score") >= PASS_SCORE).cast("int")
        scored = stash_input_columns(docs, score=self._score(text_column))
        return restore_input_columns(scored, score=col("score"), predicted=passed)

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that score at least ``PASS_SCORE``, without adding columns."""
        return docs.where(self._score(text_column) >= PASS_SCORE)

    def _score(self, text_column: str) -> Column:
        log_odds = (
            strength(self.ranker, text_column)
            - self.cut
            + math.log(PASS_SCORE / (1 - PASS_SCORE))
        )
        return 1 / (1 + exp(-log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model that ranks documents labelled 1 above those labelled 0, and select its cutoff.

    The ranker is fitted on at most ``max_pairs`` pairs. The cutoff is the ``reject_share`` quantile
    of all document strengths; by default, the quantile that misclassifies the fewest labelled
    documents. The cutoff never splits ties. Null labels, conflicting labels and labels without a
    matching document are ignored. With no labels or no documents, the model accepts everything.
    """
    ids = docs.select(col(id_column).alias("id"))
    labelled = binary_labels(labels, id_column, label_column)
    pairs = preference_pairs(labelled.join(ids, "id", "left_semi"), max_pairs, seed)
    ranker = fit_preferences(docs, pairs, id_column, text_column, max_pairs, seed)
    strengths = docs.select(id_column, strength(ranker, text_column)).toDF(
        "id", "strength"
    )
    return QualityModel(
        ranker, *cut_at_quantile(strengths.join(labelled, "id", "left"), reject_share)
    )


def preference_pairs(
    labelled: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``max_pairs`` pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0.

    Each sampled document is paired with a few of the opposite label, avoiding a full cross join.
    """
    require_at_least(_PAIRS_PER_DOCUMENT, max_pairs=max_pairs)
    sample = checkpoint(
        sample_per_label(labelled, max_pairs // _PAIRS_PER_DOCUMENT, seed)
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    max_count = max(label_counts.values(), default=1)
    pairs = labelled.sparkSession.range(
        _PAIRS_PER_DOCUMENT * max_count, numPartitions=1
    ).toDF("match")
    for label, role in ((1, "winner"), (0, "loser")):
        # Shift the winners by one position on each pass over the sample to vary the pairs.
        position_expr = f"(match % {max_count} + {label} * (match div {max_count})) % {label_counts.get(label, 1)} + 1"
        role_ids = sample.where(col("label") == label).select(
            col("id").alias(role), "place"
        )
        pairs = pairs.withColumn("place", expr(position_expr)).join(
            broadcast(role_ids), "place"
        )
    return pairs.select("winner", "loser")


def fit_preferences(
    docs: DataFrame,
    pairs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pairs: int = MAX_PAIRS,
    seed: int = DEFAULT_SEED,
) -> Ranker:
    """Fit a ranker on a sample of at most ``max_pairs`` rows of ``winner`` and ``loser`` ids.

    Pairs that reference a missing document are ignored. Documents are deduplicated by id.
    """
    sort_keys = [xxhash64("winner", "loser", lit(seed)), "winner", "loser"]
    pairs = checkpoint(
        pairs.select("winner", "loser").orderBy(*sort_keys).limit(max_pairs)
    )
    paired_ids = pairs.select(explode(array("winner", "loser")).alias("id"))
    texts = docs.select(id_column, text_column).toDF("id", "text")

    def extract_features(text: pa.Scalar) -> list[float]:
        return text_statistics(text.as_py())

    features_df = texts.join(broadcast(paired_ids), "id", "left_semi").select(
        "id",
        elementwise_udf(extract_features, "array<double>")(to_utf8_bytes("text")).alias(
            "features"
        ),
    )
    features = dict(features_df.groupBy("id").agg(F.max("features")).collect())
    valid_pairs = sorted(
        pair for pair in pairs.collect() if all(id_ in features for id_ in pair)
    )
    pair_features = np.array(
        [[features[id_] for id_ in pair] for pair in valid_pairs]
    ).reshape(-1, 2, len(FEATURE_NAMES))
    return fit_ranker(pair_features[:, 0], pair_features[:, 1])


def strength(ranker: Ranker, text: Column | str) -> Column:
    """Compute a text's strength. A difference in strength is the log-odds of being preferred."""

    def compute_strength(value: pa.Scalar) -> float:
        return float(ranker.strength(np.array(text_statistics(value.as_py()))))

    return elementwise_udf(compute_strength, "double")(to_utf8_bytes(text))


def cut_at_quantile(
    strengths: DataFrame, reject_share: float | None = None
) -> tuple[float, float]:
    """Return the ``strength`` cutoff at a quantile and the actual fraction of rows below it.

    If ``reject_share`` is None, use the quantile that misclassifies the fewest rows with a
    ``label``. Ties are broken by the widest gap between adjacent strengths.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"the share to reject must be from 0 to 1, got {reject_share}")
    count_exprs = [F.count("*"), *(count_if(col("label") == label) for label in (0, 1))]
    # Safe to collect: strengths are bounded, so the number of bins is too.
    histogram = (
        strengths.groupBy(floor(col("strength") * _BINS_PER_UNIT))
        .agg(*count_exprs)
        .collect()
    )
    if not histogram:
        return -1.0, 0.0
    bins, *counts = np.array(sorted(histogram)).T
    n_below, negatives_below, positives_below = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    gap_starts = np.append(bins[0] - _BINS_PER_UNIT, bins + 1)
    gap_ends = np.append(bins, bins[-1] + 1 + _BINS_PER_UNIT)
    error = (
        positives_below - negatives_below
        if reject_share is None
        else np.abs(n_below - reject_share * n_below[-1])
    )
    best = np.lexsort([gap_starts - gap_ends, error])[0]
    return float(gap_starts[best] + gap_ends[best]) / 2 / _BINS_PER_UNIT, float(
        n_below[best] / n_below[-1]
    )
