"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    get,
    isnull,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tallyspan.functions.randomness import DEFAULT_SEED, random_bucket
from tallyspan.llm.columns import (
    WORD,
    stashed_column,
    or_empty,
    stash_input_columns,
    restore_input_columns,
)
from tallyspan.operators.joins import null_safe_join, get_shuffle_partitions
from tallyspan.operators.ranking import with_global_row_number
from tallyspan.settings import get_limits, require_at_least
from tallyspan.workspace import store

# Documents are stratified by word count, with this many strata per doubling.
_STRATA_PER_DOUBLING = 8
_SLICE_ROWS = 4096
_OFFSETS = 1 << 30


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    volume: float = 1.0,
    max_epochs: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the sampling plan columns ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``weights`` is either a table of ``source`` and ``weight``, where missing sources default to 0,
    or a list assigned cyclically to the sources in code point order, nulls last. A budget of
    ``volume`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the others by weight.

    Within a source, documents are ordered by size stratum and their expected copies (target divided
    by source size) are accumulated from a random offset. A document is sampled once for each
    integer the running sum crosses, so its copy count is its expectation rounded up or down, and
    short and long documents are sampled proportionally. The result is deterministic for a given
    seed, regardless of partitioning.

    A null text has size 0, and a source with no words gets no copies. Null is treated as a regular
    source. Duplicate rows and rows with a null id count as separate documents. Empty input returns
    no rows.
    """
    columns = id_column, text_column, source_column
    plan = _plan_copies(docs, weights, volume, max_epochs, *columns, seed)
    added_columns = ("size", "source_size", "target", "copies")
    return restore_input_columns(plan, **{name: col(name) for name in added_columns})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    volume: float = 1.0,
    max_epochs: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each input row unchanged, repeated by the ``copies`` that ``plan_mix`` assigns it."""
    columns = id_column, text_column, source_column
    plan = _plan_copies(docs, weights, volume, max_epochs, *columns, seed)
    return restore_input_columns(
        plan.selectExpr("*", "explode(array_repeat(0, int(copies)))")
    )


def source_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from ``source_size`` and ``weight`` by water-filling.

    Each iteration caps the sources that would exceed their limit, which raises the words per unit
    of weight for the rest.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    word_budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _plan_copies(
    docs, weights, volume, max_epochs, id_column, text_column, source_column, seed
):
    require_at_least(0, volume=volume, max_epochs=max_epochs)
    word_count = regexp_count(or_empty(text_column), lit(WORD)).cast("long")
    rows = stash_input_columns(
        docs, id=col(id_column), source=col(source_column), size=word_count
    )
    stratum = floor(_STRATA_PER_DOUBLING * log2(col("size") + 1))
    # Hash the text when the id is null so that those rows do not all get the same key.
    sort_key = xxhash64(
        lit(seed), "id", when(isnull("id"), stashed_column(text_column))
    )
    # Slices are ranges of the sort key, so the number of slices does not affect the row order.
    cell_keys = {
        "stratum": stratum,
        "slice": shiftright("draw", 64 - _slice_bits(docs)),
    }
    rows = rows.withColumn("draw", sort_key).withColumns(cell_keys)
    rows = rows.withColumn("cell", concat_ws(" ", *cell_keys, "source"))

    aggs = count("*").alias("n"), F.sum("size").alias("words")
    cells = store(rows.groupBy("source", *cell_keys, "cell").agg(*aggs), "mix-cells")
    sources = _with_source_weights(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights
    )
    targets = source_targets(store(sources, "mix-sources"), volume, max_epochs)
    n_preceding = F.sum("n").over(
        Window.partitionBy("source").orderBy(*cell_keys)
    ) - col("n")
    cell_offsets = null_safe_join(
        cells.withColumn("earlier", n_preceding), targets, ["source"]
    )

    # The join and the window share a single shuffle on the cell key, and every cell is small.
    rows = rows.join(cell_offsets.drop("source", *cell_keys), "cell")
    cell_window = Window.partitionBy("cell").orderBy("draw", "id", "size")
    rows = rows.withColumn("place", col("earlier") + row_number().over(cell_window))
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    # Keep the integer part out of the running sum, where rounding error could add an extra copy.
    base_copies = floor(expected_copies)
    offset = random_bucket(_OFFSETS, "source", seed=seed) / _OFFSETS
    after, before = (
        floor((col("place") - i) * (expected_copies - base_copies) + offset)
        for i in (0, 1)
    )
    return rows.withColumn("copies", base_copies + after - before)


def _slice_bits(docs: DataFrame) -> int:
    """Return enough slice bits to spread even a stratum holding every row across the cluster."""
    n_blocks = docs.count() // min(
        _SLICE_ROWS, get_limits(docs.sparkSession).block_rows
    )
    return max(
        1, min(n_blocks, 4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    )


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        if not weights.where("weight < 0 or isnan(weight)").isEmpty():
            raise ValueError("weights must be at least 0")
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return null_safe_join(sources, source_weights, ["source"], "left").fillna(
            0, "weight"
        )
    require_at_least(0, weights=min(weights, default=None))
    numbered = with_global_row_number(sources, [asc_nulls_last("source")])
    weight = get(lit([float(w) for w in weights]), (col("pos") - 1) % len(weights))
    return numbered.withColumn("weight", weight).drop("pos")
