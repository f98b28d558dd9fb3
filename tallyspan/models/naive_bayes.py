"""Multinomial naive Bayes over words, with Laplace (add-one) smoothing.

A word's log-probability given a label is log(1 + c) - log(T + V), where c is its count for that
label, T is the label's total word count and V is the vocabulary size. The model is two DataFrames,
so neither the vocabulary nor the labels have to fit on one machine. Labels are batched into pages,
and a single join and aggregation scores a whole page. Logarithms are stored as fixed-point integers
(scaled by 1e6), so their sums do not depend on row order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    log,
    rint,
    struct,
    when,
)

from tallyspan.operators.joins import fits_broadcast, join_lookup, join_salted
from tallyspan.operators.ranking import with_global_row_number
from tallyspan.operators.words import compute_term_counts, word_count
from tallyspan.workspace import checkpoint

_LABELS_PER_PAGE = 32
# Minimum share of all occurrences for a word to count as frequent. At most 50,000 words qualify.
_FREQUENT_SHARE = 2e-5


class Model(NamedTuple):
    """A fitted naive Bayes model.

    ``labels`` holds each label's ``page``, ``slot``, ``log_prior`` and ``log_total``, log(T + V).
    ``words`` holds ``weights``, log(1 + c) indexed by slot, for each ``word`` and ``page``. Every
    word has a row for page 0 and for any other page where it has a nonzero count.
    """

    labels: DataFrame
    words: DataFrame


def with_unambiguous_label(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``label`` from ``classes``; null unless the document has one distinct non-null label."""
    unique_label = when(F.min("label") == F.max("label"), F.min("label"))
    return documents.join(
        classes.groupBy("doc_id").agg(unique_label.alias("label")), "doc_id", "left"
    )


def fit(documents: DataFrame) -> Model:
    """Fit a model on the documents with non-null ``text`` and ``label``."""
    documents = documents.where("label is not null and text is not null")
    counts = checkpoint(word_count(documents, ["label"]))
    vocab_size, n_tokens = counts.selectExpr(
        "count(distinct word)", "ifnull(sum(n), 0)"
    ).first()

    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    label_stats = (
        documents.groupBy("label")
        .count()
        .join(totals, "label", "left")
        .fillna(0, "total")
    )
    labels = with_global_row_number(label_stats, ["label"]).select(
        "label",
        expr(f"(pos - 1) div {_LABELS_PER_PAGE} as page"),
        expr(f"int((pos - 1) % {_LABELS_PER_PAGE}) as slot"),
        _fixed_point_log(col("count")).alias("log_prior"),
        _fixed_point_log(col("total") + max(vocab_size, 1)).alias("log_total"),
    )

    indexed_counts = join_lookup(
        counts, labels.select("label", "page", "slot"), ["label"], "word"
    )
    entries = indexed_counts.withColumn(
        "weight", _fixed_point_log(col("n") + 1)
    ).withColumnRenamed("page", "own")
    slots_sql = ", ".join(
        f"max(if(own = page and slot = {i}, weight, 0))"
        for i in range(_LABELS_PER_PAGE)
    )
    pages = (
        entries.selectExpr("*", "explode(array_distinct(array(0L, own))) as page")
        .groupBy("word", "page")
        .agg(expr(f"array({slots_sql}) as weights"), F.sum("n").alias("n"))
    )
    is_frequent = (
        F.max("n").over(Window.partitionBy("word")) >= _FREQUENT_SHARE * n_tokens
    )
    return Model(labels, pages.withColumn("frequent", is_frequent).drop("n"))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``predicted``, the most likely label (smallest on ties); null if the model is empty."""
    label_struct = struct("slot", "label", "log_prior", "log_total")
    pages = checkpoint(
        model.labels.groupBy("page").agg(collect_list(label_struct).alias("labels"))
    )
    n_pages = max(pages.count(), 1)
    # A label can be predicted from its prior alone, so every document needs a row for every page.
    doc_pages = documents.selectExpr(
        "doc_id", f"explode(sequence(0L, {n_pages - 1})) as page"
    )
    evidence_sql = ", ".join(
        f"sum(n * weights[{slot}])" for slot in range(_LABELS_PER_PAGE)
    )
    sums = (
        _with_weights(compute_term_counts(documents), model.words)
        .unionByName(doc_pages, allowMissingColumns=True)
        .groupBy("doc_id", "page")
        .agg(
            expr("ifnull(sum(n), 0) as n_known"),
            expr(f"array({evidence_sql}) as evidence"),
        )
    )
    if n_pages > 1:
        sums = sums.withColumn(
            "n_known", F.max("n_known").over(Window.partitionBy("doc_id"))
        )
    loss_sql = (
        "n_known * each.log_total - each.log_prior - ifnull(evidence[each.slot], 0)"
    )
    best = join_lookup(sums, pages, ["page"], "doc_id").selectExpr(
        "doc_id",
        f"array_min(transform(labels, each -> struct({loss_sql}, each.label as label))) best",
    )
    if n_pages > 1:
        best = best.groupBy("doc_id").agg(F.min("best").alias("best"))
    return documents.join(
        best.selectExpr("doc_id", "best.label as predicted"), "doc_id", "left"
    )


def _with_weights(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Join terms to weights. If the weights are too large to broadcast, shuffle only rare terms."""
    if fits_broadcast(weights):
        return terms.join(broadcast(weights), "word")
    frequent_weights = weights.where("frequent")
    rare_terms = join_lookup(
        terms, frequent_weights.select("word"), ["word"], "doc_id", "left_anti"
    )
    return join_lookup(terms, frequent_weights, ["word"], "doc_id").unionByName(
        join_salted(rare_terms, weights.where("not frequent"), ["word"], "doc_id")
    )


def _fixed_point_log(value: Column) -> Column:
    return rint(1e6 * log(value)).cast("int")
