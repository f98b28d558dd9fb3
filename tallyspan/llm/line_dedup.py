"""Exact and near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

The join uses prefix filtering (Xiao et al., WWW 2008): when each line's words are sorted in a
global order, rarest first, two similar lines must share a word in their short *prefixes*. Candidate
pairs are pruned by length, positional and bitmap filters (Sandes et al., 2020), and the few that
remain are verified against the actual words. Word hashes are used only for filtering, where a
collision can add a false candidate but never drop a true match.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ltrim,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from tallyspan.llm.columns import (
    exact_ratio,
    deduplicate_by_id,
    or_empty,
    stash_input_columns,
    packed_name,
    restore_input_columns,
)
from tallyspan.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    get_salt_count,
)
from tallyspan.settings import configured
from tallyspan.workspace import persisted, store

Ratio = tuple[int, int]

# Each word toggles one of 64 bits. Lines above a size cutoff also get bitmaps of word subsets.
_TOGGLE_BIT_SQL = "(bits, h) -> bits ^ shiftleft(1L, h)"
_BITMAPS = {
    "bits": ("hashes", 0),
    "half_bits": ("filter(hashes, h -> h < 0)", 80),
    "other_half_bits": ("filter(hashes, h -> shiftleft(h, 1) < 0)", 180),
    "quarter_bits": ("filter(hashes, h -> shiftrightunsigned(h, 30) = 3)", 180),
}
# Masked hashes at or above this value belong to the most frequent 1/256 of the counters.
_FIRST_COMMON = 2**31 - 2**24
# Words whose counter reaches this are indexed separately per octave (log2 bucket of line size).
_FREQUENT_THRESHOLD = 64
# Bit offset of the octave in a frequent word's join key, above the bits used to salt hot words.
_OCTAVE_SHIFT = 18
# Bit flags for the sides of the join that a prefix entry belongs to.
_PROBES, _INDEXED = 1, 2
_MIN_CLUSTER_SIZE = 4
_OTHER_WHITESPACE = "\t\v\f\r"
_FAST_MAP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    counter_bits: int = 20,
) -> DataFrame:
    """Remove each line that matches an earlier one, and add ``n_lines`` and ``removed_lines``.

    Lines are split on LF and numbered from 0. Two lines match if the Jaccard similarity of their
    word sets, compared verbatim, is at least ``threshold``. Lines are ordered by document id, then
    line number, and an earlier line counts even if it is itself removed. Blank lines are kept.

    Word frequencies are estimated over the whole corpus with ``2 ** counter_bits`` hashed counters.
    More counters produce fewer candidates for large vocabularies but never change the result.

    A null text stays null and has no lines. Rows are deduplicated by id, keeping the text that
    sorts last. Rows with a null id keep all their lines. Empty input returns no rows.
    """
    if not 1 <= counter_bits <= 24:
        raise ValueError(f"counter_bits must be from 1 to 24, got {counter_bits}")
    ratio = exact_ratio(threshold)
    rows = deduplicate_by_id(
        stash_input_columns(docs, id=col(id_column), text=col(text_column)), "text"
    )
    texts = rows.select("id", "text").where("id is not null")

    with persisted(_hashed_lines(texts)) as lines:
        frequency_ranks = _build_frequency_ranks(lines, counter_bits)
        unique_lines = store(
            _distinct_lines(lines, frequency_ranks, counter_bits, ratio),
            "distinct-lines",
        )
    leader_matches = _verify_pairs(_leader_pairs(unique_lines, ratio), texts, ratio)
    settled_flags = broadcast_if_small(leader_matches.withColumn("settled", lit(True)))
    flagged_lines = unique_lines.join(settled_flags, ["id", "line_no"], "left").fillna(
        False, "settled"
    )
    first_frequent = frequency_ranks.select("first_frequent").first()[0]
    prefix_matches = _verify_pairs(
        _prefix_pairs(flagged_lines, first_frequent, ratio), texts, ratio
    )

    def collect_line_numbers(lines: DataFrame, alias: str) -> DataFrame:
        return lines.groupBy("id").agg(collect_list("line_no").alias(alias))

    rows = rows.join(collect_line_numbers(unique_lines, "firsts"), "id", "left")
    rows = rows.join(
        collect_line_numbers(leader_matches.union(prefix_matches), "matched"),
        "id",
        "left",
    )
    return _rebuild_texts(rows, text_column)


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace, running the slow regex only on the few lines that need it."""
    needs_regex = reduce(operator.or_, map(line.contains, ["  ", *_OTHER_WHITESPACE]))
    collapsed = regexp_replace(line, f"[ {_OTHER_WHITESPACE}]+", " ")
    return trim(when(needs_regex, collapsed).otherwise(line))


def _distinct_words(normalized_column: str) -> Column:
    return array_distinct(split(normalized_column, " "))


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's ``digest`` and the ``hashes`` of its distinct words."""
    lines = texts.select("id", posexplode(split("text", "\n")).alias("line_no", "line"))
    # The explode blocks predicate pushdown, which would normalize every line twice.
    normalized = lines.withColumn(
        "line", explode(array(_normalize_whitespace(col("line"))))
    )
    digest = unhex(sha2("line", 256)).alias("digest")
    hashes = transform(_distinct_words("line"), lambda word: F.hash(word)).alias(
        "hashes"
    )
    return normalized.where("line != ''").select("id", "line_no", digest, hashes)


def _build_frequency_ranks(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single-row table of XOR masks that map each counter's index to its frequency rank.

    A hash's top bits select its counter, so masked hashes sort rarest first and remain distinct.
    Masked hashes at or above ``first_frequent`` have a count of at least ``_FREQUENT_THRESHOLD``.
    """
    spark = lines.sparkSession
    n_counters = 1 << counter_bits
    shift = 32 - counter_bits
    # Each task's partial aggregate covers most counters, so coalesce to a few tasks first.
    words = lines.coalesce(2 * spark.sparkContext.defaultParallelism).select(
        explode("hashes")
    )
    slots = words.selectExpr(f"col >>> {shift} as slot")
    counts = (
        slots.groupBy("slot")
        .count()
        .union(spark.range(n_counters).selectExpr("int(id)", "0L"))
    )
    totals = counts.groupBy("slot").agg(
        expr(f"least(sum(count), {2**31}) * {n_counters} + slot n")
    )
    by_count = totals.selectExpr("sort_array(collect_list(n)) as totals")
    by_slot = f"sort_array(transform(totals, (n, rank) -> n % {n_counters} * {n_counters} + rank))"
    mask = f"shiftleft(int(n div {n_counters}) ^ int(n % {n_counters} - {n_counters // 2}), {shift})"
    n_rare = f"size(filter(totals, n -> n div {n_counters} < {_FREQUENT_THRESHOLD}))"
    frequency_ranks = by_count.selectExpr(
        f"transform({by_slot}, n -> {mask}) as masks",
        f"({n_rare} - {n_counters // 2}) * {1 << shift}L as first_frequent",
    )
    with configured(spark, {_FAST_MAP_BITS: min(max(counter_bits, 16), 20)}):
        return store(frequency_ranks, "word-rarity")


def _distinct_lines(
    lines: DataFrame, frequency_ranks: DataFrame, counter_bits: int, ratio: Ratio
) -> DataFrame:
    """Return each line's first occurrence with its ``copies``, ``size``, ``prefix`` and bitmaps."""
    numer, denom = ratio
    # Spark inlines the scalar subquery at its only use, so the masks are not copied into each row.
    lines = lines.withColumn("masks", frequency_ranks.select("masks").scalar())
    mask = f"masks[shiftrightunsigned(h, {32 - counter_bits})]"
    # ifnull makes the elements non-nullable, which lets Spark sort the array without boxing.
    ranked = f"transform(hashes, h -> ifnull({mask} ^ h, 0))"
    prefix = f"slice(sort_array({ranked}), 1, int(size(hashes) * {denom - numer}L div {denom}) + 1)"
    # A line whose prefix ends in a very common word has many candidates, so it gets every bitmap.
    is_common = f"element_at(prefix, -1) >= {_FIRST_COMMON}"
    bitmaps = ", ".join(
        f"if(size(hashes) > {cutoff} or {is_common}, aggregate({words}, 0L, {_TOGGLE_BIT_SQL}), null) as {name}"
        for name, (words, cutoff) in _BITMAPS.items()
    )
    summary = f"struct(id, line_no, size(hashes) as size, prefix, {bitmaps}) as line"
    summaries = lines.withColumn("prefix", expr(prefix)).selectExpr("digest", summary)
    aggs = F.min("line").alias("line"), count("*").alias("copies")
    return summaries.groupBy("digest").agg(*aggs).select("line.*", "copies")


def _candidate_filter_sql(ratio: Ratio) -> str:
    """Build the bitmap and length filters for a pair whose second line's columns end in ``_b``.

    Across disjoint word subsets, each differing bit implies a word found in only one of the lines.
    """
    numer, denom = ratio
    whole, half, other_half, quarter = (f"({name} ^ {name}_b)" for name in _BITMAPS)
    halves = [half, f"{whole} ^ {half}"]
    quarters = [quarter, f"{other_half} ^ {quarter}"]
    quarters += [f"{superset} ^ {subset}" for superset, subset in zip(halves, quarters)]

    def build_hamming_filter(diffs: list[str]) -> str:
        distance = " + ".join(f"bit_count({diff})" for diff in diffs)
        return f"ifnull(({distance}) * {denom + numer}L <= (size + size_b) * {denom - numer}L, true)"

    length_filter = (
        f"least(size, size_b) * {denom}L >= greatest(size, size_b) * {numer}L"
    )
    return " and ".join(
        [
            build_hamming_filter([whole]),
            length_filter,
            build_hamming_filter(halves),
            build_hamming_filter(quarters),
        ]
    )


def _leader_pairs(unique_lines: DataFrame, ratio: Ratio) -> DataFrame:
    """Pair each line in a near-duplicate cluster with the cluster's first and most frequent lines.

    This resolves most of the cluster, so the prefix join need not compare it pairwise. Clusters are
    detected by two shared words late in the prefix, after the rare words in which lines differ.
    """
    anchor_index = "int(size(prefix) * 3L div 4)"
    lines = unique_lines.withColumn("anchor", expr(f"prefix[{anchor_index}]"))
    anchor_counts = lines.groupBy(
        "anchor", expr(f"get(prefix, {anchor_index} - 1)")
    ).count()
    clusters = store(
        anchor_counts.where(col("count") >= _MIN_CLUSTER_SIZE)
        .select("anchor")
        .distinct(),
        "crowds",
    )
    members = store(
        join_lookup(lines, clusters, ["anchor"], "bits", "left_semi"), "crowded-lines"
    )
    leader = struct(
        [col(x).alias(f"{x}_b") for x in ("id", "line_no", "size", *_BITMAPS)]
    )
    leader_candidates = members.select(
        explode("prefix").alias("anchor"), "copies", leader.alias("leader")
    )
    leader_candidates = join_lookup(
        leader_candidates, clusters, ["anchor"], "leader", "left_semi"
    )
    best_leaders = expr(
        "array_distinct(array(min(leader), min_by(leader, (-copies, leader)))) as best"
    )
    leaders = store(
        leader_candidates.groupBy("anchor").agg(best_leaders), "line-leaders"
    )
    pairs = join_lookup(members, leaders, ["anchor"], "bits").select(
        "*", inline("best")
    )
    return _store_distinct_pairs(
        pairs.where(
            f"(id != id_b or line_no != line_no_b) and {_candidate_filter_sql(ratio)}"
        )
    )


def _prefix_pairs(lines: DataFrame, first_frequent: int, ratio: Ratio) -> DataFrame:
    """Return candidate pairs covering every match whose later line is not already ``settled``."""
    numer, denom = ratio
    entries = _salt_hot_words(
        _prefix_entries(lines, first_frequent, ratio)
    ).repartition("word")

    def filter_by_role(role: int) -> DataFrame:
        # Spark would push a plain filter below the shuffle and then shuffle each side separately.
        role_filter = expr(f"explode(if(roles & {role} > 0, array(true), null))")
        return entries.withColumn("keep", role_filter).drop("keep")

    index = filter_by_role(_INDEXED).toDF(*(f"{name}_b" for name in entries.columns))
    b_is_earlier = "(id_b < id or id_b = id and line_no_b < line_no)"
    order_filter = (
        f"if(roles_b = {_INDEXED} or size_b = size, {b_is_earlier}, size_b < size)"
    )
    positional_filter = (
        f"least(rest, rest_b) * {denom + numer}L >= (size + size_b) * {numer}L"
    )
    join_condition = f"word = word_b and {_candidate_filter_sql(ratio)} and {positional_filter} and {order_filter}"
    return _store_distinct_pairs(
        filter_by_role(_PROBES).join(index.hint("merge"), expr(join_condition))
    )


def _prefix_entries(lines: DataFrame, first_frequent: int, ratio: Ratio) -> DataFrame:
    """Explode prefixes into rows of join key ``word``, remaining word count ``rest`` and ``roles``.

    Of two unsettled lines, the longer one probes, so the shorter needs only part of its prefix
    indexed. A settled line (a known duplicate) never probes and has its whole prefix indexed.

    A frequent word has a separate join key per octave, and pairs join in the shorter line's octave.
    Each line is therefore emitted only for the octaves the length and positional filters allow.
    """
    numer, denom = ratio
    with_octaves = lines.selectExpr(
        "*", "int(log2(size)) as own", "int(log2(size - size(prefix) + 1)) as lowest"
    )
    # Size of the longest line that could still match, given the words left from this position.
    max_match_size = f"(size - place) * {denom + numer}L div {numer} - size"
    is_frequent = f"word >= {first_frequent}"
    octaves = f"if({is_frequent}, sequence(lowest, least(own, int(log2({max_match_size})))), array(own))"
    may_be_shorter = f"{max_match_size} >= size and octave = own"
    words = with_octaves.selectExpr("*", "posexplode(prefix) as (place, word)")
    return words.selectExpr("*", f"explode({octaves}) as octave").selectExpr(
        f"if({is_frequent}, word ^ shiftleft(octave, {_OCTAVE_SHIFT}), word) as word",
        *("id", "line_no", "size", "size - place as rest", *_BITMAPS),
        f"if(settled, {_INDEXED}, if({may_be_shorter}, {_PROBES | _INDEXED}, {_PROBES})) as roles",
    )


def _salt_hot_words(entries: DataFrame) -> DataFrame:
    """Reduce skew by salting hot words' index entries and replicating their probes to every salt.

    The salt is XORed into ``word``. A collision with a real word only adds candidates.
    """
    # Less common words cannot be hot, so count them under a single key.
    indexed = entries.where(f"roles & {_INDEXED} > 0")
    key_counts = (
        indexed.groupBy(expr(f"greatest(word, {_FIRST_COMMON - 1})"))
        .count()
        .toDF("key", "n")
    )
    n_salts = get_salt_count("word", key_counts)
    index_salt = pmod(F.hash("id", "line_no"), col("parts"))
    salts = when(col("roles") == _INDEXED, array(index_salt))
    salts = salts.otherwise(sequence(lit(0), col("parts") - 1))
    replicated = entries.withColumn("parts", n_salts).withColumn("part", explode(salts))
    roles = when(col("part") == index_salt, col("roles")).otherwise(_PROBES)
    return replicated.withColumns({"word": expr("word ^ part"), "roles": roles}).drop(
        "parts", "part"
    )


def _store_distinct_pairs(candidates: DataFrame) -> DataFrame:
    line_keys = [
        struct("id", "line_no"),
        expr("struct(id_b as id, line_no_b as line_no)"),
    ]
    pairs = candidates.select(
        least(*line_keys).alias("earlier"), greatest(*line_keys).alias("later")
    )
    return store(pairs.distinct(), "line-pairs")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, ratio: Ratio) -> DataFrame:
    """Return the later line's ``id`` and ``line_no`` for pairs that meet the Jaccard threshold."""
    numer, denom = ratio
    line_numbers = pairs.select(inline(array("earlier", "later"))).groupBy("id")
    line_numbers = store(
        line_numbers.agg(collect_set("line_no").alias("numbers")), "wanted-lines"
    )
    split_texts = texts.join(broadcast_if_small(line_numbers), "id").withColumn(
        "lines", split("text", "\n")
    )
    exploded = split_texts.select("id", "lines", explode("numbers").alias("line_no"))
    lines = exploded.select(
        struct("id", "line_no"), _normalize_whitespace(get("lines", "line_no"))
    )
    lines = lines.toDF("later", "line").withColumn(
        "size", size(_distinct_words("line"))
    )
    lines = store(lines, "candidate-lines")

    with_earlier_line = join_salted(
        pairs, lines.toDF("earlier", "line_b", "size_b"), ["earlier"], "later"
    )
    overlap = "size(array_intersect(split(line, ' '), split(line_b, ' ')))"
    meets_threshold = f"{overlap} * {denom + numer}L >= (size + size_b) * {numer}L"
    matches = with_earlier_line.join(lines, "later").where(meets_threshold)
    return store(matches.select("later.*").distinct(), "matched-lines")


def _rebuild_texts(rows: DataFrame, text_column: str) -> DataFrame:
    """Rebuild each text from its blank lines and those in ``firsts`` but not in ``matched``."""
    unique_indices = "array_except(ifnull(firsts, array()), ifnull(matched, array()))"
    all_indices = "sequence(0, size(lines) - 1)"
    other_indices = expr(
        f"if(id is null, array(), array_except({all_indices}, {unique_indices}))"
    )
    whitespace = lit(f" {_OTHER_WHITESPACE}")
    duplicate_indices = F.filter(
        other_indices, lambda i: ltrim(get("lines", i), whitespace) != ""
    )
    rows = rows.withColumn("lines", split(or_empty("text"), "\n")).withColumn(
        "removed", duplicate_indices
    )
    retained_lines = transform(
        array_except(expr(all_indices), "removed"), lambda i: get("lines", i)
    )
    text = when(size("removed") == 0, col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    n_lines = when(isnull("text"), 0).otherwise(size("lines"))
    rows = rows.withColumn(packed_name(text_column), text)
    return restore_input_columns(rows, n_lines=n_lines, removed_lines=col("removed"))
