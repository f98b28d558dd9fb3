"""Predefined queries, ``query(spark, data_dir)``, that apply an operator to a whole table.

The SQL constants are brute-force DuckDB reference implementations that the tests compare against.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyspan.llm.byte_pairs import Tokenizer
from tallyspan.llm.columns import WHITE_SPACE, WORD
from tallyspan.llm.embedding_dedup import embedding_near_duplicates
from tallyspan.llm.exact_dedup import mark_exact_duplicates
from tallyspan.llm.labels import in_fold
from tallyspan.llm.line_dedup import remove_repeated_lines
from tallyspan.llm.mixing import plan_mix
from tallyspan.llm.near_dedup import near_duplicates
from tallyspan.llm.quality import fit_quality
from tallyspan.llm.tokenizing import round_trip
from tallyspan.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_by_language
from tallyspan.sources.tables import table_path
from tallyspan.workspace import store

# (index of the fold held out from training, number of folds)
QUALITY_HOLD_OUT = (0, 5)
TOXICITY_HOLD_OUT = (1, 3)
# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all the columns present in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(
    spark: SparkSession, data_dir: str, hold_out: tuple[int, int]
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold("doc_id", *hold_out)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).drop("text")


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, first(doc_id) OVER (equal ORDER BY length(text) DESC, doc_id) AS keep_id,
           count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS text,
                 regexp_replace(coalesce(text, ''), '{WHITE_SPACE}', '', 'g') AS content
          FROM documents)
    WINDOW equal AS (PARTITION BY content)"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, QUALITY_HOLD_OUT))
    held_out = in_fold("doc_id", *QUALITY_HOLD_OUT).alias("held_out")
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 80% Jaccard similarity of four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '{WORD}') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 1) + 1),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
        )) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
           doc_id = min(other) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word Jaccard similarity to an earlier line in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = size("removed_lines").alias("n_removed")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", n_removed, "text")


DEDUPLICATED_LINES_SQL = f"""
    WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
    lines AS (
        SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
               list_distinct(regexp_extract_all(line, '{WORD}')) AS words
        FROM (SELECT doc_id, unnest(range(len(parts))) AS line_no, unnest(parts) AS line
              FROM split)),
    entries AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
    removed AS (
        SELECT DISTINCT a.place, true AS goes FROM entries a JOIN entries b USING (word)
        WHERE b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.place, b.place, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
    SELECT doc_id, count(line)::INT AS n_lines, count(goes)::INT AS n_removed,
           CASE WHEN count(line) > 0 THEN coalesce(
               string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') END AS text
    FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (place) GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with up to three copies."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return plan_mix(docs, SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels, score toxicity, and flag with per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, TOXICITY_HOLD_OUT)
    held_out = in_fold("doc_id", *TOXICITY_HOLD_OUT).alias("held_out")
    scored = fit_toxicity(docs, labels).score(docs)
    scored = store(
        scored.select("doc_id", held_out, "score", "predicted", "lang"), "toxicity"
    )
    return flag_by_language(scored, calibrate_thresholds(scored, labels))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's edges and connected component at a cosine similarity of 0.95."""
    return embedding_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(docs, Tokenizer.load()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(concat_ws(' ', cast(token_ids as array<string>)), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
