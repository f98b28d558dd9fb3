"""Read input tables into the operators' schemas, dropping malformed lines and invalid vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.points import filter_valid_points
from tallyspan.sources.parsing import get_valid_rows, parse_records
from tallyspan.sources.tables import read_table

FEATURE_DIM = 16
FEED_DIM = 2
LINE_DIM = 3
EMBEDDING_DIM = 64
N_PARTITIONS = 16


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_lines")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(parse_records(read_table(spark, data_dir, "class_lines")))


def features(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    return feature_points(read_table(spark, data_dir, "feature_points"), *kept)


def feature_points(rows: DataFrame, *kept: str) -> DataFrame:
    return filter_valid_points(rows, "point_id", "vec", FEATURE_DIM, *kept)


def read_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir, "label").where("label is not null")


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        read_table(spark, data_dir, "probe_points"), "probe_id", "vec", FEATURE_DIM
    )


def feed(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """Read the feed's valid points, deduplicating repeated deliveries."""
    return feed_points(read_table(spark, data_dir, "point_feed"), *kept).distinct()


def feed_points(rows: DataFrame, *kept: str) -> DataFrame:
    return filter_valid_points(rows, "point_id", "vec", FEED_DIM, *kept)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "embeddings")
    return filter_valid_points(table, "vec_id", "embedding", EMBEDDING_DIM)


def read_set_members(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """Read valid points matching their set's dimension, with ``set_id`` and ``kept`` columns."""
    members = read_table(spark, data_dir, "set_points").where("set_id is not null")
    sets = read_table(spark, data_dir, "point_sets")
    joined = join_lookup(members, sets, ["set_id"], spread_by="point_id")
    return filter_valid_points(joined, "point_id", "vec", col("dim"), "set_id", *kept)


WORD_LIST_SQL = """CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
                   ELSE string_split(rtrim(text, ' '), ' ') END"""

WORD_LENGTH_SQL = (
    r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT"
)

OCCURRENCES_SQL = f"""(
    SELECT doc_id, source, written_at, unnest({WORD_LIST_SQL}) AS word FROM doc_lines)"""

PARSED_RECORDS_SQL = """(
    SELECT *, string_split(rtrim(line, ' '), ' ') AS pieces, pieces[2] AS label,
           CASE WHEN regexp_full_match(pieces[1], '[+-]?[0-9]+')
                THEN try_cast(pieces[1] AS BIGINT) END AS record_id
    FROM class_lines)"""

RECORDS_SQL = (
    f"(FROM {PARSED_RECORDS_SQL} WHERE record_id IS NOT NULL AND label IS NOT NULL)"
)

SAMPLE_ORDER_SQL = f"md5('{DEFAULT_SEED}:' || id)"


def is_valid_vector_sql(vec: str, dim: int | str) -> str:
    n_finite = f"len(list_filter({vec}, lambda x: isfinite(x)))"
    return f"coalesce({dim} > 0 AND len({vec}) = {dim} AND {n_finite} = {dim}, false)"


def squared_distance_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"


FEATURES_SQL = f"""(
    SELECT point_id AS id, vec, label FROM feature_points WHERE {is_valid_vector_sql("vec", FEATURE_DIM)})"""

PROBES_SQL = f"(FROM probe_points WHERE {is_valid_vector_sql('vec', FEATURE_DIM)})"

EMBEDDINGS_SQL = f"""(
    SELECT vec_id AS id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE {is_valid_vector_sql("embedding", EMBEDDING_DIM)})"""

SET_MEMBERS_SQL = f"""(
    SELECT set_id, point_id AS id, vec FROM set_points JOIN point_sets USING (set_id)
    WHERE {is_valid_vector_sql("vec", "dim")})"""
