"""Column and row helpers that the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyspan.session import set_default_arrow_batch_size
from tallyspan.workspace import store

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "given_"
_OUTPUT_BATCH_SIZE = 64


def or_empty(text: Column | str) -> Column:
    """A text, or the empty one for null."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """A text's bytes, and none for null. Unlike strings, they may reach Python malformed."""
    return or_empty(text).cast("binary")


def stash_input_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """The new ``columns``, beside the input's under names that no working column can have."""
    return rows.select("*", *columns.values()).toDF(
        *map(packed_name, rows.columns), *columns
    )


def packed_name(name: str) -> str:
    return _INPUT_PREFIX + name


def stashed_column(name: str) -> Column:
    """An input column that ``pack`` put away."""
    return col(f"`{packed_name(name).replace('`', '``')}`")


def restore_input_columns(packed: DataFrame, **added: Column) -> DataFrame:
    """The columns that ``pack`` put away, but for those that ``added`` replaces, then ``added``."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in packed.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = {
        name: stashed_column(name) for name in names if name.lower() not in added
    } | added
    return packed.select([column.alias(name) for name, column in columns.items()])


def deduplicate_by_id(rows: DataFrame, greatest: str) -> DataFrame:
    """Of the rows that repeat an ``id``, keep the one whose ``greatest`` column sorts last.

    Rows with a null id all stay. Unless an id does repeat, only the ids are shuffled.
    """
    named = rows.where("id is not null")
    if named.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    chosen = named.groupBy("id").agg(
        max_by(struct("*"), struct(greatest)).alias("chosen")
    )
    return store(
        chosen.select("chosen.*").union(rows.where("id is null")), "distinct-ids"
    )


def elementwise_udf(
    function: Callable[[pa.Scalar], object], returns: str
) -> Callable[[Column], Column]:
    """An Arrow UDF that calls ``function`` on each cell, and answers in small batches."""

    def each(cells: pa.Array) -> Iterator:
        return (function(cell) for cell in cells)

    each.__name__ = function.__name__
    return batch_udf(each, returns)


def batch_udf(
    function: Callable[[pa.Array], Iterable], returns: str
) -> Callable[[Column], Column]:
    """Like ``cell_udf``, for a ``function`` that takes many cells and yields a result for each."""
    set_default_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for results in batched(function(batch), _OUTPUT_BATCH_SIZE):
                yield pa.array(results, arrow_type)
            # Workers are reused, and would otherwise hold on to the most that any stage needed.
            pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def exact_ratio(threshold: float) -> tuple[int, int]:
    """A similarity threshold as numerator and denominator, to compare counts without rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
