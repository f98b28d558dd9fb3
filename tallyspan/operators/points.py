"""Validate input and convert it to the schema that the point-set operators expect."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when
from pyspark.sql.types import ArrayType

from tallyspan.functions.vectors import is_finite_vector
from tallyspan.settings import require_at_least


def filter_valid_points(
    df: DataFrame,
    id_column: str,
    vec_column: str,
    dim: Column | int,
    *extra_columns: Column | str,
) -> DataFrame:
    """Keep the rows whose vector consists of exactly ``dim`` finite numbers.

    Returns ``id``, ``vec`` and ``extra_columns``. Vectors may be numeric arrays or MLlib vectors.
    """
    vec = col(vec_column)
    if not isinstance(df.schema[vec_column].dataType, ArrayType):
        vec = when(vec.isNotNull(), vector_to_array(vec))
    return df.where(is_finite_vector(vec, dim)).select(
        col(id_column).cast("long").alias("id"),
        vec.cast("array<double>").alias("vec"),
        *extra_columns,
    )


def get_dimension(points: DataFrame) -> int:
    """Return the vector dimension, or 1 if there are no points."""
    first_row = points.select(size("vec")).first()
    return first_row[0] if first_row else 1


def require_more_than_k_points(points: DataFrame, k: int) -> None:
    """Refuse a ``k`` that is below 1 or not below the number of points."""
    require_at_least(1, k=k)
    n = len(points.select("id").take(k + 1))
    if n <= k:
        raise ValueError(
            f"k must be below the number of points, got k={k} for {n} points"
        )
