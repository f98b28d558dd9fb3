"""A block of points as NumPy arrays, and the adapter that runs a kernel on block columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


class Block:
    """Points from an Arrow array of ``struct<id, vec, ...>``.

    ``rows`` holds each point's index in that array, whatever its place in this block. Kernels
    answer with rows, so vectors never travel back to the JVM.
    """

    def __init__(
        self, structs: pa.Array, rows: np.ndarray, ids: np.ndarray, vecs: np.ndarray
    ):
        self.structs = structs
        self.rows = rows
        self.ids = ids
        self.vecs = vecs

    @classmethod
    def of(cls, structs: pa.StructArray) -> "Block":
        ids = structs.field("id").to_numpy()
        return cls(structs, np.arange(len(ids)), ids, to_matrix(structs.field("vec")))

    def by_id(self) -> "Block":
        """Each id once, in ascending order, so that the first of several ties has the lowest id."""
        if (self.ids[1:] > self.ids[:-1]).all():
            return self
        return self[np.unique(self.ids, return_index=True)[1]]

    def as_given(self) -> "Block":
        """In the order of the Arrow array again."""
        return self[np.argsort(self.rows)]

    def first_copies(self, k: int) -> "Block":
        """Without all but the first ``k`` copies of each vector: the rest lose every tie."""
        if len(self) <= k:
            return self
        keys = self.vector_keys()
        order = np.argsort(keys, kind="stable")
        spare = order[k:][keys[order[k:]] == keys[order[:-k]]]
        return self[np.delete(np.arange(len(self)), spare)] if len(spare) else self

    def vector_keys(self) -> np.ndarray:
        """Each vector's bytes as one sortable value."""
        return np.ascontiguousarray(self.vecs).view(f"V{self.vecs[0].nbytes}").ravel()

    def has_field(self, name: str) -> bool:
        return self.structs.type.get_field_index(name) >= 0

    def field(self, name: str) -> pa.Array:
        return self.structs.field(name).take(self.rows)

    def __getitem__(self, index) -> "Block":
        return Block(self.structs, self.rows[index], self.ids[index], self.vecs[index])

    def __len__(self) -> int:
        return len(self.ids)


def to_matrix(vecs: pa.ListArray) -> np.ndarray:
    """One row per vector. A spoiled vector would corrupt every comparison, so it is an error."""
    if len(vecs) == 0:
        return np.empty((0, 0))
    lengths = np.diff(vecs.offsets.to_numpy())
    values = (
        vecs.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if not 0 < lengths.min() == lengths.max() or not np.isfinite(values).all():
        raise ValueError("vectors must be finite and of equal length; see valid_points")
    return values.reshape(len(vecs), -1)


def block_udf(kernel: Callable, returns: str) -> Callable[..., Column]:
    """An Arrow UDF that calls ``kernel`` once per block.

    An array of points arrives as a ``Block`` in id order, and any other column as a plain value.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def argument(cell: pa.Scalar):
        is_array = cell.is_valid and isinstance(cell, pa.ListScalar)
        if is_array and pa.types.is_struct(cell.type.value_type):
            return Block.of(cell.values).by_id()
        return cell.as_py()

    def apply(*columns: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(
                [kernel(*map(argument, row)) for row in zip(*columns)], arrow_type
            )

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, spark_type)


def approx_top_indices(values: np.ndarray, count: int) -> np.ndarray:
    """The places of about ``count`` of the largest values, always with the first maximum."""
    if count >= len(values):
        return np.arange(len(values))
    return np.union1d(np.argpartition(values, -count)[-count:], values.argmax())
