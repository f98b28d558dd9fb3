"""Encode texts to token ids and decode them again, map-side and without a shuffle.

Rows are processed independently, so duplicates are preserved and empty input gives empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyspan.llm.byte_pairs import Tokenizer
from tallyspan.llm.columns import (
    batch_udf,
    elementwise_udf,
    stash_input_columns,
    restore_input_columns,
    to_utf8_bytes,
)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each full text, without special tokens. Null text yields no tokens."""

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        return tokenizer.encode_all(text.as_py() for text in texts)

    return docs.withColumn(
        "token_ids", batch_udf(encode, "array<int>")(to_utf8_bytes(text_column))
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes: empty for a null array, and null if any id is null or unknown."""

    def decode(ids: pa.Scalar) -> bytes | None:
        if not ids.is_valid:
            return b""
        try:
            return tokenizer.decode(ids.values.to_numpy(zero_copy_only=False))
        except ValueError:
            return None

    return df.withColumn("decoded", elementwise_udf(decode, "binary")(col(ids_column)))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, so data is sent to Python only once."""

    def encode_and_decode(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
        for ids in tokenizer.encode_all(text.as_py() for text in texts):
            yield ids, tokenizer.decode(ids)

    result = batch_udf(encode_and_decode, "ids array<int>, decoded binary")(
        to_utf8_bytes(text_column)
    )
    return restore_input_columns(
        stash_input_columns(docs, both=result),
        token_ids=col("both.ids"),
        decoded=col("both.decoded"),
    )
