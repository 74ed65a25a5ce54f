"""Apply vectorized functions to a text column and add the results without affecting other columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

# Vectorized code uses many times its input size in memory, so each Arrow batch is processed in small chunks.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. A text larger than ``max_bytes`` gets its own slice."""
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    """Convert a sequence to an Arrow array, or a dictionary of sequences to a struct array."""
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [pa.array(values[f.name], f.type) for f in data_type],
            fields=list(data_type),
        )
    return pa.array(values, data_type)


def apply_batch_udf(
    func: Callable[..., Any],
    return_type: pa.DataType,
    text_col: Column | str,
    *extra_cols: Column,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time.

    ``func`` receives a list of UTF-8 encoded texts, plus a list of values for each extra column. It must return
    one value per text, in a form that :func:`to_arrow_array` accepts.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        chunk_results = [
            to_arrow_array(
                func(
                    to_utf8_bytes(texts[chunk]),
                    *(array[chunk].to_pylist() for array in extra_arrays),
                ),
                return_type,
            )
            for chunk in iter_chunks(texts, max_rows=max_rows)
        ]
        return pa.chunked_array(chunk_results, return_type).combine_chunks()

    text_col = col(text_col) if isinstance(text_col, str) else text_col
    return arrow_udf(process_batch, from_arrow_type(return_type))(
        text_col.cast("string"), *extra_cols
    )


def apply_string_udf(
    func: Callable[[str], Any], return_type: pa.DataType, text_col: str
) -> Column:
    """Like :func:`apply_batch_udf`, but call ``func`` on each decoded string. Invalid bytes become U+FFFD."""
    return apply_batch_udf(
        lambda texts: [func(encoded.decode()) for encoded in texts],
        return_type,
        make_valid_utf8(text_col),
    )


def get_arrow_return_type(df: DataFrame, column: str) -> pa.DataType:
    """Get the Arrow type required to return a column to Spark.

    Timestamps arrive in the session time zone but must be returned in UTC.
    """
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    return to_arrow_type(
        df.schema[column].dataType, prefers_large_types=use_large_types
    )


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = make_unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: with_struct[temp_col][field] for field in fields}
    ).drop(temp_col)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class pickled by value, so that executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
