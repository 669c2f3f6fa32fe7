"""Helpers for applying vectorised Python functions to texts in size-limited Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debitwatch.llm.arrays import iter_bounded_slices, byte_lengths
from debitwatch.llm.shipping import ship_library

CHUNK_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists in schema order, casting to the field types."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_chunks(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of at most ``max_size`` bytes or list elements.

    An oversized value gets its own chunk and is never split.
    """
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values).to_numpy() if is_list else byte_lengths(values)
    return (values[row_slice] for row_slice in iter_bounded_slices(sizes + 1, max_size))


def apply_chunked_udf(
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a non-null column in an Arrow UDF, returning a struct per row."""
    ship_library(SparkSession.active())
    pa_schema = arrow_schema(schema)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield to_record_batch(func(chunk), pa_schema).to_struct_array()

    return F.arrow_udf(compute_chunks, schema)(input_col)


def flat_map_chunks(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to zero or more rows. The first column must contain the texts.

    ``func`` receives one array per column.
    """
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def compute_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                byte_lengths(batch.column(0)) + 1, chunk_bytes
            ):
                yield to_record_batch(func(*batch[row_slice].columns), pa_schema)

    return df.mapInArrow(compute_chunks, schema)
