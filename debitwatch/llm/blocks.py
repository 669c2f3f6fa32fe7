"""Compressed row blocks for operators that make multiple passes over the same texts.

Corpus-wide lookups are batched per block, and their results are grouped by block id rather than
document id, so skewed ids, sources or duplicate groups cannot overload a task. Blocks are
materialized to shared storage, which keeps their ids and contents stable if executors are lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from debitwatch.llm.batches import (
    Columns,
    arrow_schema,
    flat_map_chunks,
    to_record_batch,
)
from debitwatch.llm.frames import temp_column_name, whole_text
from debitwatch.storage import materialize

BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class PackedBlocks:
    """A table of block ids (``block``) and compressed Arrow batches (``packed``).

    Each batch contains the texts and the passthrough columns described by ``carried``.
    """

    table: DataFrame
    carried: StructType

    @classmethod
    def store(cls, df: DataFrame, block_bytes: int) -> PackedBlocks:
        """Pack and materialize ``df`` as blocks. The first column must contain the texts."""
        positional_df = df.toDF(*_to_positional_schema(df.schema).names)
        packed_df = flat_map_chunks(positional_df, _pack, "packed binary", block_bytes)
        blocks = packed_df.select(
            F.monotonically_increasing_id().alias("block"), "packed"
        )
        return cls(materialize(blocks, "blocks"), StructType(df.schema.fields[1:]))

    @classmethod
    def of_documents(
        cls, documents: DataFrame, text_col: str, result_schema: str, block_bytes: int
    ) -> PackedBlocks:
        """Store documents, passing through all columns except ``text_col`` and result columns."""
        text_first_df = documents.select(
            whole_text(text_col).alias(temp_column_name()), "*"
        )
        return cls.store(
            text_first_df.drop(text_col, *StructType.fromDDL(result_schema).names),
            block_bytes,
        )

    def scan(
        self, func: Callable[[pa.Array], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's texts and prepend a ``block`` column to its output."""
        schema = f"block long, {schema}"
        pa_schema = arrow_schema(schema)

        def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(
                    batch["block"].to_pylist(), batch["packed"]
                ):
                    for cols in func(_unpack(packed).column(0)):
                        yield to_record_batch(
                            [np.full(len(cols[0]), block_id), *cols], pa_schema
                        )

        return self.table.mapInArrow(scan_blocks, schema)

    def visit(
        self,
        annotations_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup blocks with ``annotations_df`` by block id and apply ``func`` to each group."""
        pa_schema = arrow_schema(schema)

        def process_block(
            block_table: pa.Table, block_annotations: pa.Table
        ) -> pa.Table:
            cols = func(_unpack(block_table["packed"][0]), block_annotations)
            return pa.Table.from_batches([to_record_batch(cols, pa_schema)])

        cogrouped = self.table.groupBy("block").cogroup(annotations_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def finish(
        self,
        annotations_df: DataFrame,
        func: Callable[[pa.Array, pa.Table], Columns],
        result_schema: str,
    ) -> DataFrame:
        """Unpack the rows, returning their passthrough columns followed by ``func``'s results."""
        schema = StructType([*self.carried, *StructType.fromDDL(result_schema)])

        def append_results(
            block: pa.RecordBatch, block_annotations: pa.Table
        ) -> Columns:
            return [*block.columns[1:], *func(block.column(0), block_annotations)]

        return self.visit(
            annotations_df, append_results, _to_positional_schema(schema)
        ).toDF(*schema.names)


def _to_positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(schema)]
    )


def _pack(*columns: pa.Array) -> Columns:
    batch = pa.record_batch(list(columns), names=[f"c{i}" for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return [[sink.getvalue().to_pybytes()]]


def _unpack(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
