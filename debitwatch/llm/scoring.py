"""Document scoring with language models backed by sharded counts.

Keys are deduplicated within each block of documents, so even the most frequent word in the corpus
costs only one lookup per block. Multiple models reuse the same blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.batches import Columns
from debitwatch.llm.blocks import BLOCK_BYTES, PackedBlocks
from debitwatch.llm.shards import PACKED_TYPE, ShardedCounts, pack_arrays, unpack
from debitwatch.operators.joins import union_all

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardedModel:
    """A trained language model with sharded counts.

    Attributes:
        counts: the counts collected during training.
        keys: returns the sorted, distinct lookup keys for a batch of texts.
        open_shard: builds a lookup function from one shard's keys and counts.
        score: computes the result columns for a batch of texts, given a lookup for their keys.
        results: the schema of the result columns.
    """

    counts: ShardedCounts
    keys: Callable[[pa.Array], np.ndarray]
    open_shard: Callable[[np.ndarray, np.ndarray], Lookup]
    score: Callable[[pa.Array, Lookup], Columns]
    results: str


def score_documents(
    documents: DataFrame,
    models: Sequence[ShardedModel],
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents, dropping the text column and appending each model's result columns.

    Null and empty texts are scored as a single end-of-text token. Long texts are not truncated,
    and duplicate rows get identical scores. Result columns overwrite existing columns of the same
    name. Empty input produces empty output.
    """
    result_schema = ", ".join(model.results for model in models)
    blocks = PackedBlocks.of_documents(documents, text, result_schema, block_bytes)
    responses_df = union_all(
        _query_shards(blocks, model).withColumn("model", F.lit(model_idx))
        for model_idx, model in enumerate(models)
    )
    scorers = [model.score for model in models]

    def score_block(texts: pa.Array, responses: pa.Table) -> Columns:
        columns = []
        for model_idx, score in enumerate(scorers):
            model_responses = responses.filter(pc.equal(responses["model"], model_idx))
            columns += score(
                texts, _build_lookup(model_responses["packed"].to_pylist())
            )
        return columns

    return blocks.finish(responses_df, score_block, result_schema)


def _query_shards(blocks: PackedBlocks, model: ShardedModel) -> DataFrame:
    partitioner = model.counts.router
    extract_keys = model.keys
    build_shard_lookup = model.open_shard

    def build_requests(texts: pa.Array) -> Iterator[Columns]:
        keys = extract_keys(texts)
        indices_by_shard = partitioner.deal(keys)
        yield list(indices_by_shard), [
            pack_arrays(keys[idx]) for idx in indices_by_shard.values()
        ]

    def build_handler(keys: np.ndarray, counts: np.ndarray) -> Callable[..., Columns]:
        lookup = build_shard_lookup(keys, counts)
        return lambda block, query_keys: (
            [block],
            [pack_arrays(query_keys, lookup(query_keys).astype(np.float64))],
        )

    requests_df = blocks.scan(
        build_requests, f"shard long, packed {PACKED_TYPE}"
    ).withColumnRenamed("block", "sender")
    return model.counts.join(
        requests_df, build_handler, f"block long, packed {PACKED_TYPE}"
    )


def _build_lookup(responses: list[list[bytes]]) -> Lookup:
    keys, values = (np.concatenate(part) for part in zip(*map(unpack, responses)))
    index = pd.Index(keys)
    return lambda query_keys: values.view(np.float64)[index.get_indexer(query_keys)]
