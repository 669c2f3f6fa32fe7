"""Sharded storage and batched lookups for count tables that are too large to broadcast.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). Keys are partitioned
on a subset of their bits, which co-locates all the counts needed for a lookup. Requests are
shuffled as compressed arrays rather than one row per token. Hot shards are replicated across
multiple tasks, and the ``lane`` column identifies each replica.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.arrays import sizes_to_offsets, find_run_starts
from debitwatch.llm.batches import Columns, arrow_schema, to_record_batch
from debitwatch.storage import materialize, materialize_with_count

KEYS_PER_SHARD = 2**18
MAX_SHARDS = 2**20
PACKED_TYPE = "array<binary>"

# Byte planes have skewed frequencies but few repeated sequences, so short matches waste space.
_ENTROPY_CODING = {"strategy": zstandard.STRATEGY_FAST, "min_match": 7, "hash_log": 6}


def pack_arrays(*arrays: np.ndarray) -> list[bytes]:
    """Serialize arrays of 8-byte numbers, compressing each byte plane separately."""
    parameters = zstandard.ZstdCompressionParameters(**_ENTROPY_CODING)
    compress = zstandard.ZstdCompressor(compression_params=parameters).compress
    byte_arrays = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, 8) for array in arrays
    )
    return [compress(plane.tobytes()) for array in byte_arrays for plane in array.T]


def unpack(packed: list[bytes]) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into uint64 arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(decompress(plane), np.uint8) for plane in packed]
    arrays = (np.stack(planes[i : i + 8], axis=1) for i in range(0, len(planes), 8))
    return [array.ravel().view(np.uint64) for array in arrays]


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions keys by the ``bits`` bits above their lowest ``shift`` bits, modulo ``shards``."""

    shift: int
    bits: int
    shards: int

    def column(self, key: str) -> Column:
        """Return the shard id expression for a key column."""
        return (
            F.shiftrightunsigned(key, self.shift).bitwiseAND(2**self.bits - 1)
            % self.shards
        )

    def deal(self, keys: np.ndarray) -> dict[int, np.ndarray]:
        """Group key indices by shard id, preserving input order within each shard."""
        shard_ids = ((keys >> self.shift) & (2**self.bits - 1)) % self.shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        starts = find_run_starts(shard_ids[order])
        return dict(zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:])))


@dataclass(frozen=True)
class ShardedCounts:
    """A sharded count table with 64-bit keys.

    Attributes:
        table: one row per ``shard``, with its ``packed`` sorted keys and counts and count ``total``.
        router: the partitioner that maps keys to shards.
        distinct: the number of distinct keys.
        total: the sum of all counts.
    """

    table: DataFrame
    router: ShardPartitioner
    distinct: int
    total: int

    @classmethod
    def of(
        cls, partial_counts_df: DataFrame, shift: int, bits: int, keys_per_shard: int
    ) -> ShardedCounts:
        """Sum ``count`` by ``key`` and materialize shards of about ``keys_per_shard`` keys."""
        aggregated_df = partial_counts_df.groupBy("key").agg(
            F.sum("count").alias("count")
        )
        counts_df, n_keys = materialize_with_count(aggregated_df, "counts")
        partitioner = ShardPartitioner(
            shift, bits, min(ceil(n_keys / keys_per_shard), MAX_SHARDS - 1) | 1
        )
        schema = f"shard long, packed {PACKED_TYPE}, total long"
        pa_schema = arrow_schema(schema)

        def pack_shard(rows: pa.Table) -> pa.Table:
            keys = rows["key"].to_numpy().view(np.uint64)
            counts = rows["count"].to_numpy()
            order = np.argsort(keys)
            columns = (
                [rows["shard"][0].as_py()],
                [pack_arrays(keys[order], counts[order])],
                [counts.sum()],
            )
            return pa.Table.from_batches([to_record_batch(columns, pa_schema)])

        by_shard = counts_df.withColumn("shard", partitioner.column("key")).groupBy(
            "shard"
        )
        shards_df = materialize(by_shard.applyInArrow(pack_shard, schema), "shards")
        return cls(
            shards_df,
            partitioner,
            n_keys,
            shards_df.agg(F.sum("total")).first()[0] or 0,
        )

    def scan(
        self, shard_fn: Callable[[np.ndarray, np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's keys and counts and return the resulting rows."""
        pa_schema = arrow_schema(schema)

        def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield to_record_batch(shard_fn(*unpack(row["packed"])), pa_schema)

        return self.table.mapInArrow(scan_shards, schema)

    def join(
        self,
        requests_df: DataFrame,
        build_handler: Callable[[np.ndarray, np.ndarray], Callable[..., Columns]],
        schema: str,
    ) -> DataFrame:
        """Process each request (``sender``, ``shard``, ``packed``) against its shard's counts.

        ``build_handler`` takes a shard's keys and counts and returns a handler, which is called
        with each request's sender and unpacked arrays. A task holds one shard and one request at
        a time.
        """
        pa_schema = arrow_schema(schema)
        layout_df, n_partitions = self._lanes()
        first_replica = F.col("first_lane")
        n_replicas = F.col("lanes")
        replicas_df = self.table.join(layout_df, "shard").select(
            F.explode(F.sequence(first_replica, first_replica + n_replicas - 1)).alias(
                "lane"
            ),
            "packed",
        )
        routed_df = requests_df.join(layout_df, "shard").select(
            (first_replica + F.pmod(F.xxhash64("sender"), n_replicas)).alias("lane"),
            "packed",
            "sender",
        )

        def process_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows in groupby(_iter_rows(batches), itemgetter("lane")):
                packed_shard = pack_arrays(np.zeros(0), np.zeros(0))
                handler = None
                for row in rows:
                    if row["sender"] is None:
                        packed_shard = row["packed"]
                        continue
                    handler = handler or build_handler(*unpack(packed_shard))
                    yield to_record_batch(
                        handler(row["sender"], *unpack(row["packed"])), pa_schema
                    )

        return (
            routed_df.unionByName(replicas_df, allowMissingColumns=True)
            .repartitionById(n_partitions, F.col("lane").cast("int"))
            .sortWithinPartitions("lane", F.asc_nulls_first("sender"))
            .mapInArrow(process_requests, schema)
        )

    def _lanes(self) -> tuple[DataFrame, int]:
        """Return the replica layout and the total number of partitions.

        Each shard gets a contiguous range of partitions, in proportion to its total count.
        """
        spark = self.table.sparkSession
        replica_counts = np.ones(self.router.shards, np.int64)
        shard_ids, totals = self.table.select("shard", "total").toArrow().columns
        partitions_per_count = int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ) / max(self.total, 1)
        replica_counts[shard_ids.to_numpy()] = np.ceil(
            totals.to_numpy() * partitions_per_count
        )
        layout = {
            "shard": np.arange(len(replica_counts)),
            "first_lane": sizes_to_offsets(replica_counts)[:-1],
            "lanes": replica_counts,
        }
        # Safe to broadcast: the layout has at most MAX_SHARDS rows.
        return F.broadcast(spark.createDataFrame(pa.table(layout))), int(
            replica_counts.sum()
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()
