"""Near-duplicate detection with SimHash, using a similarity join on a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on their fingerprints' Hamming distance. Candidates are found on grids, then verified exactly.

Points within distance d differ on at most d axes. To avoid probing neighbouring cells in a
high-dimensional grid, we use 2 ** (d + 1) - 1 grids that each ignore about half the axes, chosen so
that for any d axes some grid ignores them all (the covering family from Pagh, "Locality-sensitive
Hashing without False Negatives", 2016). On that grid the two points fall in the same cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from debitwatch.llm.arrays import (
    TokenizedTexts,
    iter_bounded_slices,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from debitwatch.llm.batches import Columns, apply_chunked_udf
from debitwatch.llm.frames import row_key, whole_text
from debitwatch.llm.shipping import ship_library
from debitwatch.operators.graphs import find_connected_components
from debitwatch.operators.joins import sort_merge_join
from debitwatch.operators.partitioning import ROWS_PER_TASK
from debitwatch.storage import materialize

FINGERPRINT_BITS = 64
_SHINGLES_PER_STEP = 2**14
_POINTS_PER_STEP = 2**16


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components of similar SimHash fingerprints.

    Texts are tokenized on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle
    is treated as a single shingle. Null and empty texts get fingerprint 0, which is matched like
    any other. Texts are never truncated.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between matching fingerprints.
        seed: XXH64 seed for hashing shingles.
        segment_bits: bits per coordinate. Smaller values make the grids more selective.
        tile_points: larger cells are split into tiles of about this size, and each pair of tiles
            is compared within one task.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segment_bits: int = 2
    tile_points: int = 1024
    id_column: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if self.segment_bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("segments must divide a fingerprint evenly")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

        Duplicate rows are preserved. Rows with null ids are clustered normally, but
        ``component_id`` is null only if all ids in the component are. Other columns are not read.
        """
        members, representatives = self._groups(documents)
        return sort_merge_join(members, representatives, "group").select(
            F.col("key.id").alias(self.id_column),
            "fingerprint",
            F.col("leader.id").alias("component_id"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per component, the one with the minimum id, with all its columns.

        Null ids sort last. Ties are broken by row content, regardless of input order.
        """
        _, representatives = self._groups(documents)
        keyed_df = documents.select(self._key(), F.struct("*").alias("row"))
        tie_breaker = F.to_json(F.col("row").withField(self.text, F.lit("")))
        distinct_df = keyed_df.groupBy("key").agg(
            F.min_by("row", tie_breaker).alias("row")
        )
        is_representative = F.col("key") == F.col("leader")
        return distinct_df.join(
            representatives.hint("merge"), is_representative, "left_semi"
        ).select("row.*")

    def fingerprint(self) -> Column:
        """Return the SimHash as a long, with each bit set if over half the shingle hashes set it."""
        return apply_chunked_udf(
            whole_text(self.text), self._fingerprints, "bits long"
        )["bits"]

    def linked_groups(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` to ``group``, its component's minimum, omitting self-mappings."""
        ship_library(fingerprints.sparkSession)
        masks = self._grid_masks()
        # Spark sizes partitions by input size and ignores the explode to one row per grid.
        num_partitions = max(1, ceil(fingerprints.count() * len(masks) / ROWS_PER_TASK))
        distinct_df = (
            fingerprints.select("fingerprint")
            .distinct()
            .repartition(num_partitions, "fingerprint")
        )
        points = distinct_df.withColumn("point", self._point())
        grids = F.array(*(F.lit(mask).cast("long") for mask in masks))
        cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
        cell_assignments = points.withColumn("grid", F.explode(grids)).select(
            cell.alias("cell"), "fingerprint"
        )
        candidate_cells = (
            cell_assignments.groupBy("cell").count().where(F.col("count") > 1)
        )
        num_tiles = F.ceil(F.col("count") / self.tile_points)
        tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
        tile_pairs = (
            sort_merge_join(cell_assignments, candidate_cells, "cell")
            .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .groupBy(
                "cell",
                F.least(tile_id, "other_tile"),
                F.greatest(tile_id, "other_tile"),
            )
            .agg(
                F.collect_list(
                    F.struct("fingerprint", self._point().alias("point"))
                ).alias("points")
            )
        )
        edges = tile_pairs.select("points").mapInArrow(
            self._stars, "member long, link long"
        )
        return find_connected_components(materialize(edges.distinct(), "stars")).toDF(
            "fingerprint", "group"
        )

    def _key(self) -> Column:
        """Build the row key with its Parquet read type, so joins don't cast and reshuffle texts."""
        key = row_key(self.id_column, self.text)
        return key.cast("struct<id long, text_hash long>").alias("key")

    def _groups(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row ``key``, ``fingerprint`` and ``group``, and per-group ``leader`` keys."""
        fingerprints = documents.select(
            self._key(), self.fingerprint().alias("fingerprint")
        )
        fingerprints = materialize(fingerprints, "fingerprints")
        members = sort_merge_join(
            fingerprints, self.linked_groups(fingerprints), "fingerprint", "left"
        )
        members = members.withColumn("group", F.coalesce("group", "fingerprint"))
        representative = F.min_by(
            "key", F.struct(F.col("key.id").isNull(), "key")
        ).alias("leader")
        return members, members.groupBy("group").agg(representative)

    def _fingerprints(self, texts: pa.Array) -> Columns:
        words, seed = TokenizedTexts(texts), self.seed
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        text_indices = sizes_to_parent_indices(shingle_counts)
        first_words = concat_ranges(words.first[:-1], shingle_counts)
        end_words = np.minimum(
            first_words + self.shingle_words, words.first[text_indices + 1]
        )
        data = words.data
        starts = words.offsets[first_words]
        ends = words.offsets[end_words] - 1
        bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
        for offset in range(0, len(text_indices), _SHINGLES_PER_STEP):
            chunk = slice(offset, offset + _SHINGLES_PER_STEP)
            bounds = zip(starts[chunk].tolist(), ends[chunk].tolist())
            hashes = np.array(
                [xxh64_intdigest(data[a:b], seed) for a, b in bounds], "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
            run_starts = find_run_starts(text_indices[chunk])
            bit_counts[text_indices[chunk][run_starts]] += np.add.reduceat(
                bits, run_starts, dtype=np.uint16
            )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        )
        return [majority_bits.view("<i8")]

    def _point(self) -> Column:
        """Encode segment popcounts in unary, so Hamming distance equals Manhattan distance."""
        coordinates = []
        for shift in range(0, FINGERPRINT_BITS, self.segment_bits):
            segment = F.shiftright("fingerprint", shift).bitwiseAND(
                2**self.segment_bits - 1
            )
            unary = (
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.bit_count(segment)
                )
                - 1
            )
            coordinates.append(F.shiftleft(unary, shift))
        return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)

    def _grid_masks(self) -> list[int]:
        """Return a bitmask of the retained axes for each grid.

        Grids and axes are non-zero vectors of d + 1 bits, and a grid ignores the axes that are
        orthogonal to it. Any d vectors have a common orthogonal vector.
        """
        num_grids = 2 ** (self.max_distance + 1) - 1
        segment_mask = 2**self.segment_bits - 1
        axes = [
            (index % num_grids + 1, segment_mask << shift)
            for index, shift in enumerate(range(0, FINGERPRINT_BITS, self.segment_bits))
        ]
        masks = {
            sum(bits for axis, bits in axes if (axis & grid).bit_count() % 2)
            for grid in range(1, num_grids + 1)
        }
        return np.array(sorted(masks), np.uint64).view(np.int64).tolist()

    def _stars(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield, per chunk, an edge from each matched fingerprint to its component's minimum."""
        for batch in batches:
            cells = batch["points"]
            for chunk in iter_bounded_slices(
                cells.value_lengths().to_numpy(), _POINTS_PER_STEP
            ):
                members, roots = self._sweep(cells[chunk])
                has_match = np.bincount(roots)[roots] > 1
                yield pa.record_batch(
                    {"member": members[has_match], "link": members[roots[has_match]]}
                )

    def _sweep(self, cells: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints and their union-find roots after merging matches.

        Only points in the same cell with coordinate sums within ``max_distance`` are compared.
        """
        bits, points = (
            field.to_numpy().view(np.uint64) for field in cells.flatten().flatten()
        )
        sort_keys = sizes_to_parent_indices(
            cells.value_lengths().to_numpy()
        ) * 4 * FINGERPRINT_BITS + np.bitwise_count(points)
        order = np.argsort(sort_keys)
        bits = bits[order]
        points = points[order]
        sort_keys = sort_keys[order]
        window_ends = np.searchsorted(sort_keys, sort_keys + self.max_distance, "right")
        members, nodes = np.unique(bits.view(np.int64), return_inverse=True)
        roots = np.arange(len(members))
        left = np.arange(len(bits))
        gap = 1
        while len(left := left[left + gap < window_ends[left]]):
            matches = left[
                np.bitwise_count(points[left] ^ points[left + gap]) <= self.max_distance
            ]
            matches = matches[
                np.bitwise_count(bits[matches] ^ bits[matches + gap])
                <= self.max_distance
            ]
            roots = _union_sets(roots, nodes[matches], nodes[matches + gap])
            gap += 1
        return members, roots


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of nodes, compressing paths so every node points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
