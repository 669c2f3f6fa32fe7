"""Peer groups of cards, found by k-means on standardized features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.learning.habits import STABLE_DIGITS

_POINTS_PER_PARTITION = 25_000
_MAX_ITERATIONS = 50
_CENTRE_TOLERANCE = 0.01
_MAX_STARTS = 10
MIN_SETTLED_SHARE = 0.95


class SegmentationError(RuntimeError):
    """No start of k-means gave segments that are all used and have settled."""


def with_segments(
    cards: DataFrame, features: Sequence[str], segments: int
) -> DataFrame:
    """Add ``segment``, from 0, to rows that are cheap to read more than once.

    K-means picks its first centres by position. The points are therefore laid out by their own
    values, so that the same cards give the same segments on any cluster.
    """
    size, *moments = cards.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if not size:
        return cards.withColumn("segment", F.lit(0))
    standardized = (
        (
            (F.col(name) - mean) / deviation
            if deviation > 10**-STABLE_DIGITS
            else F.lit(0.0)
        )
        for name, (mean, deviation) in zip(features, moments, strict=True)
    )
    placed = cards.withColumn(
        "point", F.array(*(F.round(c, STABLE_DIGITS) for c in standardized))
    )
    as_vector = {"features": array_to_vector("point")}
    points = (
        placed.groupBy("point")
        .count()
        .repartition(math.ceil(size / _POINTS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
    )
    model = _fit_kmeans(points.withColumns(as_vector), segments)
    return model.transform(placed.withColumns(as_vector)).select(
        *cards.columns, "segment"
    )


def _fit_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Start again, from other centres and with more patience, until the segments are good."""
    # The block solver fails on fewer distinct points than segments.
    k_means = KMeans(
        k=segments, solver="row", weightCol="count", predictionCol="segment"
    )
    for start in range(_MAX_STARTS):
        k_means.setMaxIter(_MAX_ITERATIONS * 2**start).setTol(
            _CENTRE_TOLERANCE / 2**start
        )
        model = k_means.setSeed(start).setInitSteps(2 + start).fit(points)
        sizes = model.summary.clusterSizes
        all_used = sum(size > 0 for size in sizes) >= min(segments, sum(sizes))
        if all_used and _compute_converged_fraction(model, points) >= MIN_SETTLED_SHARE:
            return model
    raise SegmentationError(f"{_MAX_STARTS} starts gave no {segments} settled segments")


def _compute_converged_fraction(model: KMeansModel, points: DataFrame) -> float:
    """The share of cards that are no nearer to another segment's mean than to their own."""
    assigned = model.transform(points)
    cards = F.col("count")
    axes = [F.col("point")[axis] for axis in range(len(model.clusterCenters()[0]))]
    means = assigned.groupBy("segment").agg(
        *(F.sum(axis * cards) / F.sum(cards) for axis in axes)
    )
    distances = {
        segment: sum(
            (axis - centre) ** 2 for axis, centre in zip(axes, mean, strict=True)
        )
        for segment, *mean in means.collect()
    }
    own = F.coalesce(*(F.when(F.col("segment") == s, distances[s]) for s in distances))
    is_settled = own <= F.array_min(F.array(*distances.values()))
    return assigned.agg(F.sum(cards * is_settled.cast("long")) / F.sum(cards)).first()[
        0
    ]
