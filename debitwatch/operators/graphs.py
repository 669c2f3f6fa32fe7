"""Graph algorithms over members linked by shared values, such as clients with the same phone.

The input is always ``memberships``, a bipartite edge list of distinct (``member``, ``link``) rows.
Traversal uses only joins and partial aggregates through the links, so a link shared by millions
neither expands into member pairs nor overloads a task. Materialized tables truncate the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.operators.joins import skew_join, sort_merge_join, union_all
from debitwatch.storage import IterationCheckpoint, materialize, materialize_with_count

_ITERATIONS_PER_PLAN = 5


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``member`` to ``group``, its component's minimum member, which is itself omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A chain of n members takes about log n iterations.
    """
    min_members = memberships.groupBy("link").agg(F.min("member").alias("low"))
    initial_edges = sort_merge_join(memberships, min_members, "link").select(
        F.col("member").alias("high"), "low"
    )
    checkpoint = IterationCheckpoint("edges")
    edges = checkpoint.store(
        initial_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges.toDF("member", "group")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = sort_merge_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = sort_merge_join(edges, min_neighbours, "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member``, ``hops`` and the nearest ``source`` for each member that can reach one.

    ``sources`` must hold distinct members. Ties go to the smallest source. The breadth-first search
    has no depth limit; it checks only the last two levels for visited members, since a link can
    only connect members in the same or adjacent levels.
    """
    shared_links = memberships.groupBy("link").count().where(F.col("count") > 1)
    edges = materialize(
        skew_join(memberships, shared_links, "link", "left_semi"), "bridges"
    )
    seeds = sources.select(
        "member", F.lit(0).alias("hops"), F.col("member").alias("source")
    )
    levels = [materialize(seeds, "level")]
    min_source = F.min("source").alias("source")
    for hops in count(1):
        frontier_links = (
            edges.join(levels[-1], "member").groupBy("link").agg(min_source)
        )
        unvisited = edges.join(union_all(levels[-2:]), "member", "left_anti")
        candidates = skew_join(unvisited, frontier_links, "link")
        next_frontier = candidates.groupBy("member").agg(
            F.lit(hops).alias("hops"), min_source
        )
        level, level_size = materialize_with_count(next_frontier, "level")
        if not level_size:
            return union_all(levels)
        levels.append(level)


def propagate_scores(
    memberships: DataFrame, restart_weight: float, iterations: int
) -> DataFrame:
    """Propagate scores between members and links, returning ``link``, ``members`` and ``score``.

    Memberships must include the member's ``base`` score. In each iteration a link takes the mean
    of its members, and a member blends its base, weighted by ``restart_weight``, with the mean of
    its links. Several iterations share one plan, which shuffles the memberships only once per key.
    """
    edges = materialize(memberships, "memberships")
    scored_edges = edges.withColumn("score", F.col("base"))
    for iteration in range(1, iterations):
        link_scores = scored_edges.groupBy("link").agg(F.avg("score").alias("score"))
        blended = restart_weight * F.max("base") + (1 - restart_weight) * F.avg("score")
        member_scores = (
            skew_join(edges, link_scores, "link")
            .groupBy("member")
            .agg(blended.alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            member_scores = materialize(member_scores, "scores")
        scored_edges = skew_join(edges.drop("base"), member_scores, "member")
    return scored_edges.groupBy("link").agg(
        F.count("*").alias("members"), F.avg("score").alias("score")
    )
