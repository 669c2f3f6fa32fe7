"""Tests for the generic operators, compared with plain Python implementations on random data."""

import random
import statistics
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.times import SECONDS_PER_DAY, bucket_start
from debitwatch.operators import joins
from debitwatch.operators.card_history import SkewedCards
from debitwatch.operators.graphs import find_connected_components, find_nearest_sources
from debitwatch.operators.medians import compute_lower_medians, with_lower_median
from debitwatch.operators.numbering import with_row_numbers
from tests.compare import collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_in_order_across_partitions(spark):
    values = random.Random(1).sample(range(5000), 1000)
    df = spark.createDataFrame([(value,) for value in [None, *values]], "value int")
    with settings(spark, NO_COALESCE_CONF):
        numbered = collect_rows(with_row_numbers(df, [F.asc_nulls_last("value")]))
    assert numbered == Counter(enumerate([*sorted(values), None], 1))


def test_both_median_operators_return_lower_median(spark):
    rng = random.Random(2)
    groups = {
        "one": [0],
        "even": [1, 2, 3, 4],
        "ties": [5] * 40 + [7] * 40,
        "wide": [rng.randrange(10 ** rng.randint(1, 18)) for _ in range(501)],
        "beyond doubles": [10**18 - n for n in range(1, 30)],
    }
    amounts = {
        key: [Decimal(cents) / 100 for cents in values]
        for key, values in groups.items()
    }
    pairs = [(key, amount) for key, values in amounts.items() for amount in values]
    df = spark.createDataFrame(pairs, "key string, amt decimal(18, 2)")
    expected = Counter(
        (key, statistics.median_low(values)) for key, values in amounts.items()
    )
    sort_based_df = (
        with_lower_median(df, ["key"], F.col("amt"), "median").drop("amt").distinct()
    )
    bucket_based_df = compute_lower_medians(
        df.groupBy("key", "amt").count(), ["key"], F.col("amt"), "median"
    )
    assert collect_rows(bucket_based_df, "key", "median") == expected
    assert collect_rows(sort_based_df) == expected


@pytest.mark.parametrize("days", [0.1, 7, 700])
def test_only_skewed_cards_are_split_into_small_buckets(spark, days):
    row_id, num_hot_rows = F.col("id"), 90_000
    unskewed_key = F.floor(row_id / 10).cast("string")
    df = spark.range(3 * num_hot_rows).select(
        "id",
        F.when(row_id < num_hot_rows, "hot")
        .when(row_id >= 2 * num_hot_rows, unskewed_key)
        .alias("card_key"),
        bucket_start(F.floor(row_id * days * SECONDS_PER_DAY / num_hot_rows), 1).alias(
            "trans_date"
        ),
    )
    skewed_cards = SkewedCards.find(df)
    bucketed_df = skewed_cards.cut(df, DataFrame.distinct).where("card_key = 'hot'")
    sizes = [
        bucket["count"] for bucket in bucketed_df.groupBy("piece").count().collect()
    ]
    assert collect_rows(skewed_cards.keys) == Counter([("hot",)])
    assert sum(sizes) == num_hot_rows
    assert max(sizes) < num_hot_rows / 100
    assert len(sizes) < num_hot_rows / 4


def test_buckets_adapt_to_transaction_rate_of_each_skewed_card(spark):
    steady = F.col("id") * 600
    burst = F.floor(F.col("id") / 12)
    histories = [
        ("steady", steady),
        ("burst", burst),
        ("both", steady + 3600),
        ("both", burst),
    ]
    df = joins.union_all(
        spark.range(40_000).withColumns(
            {"card_key": F.lit(card_key), "trans_date": bucket_start(seconds, 1)}
        )
        for card_key, seconds in histories
    )
    bucket_sizes = (
        SkewedCards.find(df)
        .cut(df, DataFrame.distinct)
        .groupBy("card_key", "piece")
        .count()
    )
    card_stats = (
        bucket_sizes.groupBy("card_key")
        .agg(F.sum("count"), F.max("count"), F.count("*"))
        .collect()
    )
    assert sorted(num_rows for _, num_rows, _, _ in card_stats) == [
        40_000,
        40_000,
        80_000,
    ]
    assert all(
        max(max_size, num_buckets) < 1.2 * num_rows**0.5
        for _, num_rows, max_size, num_buckets in card_stats
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    keys = df.where(F.col("key").endswith("7"))
    for max_words, max_false_positives in ((joins.MAX_FILTER_WORDS, 540), (10, 54_000)):
        monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
        filtered_df = joins.build_bloom_filter(keys, "key", 6_000)(df)
        counts = collect_rows(
            filtered_df.select(F.col("key").endswith("7").alias("is_key"))
        )
        assert counts[True,] == 6_000 and counts[False,] <= max_false_positives


def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_rows(joins.prefilter_by_keys(df, keys, "key")) == Counter(
        [("a",), ("a",), (None,)]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 10)
    assert joins.prefilter_by_keys(df, keys, "key") is df


@pytest.fixture(scope="module")
def network():
    """Return memberships and sources for a graph with a long shuffled chain, a hub and small random groups."""
    rng = random.Random(3)
    members = [f"m{number:03}" for number in rng.sample(range(400), 400)]
    chain_edges = {
        (members[i], f"chain{i + offset}") for i in range(24) for offset in (0, 1)
    }
    hub_edges = {(member, "hub") for member in members[23:150]}
    random_edges = {
        (rng.choice(members[150:]), f"link{rng.randrange(200)}") for _ in range(280)
    }
    return sorted(chain_edges | hub_edges | random_edges), [
        members[0],
        *rng.sample(members[150:], 12),
    ]


def compute_hop_distances(start, memberships):
    neighbours = defaultdict(set)
    for member, link in memberships:
        neighbours[member].add(link)
        neighbours[link].add(member)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return {
        node: distance // 2 for node, distance in distances.items() if distance % 2 == 0
    }


def test_connected_components(spark, network):
    memberships, _ = network
    component_ids = {
        member: min(compute_hop_distances(member, memberships))
        for member, _ in memberships
    }
    components = find_connected_components(
        spark.createDataFrame(memberships, "member string, link string")
    )
    assert collect_rows(components) == Counter(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_nearest_sources(spark, network):
    memberships, sources = network
    candidates = defaultdict(list)
    for source in sources:
        for member, hops in compute_hop_distances(source, memberships).items():
            candidates[member].append((hops, source))
    nearest = find_nearest_sources(
        spark.createDataFrame(memberships, "member string, link string"),
        spark.createDataFrame([(source,) for source in sources], "member string"),
    )
    assert collect_rows(nearest) == Counter(
        (member, *min(reachable)) for member, reachable in candidates.items()
    )
