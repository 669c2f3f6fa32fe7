"""Graph analysis of clients linked by passports and phones, and of cards linked to terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.fraud.status import with_blacklist_dates
from debitwatch.fraud.verdicts import filter_confirmed_frauds
from debitwatch.operators.graphs import (
    find_connected_components,
    find_nearest_sources,
    propagate_scores,
)
from debitwatch.operators.joins import skew_join
from debitwatch.plans.common import read_delivered_debits
from debitwatch.schemas import BLACKLIST, CLIENTS
from debitwatch.sources.deliveries import read_feed, read_reviews
from debitwatch.storage import materialize

_LINKING_COLUMNS = ("passport_num", "phone")


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by any passport or phone they have ever shared."""
    identifiers = _read_client_identifiers(spark, data_dir)
    clients = (
        identifiers.groupBy("member")
        .agg(F.max("is_listed").alias("is_listed"))
        .join(
            find_connected_components(_build_identifier_edges(identifiers)),
            "member",
            "left",
        )
        .withColumn("group_id", F.coalesce("group", "member"))
    )
    group_stats = clients.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_if("is_listed").alias("listed_clients"),
    )
    return skew_join(clients, group_stats, "group_id").select(
        F.col("member").alias("client_id"), *group_stats.columns
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passport or phone hops from each client to the nearest blacklisted client."""
    identifiers = _read_client_identifiers(spark, data_dir)
    blacklisted_clients = identifiers.where("is_listed").select("member").distinct()
    distances = find_nearest_sources(
        _build_identifier_edges(identifiers), blacklisted_clients
    )
    return distances.toDF("client_id", "hops", "nearest_listed")


def _read_client_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each client's past and current passports and phones, flagging blacklisted passports."""
    identifiers = (
        read_feed(spark, data_dir, CLIENTS)
        .select(F.col("client_id").alias("member"), *_LINKING_COLUMNS)
        .where(F.col("member").isNotNull())
        .distinct()
    )
    enriched = with_blacklist_dates(identifiers, read_feed(spark, data_dir, BLACKLIST))
    is_listed = F.col("listed_on").isNotNull().alias("is_listed")
    return materialize(enriched.select(*identifiers.columns, is_listed), "identities")


def _build_identifier_edges(identifiers: DataFrame) -> DataFrame:
    return (
        identifiers.unpivot("member", list(_LINKING_COLUMNS), "kind", "value")
        .where(F.col("value") != "")
        .select("member", F.concat_ws(":", "kind", "value").alias("link"))
        .distinct()
    )


def terminal_risk_propagation(
    spark: SparkSession, data_dir: str, restart: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud through the card-terminal graph."""
    debits = read_delivered_debits(spark, data_dir).where(F.col("terminal").isNotNull())
    frauds = filter_confirmed_frauds(debits, read_reviews(spark, data_dir))
    seed_scores = frauds.select("card_key", F.lit(1.0).alias("base")).distinct()
    edges = debits.select("card_key", "terminal").distinct()
    graph = skew_join(edges, seed_scores, "card_key", "left").toDF(
        "member", "link", "base"
    )
    risk_scores = propagate_scores(graph.fillna(0.0), restart, iterations)
    return risk_scores.toDF("terminal", "card_count", "risk")
