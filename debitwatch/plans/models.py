"""Machine learning jobs: supervised fraud scoring, card segmentation and anomaly detection."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import classify_behaviour
from debitwatch.fraud.mart import BankTables, with_card_key, with_current_city
from debitwatch.fraud.status import find_suspicious_operations
from debitwatch.fraud.verdicts import get_latest_verdicts
from debitwatch.functions.identity import card_trimmed
from debitwatch.functions.operations import WITHDRAW, is_debit, is_rejected
from debitwatch.functions.times import day_literal
from debitwatch.learning import scoring
from debitwatch.learning.segments import with_segments
from debitwatch.learning.surprise import find_anomalous_debits
from debitwatch.operators.joins import (
    hint_lookup_join,
    build_bloom_filter,
    prefilter_by_keys,
    union_all,
)
from debitwatch.operators.snapshots import collect_batch_dates
from debitwatch.plans.common import card_number, read_delivered_debits, load_bank
from debitwatch.schemas import ALL_FEEDS, TERMINALS, TRANSACTIONS
from debitwatch.session import run_concurrently
from debitwatch.sources.deliveries import read_feed, read_reviews
from debitwatch.storage import materialize
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import MODEL_QUALITY

logger = logging.getLogger(__name__)

_UNUSUAL_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_key",
    "amt",
    "usual_amt",
    "terminal",
    "terminal_city",
    "surprise",
    "amount_surprise",
    "city_surprise",
    "time_surprise",
    "main_reason",
)


def learned_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    held_out_days: int = 2,
) -> DataFrame:
    """Score debits from the latest days with a model trained on verdicts for all earlier days.

    Each transaction id is assigned to its earliest batch and takes its features from its first
    row. Training uses no rows from the held-out days. The model is saved to the warehouse and
    reloaded for scoring. Held-out verdicts are used only to compute evaluation metrics, which
    are stored alongside the model.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = read_feed(spark, data_dir, TRANSACTIONS)
    held_out_dates = collect_batch_dates(transactions)[-held_out_days:]
    cutoff = day_literal(min(held_out_dates, default=None))
    debits = with_card_key(
        transactions.where(is_debit() & F.col("trans_id").isNotNull())
    )
    terminals = read_feed(spark, data_dir, TERMINALS)

    value_cols = [
        name for name in debits.columns if name not in ("trans_id", "batch_date")
    ]
    first_row = F.min(F.struct(F.col("batch_date").alias("first_batch"), *value_cols))
    is_held_out = F.col("first_batch") >= cutoff
    verdicts = materialize(
        get_latest_verdicts(read_reviews(spark, data_dir)), "verdicts"
    )
    candidate_ids = union_all(
        [debits.where(F.col("batch_date") >= cutoff), verdicts]
    ).select("trans_id")
    filter_candidates = build_bloom_filter(
        candidate_ids, "trans_id", candidate_ids.count()
    )
    examples = materialize(
        filter_candidates(debits)
        .groupBy("trans_id")
        .agg(first_row.alias("first"))
        .select("trans_id", "first.*")
        .join(hint_lookup_join(verdicts), "trans_id", "left")
        .where(is_held_out | F.col("is_fraud").isNotNull()),
        "examples",
    )

    def build_features(example_filter: Column, history_filter: Column) -> DataFrame:
        split_examples, history = (
            with_current_city(df, terminals.where(history_filter))
            for df in (examples.where(example_filter), debits.where(history_filter))
        )
        features = scoring.extract_debit_features(
            split_examples, history, "trans_id", "first_batch", "is_fraud"
        )
        return materialize(features, "features")

    splits = [(~is_held_out, F.col("batch_date") < cutoff), (is_held_out, F.lit(True))]
    training, held_out = run_concurrently(
        spark, (partial(build_features, *split) for split in splits)
    )
    model_dir = f"{warehouse.folder}/models/fraud_scores"
    scoring.train(training).write().overwrite().save(model_dir)
    scored = scoring.score(PipelineModel.load(model_dir), held_out)
    metrics = warehouse.replace(MODEL_QUALITY, scoring.quality(scored))
    logger.info("quality on the held-out days: %s", metrics.first().asDict())
    return scored.select("trans_id", "first_batch", "score")


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster cards by debit count, typical amount, cash withdrawal share and rejection rate."""
    debit_count = F.count("*")
    features = {
        "log_count": F.log(debit_count),
        "log_amt": F.avg(F.log("amt")),
        "withdraw_share": F.count_if(F.col("oper_type") == WITHDRAW) / debit_count,
        "reject_share": F.count_if(is_rejected()) / debit_count,
    }
    card_features = (
        read_delivered_debits(spark, data_dir)
        .where(F.col("amt") > 0)
        .groupBy(card_number())
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
    return with_segments(
        materialize(card_features, "card-features"), list(features), segments
    )


def unusual_debit_discovery(
    spark: SparkSession, data_dir: str, min_surprise: float = 8.0
) -> DataFrame:
    """Find debits that are anomalous for their card but not flagged by any rule.

    Considers all delivered debits, including late arrivals that the watermark excludes from the
    rules. ``surprise`` is an anomaly score in nats: at 8, a debit is about 3,000 times less likely
    than the card's most typical one. The component scores show what was unusual.
    """
    bank = load_bank(spark, data_dir, ALL_FEEDS)
    join_keys = ["card_key", "trans_date", "amt"]
    debits = read_delivered_debits(spark, data_dir).dropna(subset=join_keys)
    debits_with_city = with_current_city(debits, read_feed(spark, data_dir, TERMINALS))
    anomalies = (
        find_anomalous_debits(debits_with_city, min_surprise)
        .select(*_UNUSUAL_COLUMNS)
        .distinct()
    )
    anomalies = materialize(anomalies, "unusual-debits")
    flagged = (
        _get_rule_flagged_debits(bank, cards=anomalies).select(*join_keys).distinct()
    )
    unflagged = anomalies.join(flagged, join_keys, "left_anti").select(
        *_UNUSUAL_COLUMNS
    )
    return unflagged.withColumnRenamed("card_key", "card_num")


def _get_rule_flagged_debits(bank: BankTables, cards: DataFrame) -> DataFrame:
    """Run the rules on transactions prefiltered by ``cards``, as each rule is scoped to a card."""
    transactions = bank[TRANSACTIONS].withColumn("card_key", card_trimmed())
    filtered_bank = BankTables(
        {
            **bank.tables,
            TRANSACTIONS: prefilter_by_keys(transactions, cards, "card_key"),
        },
        bank.mark,
    )
    return union_all(
        [find_suspicious_operations(filtered_bank), classify_behaviour(filtered_bank)]
    )
