"""Tests for the ML jobs, using held-out labels and synthetic cases."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from debitwatch.learning import segments as clustering
from debitwatch.plans import models, models_sql
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import MODEL_QUALITY
from tests.compare import assert_matches_sql, collect_rows, run_sql, settings
from tests.hostile import generate_adversarial_tables
from tests.tables import (
    account,
    card,
    day,
    debit,
    deliver,
    make_single_client_tables,
    terminal,
)

FEATURES = ["log_count", "log_amt", "withdraw_share", "reject_share"]
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


def test_holdout_auc_meets_threshold_and_is_reported(spark, large_sample_dir):
    warehouse = Warehouse(spark)
    scores = models.learned_fraud_scores(
        spark, large_sample_dir, warehouse.folder
    ).toPandas()
    labelled = scores.merge(
        run_sql(large_sample_dir, models_sql.FINAL_VERDICTS).to_pandas()
    )
    num_positives = labelled.is_fraud.sum()
    num_negatives = (~labelled.is_fraud).sum()
    roc_auc = (
        labelled.score.rank()[labelled.is_fraud].mean() - (num_positives + 1) / 2
    ) / num_negatives

    assert min(num_positives, num_negatives) >= 100
    assert roc_auc >= 0.85
    metrics = warehouse.read(MODEL_QUALITY).first()
    assert metrics == (num_positives, num_negatives, pytest.approx(roc_auc, abs=1e-3))


def test_scores_are_independent_of_holdout_labels_row_order_and_partitioning(
    spark, sample_dir, tmp_path
):
    def read_rows(table):
        return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()

    scores = collect_rows(models.learned_fraud_scores(spark, sample_dir))
    holdout_ids = {trans_id for trans_id, _, _ in scores}
    reviews = [
        (
            row | {"is_fraud": not row["is_fraud"]}
            if row["trans_id"] in holdout_ids
            else row
        )
        for row in read_rows("fraud_reviews")
    ]
    transactions = read_rows("card_transactions")[::-1]
    deliver(
        tmp_path,
        transactions=transactions[::2],
        terminals=read_rows("terminal_snapshots"),
    )
    modified_dir = deliver(tmp_path, transactions=transactions[1::2], reviews=reviews)
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert collect_rows(models.learned_fraud_scores(spark, modified_dir)) == scores


@pytest.mark.parametrize("with_verdicts", [True, False])
def test_every_holdout_id_is_scored_despite_missing_data(
    spark, tmp_path, with_verdicts
):
    data_dir = deliver(
        tmp_path,
        **generate_adversarial_tables(9) | ({} if with_verdicts else {"reviews": []}),
    )
    scores = models.learned_fraud_scores(spark, data_dir)
    assert_matches_sql(scores.drop("score"), data_dir, models_sql.HELD_OUT_IDS)
    assert scores.toPandas().score.between(0, 1).all()


def test_segments_are_non_empty_compact_and_deterministic(spark, sample_dir):
    segments = models.card_behaviour_segments(spark, sample_dir)
    assert_matches_sql(segments.drop("segment"), sample_dir, models_sql.CARD_FEATURES)

    cards = segments.toPandas()
    scaled_features = (cards[FEATURES] - cards[FEATURES].mean()) / cards[FEATURES].std(
        ddof=0
    )
    centroids = scaled_features.groupby(cards.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        rerun_rows = collect_rows(
            models.card_behaviour_segments(spark, sample_dir), "card_num", "segment"
        )
    assert rerun_rows == collect_rows(segments, "card_num", "segment")


@pytest.mark.parametrize("cards", [0, 1, 3])
def test_segmentation_handles_fewer_cards_than_segments(spark, tmp_path, cards):
    debits = [debit(amt=10 + i, card_num=str(i)) for i in range(cards)]
    segments = models.card_behaviour_segments(
        spark, deliver(tmp_path, transactions=debits)
    )
    assert sorted(row.segment for row in segments.collect()) == list(range(cards))


def test_large_night_debit_is_flagged_unless_typical_or_caught_by_rule(spark, tmp_path):
    rng = random.Random(1)

    def make_history(card_num, hour, min_amount):
        return [
            debit(
                1,
                f"{hour}:{minute:02}:00",
                rng.randint(min_amount, 2 * min_amount),
                card_num=card_num,
            )
            for minute in range(60)
        ]

    def make_large_night_debit(card_num, **overrides):
        return debit(
            2, "03:00:00", 90_000, card_num=card_num, trans_id=card_num, **overrides
        )

    low_spend_cards = ("modest", "travels", "expired", "late")
    tables = make_single_client_tables(
        accounts=[account(), account(1, "A2", valid_to=day(2))],
        cards=[card(1, "modest"), card(1, "travels"), card(1, "expired", account="A2")],
        terminals=[terminal(), terminal(1, "T2", "Бор")],
        transactions=[
            *(
                row
                for card_num in low_spend_cards
                for row in make_history(card_num, "14", 100)
            ),
            *make_history("lavish", "03", 60_000),
            *map(make_large_night_debit, ("modest", "lavish", "expired")),
            make_large_night_debit("travels", terminal="T2"),
            make_large_night_debit("late", batch_date=day(3)),
        ],
    )
    anomalies = models.unusual_debit_discovery(
        spark, deliver(tmp_path, **tables)
    ).collect()
    flagged = sorted((row.trans_id, row.main_reason) for row in anomalies)
    assert flagged == [("late", "amount"), ("modest", "amount")]


def test_unsupervised_anomalies_are_mostly_fraud(spark, large_sample_dir):
    anomalies = (
        models.unusual_debit_discovery(spark, large_sample_dir)
        .select("trans_id")
        .toPandas()
    )
    labels = run_sql(large_sample_dir, models_sql.FINAL_VERDICTS).to_pandas()
    labelled = anomalies.merge(labels)
    assert len(labelled) >= 20
    assert labelled.is_fraud.mean() > 0.5 > 3 * labels.is_fraud.mean()


def test_holdout_days_do_not_leak_into_training(spark, tmp_path):
    reviews = [
        {"review_id": n, "trans_id": f"{n:03}", "is_fraud": n % 3 == 0}
        for n in range(400)
    ]
    tables = generate_adversarial_tables(9) | {"reviews": reviews}
    holdout_start = sorted({row["batch_date"] for row in tables["transactions"]})[-2]
    modified_rows = [
        (
            row | {"amt": 77, "terminal": "T0"}
            if row["batch_date"] >= holdout_start
            else row
        )
        for row in tables["transactions"]
    ]

    def fit_coefficients(name, input_tables):
        models.learned_fraud_scores(
            spark, deliver(tmp_path / name, **input_tables), f"{tmp_path}/{name}"
        )
        return (
            PipelineModel.load(f"{tmp_path}/{name}/models/fraud_scores")
            .stages[-1]
            .coefficients
        )

    expected = pytest.approx(list(fit_coefficients("plain", tables)))
    assert (
        list(fit_coefficients("changed", tables | {"transactions": modified_rows}))
        == expected
    )


def test_segmentation_raises_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "MIN_SETTLED_SHARE", 1.01)
    monkeypatch.setattr(clustering, "_MAX_STARTS", 2)
    with pytest.raises(clustering.SegmentationError):
        models.card_behaviour_segments(spark, deliver(tmp_path, transactions=[debit()]))
