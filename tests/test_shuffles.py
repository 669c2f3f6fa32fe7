"""Tests for how often jobs shuffle and sort the transactions."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from debitwatch.fraud import mart, report, status
from debitwatch.learning import habits, surprise
from debitwatch.operators import joins, partitioning
from debitwatch.operators.card_history import SkewedCards
from debitwatch.plans.catalog import JOBS
from debitwatch.plans.common import load_bank
from debitwatch.schemas import ALL_FEEDS, TERMINALS, TRANSACTIONS
from debitwatch.storage import materialize
from debitwatch.streaming import alerts
from tests.compare import collect_rows, settings
from tests.tables import (
    CARD_NUM,
    PASSPORT_NUM,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
    terminal,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    debits = [
        debit(batch, f"12:00:{second:02}") for batch in (1, 2) for second in range(60)
    ]
    tables = make_single_client_tables(
        transactions=debits, terminals=[terminal()], blacklist=[make_blacklist_entry()]
    )
    return deliver(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="module")
def bank(spark, data_dir):
    return load_bank(spark, data_dir, ALL_FEEDS)


@pytest.fixture
def steps_of_transactions(capsys):
    """Return a function that lists a plan's operators from the root to its first transactions scan."""

    def get_operators(df):
        df.explain()
        path = []
        for line in capsys.readouterr().out.splitlines():
            node = line.lstrip(" :+-")
            depth = len(line) - len(node)
            path = [
                *(ancestor for ancestor in path if ancestor[0] < depth),
                (depth, node.split(" ")[0]),
            ]
            if node.startswith("FileScan") and "oper_type" in node:
                return [name for _, name in path]
        pytest.fail("the plan reads no transactions")

    return get_operators


def test_card_history_partition_count_scales_with_row_count(bank, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    debits = mart.filter_debits(bank[TRANSACTIONS])
    assert (
        SkewedCards.find(debits).cut(debits, DataFrame.distinct).rdd.getNumPartitions()
        == 12
    )


def test_cities_are_added_without_a_shuffle(bank, steps_of_transactions):
    enriched_df = mart.with_cities(bank[TRANSACTIONS], bank[TERMINALS])
    assert "Exchange" not in steps_of_transactions(enriched_df)


@pytest.mark.parametrize(
    "size, join",
    [(5, "BroadcastHashJoin"), (50, "ShuffledHashJoin"), (500, "SortMergeJoin")],
)
def test_join_strategy_depends_on_lookup_size(spark, monkeypatch, capsys, size, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOOKUP_BYTES", 1000)
    monkeypatch.setattr(joins, "MAX_TASK_LOOKUP_BYTES", 1000)
    lookup_df = joins.hint_lookup_join(
        spark.range(size).withColumn("name", F.lit("name"))
    )
    joins.skew_join(spark.range(1000), lookup_df, "id").explain()
    assert join in capsys.readouterr().out


def test_unskewed_cards_use_one_window_operator(spark, data_dir, steps_of_transactions):
    assert (
        steps_of_transactions(JOBS["behaviour_events"](spark, data_dir)).count("Window")
        == 1
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("behaviour_events", 1),
        ("rapid_behaviour_events", 1),
        ("amount_probing_debits", 1),
        ("different_city_debits", 1),
        ("client_timeline", 2),
    ],
)
def test_transactions_are_shuffled_only_for_sorting(
    spark, data_dir, steps_of_transactions, monkeypatch, name, shuffles
):
    monkeypatch.setattr("debitwatch.operators.numbering.materialize", lambda df, _: df)
    assert (
        steps_of_transactions(JOBS[name](spark, data_dir)).count("Exchange") == shuffles
    )


def test_anomaly_detection_does_not_sort_debits(
    bank, steps_of_transactions, monkeypatch
):
    enriched_df = mart.with_current_city(
        mart.filter_debits(bank[TRANSACTIONS]), bank[TERMINALS]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOOKUP_BYTES", 0)
    operators = steps_of_transactions(surprise.find_anomalous_debits(enriched_df, 8.0))
    assert operators.count("Exchange") == 1 and "Sort" not in operators


def test_self_profiles_match_history_profiles_with_null_keys(bank):
    second = F.second("trans_date")
    debits = bank[TRANSACTIONS].withColumns(
        {
            "card_key": F.when(second % 2 > 0, "card"),
            "terminal_city": F.when(second % 3 > 0, "Азов"),
        }
    )
    profiles = habits.card_profile(), habits.card_city_profile()
    actual = habits.with_self_profiles(debits, *profiles)
    expected = habits.with_profiles(debits, debits, *profiles)
    row_json = F.to_json(F.struct(*expected.columns))
    assert collect_rows(actual.select(row_json)) == collect_rows(
        expected.select(row_json)
    )


def test_status_rules_do_not_shuffle_all_debits(bank, steps_of_transactions):
    assert "Exchange" not in steps_of_transactions(
        status.find_suspicious_operations(bank)
    )


def test_visit_profiles_aggregate_only_requested_keys(bank, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(habits, "materialize", materialize_spy)
    debits = mart.filter_debits(bank[TRANSACTIONS])
    history_df = debits.withColumn("terminal", F.second("trans_date") % 30)
    target_df = history_df.where(F.second("trans_date") == 0)
    enriched_df = habits.with_profiles(
        target_df, history_df, habits.card_terminal_day_profile()
    )
    assert [row.visit_debits for row in enriched_df.collect()] == [2, 2]
    assert materialized_dfs[0].count() < 10


def test_all_rules_report_uses_one_window_for_unskewed_cards(bank, capsys):
    report.all_rules_report(bank).explain()
    assert capsys.readouterr().out.count("- Window ") == 1


def test_mart_does_not_sort_transactions(bank, steps_of_transactions, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOOKUP_BYTES", 0)
    assert "Sort" not in steps_of_transactions(mart.build_mart(bank))


def test_city_transitions_sort_transactions_once(
    spark, data_dir, steps_of_transactions, monkeypatch
):
    monkeypatch.setattr("debitwatch.plans.activity.materialize", lambda df, _: df)
    operators = steps_of_transactions(JOBS["city_transitions"](spark, data_dir))
    window_subplan = operators[operators.index("Window") :]
    assert window_subplan.count("Sort") == window_subplan.count("Exchange") == 1


def test_late_debits_are_dropped_without_a_shuffle(bank, steps_of_transactions):
    debits = mart.filter_debits(bank[TRANSACTIONS])
    on_time_df = alerts._drop_late_debits(
        debits, debits.select("card_key", "trans_date").limit(1)
    )
    assert "Exchange" not in steps_of_transactions(on_time_df)


def test_partitioned_write_uses_concurrent_writers_and_restores_conf(
    spark, data_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert JOBS["load_fact_transactions"](spark, data_dir).count() == 120
    assert max(writer_limits) > 2 and spark.conf.get(conf_key, None) is None


def test_cardholders_join_latest_events_without_pre_aggregation(spark, bank, capsys):
    events = spark.range(1).select(
        F.lit(CARD_NUM).alias("card_key"),
        F.lit("3").alias("event_type"),
        F.lit(1).alias("event_dt"),
    )
    report_df = report.build_behaviour_report(
        materialize(events, "events"), bank.with_distinct_holders()
    )
    report_df.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 3
    assert list(collect_rows(report_df, "passport", "event_type").elements()) == [
        (PASSPORT_NUM, "3")
    ]


def test_evidence_materializes_only_required_owner_columns(
    spark, data_dir, monkeypatch
):
    materialized_columns = {}

    def materialize_spy(df, purpose):
        materialized_columns[purpose] = df.columns
        return materialize(df, purpose)

    monkeypatch.setattr("debitwatch.fraud.behaviour.materialize", materialize_spy)
    JOBS["rapid_behaviour_events"](spark, data_dir)
    assert materialized_columns["owners"] == ["card_key", "card_num", "passport_num"]


def test_card_history_hash_is_computed_after_shuffle(bank, capsys):
    debits = mart.filter_debits(bank[TRANSACTIONS])
    SkewedCards.find(debits).cut(debits, DataFrame.distinct).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("- Exchange ")
    assert "piece_hash" in after_shuffle and "piece_hash" not in before_shuffle


def test_non_broadcast_terminal_join_adds_no_hash_column(bank, capsys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOOKUP_BYTES", 0)
    mart.with_cities(bank[TRANSACTIONS], bank[TERMINALS]).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "xxhash64" not in plan


def test_city_transitions_do_not_sort_terminal_snapshots_again(
    spark, data_dir, capsys, monkeypatch
):
    monkeypatch.setattr("debitwatch.plans.activity.materialize", lambda df, _: df)
    JOBS["city_transitions"](spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "terminal_city" in plan and "terminal_id" not in plan
