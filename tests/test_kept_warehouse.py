"""Tests for a persistent warehouse: multiple jobs, late feeds, replays, migration and compaction."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from debitwatch.plans import facts, loads, reports, upkeep
from debitwatch.plans.facts_sql import LOAD_FACT_TRANSACTIONS
from debitwatch.plans.reports_sql import FRAUD_REPORT, FRAUD_REPORT_SCD1
from debitwatch.plans.upkeep_sql import COMPACT_CLOSED_MONTHS
from debitwatch.schemas import ALL_FEEDS, BLACKLIST, CLIENTS, TERMINALS, TRANSACTIONS
from debitwatch.sources.deliveries import read_deliveries
from debitwatch.warehouse import compaction, tables
from debitwatch.warehouse.loader import INSERT_ONLY, SCD1, UPSERT, Loader
from debitwatch.warehouse.pending import IncompleteReplayError, OutOfOrderError
from tests.compare import assert_matches_sql, collect_rows
from tests.hostile import generate_adversarial_tables
from tests.tables import (
    PASSPORT_NUM,
    account,
    make_timestamp,
    client,
    day,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
    terminal,
)

TRANSACTIONS_FACT = tables.FACTS[TRANSACTIONS]
SEQUENTIAL_JOBS = [
    facts.load_fact_transactions,
    loads.initial_warehouse_load,
    reports.fraud_report_scd1,
    facts.load_passport_blacklist,
    reports.refresh_report_changes,
]


@pytest.mark.parametrize(
    "jobs", [SEQUENTIAL_JOBS, SEQUENTIAL_JOBS[::-1]], ids=["forwards", "backwards"]
)
def test_jobs_share_warehouse_in_any_order(bench, jobs):
    input_tables = generate_adversarial_tables(seed=4)
    bench.deliver(
        **input_tables | {"transactions": [*input_tables["transactions"], debit(8)]}
    )
    loaded_dates = set()
    for job in jobs:
        bench.run(job)
        assert loaded_dates <= (
            loaded_dates := set(bench.warehouse.delivered_dates(TRANSACTIONS_FACT))
        )
    assert_matches_sql(
        bench.warehouse.read(TRANSACTIONS_FACT), bench.data_dir, LOAD_FACT_TRANSACTIONS
    )
    for mode, reference_sql in ((INSERT_ONLY, FRAUD_REPORT), (SCD1, FRAUD_REPORT_SCD1)):
        report_df = bench.warehouse.read(mode.report).drop("batch_date")
        assert_matches_sql(report_df, bench.data_dir, reference_sql)


@pytest.mark.parametrize("mode", [INSERT_ONLY, SCD1], ids=["insert_only", "scd1"])
def test_loads_transactions_arriving_after_same_day_snapshots(bench, mode):
    clients = [client(n, passport_valid_to=day(0)) for n in (1, 2, 3)]
    bench.load(
        ALL_FEEDS,
        mode,
        **make_single_client_tables(clients=clients, transactions=[debit(1)]),
    )
    bench.load(ALL_FEEDS, mode, transactions=[debit(2)])
    report_df = bench.warehouse.read(mode.report)
    assert collect_rows(report_df, "event_dt", "batch_date") == Counter(
        [(make_timestamp(2), day(3))]
    )


def test_report_catches_up_with_dimensions_merged_by_another_job(bench):
    clients = [client(n, passport_valid_to=day(0)) for n in (1, 2, 3)]
    deliveries = bench.deliver(
        **make_single_client_tables(clients=clients, transactions=[debit(1)])
    )
    clients_loader = Loader(bench.warehouse, [CLIENTS], SCD1)
    clients_loader.load_backlog(deliveries, clients_loader.pending(deliveries))
    bench.load(ALL_FEEDS, SCD1)
    assert bench.warehouse.read(SCD1.report).first().event_dt == make_timestamp(1)
    assert not Loader(bench.warehouse, mode=SCD1).pending(deliveries)


def test_late_transactions_invalidating_stored_blacklist_entry_require_replay(bench):
    bench.load(
        [TRANSACTIONS, BLACKLIST],
        transactions=[debit(1)],
        blacklist=[make_blacklist_entry(3)],
    )
    with pytest.raises(OutOfOrderError):
        bench.load(
            [TRANSACTIONS, BLACKLIST], transactions=[debit(3, batch_date=day(2))]
        )


def test_lagging_feed_is_staged_with_its_latest_batch(bench):
    terminals = [terminal(n, city=str(n)) for n in (1, 2)]
    bench.deliver(
        terminals=terminals, clients=[client(n, phone=str(n)) for n in (1, 2, 3)]
    )
    bench.run(loads.daily_scd1_load)
    staged_dfs = {
        feed: bench.warehouse.read(tables.STAGING[feed])
        for feed in (TERMINALS, CLIENTS)
    }
    assert collect_rows(staged_dfs[TERMINALS], "terminal_city") == Counter([("2",)])
    assert collect_rows(staged_dfs[CLIENTS], "phone") == Counter([("3",)])


def test_validates_and_exports_each_day_and_records_late_feed_violations(bench):
    transactions = [debit(n, terminal="T" * 13) for n in (1, 2, 3)]
    bench.load(ALL_FEEDS, transactions=transactions)
    bench.load(ALL_FEEDS, clients=[client(2, phone="0" * 17)])
    violations = collect_rows(
        bench.warehouse.read(tables.OVERLONG_VALUES), "column_name", "batch_date"
    )
    assert violations == Counter(
        [("phone", day(2)), *(("terminal", day(n)) for n in (1, 2, 3))]
    )
    assert len(bench.files("archive/*/*/report_*/*.csv")) == 3


def test_warns_about_late_rows_for_latest_loaded_day(bench, caplog):
    for _ in range(2):
        bench.load([TRANSACTIONS], transactions=[debit(1)])
    assert bench.warehouse.read(TRANSACTIONS_FACT).count() == 1
    assert "wait for a replay" in caplog.text


@pytest.mark.parametrize(
    "mode", [INSERT_ONLY, UPSERT, SCD1], ids=["insert_only", "upsert", "scd1"]
)
def test_replay_rebuilds_from_stored_snapshot_or_fails_without_changes(
    spark, bench, tmp_path, mode
):
    bench.load([TERMINALS], mode, terminals=[terminal(n, f"T{n}") for n in (1, 3, 4)])
    late_terminals = [terminal(2, "T2")]
    files_before = bench.files()
    partial_deliveries = read_deliveries(
        spark, deliver(tmp_path / "missed", terminals=late_terminals)
    )
    with pytest.raises(IncompleteReplayError):
        Loader(bench.warehouse, [TERMINALS], mode).replay(
            partial_deliveries, since=day(2)
        )
    assert bench.files() == files_before

    Loader(bench.warehouse, [TERMINALS], mode).replay(
        bench.deliver(terminals=late_terminals), day(2)
    )
    stored_rows = collect_rows(
        bench.warehouse.read(mode.table(TERMINALS)), "terminal_id", "create_dt"
    )
    assert stored_rows == Counter(
        (f"T{n}", make_timestamp(n, "00:00:00")) for n in (1, 2, 3, 4)
    )


def test_scd1_migration_needs_only_last_day_and_is_idempotent(spark, bench, tmp_path):
    invalid_accounts = [
        account(valid_to=None),
        account(valid_to=day(2)),
        account(1, None),
    ]
    expired_clients = [client(passport_valid_to=day(1))]
    bench.load(
        ALL_FEEDS,
        **make_single_client_tables(
            clients=expired_clients, accounts=invalid_accounts, transactions=[debit(1)]
        ),
    )
    last_day_dir = deliver(
        tmp_path / "last day",
        clients=[client(2)],
        accounts=[account(2, "A2")],
        transactions=[debit(1, batch_date=day(2)), debit(2)],
    )
    outcomes = collect_rows(
        upkeep.migrate_warehouse_to_scd1(spark, last_day_dir, bench.warehouse_dir)
    )
    assert outcomes == Counter(
        [
            (PASSPORT_NUM, "1", "cleared", make_timestamp(1), None, 2, 0),
            (PASSPORT_NUM, "2", "new", None, make_timestamp(2), 0, 1),
        ]
    )
    assert bench.warehouse.read(TRANSACTIONS_FACT).count() == 2
    Loader(bench.warehouse, mode=SCD1).create_views()
    deletion_flags_df = spark.sql(
        "SELECT account_num, is_deleted FROM scd1_dim_accounts"
    )
    assert dict(deletion_flags_df.collect()) == {"A1": True, "A2": False}
    quarantined_df = spark.read.parquet(f"{bench.warehouse_dir}/err_accounts")
    assert collect_rows(quarantined_df, "reason") == Counter(
        [("null_key",), ("conflicting_key",)]
    )

    files_before = bench.files()
    rerun_df = upkeep.migrate_warehouse_to_scd1(
        spark, last_day_dir, bench.warehouse_dir
    )
    assert collect_rows(rerun_df) == outcomes
    assert bench.files() == files_before


def test_rejected_row_does_not_advance_watermark_or_reserve_key(bench):
    overlong_debit = debit(3, batch_date=day(1), trans_id="1" * 21, terminal="T" * 13)
    clients = [client(1, phone="0" * 17), client(2, phone="0" * 16)]
    bench.deliver(clients=clients, transactions=[overlong_debit, debit(1), debit(2)])
    for _ in range(2):
        metrics_df = bench.run(upkeep.enforce_lengths_on_load)
        assert collect_rows(
            metrics_df.where("rows_received > 0").drop("exported_rows")
        ) == Counter(
            [
                (day(1), "dwh_dim_clients", 1, 1, 0, make_timestamp(1)),
                (day(2), "dwh_dim_clients", 1, 0, 1, make_timestamp(2)),
                (day(1), "dwh_fact_transactions", 2, 1, 1, make_timestamp(1)),
                (day(2), "dwh_fact_transactions", 1, 0, 1, make_timestamp(2)),
            ]
        )
    rejected = bench.warehouse.read(tables.OVERLONG_ROWS[TRANSACTIONS]).first()
    assert (rejected.trans_id, rejected.overlong_columns) == (
        "1" * 21,
        ["trans_id", "terminal"],
    )


def test_all_rules_report_uses_stored_state_until_late_terminal_arrives(bench):
    def load_and_get_events(**rows_by_table):
        bench.deliver(**rows_by_table)
        bench.run(loads.daily_all_rules_reports)
        report_df = bench.warehouse.read(tables.DAILY_ALL_RULES_REPORT)
        return dict(report_df.select("event_type", "event_dt").collect())

    undated_debit = debit(1, amt=2500, oper_result="REJECT", trans_date=None)
    first_day_tables = make_single_client_tables(
        terminals=[terminal()], transactions=[debit(1, amt=3000), undated_debit]
    )
    assert load_and_get_events(**first_day_tables) == {"4": None}
    bench.spoil(f"{TRANSACTIONS_FACT.name}/batch_date={day(1)}/*.parquet")
    smaller_debit = debit(2, amt=2000, oper_result="REJECT", terminal="T2")
    assert load_and_get_events(transactions=[smaller_debit]) == {"4": make_timestamp(2)}
    deposit = debit(3, oper_type="DEPOSIT")
    assert load_and_get_events(
        terminals=[terminal(3, "T2", "Бор")], transactions=[deposit]
    ) == {"3": make_timestamp(2)}
    assert (
        bench.warehouse.read(tables.DAILY_ALL_RULES_REPORT, day(2)).first().event_type
        == "4"
    )
    assert (
        len(bench.files(f"archive/{tables.DAILY_ALL_RULES_REPORT.name}/*/*/*.csv")) == 3
    )


def test_compaction_deletes_own_daily_partitions_and_preserves_results(bench):
    def shift_to_month_boundary(row):
        return row | {"batch_date": row["batch_date"] + timedelta(days=20)}

    input_tables = generate_adversarial_tables(seed=2)
    bench.deliver(
        **{
            f.name: list(map(shift_to_month_boundary, input_tables[f.name]))
            for f in ALL_FEEDS
        }
    )
    assert_matches_sql(
        bench.run(upkeep.compact_closed_months), bench.data_dir, COMPACT_CLOSED_MONTHS
    )
    assert not bench.files("dwh_*/batch_date=2024-03-*/*")
    assert len(bench.files(f"{TRANSACTIONS_FACT.months_name}/*/*.parquet")) == 1
    files_before = bench.files()
    bench.run(upkeep.compact_closed_months)
    assert bench.files() == files_before


def test_compaction_of_earlier_runs_preserves_data_after_failure_and_replay(
    bench, monkeypatch
):
    def read_batch_dates():
        return sorted(
            row.batch_date for row in bench.warehouse.read(TRANSACTIONS_FACT).collect()
        )

    bench.load([TRANSACTIONS, CLIENTS], transactions=[debit(1), debit(3), debit(30)])
    daily_files = bench.files("dwh_*/*/*.parquet")
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(compaction, "_checksum", lambda _df: object())
        compaction.compact_months(bench.warehouse)
    assert read_batch_dates() == [day(1), day(3), day(30)]

    obsolete_partitions = [
        Path(path).name for path in compaction.compact_months(bench.warehouse)
    ]
    assert sorted(obsolete_partitions) == [
        f"batch_date={day(1)}",
        f"batch_date={day(3)}",
    ]
    assert daily_files <= bench.files()
    bench.spoil(f"{TRANSACTIONS_FACT.name}/batch_date=2024-03-*/*.parquet")
    Loader(bench.warehouse, [TRANSACTIONS]).replay(
        bench.deliver(transactions=[debit(2)]), day(2)
    )
    assert read_batch_dates() == [day(1), day(2), day(3), day(30)]
