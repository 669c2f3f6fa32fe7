"""Tests for the warehouse: watermarks, idempotent loads, failures, replays and dimension merges."""

from collections import Counter

import pytest

from debitwatch.functions.times import OPEN_END_DATE
from debitwatch.plans import dimensions, facts, loads, reports
from debitwatch.plans.dimensions_sql import SCD2_TERMINAL_HISTORY
from debitwatch.plans.facts_sql import UPSERT_TRANSACTIONS
from debitwatch.plans.reports_sql import FRAUD_REPORT, FRAUD_REPORT_ALL_RULES
from debitwatch.schemas import ALL_FEEDS, BLACKLIST, CLIENTS, TERMINALS, TRANSACTIONS
from debitwatch.warehouse import loader as loader_module
from debitwatch.warehouse import tables
from debitwatch.warehouse.lengths import OverlongPolicy, OverlongValueError
from debitwatch.warehouse.loader import INSERT_ONLY, SCD1, Loader
from debitwatch.warehouse.pending import OutOfOrderError
from debitwatch.warehouse.store import Warehouse
from tests.compare import assert_matches_sql, collect_rows
from tests.hostile import generate_adversarial_tables
from tests.tables import (
    make_timestamp,
    client,
    day,
    debit,
    make_blacklist_entry,
    make_single_client_tables,
    terminal,
)

TRANSACTIONS_FACT = tables.FACTS[TRANSACTIONS]


def test_loads_only_rows_after_stored_watermark(bench):
    bench.load([TRANSACTIONS], transactions=[debit(1, "12:00:00")])
    boundary_rows = [
        debit(1, time_of_day, batch_date=day(2))
        for time_of_day in ("11:59:59", "12:00:00", "12:00:01")
    ]
    bench.load([TRANSACTIONS], transactions=[*boundary_rows, debit(2, trans_date=None)])

    loaded_rows = collect_rows(
        bench.warehouse.read(TRANSACTIONS_FACT), "trans_date", "batch_date"
    )
    assert loaded_rows == Counter(
        [
            (make_timestamp(1, "12:00:00"), day(1)),
            (make_timestamp(1, "12:00:01"), day(2)),
        ]
    )
    last_load = bench.warehouse.completed(TRANSACTIONS_FACT)[-1]
    assert (last_load.rows_received, last_load.rows_written) == (4, 1)


def test_stale_and_empty_batches_leave_watermark_unchanged(bench):
    bench.load([TRANSACTIONS], transactions=[debit(1)])
    bench.load(
        [TRANSACTIONS], transactions=[debit(0, batch_date=day(2))], clients=[client(3)]
    )
    assert [bench.warehouse.mark(TRANSACTIONS_FACT, day(n)) for n in (1, 2, 3)] == [
        make_timestamp(1)
    ] * 3


def test_passport_stays_blacklisted_with_first_entry_date(bench):
    bench.load(
        [BLACKLIST],
        blacklist=[make_blacklist_entry(1, "old"), make_blacklist_entry(1, "again")],
    )
    bench.load(
        [BLACKLIST],
        blacklist=[make_blacklist_entry(30, "again"), make_blacklist_entry(30, "new")],
    )
    stored_df = bench.warehouse.read(tables.FACTS[BLACKLIST])
    assert collect_rows(stored_df, "passport_num", "entry_dt") == Counter(
        [("old", day(1)), ("again", day(1)), ("new", day(30))]
    )


@pytest.mark.parametrize("mode", [INSERT_ONLY, SCD1], ids=["insert_only", "scd1"])
def test_single_pass_backfill_matches_daily_loads(spark, bench, mode):
    deliveries = bench.deliver(**generate_adversarial_tables(seed=4))
    backfill_loader = Loader(Warehouse(spark), mode=mode)
    pending_days = backfill_loader.pending(deliveries)
    backfill_loader.load_backlog(deliveries, pending_days)
    for _ in pending_days:
        daily_loader = Loader(bench.warehouse, mode=mode)
        daily_loader.load_day(deliveries, daily_loader.pending(deliveries).earliest())

    assert not daily_loader.warehouse.read(mode.report).isEmpty()
    for table in backfill_loader.targets:
        assert collect_rows(daily_loader.warehouse.read(table)) == collect_rows(
            backfill_loader.warehouse.read(table)
        )
    assert len(bench.files("archive/*/*/report_*/_SUCCESS")) == len(pending_days)


@pytest.mark.parametrize(
    ("job", "feed", "statement"),
    [
        (facts.upsert_transactions, "transactions", UPSERT_TRANSACTIONS),
        (dimensions.scd2_terminal_history, "terminals", SCD2_TERMINAL_HISTORY),
    ],
    ids=["upserted_fact", "type_2"],
)
def test_incremental_merges_match_reference_sql(spark, bench, job, feed, statement):
    rows = generate_adversarial_tables(seed=5)[feed]
    for batch_date in sorted({row["batch_date"] for row in rows}):
        bench.deliver(
            **{feed: [row for row in rows if row["batch_date"] == batch_date]}
        )
        stored_df = job(spark, bench.data_dir, bench.warehouse_dir)
    assert_matches_sql(stored_df, bench.data_dir, statement)


@pytest.mark.parametrize(
    "job",
    [
        loads.initial_warehouse_load,
        loads.daily_incremental_load,
        loads.daily_scd1_load,
        reports.refresh_report_changes,
        facts.upsert_transactions,
        facts.load_mark_reconciliation,
        dimensions.scd2_terminal_history,
    ],
)
def test_load_is_idempotent(spark, bench, job):
    bench.deliver(**generate_adversarial_tables(seed=6))
    first_run_rows = collect_rows(job(spark, bench.data_dir, bench.warehouse_dir))
    first_run_files = bench.files()
    assert (
        collect_rows(job(spark, bench.data_dir, bench.warehouse_dir)) == first_run_rows
    )
    assert bench.files() == first_run_files


def test_failed_export_leaves_batch_uncommitted_until_retry(spark, bench, monkeypatch):
    def failing_export(_report, _folder, export, _size):
        if export.batch_date == day(2):
            raise OSError("the archive is full")

    bench.deliver(
        **make_single_client_tables(
            blacklist=[make_blacklist_entry()], transactions=[debit(1), debit(2)]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="archive is full"
    ):
        patch.setattr(loader_module, "export_report", failing_export)
        loads.daily_incremental_load(spark, bench.data_dir, bench.warehouse_dir)
    assert bench.warehouse.mark(TRANSACTIONS_FACT) == make_timestamp(1)
    assert collect_rows(bench.warehouse.read(tables.REPORT), "event_dt") == Counter(
        [(make_timestamp(1),)]
    )

    loads.daily_incremental_load(spark, bench.data_dir, bench.warehouse_dir)
    assert collect_rows(
        bench.warehouse.read(TRANSACTIONS_FACT), "trans_date"
    ) == Counter([(make_timestamp(1),), (make_timestamp(2),)])
    assert collect_rows(bench.warehouse.read(tables.REPORT), "event_dt") == Counter(
        [(make_timestamp(2),)]
    )


def test_retry_does_not_commit_task_output_from_killed_load(spark, bench):
    deliveries = bench.deliver(transactions=[debit(1), debit(2)])
    orphaned_task_dir = (
        f"{bench.warehouse.path(TRANSACTIONS_FACT)}/_temporary/0/task_1_0001_m_000000"
    )
    deliveries[TRANSACTIONS].write.partitionBy("batch_date").parquet(orphaned_task_dir)
    assert (
        facts.load_fact_transactions(spark, bench.data_dir, bench.warehouse_dir).count()
        == 2
    )


def test_out_of_order_batch_is_rejected_and_replay_drops_rows_behind_watermark(bench):
    late_row = debit(2, "08:00:00", batch_date=day(3))
    bench.load([TRANSACTIONS], transactions=[debit(1), late_row])
    files_before = bench.files()
    first_day_files = bench.files(f"*/batch_date={day(1)}/*.parquet")
    with pytest.raises(OutOfOrderError):
        bench.load([TRANSACTIONS], transactions=[debit(2)])
    assert bench.files() == files_before

    Loader(bench.warehouse, [TRANSACTIONS]).replay(bench.deliver(), since=day(2))
    stored_rows = collect_rows(
        bench.warehouse.read(TRANSACTIONS_FACT), "trans_date", "batch_date"
    )
    assert stored_rows == Counter(
        [(make_timestamp(1), day(1)), (make_timestamp(2), day(2))]
    )
    assert first_day_files and first_day_files <= bench.files()


def test_scd1_tracks_terminal_update_soft_delete_and_restore(bench):
    def load_and_get_state(day_number, *terminals):
        snapshot = [terminal(day_number, "other"), *terminals]
        bench.load(
            [TERMINALS], SCD1, terminals=snapshot, transactions=[debit(day_number)]
        )
        row = (
            bench.warehouse.read(SCD1.table(TERMINALS))
            .where("terminal_id = 'T1'")
            .first()
        )
        assert row.create_dt == make_timestamp(1, "00:00:00")
        return (
            row.outcome,
            row.terminal_city,
            row.update_dt,
            row.deleted_on,
            row.times_deleted,
        )

    assert load_and_get_state(1, terminal(1)) == (
        "inserted",
        "Азов",
        OPEN_END_DATE,
        None,
        0,
    )
    assert load_and_get_state(2, terminal(2, city=None)) == (
        "updated",
        None,
        make_timestamp(2),
        None,
        0,
    )
    assert load_and_get_state(3) == ("deleted", None, make_timestamp(3), day(3), 1)
    assert load_and_get_state(4) == (
        "still_deleted",
        None,
        make_timestamp(3),
        day(3),
        1,
    )
    assert load_and_get_state(5, terminal(5, city=None)) == (
        "restored",
        None,
        make_timestamp(5),
        None,
        1,
    )
    assert load_and_get_state(6, terminal(6, city=None)) == (
        "unchanged",
        None,
        make_timestamp(5),
        None,
        1,
    )


def test_missing_snapshot_does_not_delete_rows(bench):
    bench.load(
        [TERMINALS], SCD1, terminals=[terminal(1)], transactions=[debit(1), debit(2)]
    )
    assert collect_rows(
        bench.warehouse.read(SCD1.table(TERMINALS)), "is_deleted"
    ) == Counter([(False,)])


def test_quarantines_null_keys_and_conflicting_rows(bench):
    conflicting_rows = [
        client(phone="1"),
        client(phone="2"),
        client(phone="2"),
        client(phone=None),
    ]
    bench.load([CLIENTS], SCD1, clients=[*conflicting_rows, client(1, None, phone="3")])
    assert collect_rows(bench.warehouse.read(SCD1.table(CLIENTS)), "phone") == Counter(
        [("2",)]
    )
    assert collect_rows(
        bench.warehouse.read(tables.QUARANTINED_ROWS[CLIENTS]), "phone", "reason"
    ) == Counter(
        [("1", "conflicting_key"), (None, "conflicting_key"), ("3", "null_key")]
    )


def test_as_of_read_raises_for_version_not_stored_by_backfill(bench):
    bench.load(
        [TERMINALS], SCD1, terminals=[terminal(n, city=str(n)) for n in (1, 2, 3)]
    )
    table = SCD1.table(TERMINALS)
    assert collect_rows(
        bench.warehouse.read(table, day(2)), "terminal_city"
    ) == Counter([("2",)])
    assert bench.warehouse.read(table, day(0)).isEmpty()
    with pytest.raises(LookupError):
        bench.warehouse.read(table, day(1))


def test_load_modes_share_facts_and_export_separately(bench):
    deliveries = bench.deliver(**make_single_client_tables(transactions=[debit()]))
    for mode in (INSERT_ONLY, SCD1):
        loader = Loader(bench.warehouse, mode=mode)
        loader.load_day(deliveries, loader.pending(deliveries))
    assert bench.warehouse.read(TRANSACTIONS_FACT).count() == 1
    assert len(bench.files("archive/*/*/report_*/_SUCCESS")) == 2


def test_overlong_values_load_and_are_recorded(spark, bench):
    bench.deliver(
        **make_single_client_tables(
            clients=[client(last_name="я" * 21)], transactions=[debit()]
        )
    )
    loads.initial_warehouse_load(spark, bench.data_dir, bench.warehouse_dir)
    assert Loader(bench.warehouse).read(CLIENTS).first().last_name == "я" * 21
    assert collect_rows(bench.warehouse.read(tables.OVERLONG_VALUES)) == Counter(
        [("bank_clients", "1", "last_name", "я" * 21, 20, day(1))]
    )


def test_strict_load_rejects_overlong_values(bench):
    deliveries = bench.deliver(
        clients=[client(last_name="я" * 21)], transactions=[debit()]
    )
    strict_loader = Loader(bench.warehouse, overlong=OverlongPolicy.FAIL)
    with pytest.raises(OverlongValueError, match="bank_clients.last_name"):
        strict_loader.load_day(deliveries, strict_loader.pending(deliveries))
    assert not bench.files("dwh_*/**/*.parquet")


def test_jobs_and_sql_run_on_stored_tables(spark, bench):
    bench.load(ALL_FEEDS, **generate_adversarial_tables(seed=2))
    report_df = reports.fraud_report_all_rules(spark, bench.warehouse_dir)
    assert_matches_sql(report_df, bench.data_dir, FRAUD_REPORT_ALL_RULES)

    Loader(bench.warehouse).create_views()
    stored_df = spark.sql("SELECT * EXCEPT (batch_date) FROM rep_fraud")
    assert_matches_sql(stored_df, bench.data_dir, FRAUD_REPORT)


def test_fraud_report_raises_when_required_tables_are_missing(spark, bench):
    bench.load([TRANSACTIONS], transactions=[debit()])
    with pytest.raises(LookupError):
        reports.fraud_report(spark, bench.warehouse_dir)
