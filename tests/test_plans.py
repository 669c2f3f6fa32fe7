"""Tests that physical plans avoid unnecessary scans and expensive operators."""

import re

import pytest

from debitwatch.fraud.report import all_rules_report, status_report
from debitwatch.plans import facts, loads, reports
from debitwatch.plans.common import load_bank
from debitwatch.schemas import ALL_FEEDS, TRANSACTIONS
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import FACTS, REPORT
from tests.tables import (
    make_timestamp,
    day,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
)
from tests.task_sizes import measure


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("report", [status_report, all_rules_report])
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, capsys, report
):
    plan = get_query_plan(report(load_bank(spark, sample_dir, ALL_FEEDS)), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_status_report_pushes_down_debit_filter_and_prunes_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        status_report(load_bank(spark, sample_dir, ALL_FEEDS)), capsys
    )
    (scan,) = (node for node in plan.split("\n\n") if "card_transactions" in node)
    assert "In(oper_type, [PAYMENT,WITHDRAW])" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert scanned_columns == ["trans_date", "card_num", "oper_type", "batch_date"]


def test_incremental_load_flags_old_debit_without_scanning_old_transactions(
    spark, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    data_dir = deliver(
        tmp_path / "data", **make_single_client_tables(transactions=[debit(1)])
    )
    loads.daily_incremental_load(spark, data_dir, str(warehouse_dir))
    partition_files = list(
        warehouse_dir.glob(f"{FACTS[TRANSACTIONS].name}/batch_date={day(1)}/*.parquet")
    )
    for file in partition_files:
        file.write_text("spoilt for the test, so that reading it would fail")

    deliver(
        data_dir,
        blacklist=[make_blacklist_entry(2)],
        transactions=[debit(2, oper_type="DEPOSIT")],
    )
    loads.daily_incremental_load(spark, data_dir, str(warehouse_dir))
    assert partition_files
    assert Warehouse(spark, str(warehouse_dir)).read(
        REPORT
    ).first().event_dt == make_timestamp(1)


def test_report_refresh_does_not_scan_old_transactions(spark, bench, tmp_path):
    bench.deliver(**make_single_client_tables(transactions=[debit(1)]))
    bench.run(reports.refresh_report_changes)
    bench.spoil(f"{FACTS[TRANSACTIONS].name}/*/*.parquet")
    today_dir = deliver(
        tmp_path / "today",
        blacklist=[make_blacklist_entry(2)],
        transactions=[debit(2, card_num="?")],
    )
    (change,) = reports.refresh_report_changes(
        spark, today_dir, bench.warehouse_dir
    ).collect()
    assert (change.change_type, change.event_dt) == ("new", make_timestamp(1))


def test_upsert_does_not_shuffle_history_even_without_broadcasts(bench, tmp_path):
    bench.deliver(transactions=[debit(1, trans_id=str(n)) for n in range(50_000)])
    bench.run(facts.upsert_transactions)
    bench.deliver(
        transactions=[debit(2, trans_id=str(n)) for n in range(49_950, 50_050)]
    )
    (stages,) = measure(bench.data_dir, tmp_path, "upsert_transactions").values()
    *upsert_stage_sizes, result_stage_size = map(sum, stages)
    assert sum(upsert_stage_sizes) < 5_000 < 50_000 < result_stage_size
