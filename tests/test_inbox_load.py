"""End-to-end tests for the daily job, from raw files to the report, including the CLI."""

import logging
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from debitwatch import cli
from debitwatch.plans import ingest, loads, recovery
from debitwatch.plans.catalog import JOBS
from debitwatch.plans.common_sql import latest
from debitwatch.plans.ingest_sql import DISCOVER_BATCHES, READ_TRANSACTION_FILES
from debitwatch.plans.loads_sql import BACKFILL_DAILY_REPORTS
from debitwatch.schemas import MASTER_FEEDS, TRANSACTIONS
from debitwatch.sources.deliveries import read_current_masters
from debitwatch.warehouse import tables
from debitwatch.warehouse.store import Warehouse
from tests.compare import assert_matches_sql, collect_rows, run_sql
from tests.embedded_database import create_database
from tests.hostile import generate_adversarial_tables
from tests.tables import (
    CARD_NUM,
    PASSPORT_NUM,
    make_timestamp,
    client,
    day,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
)
from tests.workbook_files import workbook


@pytest.mark.parametrize("source", ["sample", "hostile"])
def test_raw_files_and_typed_rows_produce_same_reports(
    spark, sample_dir, tmp_path, source
):
    data_dir = (
        sample_dir
        if source == "sample"
        else deliver(tmp_path / "raw", **generate_adversarial_tables(2))
    )
    batches = run_sql(data_dir, DISCOVER_BATCHES).to_pylist()
    complete_batches = {
        (row["folder"], row["batch_date"]) for row in batches if row["is_complete"]
    }

    def filter_complete_batches(table):
        rows = table.to_pylist()
        return [
            r
            for r in rows
            if (r["file_path"].rpartition("/")[0], r["batch_date"]) in complete_batches
        ]

    def replicate_latest_snapshot(feed):
        rows = run_sql(data_dir, f"FROM {latest(feed.source)}").to_pylist()
        return [
            row | {"batch_date": d}
            for d in {d for _, d in complete_batches}
            for row in rows
        ]

    typed_dir = deliver(
        tmp_path / "typed",
        transactions=filter_complete_batches(run_sql(data_dir, READ_TRANSACTION_FILES)),
        blacklist=filter_complete_batches(
            ingest.read_blacklist_workbooks(spark, data_dir).toArrow()
        ),
        **{feed.name: replicate_latest_snapshot(feed) for feed in MASTER_FEEDS},
    )
    reports_df = loads.files_to_fraud_report(spark, data_dir)
    assert not reports_df.isEmpty()
    assert_matches_sql(reports_df, typed_dir, BACKFILL_DAILY_REPORTS)


class InboxLoadHarness:
    """Runs the nightly command against an inbox of real files and master data for one client."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.masters_dir = deliver(base_dir / "masters", **make_single_client_tables())
        self.warehouse_dir = str(base_dir / "warehouse")

    def send(
        self,
        office,
        day_number,
        *lines,
        listed=(),
        kinds=("terminals", "passport_blacklist"),
    ):
        office_dir = self.inbox / office
        date_suffix = f"{day(day_number):%d%m%Y}"
        office_dir.mkdir(parents=True, exist_ok=True)
        (office_dir / f"transactions_{date_suffix}.txt").write_text(
            "\n".join(["header", *lines, ""])
        )
        contents = {
            "terminals": workbook("terminals", [["T1", "POS", "Азов"]]),
            "passport_blacklist": workbook(
                "blacklist", [[str(day(day_number)), p] for p in listed]
            ),
        }
        for kind in kinds:
            (office_dir / f"{kind}_{date_suffix}.xlsx").write_bytes(contents[kind])

    def nightly(self, *options):
        path_args = ["--inbox", str(self.inbox), "--warehouse", self.warehouse_dir]
        cli.main(["nightly", *path_args, *options])
        return Warehouse(self.spark, self.warehouse_dir)


@pytest.fixture(autouse=True)
def commands_use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def offices(spark, tmp_path):
    return InboxLoadHarness(spark, tmp_path)


def payment(day_number, time_of_day="12:00:00"):
    return f"1;{make_timestamp(day_number, time_of_day)};10,5;{CARD_NUM};PAYMENT;SUCCESS;T1"


def test_nightly_loads_from_raw_files_and_jdbc(spark, offices, monkeypatch):
    jdbc_url = create_database(read_current_masters(spark, offices.masters_dir))
    monkeypatch.setenv("DEBITWATCH_JDBC_URL", jdbc_url)
    offices.send("north", 1, payment(1), "a line broken for the test")
    offices.send("south", 1, payment(1, "13:00:00"), kinds=["terminals"])
    assert offices.nightly().read(tables.REPORT).isEmpty()

    offices.send("north", 2, listed=[PASSPORT_NUM])
    (offices.inbox / "north" / "terminals_09032024.xlsx").write_bytes(
        b"broken for the test"
    )
    inbox_files = set(offices.inbox.glob("*/*"))
    warehouse = offices.nightly()

    def read_rows(table, *columns):
        return list(collect_rows(warehouse.read(table), *columns).elements())

    assert read_rows(tables.REPORT, "passport", "event_dt") == [
        (PASSPORT_NUM, make_timestamp(1))
    ]
    assert read_rows(tables.BAD_LINES, "line_no", "reason") == [(3, "fields")]
    assert read_rows(tables.BAD_WORKBOOKS, "batch_date") == [(day(2),)]
    assert warehouse.read(tables.CONSUMED_FILES).count() == 6
    assert set(offices.inbox.glob("*/*")) == inbox_files
    exports = Path(warehouse.archive_dir(tables.REPORT)).glob("*/*")
    assert sorted(path.name for path in exports) == [
        "report_2024-03-08_12-00-00",
        "report_2024-03-09_00-00-00",
    ]


def test_late_files_for_loaded_day_require_replay(offices, caplog):
    masters_args = ("--masters", offices.masters_dir)
    offices.send("north", 1, payment(1))
    offices.nightly(*masters_args)
    offices.send("south", 1, payment(1, "09:00:00"))
    with caplog.at_level(logging.WARNING):
        assert (
            offices.nightly(*masters_args).read(tables.FACTS[TRANSACTIONS]).count() == 1
        )
    assert "wait for a replay" in caplog.text

    warehouse = offices.nightly(*masters_args, "--replay-from", str(day(1)))
    assert warehouse.read(tables.FACTS[TRANSACTIONS]).count() == 2


@pytest.mark.parametrize("mode", cli.MODES)
def test_replay_preserves_stored_master_data_and_requires_all_files(offices, mode):
    def list_warehouse_files():
        return set(Path(offices.warehouse_dir).glob("**/*.parquet"))

    options = ("--masters", offices.masters_dir, "--mode", mode)
    deliver(offices.masters_dir, clients=[client(2, passport_valid_to=day(1))])
    offices.send("north", 2, payment(2))
    offices.nightly(*options)
    deliver(offices.masters_dir, clients=[client(3, passport_valid_to=day(900))])
    full_inbox, offices.inbox = offices.inbox, offices.inbox.with_name("without north")
    offices.send("south", 2, payment(2, "13:00:00"), payment(2, "13:00:01"))
    files_before = list_warehouse_files()
    with pytest.raises(SystemExit, match="1"):
        offices.nightly(*options, "--replay-late")
    assert list_warehouse_files() == files_before

    offices.inbox = full_inbox
    offices.send("south", 2, payment(2, "13:00:00"))
    warehouse = offices.nightly(*options, "--replay-late")
    report_df = warehouse.read(cli.MODES[mode].report)
    assert collect_rows(report_df, "event_dt") == Counter(
        [(make_timestamp(2, "13:00:00"),)]
    )
    (superseded_marker,) = Path(offices.warehouse_dir).glob("archive/*/*/*/_SUPERSEDED")
    assert superseded_marker.parent.name.endswith("12-00-00")
    files_after = list_warehouse_files()
    offices.nightly(*options, "--replay-late")
    assert list_warehouse_files() == files_after


def test_next_nightly_run_resumes_interrupted_replay(offices, monkeypatch):
    masters_args = ("--masters", offices.masters_dir)
    offices.send("north", 1, payment(1))
    offices.nightly(*masters_args)
    offices.send("south", 1, payment(1, "09:00:00"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("debitwatch.warehouse.loader.export_report", lambda *_: 1 / 0)
        offices.nightly(*masters_args, "--replay-late")
    offices.send("north", 2, payment(2))
    stored_rows = collect_rows(
        offices.nightly(*masters_args).read(tables.FACTS[TRANSACTIONS]), "trans_date"
    )
    assert stored_rows == Counter(
        [(make_timestamp(1, "09:00:00"),), (make_timestamp(1),), (make_timestamp(2),)]
    )


def test_late_office_replay_matches_on_time_load(spark, offices):
    offices.send("early", 1, payment(1), listed=[PASSPORT_NUM])
    offices.send("north", 2, payment(2))
    offices.send("south", 2, payment(3, "00:10:00"))
    offices.send("north", 3, payment(3, "00:05:00"), payment(3), listed=["other"])
    offices.send("north", 4)
    files = {
        str(path.relative_to(offices.inbox)): path for path in offices.inbox.glob("*/*")
    }
    arrivals = [
        ("early/terminals_08032024.xlsx", make_timestamp(5)),
        ("south/transactions_09032024.txt", make_timestamp(3, "02:00:01")),
        ("north/transactions_09032024.txt", make_timestamp(3, "02:00:00")),
        ("north/transactions_09032024.txt", make_timestamp(9)),
        ("north/terminals_10032024.xlsx", None),
    ]
    deliver(
        offices.masters_dir,
        arrivals=[
            {"file_path": name, "arrived_at": arrived_at}
            for name, arrived_at in arrivals
        ],
        workbooks=[
            {"file_path": name, "content": path.read_bytes()}
            for name, path in files.items()
        ],
        lines=[
            {"file_path": name, "line_no": line_no, "line_text": text}
            for name, path in files.items()
            if path.suffix == ".txt"
            for line_no, text in enumerate(path.read_text().splitlines(), 1)
        ],
    )
    amount = Decimal("10.5")
    assert collect_rows(
        recovery.late_office_replay(spark, offices.masters_dir)
    ) == Counter(
        [
            ("before", day(2), 1, 1, amount, 1, 0, make_timestamp(2), 0),
            ("before", day(3), 1, 2, 2 * amount, 1, 1, make_timestamp(3), 0),
            ("before", day(4), 1, 0, 0, 1, 1, make_timestamp(3), 0),
            ("after", day(1), 1, 1, amount, 1, 1, make_timestamp(1), 1),
            ("after", day(2), 2, 2, 2 * amount, 1, 1, make_timestamp(3, "00:10:00"), 1),
            ("after", day(3), 1, 1, amount, 1, 1, make_timestamp(3), 1),
            ("after", day(4), 1, 0, 0, 1, 1, make_timestamp(3), 1),
        ]
    )


def test_run_and_stream_commands_write_output(spark, tmp_path):
    input_tables = make_single_client_tables(
        blacklist=[make_blacklist_entry()], transactions=[debit()]
    )
    data_dir = deliver(tmp_path / "data", **input_tables)
    store_args = ["--store", str(tmp_path / "store")]
    for command in (["run", "fraud_report"], ["stream", "status_alerts", *store_args]):
        output_dir = str(tmp_path / command[0])
        cli.main([*command, "--data", data_dir, "--output", output_dir])
        assert collect_rows(spark.read.parquet(output_dir), "passport") == Counter(
            [(PASSPORT_NUM,)]
        )


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "command",
    [
        ["run", "card_velocity", "--data", "x", "--warehouse", "y"],
        ["nightly", "--inbox", "x", "--warehouse", "y"],
    ],
)
def test_rejects_invalid_option_combinations(command, monkeypatch):
    monkeypatch.delenv("DEBITWATCH_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="2"):
        cli.main(command)
