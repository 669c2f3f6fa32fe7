"""Tests that streaming jobs produce the same tables across arrival patterns and restarts after failure."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from debitwatch.operators.snapshots import collect_batch_dates
from debitwatch.plans import streams_sql as sql
from debitwatch.streaming import alerts, arrivals, bursts
from debitwatch.streaming.site import Site
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import CONSUMED_FILES, PENDING_FILES
from tests.compare import assert_matches_sql, collect_rows
from tests.hostile import generate_adversarial_tables
from tests.tables import (
    account,
    make_timestamp,
    card,
    client,
    day,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
)

NUM_BATCHES = 4

# Each case is (job, streamed tables, SQL for the expected result).
ORDER_INDEPENDENT_JOBS = [
    (arrivals.stage_transaction_files, ["lines"], sql.STREAM_STAGE_TRANSACTION_FILES),
    (
        arrivals.deduplicate_transactions,
        ["transactions"],
        sql.STREAM_DEDUPLICATE_TRANSACTIONS,
    ),
    (arrivals.upsert_cards, ["cards"], sql.STREAM_CARD_UPSERTS),
    (alerts.status_alerts, ["transactions"], sql.STREAM_STATUS_ALERTS),
    (alerts.blacklist_hits, ["transactions", "blacklist"], sql.STREAM_BLACKLIST_HITS),
    (
        bursts.terminal_reject_windows,
        ["transactions"],
        sql.STREAM_TERMINAL_REJECT_WINDOWS,
    ),
    (bursts.card_sessions, ["transactions"], sql.STREAM_CARD_SESSIONS),
]
DATE_ORDERED_JOBS = [
    (arrivals.ingest_arrivals, sql.STREAM_INGEST_ARRIVALS),
    (alerts.behaviour_alerts, sql.STREAM_BEHAVIOUR_ALERTS),
]


def job_name(case):
    return case[0].__name__


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("debitwatch.streaming.site.EPOCHS_PER_SNAPSHOT", 2)
    arrivals_dir = deliver(tmp_path / "arrivals")
    return Site(spark, arrivals_dir, str(tmp_path / "data"), str(tmp_path / "store"))


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a job runner that fails the second micro-batch once, between write and commit, then retries."""
    original_drain_into = Site.drain_into
    failed_epochs = []

    def drain_with_failure(context, stream, process_batch, **options):
        def fail_once(batch_df, epoch):
            process_batch(batch_df, epoch)
            if epoch == 1 and not failed_epochs:
                failed_epochs.append(epoch)
                raise ConnectionError("lost for the test")

        original_drain_into(context, stream, fail_once, **options)

    def run_with_retry(job, context):
        try:
            return job(context)
        except StreamingQueryException as error:
            assert "lost for the test" in str(error)
            return job(context)

    monkeypatch.setattr(Site, "drain_into", drain_with_failure)
    return run_with_retry


@pytest.mark.parametrize("case", ORDER_INDEPENDENT_JOBS, ids=job_name)
def test_out_of_order_batches_match_reference_sql(site, run_with_a_crash, case):
    job, streamed_tables, expected_sql = case
    tables = generate_adversarial_tables(seed=7)
    rng = random.Random(7)
    deliver(site.data_dir, **tables)
    shuffled = {
        name: rng.sample(tables[name], len(tables[name])) for name in streamed_tables
    }
    for batch in range(NUM_BATCHES):
        deliver(
            site.arrivals_dir,
            **{name: rows[batch::NUM_BATCHES] for name, rows in shuffled.items()},
        )
        run_with_a_crash(job, site)
    result_df = job(site)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, site.data_dir, expected_sql)


@pytest.mark.parametrize("case", DATE_ORDERED_JOBS, ids=job_name)
def test_daily_batches_match_reference_sql(site, run_with_a_crash, case):
    job, expected_sql = case
    tables = generate_adversarial_tables(seed=4)
    deliver(site.data_dir, **tables)
    rows = tables["transactions"]
    for batch_date in sorted({row["batch_date"] for row in rows}):
        deliver(
            site.arrivals_dir,
            transactions=[r for r in rows if r["batch_date"] == batch_date],
        )
        result_df = run_with_a_crash(job, site)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, site.data_dir, expected_sql)


def test_late_debit_merges_two_sessions(site):
    def process_debits(*times):
        deliver(site.arrivals_dir, transactions=[debit(1, time) for time in times])
        return collect_rows(
            bursts.card_sessions(site), "session_start", "session_end", "debit_count"
        )

    start = make_timestamp(1, "10:00:00")
    end = make_timestamp(1, "10:40:00")
    next_start = make_timestamp(1, "11:00:01")
    assert process_debits("10:00:00", "10:40:00") == Counter(
        [(start, start, 1), (end, end, 1)]
    )
    assert process_debits("10:20:00", "11:00:01") == Counter(
        [(start, end, 3), (next_start, next_start, 1)]
    )


def test_late_rejection_triggers_alert_for_past_window(site):
    def process_rejections(*times):
        rejected = [debit(1, time, oper_result="REJECT") for time in times]
        deliver(site.arrivals_dir, transactions=rejected)
        return collect_rows(
            bursts.terminal_reject_windows(site), "window_start", "reject_count"
        )

    assert (
        process_rejections("10:00:00", "10:59:59", "11:00:00", "23:00:00") == Counter()
    )
    assert process_rejections("10:29:59") == Counter(
        [(make_timestamp(1, "10:00:00"), 3)]
    )


def test_single_file_table_can_be_streamed(spark, sample_dir, tmp_path):
    result_df = arrivals.upsert_cards(
        Site(spark, sample_dir, sample_dir, str(tmp_path))
    )
    assert_matches_sql(result_df, sample_dir, sql.STREAM_CARD_UPSERTS)


def test_daily_partitions_are_ingested_with_file_limit_and_marked_consumed(
    spark, tmp_path
):
    data_dir = deliver(tmp_path / "data", **generate_adversarial_tables(seed=2))
    transactions_df = spark.read.parquet(f"{data_dir}/card_transactions.parquet")
    landing_dir = tmp_path / "arrivals" / "card_transactions.parquet"
    for batch_date in collect_batch_dates(transactions_df):
        batch_df = transactions_df.where(transactions_df.batch_date == batch_date)
        batch_df.write.mode("append").partitionBy("batch_date").parquet(
            str(landing_dir)
        )

    context = Site(
        spark,
        str(landing_dir.parent),
        data_dir,
        str(tmp_path / "store"),
        files_per_trigger=2,
    )
    assert_matches_sql(
        arrivals.ingest_arrivals(context), data_dir, sql.STREAM_INGEST_ARRIVALS
    )
    consumed_files = Warehouse(spark, context.store_dir).read(CONSUMED_FILES)
    assert consumed_files.count() == len(list(landing_dir.glob("*/*.parquet")))


def test_late_file_for_loaded_day_is_skipped_and_reported(site, caplog):
    deliver(
        site.data_dir, **make_single_client_tables(blacklist=[make_blacklist_entry()])
    )
    for is_late in (False, True):
        deliver(site.arrivals_dir, transactions=[debit()])
        assert arrivals.ingest_arrivals(site).first().debit_count == 1
        assert ("wait for a replay" in caplog.text) == is_late
        assert (
            Warehouse(site.spark, site.store_dir).read(PENDING_FILES).count() == is_late
        )


def test_multi_file_day_loads_fully_or_file_limit_is_rejected(site):
    deliver(
        site.data_dir, **make_single_client_tables(blacklist=[make_blacklist_entry()])
    )
    for time in ("10:00:00", "11:00:00", "12:00:00"):
        deliver(site.arrivals_dir, transactions=[debit(1, time)])
    rate_limited_context = replace(site, files_per_trigger=1)
    assert arrivals.ingest_arrivals(rate_limited_context).first().debit_count == 3
    assert len(list(Path(site.store_dir).glob("archive/*/*/report_*/*.csv"))) == 1
    with pytest.raises(ValueError, match="split a day"):
        alerts.behaviour_alerts(rate_limited_context)


def test_deduplication_scans_only_matching_date_partitions(site):
    deliver(site.arrivals_dir, transactions=[debit(1), debit(2), debit(3)])
    arrivals.deduplicate_transactions(site)
    (pruned_file,) = Path(site.store_dir).glob(
        f"unique_*/*/trans_day={day(2)}/*.parquet"
    )
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_text("spoilt for the test, so that reading it would fail")
    deliver(site.arrivals_dir, transactions=[debit(1, batch_date=day(4)), debit(4)])
    arrivals.deduplicate_transactions(site)
    pruned_file.write_bytes(original_bytes)
    result_df = arrivals.deduplicate_transactions(site)
    assert collect_rows(result_df, "trans_date") == Counter(
        (make_timestamp(n),) for n in (1, 2, 3, 4)
    )


@pytest.mark.parametrize(
    "job, state",
    [(arrivals.upsert_cards, "dim_cards"), (alerts.behaviour_alerts, "last_debits")],
)
def test_state_is_written_incrementally_and_read_from_latest_snapshot(site, job, state):
    state_dir = Path(site.store_dir, state)

    def run_and_count_state_rows(epoch, card_nums):
        tables = {
            "cards": [card(epoch + 1, card_num) for card_num in card_nums],
            "transactions": [
                debit(epoch + 1, card_num=card_num) for card_num in card_nums
            ],
        }
        deliver(site.arrivals_dir, **tables)
        job(site).collect()
        return site.spark.read.parquet(f"{state_dir}/epoch={epoch}").count()

    deliver(site.data_dir)
    assert [
        run_and_count_state_rows(*batch) for batch in enumerate(["abc", "a", "d"])
    ] == [3, 1, 4]
    for stale_file in state_dir.glob("epoch=[01]/*.parquet"):
        stale_file.write_text("spoilt for the test, so that reading it would fail")
    assert run_and_count_state_rows(3, "bc") == 2


def test_blacklist_hits_are_written_incrementally_and_track_cardholder_changes(site):
    def process_debits(*debits):
        deliver(site.arrivals_dir, transactions=list(debits))
        hits = dict(
            alerts.blacklist_hits(site).select("passport_num", "debit_count").collect()
        )
        latest_epoch_dir = max(Path(site.store_dir).glob("blacklist_hits/epoch=*"))
        return hits, site.spark.read.parquet(str(latest_epoch_dir)).count()

    def make_dimension_tables(batch, **passports):
        return {
            "clients": [
                client(batch, name, passport_num=passport_num)
                for name, passport_num in passports.items()
            ],
            "accounts": [account(batch, name, client=name) for name in passports],
            "cards": [card(batch, name, account=name) for name in passports],
        }

    deliver(site.data_dir, **make_dimension_tables(1, a="A", b="B", c="C"))
    deliver(
        site.arrivals_dir,
        blacklist=[make_blacklist_entry(1, passport_num) for passport_num in "ABC"],
    )
    assert process_debits(*(debit(card_num=name) for name in "abc")) == (
        {"A": 1, "B": 1, "C": 1},
        3,
    )
    assert process_debits(debit(2, card_num="a")) == ({"A": 2, "B": 1, "C": 1}, 1)
    deliver(site.data_dir, **make_dimension_tables(3, a="A", b="A", c="C"))
    assert process_debits(debit(3, card_num="unknown")) == ({"A": 3, "C": 1}, 2)
