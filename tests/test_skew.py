"""Tests that tasks stay balanced when one hot key or duplicated row makes up a third of a table."""

import pyarrow.parquet as pq
import pytest

from debitwatch.plans.common_sql import SNAPSHOT_COLUMNS
from tests.compare import connect
from tests.task_sizes import measure

JOB_NAMES = [
    "fraud_report_all_rules",
    "fraud_report_scd1",
    "transaction_mart",
    "upsert_transactions",
    "late_transactions",
    "repeated_transaction_ids",
    "referential_integrity_audit",
    "transactions_with_terminal_as_of",
    "point_in_time_status_events",
    "client_timeline",
    "amount_probing_runs",
    "suspect_case_files",
    "compromised_terminals",
    "client_activity_profile",
    "card_velocity",
    "city_transitions",
    "amount_outliers",
    "linked_client_groups",
    "unusual_debit_discovery",
    "stream_deduplicate_transactions",
    "stream_card_sessions",
]
SMALL_STAGE_THRESHOLD = 5_000
MAX_TASK_SHARE = 0.2

# For each table, map each skewed column to the column hashed to pick the rows that get the hot key.
SKEWED_COLUMNS = {
    "card_transactions": {
        "card_num": "place",
        "terminal": "place",
        "trans_id": "place",
    },
    "terminal_snapshots": {"terminal_city": "terminal_id"},
    "passport_blacklist": {"passport_num": "place"},
    "bank_clients": {"passport_num": "client_id", "phone": "client_id"},
    "bank_accounts": {"client": "account"},
    "bank_cards": {"account": "card_num"},
    "fraud_reviews": {"trans_id": "place"},
}
# At scale a skewed card has many debits per minute, so compress each day into its first 30 minutes.
COMPRESSED_TIMESTAMP_EXPR = "trans_date::DATE + to_seconds(epoch(trans_date::TIME)::INTEGER // 48) AS trans_date"


def with_hot_keys(table):
    def build_skew_expr(column, sampling_key):
        mode_query = f"SELECT mode({column} ORDER BY {column}) FROM {table}"
        return f"if(hash({sampling_key} || '{column}') % 3 = 0, ({mode_query}), {column}) AS {column}"

    replacements = ", ".join(
        build_skew_expr(*pair) for pair in SKEWED_COLUMNS[table].items()
    )
    numbered_query = f"(SELECT *, row_number() OVER () AS place FROM {table})"
    return f"SELECT * EXCLUDE (place) REPLACE ({replacements}) FROM {numbered_query}"


def with_copies(table):
    """Build SQL that duplicates one row, rekeying snapshot duplicates to avoid join fan-out."""
    key = SNAPSHOT_COLUMNS.get(table, [None])[0]
    replace_clause = f"REPLACE ('new' AS {key})" if key else ""
    return f"""
        FROM {table} UNION ALL
        SELECT original.* FROM (SELECT * {replace_clause} FROM {table} LIMIT 1) original,
                               (SELECT unnest(range(count(*) // 2)) FROM {table})"""


@pytest.fixture(scope="module", params=[with_hot_keys, with_copies])
def task_sizes(request, large_sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("skewed")
    with connect(large_sample_dir) as connection:
        for table in SKEWED_COLUMNS:
            replace_clause = (
                f"REPLACE ({COMPRESSED_TIMESTAMP_EXPR})"
                if table == "card_transactions"
                else ""
            )
            query = f"SELECT * {replace_clause} FROM ({request.param(table)})"
            shuffled = connection.sql(
                f"{query} ORDER BY hash(row_number() OVER ())"
            ).to_arrow_table()
            pq.write_table(
                shuffled,
                data_dir / f"{table}.parquet",
                row_group_size=len(shuffled) // 32,
            )
    return measure(data_dir, data_dir / "scratch", *JOB_NAMES)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_large_shuffles_have_no_skewed_tasks(task_sizes, name):
    large_stages = [
        tasks for tasks in task_sizes[name] if sum(tasks) > SMALL_STAGE_THRESHOLD
    ]
    assert large_stages
    assert [
        (max(t), sum(t), len(t))
        for t in large_stages
        if max(t) > MAX_TASK_SHARE * sum(t)
    ] == []
