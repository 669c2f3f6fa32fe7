"""DuckDB reference queries for the end-to-end warehouse loads."""

from debitwatch.plans.common_sql import (
    ALL_RULES_REPORT,
    INITIAL_WATERMARK,
    LAST_DAY,
    loaded,
    snapshot_history_sql,
    with_watermark_sql,
)

# One entry per warehouse table:
# (table name, CTE name, key column, source table, watermark column).
WAREHOUSE_TABLE_SPECS = (
    ("dwh_fact_transactions", "facts", "trans_id", "card_transactions", "trans_date"),
    (
        "dwh_fact_passport_blacklist",
        "blacklist",
        "passport_num",
        "passport_blacklist",
        "entry_dt",
    ),
    ("dwh_dim_terminals", "terminals", "terminal_id", "terminal_snapshots", None),
    ("dwh_dim_cards", "cards", "card_num", "bank_cards", None),
    ("dwh_dim_accounts", "accounts", "account", "bank_accounts", None),
    ("dwh_dim_clients", "clients", "client_id", "bank_clients", None),
)


def _table_stats_sql(table_name: str, cte_name: str, key_col: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT {key_col}) AS key_count,
           (SELECT coalesce(max(trans_date), {INITIAL_WATERMARK}) FROM facts) AS mark
    FROM {cte_name}"""


INITIAL_WAREHOUSE_LOAD = f"""
WITH {loaded("batch_date = (SELECT min(batch_date) FROM card_transactions)")}
{" UNION ALL ".join(_table_stats_sql(*spec[:3]) for spec in WAREHOUSE_TABLE_SPECS)}
UNION ALL {_table_stats_sql("rep_fraud", "report", "passport")}
"""


def _last_load_stats_sql(
    table_name: str, cte_name: str, _key_col: str, source: str, time_col: str | None
) -> str:
    received_sql = f"SELECT count(*) FROM {with_watermark_sql(source)} WHERE batch_date = {LAST_DAY}"
    watermark_filter = f"mark IS NULL OR {time_col} > mark" if time_col else "true"
    return f"""
    SELECT '{table_name}' AS table_name,
           ({received_sql}) AS rows_received,
           ({received_sql} AND ({watermark_filter})) AS rows_staged,
           count(*) FILTER (batch_date = {LAST_DAY}) AS rows_inserted,
           count(*) AS rows_total,
           (SELECT max(trans_date) FROM card_transactions WHERE batch_date < {LAST_DAY})
               AS old_mark,
           (SELECT max(trans_date) FROM card_transactions) AS new_mark
    FROM {cte_name}"""


DAILY_INCREMENTAL_LOAD = f"""
WITH {loaded(f"batch_date <= {LAST_DAY}")}
{" UNION ALL ".join(_last_load_stats_sql(*spec) for spec in WAREHOUSE_TABLE_SPECS)}
"""


def _merge_outcomes_sql(table_name: str, source: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name,
           CASE WHEN now IS NULL THEN if(before IS NULL, 'still_deleted', 'deleted')
                WHEN batch_date = first_seen THEN 'inserted'
                WHEN before IS NULL THEN 'restored'
                WHEN now IS DISTINCT FROM before THEN 'updated'
                ELSE 'unchanged'
           END AS outcome,
           count(*) AS key_count
    FROM {snapshot_history_sql(source)}
    WHERE batch_date = (SELECT max(batch_date) FROM {source})
    GROUP BY ALL"""


DAILY_SCD1_LOAD = " UNION ALL ".join(
    _merge_outcomes_sql(name, source)
    for name, _, _, source, time_col in WAREHOUSE_TABLE_SPECS
    if time_col is None
)

BACKFILL_DAILY_REPORTS = f"""
SELECT day AS batch_date, lines.*
FROM (SELECT DISTINCT batch_date AS day FROM card_transactions),
     LATERAL (WITH {loaded("batch_date <= day")} FROM report) lines
"""

DAILY_ALL_RULES_REPORTS = f"""
SELECT day AS batch_date, lines.*
FROM (SELECT DISTINCT batch_date AS day FROM card_transactions),
     LATERAL (WITH {loaded("batch_date <= day")} {ALL_RULES_REPORT}) lines
"""
