"""DuckDB reference queries for the dimension jobs."""

from debitwatch.plans.common_sql import (
    OPEN_END,
    SNAPSHOT_COLUMNS,
    deduplicated_snapshots_sql,
    loaded,
    snapshot_history_sql,
)


def _audit_timestamps_sql(table: str) -> str:
    """Build a subquery that returns the audit timestamp for each batch of a table."""
    return f"""(
        SELECT batch_date,
               if(batch_date = min(batch_date) OVER (), batch_date, coalesce(latest, batch_date))
                   AS stamp
        FROM (SELECT DISTINCT batch_date FROM {table})
        LEFT JOIN (SELECT batch_date, max(trans_date) AS latest FROM card_transactions GROUP BY ALL)
            USING (batch_date)
    )"""


INSERT_NEW_CLIENTS = f"""
WITH {loaded()}
SELECT clients.* EXCLUDE (batch_date), stamp::VARCHAR AS create_dt, {OPEN_END}::VARCHAR AS update_dt
FROM clients JOIN {_audit_timestamps_sql("bank_clients")} USING (batch_date)
"""

INSERT_NEW_CARDS = (
    f"WITH {loaded()} SELECT * RENAME (account AS account_num) FROM cards"
)

READ_ACCOUNTS_AS_OF = f"""
WITH {loaded("batch_date < (SELECT max(batch_date) FROM bank_accounts)")}
SELECT account AS account_num, valid_to, client,
       stamp::VARCHAR AS create_dt, {OPEN_END}::VARCHAR AS update_dt
FROM accounts JOIN {_audit_timestamps_sql("bank_accounts")} USING (batch_date)
"""

SCD1_UPSERT_CLIENTS = f"""
WITH sightings AS (
    SELECT *, lag(now) OVER (PARTITION BY client_id ORDER BY batch_date) AS stored
    FROM {snapshot_history_sql("bank_clients")} JOIN {_audit_timestamps_sql("bank_clients")} USING (batch_date)
    WHERE now IS NOT NULL
)
SELECT client_id, unnest(arg_max(now, batch_date)),
       arg_min(stamp, batch_date)::VARCHAR AS create_dt,
       coalesce(
           arg_max(stamp, batch_date) FILTER (stored IS NOT NULL AND now IS DISTINCT FROM stored),
           {OPEN_END}
       )::VARCHAR AS update_dt
FROM sightings GROUP BY client_id
"""

SCD1_MERGE_TERMINALS = f"""
SELECT terminal_id, unnest(arg_max(now, batch_date) FILTER (now IS NOT NULL)),
       arg_min(stamp, batch_date)::VARCHAR AS create_dt,
       coalesce(
           arg_max(stamp, batch_date)
               FILTER (batch_date > first_seen AND now IS DISTINCT FROM before),
           {OPEN_END}
       )::VARCHAR AS update_dt,
       arg_max(now IS NULL, batch_date) AS is_deleted
FROM {snapshot_history_sql("terminal_snapshots")} JOIN {_audit_timestamps_sql("terminal_snapshots")} USING (batch_date)
GROUP BY terminal_id
"""

APPLY_ACCOUNT_DELETIONS = f"""
SELECT account AS account_num, first_seen, max(batch_date) FILTER (now IS NOT NULL) AS last_seen,
       arg_max(now IS NULL, batch_date) AS is_deleted,
       if(is_deleted, max(batch_date) FILTER (now IS NULL AND before IS NOT NULL), NULL)
           AS deleted_on,
       count(*) FILTER (now IS NULL AND before IS NOT NULL) AS times_deleted
FROM {snapshot_history_sql("bank_accounts")} GROUP BY account, first_seen
"""

SCD2_TERMINAL_HISTORY = f"""
WITH changes AS (
    SELECT *, lead(batch_date) OVER (PARTITION BY terminal_id ORDER BY batch_date) AS effective_to
    FROM {snapshot_history_sql("terminal_snapshots")} WHERE now IS DISTINCT FROM before
)
SELECT terminal_id, unnest(now), batch_date AS effective_from, effective_to,
       effective_to IS NULL AS is_current
FROM changes WHERE now IS NOT NULL
"""

_DIFFERING_CLIENT_COLUMNS = ", ".join(
    f"if(now.{name} IS DISTINCT FROM before.{name}, ['{name}'], [])"
    for name in SNAPSHOT_COLUMNS["bank_clients"][1:]
)

CLIENT_CHANGE_FEED = f"""
SELECT batch_date, client_id,
       CASE WHEN before IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       if(change_type = 'update', flatten([{_DIFFERING_CLIENT_COLUMNS}]), []) AS changed_columns
FROM {snapshot_history_sql("bank_clients")}
WHERE now IS DISTINCT FROM before AND batch_date > (SELECT min(batch_date) FROM bank_clients)
"""

CAPTURE_CARD_CHANGES = """
WITH batches AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS batch_before,
           max(max(coalesce(update_dt, create_dt))) OVER (
               ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark
    FROM bank_cards GROUP BY batch_date
),
judged AS (
    SELECT DISTINCT batch_date, card_num, account AS account_num, create_dt, update_dt,
           coalesce(coalesce(update_dt, create_dt) > coalesce(mark, '-infinity'), false)
               AS is_captured,
           NOT EXISTS (
               FROM bank_cards earlier
               WHERE earlier.batch_date = batch_before AND earlier.card_num = card.card_num
                 AND earlier.account IS NOT DISTINCT FROM card.account
                 AND earlier.create_dt IS NOT DISTINCT FROM card.create_dt
                 AND earlier.update_dt IS NOT DISTINCT FROM card.update_dt
           ) AS is_different
    FROM bank_cards card JOIN batches USING (batch_date)
    WHERE card_num IS NOT NULL AND batch_before IS NOT NULL
)
FROM judged WHERE is_captured OR is_different
"""

TRANSACTIONS_WITH_TERMINAL_AS_OF = f"""
SELECT trans_id, trans_date, terminal, known.batch_date AS snapshot_date,
       terminal_type, terminal_city
FROM card_transactions
ASOF LEFT JOIN {deduplicated_snapshots_sql("terminal_snapshots")} known
    ON terminal = terminal_id AND trans_date::DATE >= known.batch_date
"""
