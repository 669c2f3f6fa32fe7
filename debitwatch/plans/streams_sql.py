"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from debitwatch.plans.common_sql import (
    CARD_DEBITS,
    CURRENT_HOLDERS,
    IS_DEBIT,
    IS_REJECTED,
    LAST_DAY,
    TRANSACTION_COLUMNS,
    deduplicated_snapshots_sql,
    loaded,
    sum_or_zero_sql,
)
from debitwatch.plans.ingest_sql import PARSED_LINES, TRANSACTION_LINES

STREAM_INGEST_ARRIVALS = f"""
WITH {loaded(f"batch_date <= {LAST_DAY}")}
SELECT *, (
    SELECT count(*) FROM status_events
    WHERE passport IS NOT DISTINCT FROM report.passport AND event_type = report.event_type
) AS debit_count
FROM report
"""

STREAM_STAGE_TRANSACTION_FILES = f"""
SELECT file_path, batch_date,
       count(line_no) - count(reason) AS good_lines, count(reason) AS bad_lines,
       {sum_or_zero_sql(where="reason IS NULL")} AS total_amt,
       max(trans_date) FILTER (reason IS NULL) AS latest_time
FROM (SELECT DISTINCT file_path, batch_date FROM {TRANSACTION_LINES})
LEFT JOIN {PARSED_LINES} USING (file_path, batch_date)
GROUP BY file_path, batch_date
"""

STREAM_DEDUPLICATE_TRANSACTIONS = (
    f"SELECT DISTINCT {TRANSACTION_COLUMNS} FROM card_transactions"
)

STREAM_CARD_UPSERTS = f"""
SELECT card_num, account AS account_num, create_dt, update_dt,
       min(batch_date) OVER (PARTITION BY card_num) AS first_batch, batch_date AS last_batch
FROM {deduplicated_snapshots_sql("bank_cards")} QUALIFY batch_date = max(batch_date) OVER (PARTITION BY card_num)
"""

_NUMBERED_DEBITS = (
    f"(SELECT *, row_number() OVER () AS arrival FROM {CARD_DEBITS}) debit"
)

STREAM_STATUS_ALERTS = f"""
SELECT * EXCLUDE (arrival) FROM (
    SELECT DISTINCT arrival, trans_id, trans_date, debit.card_num, amt, client_id,
           passport_num AS passport,
           CASE WHEN trans_date > valid_to THEN '2'
                WHEN trans_date > passport_valid_to THEN '1'
                WHEN passport_num IN (SELECT passport_num FROM passport_blacklist) THEN '1'
           END AS event_type
    FROM {_NUMBERED_DEBITS}
    JOIN {CURRENT_HOLDERS} holder ON left(holder.card_num, 19) = debit.card_num
)
WHERE event_type IS NOT NULL
"""

STREAM_BEHAVIOUR_ALERTS = f"""
WITH in_time AS (
    FROM {CARD_DEBITS} WHERE trans_date IS NOT NULL
    QUALIFY trans_date > coalesce(
        max(trans_date) OVER (
            PARTITION BY card_num ORDER BY batch_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ),
        '-infinity'
    )
)
SELECT card_num, trans_date, trans_id, amt, terminal_city,
       CASE WHEN lag(terminal_city) OVER history <> terminal_city THEN '3'
            WHEN {IS_REJECTED}
             AND amt < if(row_number() OVER history = 1, 1000, lag(amt) OVER history) THEN '4'
       END AS event_type
FROM in_time
WINDOW history AS (
    PARTITION BY card_num ORDER BY trans_date, trans_id, amt, terminal_city, oper_result
)
QUALIFY event_type IS NOT NULL
"""

STREAM_BLACKLIST_HITS = f"""
SELECT passport_num, entry_dt, count(*) AS debit_count, {sum_or_zero_sql()} AS total_amt,
       max(trans_date) AS last_debit
FROM {CARD_DEBITS}
JOIN (SELECT DISTINCT left(card_num, 19) AS card_num, passport_num FROM {CURRENT_HOLDERS})
    USING (card_num)
JOIN (SELECT passport_num, min(entry_dt) AS entry_dt FROM passport_blacklist GROUP BY ALL)
    USING (passport_num)
GROUP BY passport_num, entry_dt
"""

STREAM_TERMINAL_REJECT_WINDOWS = f"""
SELECT terminal, time_bucket(INTERVAL 30 MINUTES, trans_date) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS debit_count, count(*) FILTER ({IS_REJECTED}) AS reject_count
FROM card_transactions, (VALUES (0), (30)) starts (earlier)
WHERE {IS_DEBIT} AND terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal, window_start HAVING reject_count >= 3
"""

STREAM_CARD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS gap
    FROM {CARD_DEBITS} WHERE trans_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 20 MINUTES)
                  OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM gaps
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end,
       count(*) AS debit_count, count(*) FILTER ({IS_REJECTED}) AS reject_count,
       {sum_or_zero_sql()} AS total_amt
FROM numbered GROUP BY card_num, session_no
"""
