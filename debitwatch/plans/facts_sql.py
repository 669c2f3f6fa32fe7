"""DuckDB reference queries for the fact jobs."""

from debitwatch.plans.common_sql import (
    INITIAL_WATERMARK,
    TRANSACTION_COLUMNS,
    latest,
    loaded,
    sum_or_zero_sql,
    with_watermark_sql,
)

_TRANSACTIONS_WITH_LOAD_FLAG = f"""(
    SELECT *, coalesce(mark IS NULL OR trans_date > mark, false) AS loads
    FROM {with_watermark_sql("card_transactions")}
)"""

LOAD_FACT_TRANSACTIONS = (
    f"WITH {loaded()} SELECT {TRANSACTION_COLUMNS}, batch_date FROM facts"
)

LOAD_PASSPORT_BLACKLIST = f"""
WITH {loaded()} SELECT passport_num, entry_dt, batch_date FROM blacklist
"""

UPSERT_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS}, min(batch_date) OVER (PARTITION BY trans_id) AS first_batch,
       batch_date AS last_batch
FROM card_transactions WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY batch_date DESC, trans_date DESC NULLS LAST, amt DESC NULLS LAST,
             card_num DESC NULLS LAST, oper_type DESC NULLS LAST, oper_result DESC NULLS LAST,
             terminal DESC NULLS LAST
) = 1
"""

LOAD_MARK_RECONCILIATION = f"""
SELECT batch_date, max(trans_date) AS batch_max,
       coalesce(mark, {INITIAL_WATERMARK}) AS old_mark,
       coalesce(greatest(mark, max(trans_date)), {INITIAL_WATERMARK}) AS new_mark,
       count(*) AS rows_received,
       count(*) FILTER (loads) AS rows_loaded,
       count(*) FILTER (NOT loads) AS rows_dropped,
       {sum_or_zero_sql(where="loads")} AS amt_loaded,
       {sum_or_zero_sql(where="NOT loads")} AS amt_dropped
FROM {_TRANSACTIONS_WITH_LOAD_FLAG} GROUP BY batch_date, mark
"""

LATE_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS}, batch_date, date_diff('second', trans_date, mark) AS seconds_behind,
       CASE WHEN trans_date IS NULL THEN 'no_time'
            WHEN batch_date > min(batch_date) OVER (PARTITION BY {TRANSACTION_COLUMNS}) THEN 'resent'
            WHEN trans_id IS NOT NULL
             AND batch_date > min(batch_date) OVER (PARTITION BY trans_id) THEN 'changed'
            ELSE 'lost'
       END AS reason
FROM {_TRANSACTIONS_WITH_LOAD_FLAG} QUALIFY NOT loads
"""

MISSED_BLACKLIST_ENTRIES = f"""
SELECT passport_num, min(batch_date) AS first_batch, min(entry_dt) AS entry_dt,
       (
           SELECT count(DISTINCT client_id) FROM {latest("bank_clients")} clients
           WHERE clients.passport_num = listed.passport_num
       ) AS client_count
FROM {with_watermark_sql("passport_blacklist")} listed
WHERE passport_num IS NOT NULL
GROUP BY passport_num
HAVING count(*) FILTER (mark IS NULL OR listed.entry_dt > mark) = 0
"""
