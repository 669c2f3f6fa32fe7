"""DuckDB reference queries for the report jobs."""

from debitwatch.plans.common_sql import (
    ALL_RULES_REPORT,
    LAST_DAY,
    RULES,
    deduplicated_snapshots_sql,
    latest,
    loaded,
)

FRAUD_REPORT = f"WITH {loaded()} FROM report"

FRAUD_REPORT_ALL_RULES = f"WITH {loaded()} {ALL_RULES_REPORT}"


def _latest_records_sql(table: str, key: str) -> str:
    return f"(FROM {deduplicated_snapshots_sql(table)} QUALIFY batch_date = max(batch_date) OVER (PARTITION BY {key}))"


FRAUD_REPORT_SCD1 = f"""
WITH {loaded()}
FROM (
    WITH clients AS {_latest_records_sql("bank_clients", "client_id")},
         accounts AS {_latest_records_sql("bank_accounts", "account")},
         cards AS {_latest_records_sql("bank_cards", "card_num")},
         {RULES}
    FROM report
)
"""

FRAUD_REPORT_EXPORT = f"""
WITH {loaded()}
SELECT row_number() OVER (ORDER BY report.passport NULLS LAST, event_type) - 1 AS row_no,
       * REPLACE (nullif(passport, '') AS passport, nullif(phone, '') AS phone),
       (SELECT coalesce(max(trans_date), max(batch_date)) FROM {latest("card_transactions")})
           AS as_of
FROM report
"""

REFRESH_REPORT_CHANGES = f"""
SELECT today.passport, today.event_type,
       if(before.event_type IS NULL, 'new', 'updated') AS change_type,
       today.event_dt, before.event_dt AS previous_event_dt, today.fio, today.phone
FROM (WITH {loaded(f"batch_date <= {LAST_DAY}")} FROM report) today
LEFT JOIN (WITH {loaded(f"batch_date < {LAST_DAY}")} FROM report) before
    ON today.passport IS NOT DISTINCT FROM before.passport AND today.event_type = before.event_type
WHERE before.event_type IS NULL
   OR today.event_dt IS DISTINCT FROM before.event_dt
   OR today.fio IS DISTINCT FROM before.fio
   OR today.phone IS DISTINCT FROM before.phone
"""

TRANSACTION_MART = f"WITH {loaded()} FROM mart"
