"""DuckDB reference queries for the evidence jobs."""

from debitwatch.plans.common_sql import CARD_DEBITS, IS_REJECTED, loaded

_DEBIT_COLUMNS = "trans_id, trans_date, card_num, amt, client_id, passport_num"
_ATTEMPT_COLUMNS = "card_num, passport_num, trans_date, amt, terminal_city, trans_id"


def _debits_after_sql(expiry_col: str) -> str:
    return f"""
    WITH {loaded()}
    SELECT {_DEBIT_COLUMNS}, {expiry_col}, (trans_date::DATE - {expiry_col})::INTEGER AS days_overdue
    FROM debits WHERE trans_date > {expiry_col}"""


EXPIRED_PASSPORT_DEBITS = _debits_after_sql("passport_valid_to")

EXPIRED_ACCOUNT_DEBITS = _debits_after_sql("acc_valid_to")

BLACKLISTED_PASSPORT_DEBITS = f"""
WITH {loaded()}
SELECT {_DEBIT_COLUMNS}, entry_dt, trans_date < entry_dt AS before_listing
FROM debits
JOIN (SELECT passport_num, min(entry_dt) AS entry_dt FROM blacklist GROUP BY ALL)
    USING (passport_num)
"""

STATUS_EVENTS = f"WITH {loaded()} FROM status_events"

POINT_IN_TIME_STATUS_EVENTS = f"""
FROM (
    SELECT DISTINCT trans_id, trans_date, debit.card_num, amt, client_id, passport_num,
           CASE WHEN trans_date > valid_to THEN 'account_expired'
                WHEN trans_date > passport_valid_to THEN 'passport_expired'
                WHEN EXISTS (
                    FROM passport_blacklist
                    WHERE passport_num = owner.passport_num AND entry_dt <= trans_date
                ) THEN 'passport_listed'
           END AS reason
    FROM {CARD_DEBITS} debit
    JOIN bank_cards card
        ON left(card.card_num, 19) = debit.card_num AND card.batch_date = trans_date::DATE
    JOIN bank_accounts contract
        ON contract.account = card.account AND contract.batch_date = card.batch_date
    JOIN bank_clients owner ON client_id = client AND owner.batch_date = card.batch_date
)
WHERE reason IS NOT NULL
"""

DEBIT_ATTEMPTS = f"WITH {loaded()} FROM attempts"

CLIENT_TIMELINE = f"""
WITH {loaded()}
SELECT row_number() OVER (
           ORDER BY fio, trans_date, card_num, passport_num, trans_id, amt, terminal_city
       ) AS row_no,
       fio, {_ATTEMPT_COLUMNS}, oper_result,
       (previous_amt::DECIMAL(19, 2) - amt)::DECIMAL(19, 2) AS amount_drop,
       previous_city <> terminal_city AS city_changed
FROM compared
"""

DIFFERENT_CITY_DEBITS = f"""
WITH {loaded()}
SELECT {_ATTEMPT_COLUMNS}, previous_city, gap_seconds FROM compared WHERE previous_city <> terminal_city
"""

AMOUNT_PROBING_DEBITS = f"""
WITH {loaded()}
SELECT {_ATTEMPT_COLUMNS}, oper_result, previous_amt
FROM compared WHERE {IS_REJECTED} AND amt < previous_amt
"""

BEHAVIOUR_EVENTS = (
    f"WITH {loaded()} SELECT {_ATTEMPT_COLUMNS}, event_type FROM behaviour_events"
)

RAPID_BEHAVIOUR_EVENTS = f"""
WITH {loaded()}
SELECT {_ATTEMPT_COLUMNS},
       CASE WHEN previous_city <> terminal_city AND gap_seconds <= 3600 THEN '3'
            WHEN {IS_REJECTED} AND amt < previous_amt AND gap_seconds <= 1200 THEN '4'
       END AS event_type
FROM compared WHERE event_type IS NOT NULL
"""

AMOUNT_PROBING_RUNS = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result
              ) AS place
    FROM (SELECT DISTINCT card_num, trans_date, trans_id, amt, oper_result FROM {CARD_DEBITS})
    WHERE trans_date IS NOT NULL AND amt IS NOT NULL
),
walked_back AS (
    SELECT card_num, trans_date, trans_id, amt, place, 0::BIGINT AS reject_count,
           trans_date AS first_date, amt AS first_amt
    FROM numbered WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT run.card_num, run.trans_date, run.trans_id, run.amt, run.place, reject_count + 1,
           earlier.trans_date, earlier.amt
    FROM walked_back run
    JOIN numbered earlier
        ON earlier.card_num = run.card_num AND earlier.place = run.place - reject_count - 1
    WHERE {IS_REJECTED} AND earlier.amt > first_amt
)
SELECT * EXCLUDE (place) FROM walked_back WHERE reject_count >= 2
QUALIFY reject_count = max(reject_count) OVER (PARTITION BY card_num, place)
"""
