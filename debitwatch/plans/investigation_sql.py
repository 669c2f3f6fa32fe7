"""DuckDB reference queries for the fraud investigation jobs."""

from debitwatch.plans.common_sql import (
    CARD_DEBITS,
    CURRENT_HOLDERS,
    IS_REJECTED,
    latest,
    loaded,
    sum_or_zero_sql,
)
from debitwatch.plans.models_sql import FINAL_VERDICTS

FRAUD_EXPOSURE_BY_CITY = f"""
WITH {loaded()}
SELECT event_dt::DATE AS event_day, terminal_city, event_type, count(*) AS debit_count,
       count(DISTINCT passport) AS passport_count,
       {sum_or_zero_sql(where="oper_result = 'SUCCESS'")} AS paid_amt,
       {sum_or_zero_sql(where=IS_REJECTED)} AS blocked_amt
FROM status_events GROUP BY ALL
"""

SUSPECT_CASE_FILES = f"""
WITH {loaded()}
FROM (
    SELECT passport, list_sort(list(DISTINCT event_type)) AS event_types,
           list_sort(list(DISTINCT card_num)) AS cards
    FROM status_events GROUP BY passport
)
JOIN (
    SELECT passport, count(*) AS event_count, min(event_dt) AS first_event_dt,
           list(
               struct_pack(event_dt, trans_id, amt, event_type)
               ORDER BY event_dt DESC NULLS LAST, trans_id DESC NULLS LAST, amt DESC NULLS LAST,
                        event_type DESC
           )[1:5] AS latest_events
    FROM (SELECT DISTINCT passport, event_dt, trans_id, amt, event_type FROM status_events)
    GROUP BY passport
) USING (passport)
"""

EXPIRY_WATCHLIST = f"""
WITH documents AS (
    SELECT client_id, card_num, 'passport' AS kind, passport_num AS document_num,
           passport_valid_to AS ends_on
    FROM {CURRENT_HOLDERS}
    UNION ALL
    SELECT client_id, card_num, 'account', account, valid_to FROM {CURRENT_HOLDERS}
),
today AS (SELECT max(batch_date) AS today FROM bank_clients)
SELECT client_id, kind, document_num, ends_on, (ends_on - today)::INTEGER AS days_left,
       count(DISTINCT card_num) AS card_count
FROM documents, today WHERE card_num IS NOT NULL AND days_left BETWEEN 1 AND 30
GROUP BY ALL
"""

SHARED_PASSPORTS = f"""
SELECT passport_num, list_sort(list(DISTINCT client_id)) AS client_ids,
       count(DISTINCT (coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, '')))
           AS name_count,
       count(DISTINCT date_of_birth) AS birth_date_count,
       EXISTS (FROM passport_blacklist WHERE passport_num = clients.passport_num) AS ever_listed
FROM {latest("bank_clients")} clients
WHERE client_id IS NOT NULL AND passport_num IS NOT NULL
GROUP BY passport_num HAVING count(DISTINCT client_id) > 1
"""

_DIFFERING_DIGITS = " + ".join(
    f"(held[{n}] <> listed[{n}])::INTEGER" for n in range(1, 11)
)

BLACKLIST_NEAR_MATCHES = f"""
SELECT client_id, passport_num, listed_num, if(held = listed, 'format', 'one_digit') AS match_type
FROM (
    SELECT DISTINCT client_id, passport_num, regexp_replace(passport_num, '[^0-9]', '', 'g') AS held
    FROM {latest("bank_clients")} WHERE client_id IS NOT NULL AND length(held) = 10
)
JOIN (
    SELECT DISTINCT passport_num AS listed_num,
           regexp_replace(passport_num, '[^0-9]', '', 'g') AS listed
    FROM passport_blacklist WHERE length(listed) = 10
) ON left(held, 5) = left(listed, 5) OR right(held, 5) = right(listed, 5)
WHERE passport_num <> listed_num AND {_DIFFERING_DIGITS} <= 1
"""

COMPROMISED_TERMINALS = f"""
WITH debits AS (FROM {CARD_DEBITS} WHERE trans_date IS NOT NULL),
victims AS (
    SELECT card_num, min(trans_date) AS defrauded_at FROM debits
    WHERE trans_id IN (SELECT trans_id FROM fraud_reviews WHERE is_fraud) GROUP BY card_num
)
SELECT terminal,
       count(DISTINCT card_num) FILTER (
           trans_date < defrauded_at AND trans_date >= defrauded_at - INTERVAL 48 HOURS
       ) AS victim_cards,
       count(DISTINCT card_num) AS all_cards,
       victim_cards / all_cards AS victim_share
FROM debits LEFT JOIN victims USING (card_num)
WHERE terminal IS NOT NULL GROUP BY terminal HAVING victim_cards > 0
"""

RULE_VERDICT_AGREEMENT = f"""
WITH {loaded()}, verdicts AS ({FINAL_VERDICTS})
SELECT event_type, count(*) AS flagged_ids, count(is_fraud) AS judged_ids,
       count(*) FILTER (is_fraud) AS fraud_ids,
       fraud_ids / nullif(judged_ids, 0) AS "precision",
       fraud_ids / nullif((SELECT count(*) FROM verdicts WHERE is_fraud), 0) AS recall
FROM (
    SELECT trans_id, event_type FROM status_events
    UNION
    SELECT trans_id, event_type FROM behaviour_events
)
LEFT JOIN verdicts USING (trans_id)
WHERE trans_id IS NOT NULL GROUP BY event_type
"""
