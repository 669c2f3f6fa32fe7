"""DuckDB reference queries for the activity jobs."""

from debitwatch.plans.common_sql import (
    CARD_DEBITS,
    IS_DEBIT,
    IS_REJECTED,
    TRANSACTIONS_WITH_CITY,
    loaded,
    sum_or_zero_sql,
    with_watermark_sql,
)

_LOADED_TRANSACTIONS = f"(FROM {with_watermark_sql(TRANSACTIONS_WITH_CITY)} WHERE mark IS NULL OR trans_date > mark)"
_IS_SUCCESSFUL = "oper_result = 'SUCCESS'"


def _lower_median(expr: str) -> str:
    return f"list({expr} ORDER BY {expr})[(count(*) + 1) // 2]"


TURNOVER_ROLLUP = f"""
SELECT (3 - bit_count(grouping(trans_day, terminal_city, oper_type)))::INTEGER AS depth,
       trans_day, terminal_city, oper_type,
       count(*) AS operation_count, count(*) FILTER ({IS_REJECTED}) AS reject_count,
       {sum_or_zero_sql(where=_IS_SUCCESSFUL)} AS success_amt
FROM (SELECT *, trans_date::DATE AS trans_day FROM {_LOADED_TRANSACTIONS})
GROUP BY ROLLUP (trans_day, terminal_city, oper_type)
"""

CLIENT_ACTIVITY_PROFILE = f"""
WITH {loaded()},
homes AS (
    SELECT client_id, terminal_city AS home_city
    FROM debits WHERE terminal_city IS NOT NULL GROUP BY client_id, terminal_city
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, terminal_city) = 1
)
SELECT client_id, count(DISTINCT card_num) AS card_count,
       count(*) FILTER ({IS_DEBIT}) AS debit_count,
       count(*) FILTER ({IS_DEBIT} AND {IS_REJECTED}) AS reject_count,
       {sum_or_zero_sql(where=f"{IS_DEBIT} AND {_IS_SUCCESSFUL}")} AS spent_amt,
       count(DISTINCT terminal_city) FILTER ({IS_DEBIT}) AS city_count,
       home_city,
       max(trans_date) FILTER ({IS_DEBIT}) AS last_debit
FROM mart LEFT JOIN homes USING (client_id)
WHERE client_id IS NOT NULL GROUP BY client_id, home_city
"""

TERMINAL_REJECT_RANKING = f"""
WITH rates AS (
    SELECT terminal, terminal_city, count(*) AS debit_count,
           count(*) FILTER ({IS_REJECTED}) AS reject_count,
           reject_count / debit_count AS reject_rate
    FROM {TRANSACTIONS_WITH_CITY} WHERE {IS_DEBIT} AND terminal IS NOT NULL
    GROUP BY terminal, terminal_city HAVING debit_count >= 20
)
SELECT terminal, terminal_city,
       row_number() OVER (
           PARTITION BY terminal_city ORDER BY reject_rate DESC, debit_count DESC, terminal
       )::INTEGER AS city_rank,
       debit_count, reject_count, reject_rate
FROM rates QUALIFY city_rank <= 10
"""

ACCOUNT_DAILY_FLOW = f"""
WITH owners AS (
    SELECT left(card_num, 19) AS card_num, account AS account_num
    FROM bank_cards WHERE account IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY left(card_num, 19) ORDER BY batch_date DESC, account DESC
    ) = 1
),
days AS (
    SELECT account_num, trans_date::DATE AS trans_day,
           {sum_or_zero_sql(where="oper_type = 'DEPOSIT'")} AS inflow, {sum_or_zero_sql(where=IS_DEBIT)} AS outflow
    FROM {_LOADED_TRANSACTIONS} JOIN owners USING (card_num)
    WHERE trans_date IS NOT NULL AND {_IS_SUCCESSFUL} AND (oper_type = 'DEPOSIT' OR {IS_DEBIT})
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY account_num ORDER BY trans_day) AS running_net
FROM days
"""

CARD_VELOCITY = f"""
SELECT DISTINCT card_num, trans_date,
       count(*) OVER last_hour AS count_1h,
       coalesce(sum(amt) OVER last_hour, 0)::DECIMAL(28, 2) AS amt_1h,
       count(*) OVER last_day AS count_24h,
       coalesce(sum(amt) OVER last_day, 0)::DECIMAL(28, 2) AS amt_24h
FROM {CARD_DEBITS} WHERE trans_date IS NOT NULL
WINDOW last_hour AS (
           PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 3599 SECONDS PRECEDING
       ),
       last_day AS (
           PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 86399 SECONDS PRECEDING
       )
"""

CITY_TRANSITIONS = f"""
WITH moves AS (
    SELECT card_num, lag(terminal_city) OVER history AS from_city, terminal_city AS to_city,
           date_diff('second', lag(trans_date) OVER history, trans_date) AS gap
    FROM (SELECT DISTINCT card_num, trans_date, terminal_city FROM {CARD_DEBITS})
    WHERE trans_date IS NOT NULL AND terminal_city IS NOT NULL
    WINDOW history AS (PARTITION BY card_num ORDER BY trans_date, terminal_city)
)
SELECT from_city, to_city, count(*) AS move_count, count(DISTINCT card_num) AS card_count,
       count(*) FILTER (gap <= 3600) AS within_hour_count, {_lower_median("gap")} AS median_gap
FROM moves WHERE from_city <> to_city GROUP BY from_city, to_city
"""

AMOUNT_OUTLIERS = f"""
WITH debits AS (SELECT trans_id, trans_date, card_num, amt FROM {CARD_DEBITS} WHERE amt > 0),
centred AS (
    FROM debits JOIN (
        SELECT card_num, {_lower_median("amt")} AS median_amt
        FROM debits GROUP BY card_num HAVING count(*) >= 10
    ) USING (card_num)
)
FROM centred JOIN (
    SELECT card_num, {_lower_median("abs(amt - median_amt)")}::DECIMAL(18, 2) AS spread
    FROM centred GROUP BY card_num
) USING (card_num)
WHERE amt > median_amt + 20 * spread::DECIMAL(28, 2)
"""
