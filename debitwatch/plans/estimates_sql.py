"""DuckDB reference queries that compute exact results for validating the estimates."""

from debitwatch.plans.common_sql import (
    IS_DEBIT,
    KEYED_TRANSACTIONS,
    TRANSACTIONS_WITH_CITY,
)

EXACT_ACTIVE_CARDS = f"""
WITH uses AS (
    SELECT terminal_city, card_num, trans_date::DATE AS trans_day,
           min(trans_date::DATE) OVER (PARTITION BY terminal_city, card_num) AS first_day
    FROM {TRANSACTIONS_WITH_CITY} WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
)
SELECT terminal_city, trans_day, count(*) AS operation_count,
       count(DISTINCT card_num) AS cards_day,
       sum(count(DISTINCT card_num) FILTER (trans_day = first_day))
           OVER (PARTITION BY terminal_city ORDER BY trans_day)::BIGINT AS cards_to_date
FROM uses GROUP BY terminal_city, trans_day
"""

SORTED_DEBIT_AMOUNTS = f"""
SELECT terminal_city, oper_type, list(amt ORDER BY amt) AS amounts
FROM {TRANSACTIONS_WITH_CITY} WHERE {IS_DEBIT} AND amt IS NOT NULL GROUP BY ALL
"""

EXACT_HEAVY_CARDS = f"""
SELECT batch_date, card_num, count(*) AS approx_count,
       sum(count(*)) OVER (PARTITION BY batch_date)::BIGINT AS batch_rows
FROM {KEYED_TRANSACTIONS} WHERE card_num IS NOT NULL GROUP BY batch_date, card_num
QUALIFY approx_count > 0.002 * batch_rows
"""
