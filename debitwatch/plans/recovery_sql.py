"""DuckDB reference queries for the recovery drills, which must match a failure-free load."""

from debitwatch.plans.common_sql import INITIAL_WATERMARK, loaded, sum_or_zero_sql

_DAILY_WATERMARKS = f"""(
    SELECT batch_date, coalesce(max(max(trans_date)) OVER (ORDER BY batch_date), {INITIAL_WATERMARK})
        AS mark
    FROM card_transactions GROUP BY batch_date
) days"""

RESTART_INTERRUPTED_LOAD = f"""
WITH {loaded()}
SELECT days.batch_date, count(facts.batch_date) AS row_count, count(DISTINCT trans_id) AS id_count,
       {sum_or_zero_sql()} AS total_amt, mark
FROM {_DAILY_WATERMARKS} LEFT JOIN facts ON facts.batch_date = days.batch_date
GROUP BY ALL
"""

REPLAY_MISSED_DAY = f"""
WITH {loaded()}
SELECT batch_date,
       (SELECT count(*) FROM facts WHERE batch_date = days.batch_date) AS rows_loaded,
       (SELECT count(DISTINCT terminal_id) FROM terminals WHERE batch_date = days.batch_date)
           AS terminals_added,
       mark
FROM {_DAILY_WATERMARKS}
"""
