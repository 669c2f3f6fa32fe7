"""DuckDB reference queries for the model-independent parts of the machine learning jobs."""

from debitwatch.plans.common_sql import CARD_DEBITS, IS_DEBIT, IS_REJECTED

FINAL_VERDICTS = """
SELECT trans_id, arg_max(is_fraud, review_id) AS is_fraud
FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY trans_id
"""

HELD_OUT_IDS = f"""
SELECT trans_id, min(batch_date) AS first_batch
FROM card_transactions WHERE {IS_DEBIT} AND trans_id IS NOT NULL GROUP BY trans_id
HAVING first_batch IN (SELECT DISTINCT batch_date FROM card_transactions ORDER BY 1 DESC LIMIT 2)
"""

CARD_FEATURES = f"""
SELECT card_num, ln(count(*)) AS log_count, avg(ln(amt)) AS log_amt,
       count(*) FILTER (oper_type = 'WITHDRAW') / count(*) AS withdraw_share,
       count(*) FILTER ({IS_REJECTED}) / count(*) AS reject_share
FROM {CARD_DEBITS} WHERE amt > 0 GROUP BY card_num
"""
