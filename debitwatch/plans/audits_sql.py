"""DuckDB reference queries for the audit jobs."""

from debitwatch.plans.common_sql import (
    TRANSACTION_COLUMNS,
    SNAPSHOT_COLUMNS,
    deduplicated_snapshots_sql,
)
from debitwatch.schemas import ALL_FEEDS

_TEXT_COLUMNS = [
    (feed, *column) for feed in ALL_FEEDS for column in feed.max_lengths.items()
]

VALIDATE_FEED_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{feed.source}' AS table_name, batch_date, '{name}' AS column_name,
           count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (length({name}) > {limit}) AS too_long_count,
           count(*) FILTER ({name} <> trim({name}, ' ')) AS padded_count,
           max(length({name}))::INTEGER AS max_length
    FROM {feed.source} GROUP BY batch_date""" for feed, name, limit in _TEXT_COLUMNS)

OVERLONG_FEED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{feed.source}' AS table_name, batch_date, {next(iter(feed.max_lengths))} AS key_value,
           '{name}' AS column_name, {name} AS value, {limit}::BIGINT AS max_length
    FROM {feed.source} WHERE length({name}) > {limit}"""
    for feed, name, limit in _TEXT_COLUMNS
)

DIMENSION_KEY_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, batch_date, {key} AS key_value,
           CASE WHEN {key} IS NULL THEN 'null_key'
                WHEN count(DISTINCT whole) > 1 THEN 'conflicting'
                ELSE 'repeated'
           END AS problem,
           count(*) AS row_count, count(DISTINCT whole) AS version_count
    FROM {table} whole GROUP BY batch_date, {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, (key, *_) in SNAPSHOT_COLUMNS.items()
)

STALE_DIMENSION_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, '{name}' AS column_name,
           first({name} ORDER BY batch_date)::VARCHAR AS stored_value,
           last({name} ORDER BY batch_date)::VARCHAR AS source_value
    FROM {deduplicated_snapshots_sql(table)} GROUP BY {key} HAVING stored_value IS DISTINCT FROM source_value"""
    for table, (key, *attributes) in SNAPSHOT_COLUMNS.items()
    for name in attributes
)


def _orphan_keys_sql(
    name: str, child: str, foreign_key: str, parent: str, parent_key: str
) -> str:
    return f"""
    SELECT '{name}' AS link_name, batch_date, missing_value, count(*) AS row_count
    FROM (SELECT batch_date, {foreign_key} AS missing_value FROM {child}) child
    WHERE NOT EXISTS (FROM {parent} WHERE batch_date = child.batch_date AND {parent_key} = missing_value)
    GROUP BY ALL"""


REFERENTIAL_INTEGRITY_AUDIT = " UNION ALL ".join(
    _orphan_keys_sql(*relationship)
    for relationship in (
        (
            "transaction_card",
            "card_transactions",
            "trim(card_num, ' ')",
            "bank_cards",
            "left(card_num, 19)",
        ),
        (
            "transaction_terminal",
            "card_transactions",
            "terminal",
            "terminal_snapshots",
            "terminal_id",
        ),
        ("card_account", "bank_cards", "account", "bank_accounts", "account"),
        ("account_client", "bank_accounts", "client", "bank_clients", "client_id"),
    )
)

REPEATED_TRANSACTION_IDS = f"""
SELECT trans_id, count(*) AS row_count, count(DISTINCT ({TRANSACTION_COLUMNS})) AS version_count,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       CASE WHEN version_count = 1 THEN 'copy'
            WHEN count(DISTINCT (trans_date, card_num)) = 1 THEN 'correction'
            ELSE 'collision'
       END AS kind
FROM card_transactions WHERE trans_id IS NOT NULL GROUP BY trans_id HAVING count(*) > 1
"""
