"""Shared fragments for the DuckDB reference queries. Input tables are views of the same name."""

IS_DEBIT = "oper_type IN ('PAYMENT', 'WITHDRAW')"
IS_REJECTED = "contains(oper_result, 'REJECT')"
INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"
OPEN_END = "TIMESTAMP '9999-12-31'"
TRANSACTION_COLUMNS = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)

# The key of each snapshot table, followed by its attributes in schema order.
SNAPSHOT_COLUMNS = {
    "terminal_snapshots": (
        "terminal_id",
        "terminal_type",
        "terminal_city",
        "terminal_address",
    ),
    "bank_clients": (
        "client_id",
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
    "bank_accounts": ("account", "valid_to", "client"),
    "bank_cards": ("card_num", "account", "create_dt", "update_dt"),
}


def sum_or_zero_sql(amount: str = "amt", where: str = "true") -> str:
    """Build a sum expression that returns 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def latest(table: str) -> str:
    """Build a subquery that selects a table's latest batch."""
    return f"(FROM {table} WHERE batch_date = (SELECT max(batch_date) FROM {table}))"


def deduplicated_snapshots_sql(table: str) -> str:
    """Build a subquery that keeps the greatest row per key and batch of a snapshot table."""
    key, *attributes = SNAPSHOT_COLUMNS[table]
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in attributes)
    return f"""(
        FROM {table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}, batch_date ORDER BY {order_by}) = 1
    )"""


def snapshot_history_sql(table: str) -> str:
    """Build a subquery with one row per key and snapshot date since the key first appeared.

    ``now`` and ``before`` are the current and previous attribute structs, null if the key is absent.
    """
    key, *attributes = SNAPSHOT_COLUMNS[table]
    return f"""(
        SELECT *, lag(now) OVER (PARTITION BY {key} ORDER BY batch_date) AS before
        FROM (SELECT {key}, min(batch_date) AS first_seen FROM {deduplicated_snapshots_sql(table)} GROUP BY ALL)
        JOIN (SELECT DISTINCT batch_date FROM {table}) ON batch_date >= first_seen
        LEFT JOIN (
            SELECT {key}, batch_date, struct_pack({", ".join(attributes)}) AS now
            FROM {deduplicated_snapshots_sql(table)}
        ) USING ({key}, batch_date)
    )"""


def with_watermark_sql(table: str, transactions: str = "card_transactions") -> str:
    """Build a subquery adding the watermark ``mark``: the max transaction time of prior batches."""
    return f"""(
        SELECT *, (
            SELECT max(trans_date) FROM {transactions} earlier
            WHERE earlier.batch_date < delivered.batch_date
        ) AS mark
        FROM {table} delivered
    )"""


def loaded(batch_filter: str = "true", prefix: str = "") -> str:
    """Build the CTEs for the insert-only warehouse, its mart and the fraud rules.

    Args:
        batch_filter: SQL predicate that selects the batches to load.
        prefix: String prepended to each input table name.
    """

    def source_sql(table: str) -> str:
        return f"(FROM {prefix}{table} WHERE {batch_filter})"

    def first_batch_sql(relation: str, key: str) -> str:
        first_batch_date = f"min(batch_date) OVER (PARTITION BY {key})"
        return (
            f"FROM {relation} QUALIFY {key} IS NULL OR batch_date = {first_batch_date}"
        )

    def after_watermark_sql(table: str, time_col: str) -> str:
        watermarked = with_watermark_sql(
            source_sql(table), source_sql("card_transactions")
        )
        return f"(SELECT * EXCLUDE (mark) FROM {watermarked} WHERE mark IS NULL OR {time_col} > mark)"

    return f"""
    facts AS {after_watermark_sql("card_transactions", "trans_date")},
    blacklist AS ({first_batch_sql(after_watermark_sql("passport_blacklist", "entry_dt"), "passport_num")}),
    terminals AS ({first_batch_sql(source_sql("terminal_snapshots"), "terminal_id")}),
    clients AS ({first_batch_sql(source_sql("bank_clients"), "client_id")}),
    accounts AS ({first_batch_sql(source_sql("bank_accounts"), "account")}),
    cards AS ({first_batch_sql(source_sql("bank_cards"), "card_num")}),
    {RULES}"""


def report_rows_sql(events: str) -> str:
    """Build a query for the maximum event time, name and phone per passport and event type."""
    return f"""
        SELECT max(event_dt) AS event_dt, passport, max(fio) AS fio, max(phone) AS phone,
               event_type, max(event_dt) AS report_dt
        FROM {events} GROUP BY passport, event_type"""


RULES = f"""
    mart AS (
        SELECT client_id, concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
               passport_num, passport_valid_to, phone, valid_to AS acc_valid_to, cards.card_num,
               trans_id, trans_date, oper_type, amt, oper_result, terminal, terminal_city
        FROM clients
        LEFT JOIN accounts ON client = client_id
        LEFT JOIN cards ON cards.account = accounts.account
        LEFT JOIN facts ON trim(facts.card_num, ' ') = left(cards.card_num, 19)
        LEFT JOIN terminals ON terminal_id = terminal
    ),
    debits AS (FROM mart WHERE {IS_DEBIT}),
    status_events AS (
        SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone, card_num,
               amt, oper_result, terminal_city,
               CASE WHEN trans_date > acc_valid_to THEN '2'
                    WHEN trans_date > passport_valid_to THEN '1'
                    WHEN passport_num IN (SELECT passport_num FROM blacklist) THEN '1'
               END AS event_type
        FROM debits WHERE event_type IS NOT NULL
    ),
    report AS ({report_rows_sql("status_events")}),
    attempts AS (
        SELECT card_num, passport_num, trans_date, amt, terminal_city,
               min(trans_id) AS trans_id, min(oper_result) AS oper_result,
               count(trans_id) AS count_transactions,
               max(client_id) AS client_id, max(fio) AS fio, max(phone) AS phone
        FROM debits GROUP BY ALL
    ),
    compared AS (
        SELECT *,
               if(row_number() OVER history = 1, 1000, lag(amt) OVER history) AS previous_amt,
               if(row_number() OVER history = 1, terminal_city, lag(terminal_city) OVER history)
                   AS previous_city,
               date_diff('second', lag(trans_date) OVER history, trans_date) AS gap_seconds
        FROM attempts
        WINDOW history AS (
            PARTITION BY card_num, passport_num ORDER BY trans_date, trans_id, amt, terminal_city
        )
    ),
    behaviour_events AS (
        SELECT *, CASE WHEN previous_city <> terminal_city THEN '3'
                       WHEN {IS_REJECTED} AND amt < previous_amt THEN '4'
                  END AS event_type
        FROM compared WHERE event_type IS NOT NULL
    )"""

_EVENTS = (
    "(SELECT *, trans_date AS event_dt, passport_num AS passport FROM behaviour_events)"
)
ALL_RULES_REPORT = f"FROM report UNION ALL {report_rows_sql(_EVENTS)}"

LAST_DAY = "(SELECT max(batch_date) FROM card_transactions)"

KEYED_TRANSACTIONS = (
    "(SELECT * REPLACE (trim(card_num, ' ') AS card_num) FROM card_transactions)"
)

TRANSACTIONS_WITH_CITY = f"""(
    FROM {KEYED_TRANSACTIONS}
    LEFT JOIN (
        SELECT terminal_id AS terminal, max(terminal_city) AS terminal_city
        FROM (
            FROM terminal_snapshots
            QUALIFY batch_date = max(batch_date) OVER (PARTITION BY terminal_id)
        )
        GROUP BY ALL
    ) USING (terminal)
)"""

CARD_DEBITS = (
    f"(FROM {TRANSACTIONS_WITH_CITY} WHERE {IS_DEBIT} AND card_num IS NOT NULL)"
)

CURRENT_HOLDERS = f"""(
    SELECT client_id, passport_num, passport_valid_to, account, valid_to, card_num
    FROM {latest("bank_clients")}
    JOIN {latest("bank_accounts")} ON client = client_id
    JOIN {latest("bank_cards")} USING (account)
)"""
