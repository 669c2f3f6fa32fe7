"""DuckDB reference queries for the warehouse maintenance jobs."""

from debitwatch.plans.common_sql import (
    INITIAL_WATERMARK,
    LAST_DAY,
    RULES,
    SNAPSHOT_COLUMNS,
    loaded,
)
from debitwatch.plans.loads_sql import WAREHOUSE_TABLE_SPECS
from debitwatch.schemas import ALL_FEEDS, Feed


def _valid_length_rows_cte(feed: Feed) -> str:
    length_checks = (
        f"coalesce(length({name}), 0) <= {limit}"
        for name, limit in feed.max_lengths.items()
    )
    return f"fitting_{feed.source} AS (FROM {feed.source} WHERE {' AND '.join(length_checks)})"


def _length_enforcement_stats_sql(table_name: str, relation: str, source: str) -> str:
    def row_count_sql(table: str) -> str:
        return f"(SELECT count(*) FROM {table} WHERE batch_date = day)"

    return f"""
    SELECT day, '{table_name}' AS table_name, {row_count_sql(source)} AS rows_received,
           {row_count_sql(source)} - {row_count_sql(f"fitting_{source}")} AS rows_rejected,
           {row_count_sql(relation)} AS rows_inserted
    FROM days"""


_WATERMARK = f"(SELECT coalesce(max(trans_date), {INITIAL_WATERMARK}) FROM facts WHERE batch_date <= day)"

ENFORCE_LENGTHS_ON_LOAD = f"""
WITH {", ".join(map(_valid_length_rows_cte, ALL_FEEDS))},
days AS ({" UNION ".join(f"SELECT batch_date AS day FROM {feed.source}" for feed in ALL_FEEDS)}),
exports AS (
    SELECT day AS exported_on
    FROM days, LATERAL (WITH {loaded("batch_date <= day", "fitting_")} FROM report)
),
{loaded(prefix="fitting_")}
SELECT day AS batch_date, figures.* EXCLUDE (day), {_WATERMARK} AS mark,
       (SELECT count(*) FROM exports WHERE exported_on = day) AS exported_rows
FROM ({" UNION ALL ".join(_length_enforcement_stats_sql(table_name, relation, source) for table_name, relation, _, source, _ in WAREHOUSE_TABLE_SPECS)})
    figures
"""


def _converted_dimension_cte(dimension: str, source: str) -> str:
    key, *attributes = SNAPSHOT_COLUMNS[source]
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("batch_date", *attributes)
    )
    return f"""converted_{dimension} AS (
        FROM (FROM {dimension} UNION ALL FROM {source} WHERE batch_date = {LAST_DAY})
        WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )"""


def _report_counts_sql(dimension_ctes: str = "") -> str:
    return f"""(
        WITH terminals AS (FROM terminal_snapshots LIMIT 0), {dimension_ctes} {RULES}
        SELECT passport, event_type, max(event_dt) AS event_dt, count(*) AS debits
        FROM status_events GROUP BY ALL
    )"""


_MASTER_TABLES = ("clients", "accounts", "cards")

MIGRATE_WAREHOUSE_TO_SCD1 = f"""
SELECT coalesce(old.passport, new.passport) AS passport,
       coalesce(old.event_type, new.event_type) AS event_type,
       CASE WHEN new.debits IS NULL THEN 'cleared' WHEN old.debits IS NULL THEN 'new' ELSE 'kept'
       END AS outcome,
       old.event_dt AS old_event_dt, new.event_dt AS new_event_dt,
       coalesce(old.debits, 0) AS old_debits, coalesce(new.debits, 0) AS new_debits
FROM (WITH {loaded(f"batch_date < {LAST_DAY}")} FROM {_report_counts_sql()}) old
FULL JOIN (
    WITH {loaded(f"batch_date <= {LAST_DAY}")},
    {", ".join(_converted_dimension_cte(name, f"bank_{name}") for name in _MASTER_TABLES)}
    FROM {_report_counts_sql("".join(f"{name} AS (FROM converted_{name})," for name in _MASTER_TABLES))}
) new ON old.passport IS NOT DISTINCT FROM new.passport AND old.event_type = new.event_type
"""


def _table_stats_as_of_sql(table_name: str, relation: str, key: str) -> str:
    return f"""
    SELECT day AS as_of, '{table_name}' AS table_name,
           (SELECT count(*) FROM {relation} WHERE batch_date <= day) AS row_count,
           (SELECT count(DISTINCT {key}) FROM {relation} WHERE batch_date <= day) AS key_count,
           {_WATERMARK} AS mark
    FROM days"""


COMPACT_CLOSED_MONTHS = f"""
WITH {loaded()},
days AS (
    SELECT max(batch_date) AS day FROM card_transactions GROUP BY date_trunc('month', batch_date)
    UNION
    SELECT batch_date FROM card_transactions WHERE batch_date >= date_trunc('month', {LAST_DAY})
)
{" UNION ALL ".join(_table_stats_as_of_sql(*spec[:3]) for spec in WAREHOUSE_TABLE_SPECS)}
"""
