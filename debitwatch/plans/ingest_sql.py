"""DuckDB reference queries for the inbox ingestion jobs that don't parse workbooks."""


def dated_files_sql(table: str, prefix: str, suffix: str) -> str:
    """Build a subquery selecting inbox rows for one daily file type, with their batch date."""
    date_digits = (
        rf"regexp_extract(file_path, '(?:^|/){prefix}_([0-9]{{8}})\.{suffix}$', 1)"
    )
    return f"""(
        SELECT *, try_strptime({date_digits}, '%d%m%Y')::DATE AS batch_date
        FROM {table} WHERE year(batch_date) > 0
    )"""


TRANSACTION_LINES = dated_files_sql("inbox_lines", "transactions", "txt")

DISCOVER_BATCHES = f"""
WITH files AS (
    SELECT file_path, batch_date, 'transactions' AS kind, count(*) FILTER (line_no > 1) AS lines
    FROM {TRANSACTION_LINES} GROUP BY ALL
    UNION ALL
    SELECT file_path, batch_date, 'terminals', NULL
    FROM {dated_files_sql("inbox_workbooks", "terminals", "xlsx")}
    UNION ALL
    SELECT file_path, batch_date, 'blacklist', NULL
    FROM {dated_files_sql("inbox_workbooks", "passport_blacklist", "xlsx")}
),
batches AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder, batch_date, max(lines) AS data_lines,
           bool_or(kind = 'terminals') AS has_terminals,
           bool_or(kind = 'blacklist') AS has_blacklist,
           count(DISTINCT kind) = 3 AS is_complete
    FROM files WHERE contains(file_path, '/') GROUP BY ALL
)
SELECT *, if(is_complete, rank() OVER (PARTITION BY folder, is_complete ORDER BY batch_date), NULL)
              ::INTEGER AS load_order
FROM batches
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'
_RECORD_PATTERN = "^" + ";".join([_FIELD_PATTERN] * 7) + "$"

PARSED_LINES = rf"""(
    WITH records AS (
        SELECT *, regexp_replace(line_text, '\r$', '') AS record
        FROM {TRANSACTION_LINES} WHERE line_no <> 1 AND record <> ''
    ),
    fields AS (
        SELECT *, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [regexp_extract(record, '{_RECORD_PATTERN}', 1),
                          regexp_extract(record, '{_RECORD_PATTERN}', 2),
                          regexp_extract(record, '{_RECORD_PATTERN}', 3),
                          regexp_extract(record, '{_RECORD_PATTERN}', 4),
                          regexp_extract(record, '{_RECORD_PATTERN}', 5),
                          regexp_extract(record, '{_RECORD_PATTERN}', 6),
                          regexp_extract(record, '{_RECORD_PATTERN}', 7)]
        ] AS f
        FROM records
    )
    SELECT file_path, line_no, batch_date, f[1] AS trans_id,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS trans_date, f[4] AS card_num,
           f[5] AS oper_type, try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amt,
           f[6] AS oper_result, f[7] AS terminal,
           CASE WHEN NOT regexp_matches(record, '{_RECORD_PATTERN}') THEN 'fields'
                WHEN f[2] IS DISTINCT FROM strftime(trans_date, '%Y-%m-%d %H:%M:%S')
                  OR year(trans_date) < 1 THEN 'time'
                WHEN NOT regexp_full_match(f[3], '-?[0-9]{{1,16}}(,[0-9]{{1,2}})?') THEN 'amount'
                WHEN length(f[1]) > 20 OR length(f[4]) > 20 OR length(f[5]) > 12
                  OR length(f[6]) > 10 OR length(f[7]) > 12 THEN 'length'
           END AS reason,
           line_text
    FROM fields
)"""

READ_TRANSACTION_FILES = f"""
SELECT * EXCLUDE (reason, line_text) FROM {PARSED_LINES} WHERE reason IS NULL
"""

QUARANTINE_TRANSACTION_LINES = f"""
SELECT file_path, line_no, reason, line_text FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""
