"""DuckDB reference queries for the graph analysis jobs."""

from debitwatch.plans.common_sql import CARD_DEBITS

_LINKED_CLIENTS = """
identities AS (
    SELECT DISTINCT client_id, passport_num, phone FROM bank_clients WHERE client_id IS NOT NULL
),
listed AS (
    SELECT DISTINCT client_id FROM identities SEMI JOIN passport_blacklist USING (passport_num)
),
links AS (
    SELECT one.client_id, other.client_id AS neighbour
    FROM identities one JOIN identities other USING (passport_num) WHERE passport_num <> ''
    UNION
    SELECT one.client_id, other.client_id
    FROM identities one JOIN identities other USING (phone) WHERE phone <> ''
)"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {_LINKED_CLIENTS},
reached AS (
    SELECT client_id, client_id AS origin FROM identities
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (client_id)
)
SELECT client_id, group_id, count(*) OVER ring AS group_size,
       count(listed.client_id) OVER ring AS listed_clients
FROM (SELECT client_id, min(origin) AS group_id FROM reached GROUP BY client_id)
LEFT JOIN listed USING (client_id)
WINDOW ring AS (PARTITION BY group_id)
"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINKED_CLIENTS},
reached (client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM listed
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN links USING (client_id)
    WHERE neighbour NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY neighbour
)
FROM reached
"""

_ITERATIONS = ",".join(f"""
terminals_{iteration} AS MATERIALIZED (
    SELECT terminal, count(*) AS card_count, avg(score) AS risk
    FROM uses JOIN cards_{iteration - 1} USING (card_num) GROUP BY terminal
),
cards_{iteration} AS MATERIALIZED (
    SELECT card_num, 0.15 * max(base) + 0.85 * avg(risk) AS score
    FROM uses JOIN terminals_{iteration} USING (terminal) JOIN bases USING (card_num)
    GROUP BY card_num
)""" for iteration in range(1, 11))

TERMINAL_RISK_PROPAGATION = f"""
WITH debits AS (FROM {CARD_DEBITS} WHERE terminal IS NOT NULL),
uses AS (SELECT DISTINCT card_num, terminal FROM debits),
bases AS (
    SELECT card_num,
           max(if(trans_id IN (SELECT trans_id FROM fraud_reviews WHERE is_fraud), 1, 0))::DOUBLE
               AS base
    FROM debits GROUP BY card_num
),
cards_0 AS (SELECT card_num, base AS score FROM bases),{_ITERATIONS}
FROM terminals_10
"""
