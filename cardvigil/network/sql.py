"""Brute-force DuckDB SQL reference queries that the tests use to validate the network analyses."""

from cardvigil.loads.sql import BLACKLIST_ENTRIES_SQL, KEYED_FACTS_SQL

_LINK_CTES = """
papers AS (SELECT client_id, passport_num, phone FROM client_extracts
           UNION SELECT client_id, passport_num, phone FROM bank_clients),
links AS (SELECT a.client_id AS here, b.client_id AS there FROM papers a JOIN papers b USING (passport_num)
          UNION SELECT a.client_id, b.client_id FROM papers a JOIN papers b USING (phone))
"""

CLIENT_GROUPS_SQL = f"""
WITH RECURSIVE {_LINK_CTES},
reach AS (SELECT client_id, client_id AS reached FROM papers
          UNION SELECT client_id, there FROM reach JOIN links ON reached = here)
SELECT client_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
"""

# Breadth-first search: each level carries all visited clients forward, stopping when a level adds none.
BLACKLIST_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINK_CTES},
search AS (
    SELECT DISTINCT 0 AS level, client_id, {{'distance': 0, 'source': client_id}} AS best FROM papers
    WHERE passport_num IN (SELECT passport_num FROM ({BLACKLIST_ENTRIES_SQL}))
    UNION ALL
    SELECT level + 1, there, min({{'distance': best.distance + IF(here = there, 0, 1), 'source': best.source}})
    FROM (SELECT * FROM search QUALIFY max(best.distance) OVER () = level) JOIN links ON client_id = here
    GROUP BY level, there)
SELECT DISTINCT client_id, best.distance AS distance, best.source AS nearest_client_id FROM search
"""

_ITERATION_CTES = ", ".join(f"""risk_{iteration + 1} AS (
        SELECT nodes.node, nodes.degree, 0.15 * base + 0.85 * sum(earlier.risk / earlier.degree) AS risk
        FROM nodes JOIN arcs USING (node) JOIN risk_{iteration} earlier ON earlier.node = neighbour
        GROUP BY nodes.node, nodes.degree, base)""" for iteration in range(10))

PROPAGATED_RISK_SQL = f"""
WITH visits AS (
    SELECT ['card', card_key] AS card, ['terminal', terminal] AS place, is_fraud
    FROM ({KEYED_FACTS_SQL}) LEFT JOIN review_labels ON trans_id = transaction_id
    WHERE card_key IS NOT NULL AND terminal IS NOT NULL),
arcs AS (SELECT card AS node, place AS neighbour FROM visits UNION SELECT place, card FROM visits),
sources AS (SELECT card AS node, 1 / count(*) OVER () AS base FROM visits WHERE is_fraud GROUP BY card),
nodes AS (SELECT node, count(*) AS degree, coalesce(min(base), 0) AS base
          FROM arcs LEFT JOIN sources USING (node) GROUP BY node),
risk_0 AS (SELECT node, degree, base AS risk FROM nodes), {_ITERATION_CTES}
SELECT node[1] AS node_type, node[2] AS node_id, risk FROM risk_10
"""
