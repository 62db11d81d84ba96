"""DuckDB reference SQL over the source tables, used by the tests to validate the analytics queries."""

from cardvigil.loads.sql import BLACKLIST_ENTRIES_SQL, KEYED_FACTS_SQL
from cardvigil.rules.sql import (
    CARD_OWNERS_SQL,
    CITIES_SQL,
    FULL_NAME_SQL,
    HITS_SQL,
    ALL_RULE_INPUTS_SQL,
    amount_guessing_hits_sql,
    different_cities_hits_sql,
)

# Sum the successful amounts in a group of hits, deduplicated by transaction.
_SUCCESS_AMT = """
CAST(coalesce(list_sum([fact.amt FOR fact IN list(DISTINCT {'id': trans_id, 'amt': amt})
                                              FILTER (WHERE oper_result = 'SUCCESS')]), 0) AS DECIMAL(28, 2))
"""

DAILY_SUMMARY_SQL = f"""
SELECT coalesce(day, 'all') AS event_day, coalesce(name, 'all') AS rule, count(DISTINCT trans_id) AS transactions,
       count(DISTINCT client_id) AS clients, count(DISTINCT card_key) AS cards, {_SUCCESS_AMT} AS success_amt
FROM (SELECT * RENAME (rule AS name), strftime(trans_date, '%Y-%m-%d') AS day FROM ({HITS_SQL}))
GROUP BY CUBE (day, name) HAVING count(*) > 0
"""

CLIENT_RANKING_SQL = f"""
SELECT client_id,
       CAST(row_number() OVER (ORDER BY rules_tripped DESC, success_amt DESC, client_id) AS INTEGER) AS risk_rank,
       {FULL_NAME_SQL} AS fio, phone, rules_tripped, transactions, success_amt, last_hit_dt
FROM (SELECT client_id, CAST(count(DISTINCT rule) AS INTEGER) AS rules_tripped,
             count(DISTINCT trans_id) AS transactions, {_SUCCESS_AMT} AS success_amt, max(trans_date) AS last_hit_dt
      FROM ({HITS_SQL}) GROUP BY client_id)
JOIN bank_clients USING (client_id)
QUALIFY risk_rank <= 100
"""

TERMINAL_HOTSPOTS_SQL = f"""
SELECT terminal AS terminal_id, terminal_city,
       CAST(row_number() OVER (PARTITION BY terminal_city ORDER BY flagged DESC, transactions, terminal) AS INTEGER)
       AS city_rank,
       flagged, transactions, flagged / transactions AS flagged_share
FROM (SELECT terminal, count(hit_id) AS flagged, count(*) AS transactions
      FROM ({KEYED_FACTS_SQL})
      LEFT JOIN (SELECT DISTINCT trans_id AS hit_id FROM ({HITS_SQL})
                 WHERE rule IN ('different_cities', 'amount_guessing')) ON hit_id = trans_id
      GROUP BY terminal HAVING flagged > 0)
JOIN ({CITIES_SQL}) USING (terminal)
QUALIFY city_rank <= 5
"""

CASES_SQL = f"""
WITH hits AS ({HITS_SQL}),
moments AS (
    SELECT *, lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date) AS previous,
           coalesce(trans_date > previous + INTERVAL 24 HOUR, true) AS opens
    FROM (SELECT DISTINCT client_id, trans_date FROM hits)),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE opens) OVER (PARTITION BY client_id ORDER BY trans_date) AS INTEGER)
              AS case_no
    FROM moments)
SELECT client_id, case_no, min(trans_date) AS opened_dt, max(trans_date) AS last_dt,
       count(DISTINCT trans_id) AS transactions, count(DISTINCT card_key) AS cards,
       string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules, {_SUCCESS_AMT} AS success_amt
FROM hits JOIN numbered USING (client_id, trans_date) GROUP BY client_id, case_no
"""

_DISTINCT_COUNTS_SQL = (
    "count(DISTINCT trans_id) AS transactions, count(DISTINCT client_id) AS clients"
)

THRESHOLD_SWEEP_SQL = f"WITH {ALL_RULE_INPUTS_SQL} " + " UNION ALL ".join(
    [
        f"""SELECT 'different_cities' AS rule, {minutes} AS window_minutes, 0 AS min_rejects, {_DISTINCT_COUNTS_SQL}
            FROM ({different_cities_hits_sql(minutes)}) WHERE trans_date >= report_day"""
        for minutes in (15, 30, 60, 120)
    ]
    + [
        f"""SELECT 'amount_guessing', {minutes}, {rejects}, {_DISTINCT_COUNTS_SQL}
            FROM uses WHERE trans_id IN (SELECT trans_id FROM ({amount_guessing_hits_sql(minutes, rejects)}))"""
        for minutes in (10, 20, 40)
        for rejects in (2, 3, 4)
    ]
)

RULE_QUALITY_SQL = f"""
WITH flags AS (SELECT DISTINCT trans_id, unnest([rule, 'any']) AS rule, true AS flagged FROM ({HITS_SQL})),
judged AS (
    SELECT trans_id, is_fraud,
           unnest(['bad_passport', 'expired_contract', 'different_cities', 'amount_guessing', 'any']) AS rule
    FROM (SELECT trans_id, is_fraud FROM ({KEYED_FACTS_SQL}) JOIN review_labels ON trans_id = transaction_id
          UNION ALL SELECT NULL, NULL))
SELECT rule,
       count(*) FILTER (WHERE flagged AND is_fraud) AS true_positives,
       count(*) FILTER (WHERE flagged AND NOT is_fraud) AS false_positives,
       count(*) FILTER (WHERE flagged IS NULL AND is_fraud) AS false_negatives,
       count(*) FILTER (WHERE flagged IS NULL AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(count(flagged), 0) AS hit_precision,
       true_positives / nullif(count(*) FILTER (WHERE is_fraud), 0) AS hit_recall
FROM judged LEFT JOIN flags USING (trans_id, rule) GROUP BY rule
"""


def _trailing_window_sql(lookback: str) -> str:
    frame = f"RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW EXCLUDE GROUP"
    return f"OVER (PARTITION BY card_key ORDER BY trans_date {frame})"


VELOCITY_SQL = f"""
SELECT trans_id, card_key, trans_date,
       count(*) {_trailing_window_sql("INTERVAL 1 HOUR")} AS count_1h,
       count(*) {_trailing_window_sql("INTERVAL 24 HOUR")} AS count_24h,
       count(*) FILTER (WHERE oper_result = 'REJECT') {_trailing_window_sql("INTERVAL 20 MINUTE")} AS rejects_20m,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS') {_trailing_window_sql("INTERVAL 24 HOUR")}, 0) AS DECIMAL(28, 2))
       AS success_amt_24h,
       max(trans_date) {_trailing_window_sql("UNBOUNDED")} AS previous_dt
FROM ({KEYED_FACTS_SQL}) WHERE card_key IS NOT NULL AND trans_date IS NOT NULL
"""

CITY_HOPS_SQL = f"""
SELECT from_city, to_city, count(*) AS hops, count(DISTINCT passport) AS passports,
       min(micros) / 1e6 AS min_seconds, avg(micros) / 1e6 AS mean_seconds
FROM (SELECT passport, lag(terminal_city) OVER route AS from_city, terminal_city AS to_city,
             epoch_us(trans_date) - epoch_us(lag(trans_date) OVER route) AS micros
      FROM ({KEYED_FACTS_SQL}) JOIN ({CITIES_SQL}) USING (terminal)
      JOIN (SELECT DISTINCT card_key, passport FROM ({CARD_OWNERS_SQL})) USING (card_key)
      WHERE trans_date IS NOT NULL AND passport IS NOT NULL
      WINDOW route AS (PARTITION BY passport ORDER BY trans_date, trans_id))
WHERE from_city <> to_city AND micros <= 3600000000 GROUP BY from_city, to_city
"""

PURCHASE_POINTS_SQL = f"""
SELECT terminal,
       count(DISTINCT card_key) FILTER (WHERE trans_date < first_fraud AND trans_date + INTERVAL 14 DAY >= first_fraud)
       AS victim_cards,
       count(DISTINCT card_key) AS all_cards, victim_cards / all_cards AS victim_share
FROM (SELECT *, min(trans_date) FILTER (WHERE is_fraud) OVER (PARTITION BY card_key) AS first_fraud
      FROM ({KEYED_FACTS_SQL}) LEFT JOIN review_labels ON trans_id = transaction_id
      WHERE card_key IS NOT NULL AND trans_date IS NOT NULL)
WHERE terminal IS NOT NULL GROUP BY terminal HAVING victim_cards >= 3
"""

BACKDATED_EXPOSURE_SQL = f"""
SELECT passport, blocked_from, known_on, count(trans_id) AS transactions,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(28, 2)) AS total_amt
FROM (SELECT passport_num AS passport, min(entry_dt) AS blocked_from, min(batch_date) AS known_on
      FROM ({BLACKLIST_ENTRIES_SQL}) WHERE entry_dt IS NOT NULL GROUP BY passport_num HAVING blocked_from < known_on)
JOIN (SELECT DISTINCT card_key, passport FROM ({CARD_OWNERS_SQL})) owners USING (passport)
LEFT JOIN (SELECT * FROM ({KEYED_FACTS_SQL}) WHERE oper_result = 'SUCCESS') facts
  ON facts.card_key = owners.card_key AND trans_date >= blocked_from AND trans_date < known_on
GROUP BY passport, blocked_from, known_on
"""

EXPIRING_DOCUMENTS_SQL = f"""
WITH recent AS (
    SELECT card_key FROM ({KEYED_FACTS_SQL})
    WHERE trans_date >= DATE '2024-03-03' - 30 AND trans_date < DATE '2024-03-03')
SELECT card_num, document, client_id, phone, expires_on, CAST(expires_on - DATE '2024-03-03' AS INTEGER) AS days_left,
       (SELECT count(*) FROM recent WHERE recent.card_key = papers.card_key) AS recent_transactions
FROM (SELECT *, unnest(['contract', 'passport']) AS document, unnest([valid_to, passport_valid_to]) AS expires_on
      FROM ({CARD_OWNERS_SQL})) papers
WHERE days_left BETWEEN 0 AND 30
"""
