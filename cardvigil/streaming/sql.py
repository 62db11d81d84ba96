"""DuckDB reference queries for the monitors' final contents. Tests compare the streaming results against them."""

from cardvigil.loads.sql import VALIDATED_TRANSACTIONS_SQL, KEYED_FACTS_SQL
from cardvigil.rules.sql import (
    ALL_FACTS_WITH_REPORT_DAY_SQL,
    ALL_RULE_INPUTS_SQL,
    amount_guessing_hits_sql,
    different_cities_hits_sql,
)

DELIVERY_PROGRESS_SQL = f"""
SELECT file_date, count(*) AS received, count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(*) FILTER (WHERE transaction_date < file_date) AS late,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(28, 2)) AS total_amt, max(transaction_date) AS latest_dt
FROM ({VALIDATED_TRANSACTIONS_SQL}) GROUP BY file_date
"""

CONTRACT_ALERTS_SQL = f"""
WITH {ALL_RULE_INPUTS_SQL}
SELECT DISTINCT trans_id, account_num, trans_date AS event_dt, valid_to, passport, fio, phone, batch_date
FROM uses WHERE trans_date >= valid_to
"""

PASSPORT_ALERTS_SQL = f"""
WITH {ALL_RULE_INPUTS_SQL}
SELECT trans_id, client_id, trans_date AS event_dt, passport,
       greatest(uses.batch_date, min(entries.batch_date)) AS detected_on
FROM uses JOIN entries ON passport = passport_num
WHERE trans_date >= entry_dt OR trans_date >= passport_valid_to
GROUP BY trans_id, client_id, trans_date, passport, uses.batch_date
"""

CITY_ALERTS_SQL = f"""
WITH {ALL_RULE_INPUTS_SQL}
SELECT DISTINCT trans_id, passport, trans_date AS event_dt, terminal_city FROM ({different_cities_hits_sql()})
WHERE trans_date >= report_day
"""

GUESSING_ALERTS_SQL = f"""
WITH judged AS ({ALL_FACTS_WITH_REPORT_DAY_SQL})
SELECT trans_id, card_key, trans_date AS event_dt, amt, oper_result FROM ({amount_guessing_hits_sql()})
"""

REJECT_WINDOWS_SQL = f"""
SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'REJECT'), 0) AS DECIMAL(28, 2)) AS rejected_amt
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start
      FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, trans_date) AS half_hour FROM ({KEYED_FACTS_SQL})))
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal, window_start HAVING rejects >= 3 AND 2 * rejects >= transactions
"""

CARD_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, lag(trans_date) OVER (PARTITION BY card_key ORDER BY trans_date) AS previous,
           coalesce(trans_date >= previous + INTERVAL 20 MINUTE, true) AS opens
    FROM ({KEYED_FACTS_SQL}) WHERE card_key IS NOT NULL AND trans_date IS NOT NULL)
SELECT card_key, start_dt, max(trans_date) AS end_dt, count(*) AS transactions,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(28, 2)) AS success_amt
FROM (SELECT *, max(trans_date) FILTER (WHERE opens) OVER (PARTITION BY card_key ORDER BY trans_date) AS start_dt
      FROM marked)
GROUP BY card_key, start_dt
"""
