"""DuckDB reference queries over the source tables, used by the tests to verify end-to-end job output."""

import re

from cardvigil.loads import sql as loads
from cardvigil.rules.sql import (
    CARD_OWNERS_SQL,
    ALL_VERSION_OWNERS_SQL,
    ALL_VERSION_PASSPORT_USES_SQL,
    rule_inputs_sql,
    report_sql,
    drop_batch_date_sql,
)

_PAST_DAY = "DATE '2024-02-15'"


def _daily_evidence_sql(owners_sql: str) -> str:
    """Build the CTEs with point-in-time rule inputs for each date that has transactions."""
    return f"""
    judged AS (
        SELECT facts.*, file_date AS report_day
        FROM ({loads.KEYED_FACTS_SQL}) facts JOIN (SELECT DISTINCT file_date FROM card_transactions)
          ON batch_date <= file_date AND trans_date >= file_date - INTERVAL 1 HOUR),
    entries AS (SELECT *, batch_date AS known_from FROM ({loads.BLACKLIST_ENTRIES_SQL})),
    uses AS (
        SELECT judged.* EXCLUDE (card_num), owners.* EXCLUDE (card_key), terminal_city
        FROM judged JOIN ({owners_sql}) owners USING (card_key)
        LEFT JOIN ({loads.TERMINAL_HISTORY_SQL})
          ON terminal = terminal_id AND effective_from <= report_day AND (report_day < effective_to OR NOT deleted_flg))
    """


DAILY_REPLAY_SQL = report_sql(_daily_evidence_sql(CARD_OWNERS_SQL))

DAILY_REPLAY_WITH_HISTORY_SQL = report_sql(
    _daily_evidence_sql(
        f"SELECT * FROM ({ALL_VERSION_OWNERS_SQL}) WHERE NOT is_former"
    ),
    passport_uses=ALL_VERSION_PASSPORT_USES_SQL,
)

_WATERMARK = "(SELECT max(file_date) FROM card_transactions)"

REPORT_SINCE_WATERMARK_SQL = drop_batch_date_sql(
    report_sql(
        rule_inputs_sql(
            f"SELECT *, {_WATERMARK} AS report_day FROM ({loads.KEYED_FACTS_SQL})"
        )
    )
)

_RERUN_EVIDENCE = rule_inputs_sql(
    f"SELECT *, {_PAST_DAY} AS report_day FROM ({loads.KEYED_FACTS_SQL})"
)

REPORT_AFTER_RERUN_SQL = f"""
SELECT * FROM ({DAILY_REPLAY_SQL}) WHERE batch_date <> {_PAST_DAY}
UNION ALL
SELECT * FROM ({report_sql(_RERUN_EVIDENCE, run_date="2024-03-04")}) WHERE CAST(event_dt AS DATE) = {_PAST_DAY}
"""

_OVERDUE_LAST = f"IF(file_date = {_PAST_DAY}, DATE 'infinity', file_date)"
_OVERDUE_FACTS = f"""
SELECT *, trim(card_num, ' ') AS card_key, {_PAST_DAY} AS report_day FROM ({loads.CONSISTENT_TRANSACTIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY batch_date = {_PAST_DAY}, batch_date) = 1
"""
_OVERDUE_CITIES = f"""
SELECT terminal_id AS terminal, terminal_city
FROM ({loads.terminal_history_sql(_OVERDUE_LAST)}) WHERE NOT deleted_flg
"""
_OVERDUE_ENTRIES = loads.blacklist_entries_sql(_OVERDUE_LAST)

OVERDUE_REPORT_SQL = f"""
SELECT * FROM ({report_sql(rule_inputs_sql(_OVERDUE_FACTS, _OVERDUE_CITIES, _OVERDUE_ENTRIES))})
WHERE CAST(event_dt AS DATE) = {_PAST_DAY}
"""

_DIFFERS_FROM_FACT = """
transaction_date IS DISTINCT FROM trans_date OR sent.amt IS DISTINCT FROM facts.amt
OR sent.card_num IS DISTINCT FROM facts.card_num OR sent.oper_type IS DISTINCT FROM facts.oper_type
OR sent.oper_result IS DISTINCT FROM facts.oper_result OR sent.terminal IS DISTINCT FROM facts.terminal
"""

FEED_TOTALS_SQL = f"""
WITH facts AS ({loads.TRANSACTION_FACTS_SQL}),
tallies AS (
    SELECT 'transactions' AS feed, file_date, 1 AS received, 0 AS stored,
           IF(NOT is_valid OR batch_date IS NULL OR file_date < batch_date OR {_DIFFERS_FROM_FACT}, 1, 0) AS rejected
    FROM ({loads.VALIDATED_TRANSACTIONS_SQL}) sent LEFT JOIN facts ON transaction_id = trans_id
    UNION ALL SELECT 'transactions', batch_date, 0, 1, 0 FROM facts
    UNION ALL SELECT 'terminals', file_date, 1, 0, 1 FROM terminal_lists
    UNION ALL SELECT 'terminals', file_date, 0, 0, -copies FROM ({loads.ACCEPTED_TERMINALS_SQL})
    UNION ALL SELECT 'terminals', effective_from, 0, 1, 0 FROM ({loads.TERMINAL_HISTORY_SQL})
    UNION ALL SELECT 'blacklist', file_date, 1, 0, IF(length(passport) > 15, 1, 0) FROM passport_blacklist
    UNION ALL SELECT 'blacklist', batch_date, 0, 1, 0 FROM ({loads.BLACKLIST_ENTRIES_SQL}))
SELECT feed, file_date, CAST(sum(received) AS BIGINT) AS received, CAST(sum(stored) AS BIGINT) AS stored,
       CAST(sum(rejected) AS BIGINT) AS rejected, CAST(sum(received - stored - rejected) AS BIGINT) AS skipped
FROM tallies GROUP BY feed, file_date
"""


def _too_long_cases_sql(**max_lengths: int) -> str:
    return " ".join(
        f"WHEN length(sent.{column}) > {max_length} THEN 'too_long:{column}'"
        for column, max_length in max_lengths.items()
    )


REJECTION_REASONS_SQL = f"""
SELECT source, file_date AS batch_date, reason, count(*) AS row_count FROM (
    SELECT 'transactions' AS source, file_date,
           CASE WHEN transaction_id IS NULL THEN 'null_key:transaction_id'
                WHEN amount IS NOT NULL AND sent.amt IS NULL THEN 'bad_number:amount'
                {_too_long_cases_sql(transaction_id=11, card_num=20, oper_type=8, oper_result=7, terminal=5)}
                WHEN batch_date IS NULL OR file_date < batch_date THEN 'conflicting_rows'
                WHEN {_DIFFERS_FROM_FACT} THEN 'contradicts_fact' END AS reason
    FROM ({loads.VALIDATED_TRANSACTIONS_SQL}) sent
    LEFT JOIN ({loads.TRANSACTION_FACTS_SQL}) facts ON transaction_id = trans_id
    UNION ALL
    SELECT 'terminals', file_date,
           CASE WHEN terminal_id IS NULL THEN 'null_key:terminal_id'
                {_too_long_cases_sql(terminal_id=5, terminal_type=3, terminal_city=20, terminal_address=50)}
                WHEN copies IS NULL THEN 'conflicting_rows' END
    FROM terminal_lists sent LEFT JOIN ({loads.ACCEPTED_TERMINALS_SQL}) USING (terminal_id, file_date)
    UNION ALL
    SELECT 'blacklist', file_date, CASE {_too_long_cases_sql(passport=15)} END FROM passport_blacklist sent)
WHERE reason IS NOT NULL GROUP BY source, file_date, reason
"""

BANK_TOTALS_SQL = f"""
SELECT dimension, load_name, count(*) AS source_rows,
       count(*) FILTER (WHERE outcome = 'new') AS new_keys,
       count(*) FILTER (WHERE outcome = 'changed') AS changed_keys,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected_changes,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged_keys
FROM (SELECT 'clients' AS dimension, load_name, outcome FROM ({loads.CLIENT_OUTCOMES_SQL})
      UNION ALL SELECT 'accounts', load_name, outcome FROM ({loads.ACCOUNT_OUTCOMES_SQL})
      UNION ALL SELECT 'cards', load_name, outcome FROM ({loads.CARD_OUTCOMES_SQL}))
GROUP BY dimension, load_name
"""

_LOADED_ROWS = {
    "fact_transactions": f"SELECT * RENAME (batch_date AS load_date) FROM ({loads.TRANSACTION_FACTS_SQL})",
    "fact_blacklist": f"SELECT * RENAME (batch_date AS load_date) FROM ({loads.BLACKLIST_ENTRIES_SQL})",
    "dim_terminals": f"""SELECT * EXCLUDE (version_no) RENAME (effective_from AS load_date)
                         FROM ({loads.TERMINAL_HISTORY_SQL})""",
    "rep_fraud": f"SELECT * RENAME (batch_date AS load_date) FROM ({DAILY_REPLAY_SQL})",
}
_FEED_TABLES = ("card_transactions", "terminal_lists", "passport_blacklist")


def _retraction_row_counts_sql(table: str, before_sql: str) -> str:
    after_sql = re.sub(rf"\b({'|'.join(_FEED_TABLES)})\b", r"other_\1", before_sql)
    return f"""
    SELECT '{table}' AS table_name, load_date, old, new FROM (
        SELECT * EXCLUDE (is_old), count(*) FILTER (WHERE is_old) AS old, count(*) FILTER (WHERE NOT is_old) AS new
        FROM (SELECT *, true AS is_old FROM ({before_sql}) UNION ALL SELECT *, false FROM ({after_sql})) GROUP BY ALL)
    """


RETRACTION_CHANGES_SQL = f"""
WITH {", ".join(f"other_{table} AS (FROM {table} WHERE file_date <> {_PAST_DAY})" for table in _FEED_TABLES)}
SELECT table_name, load_date, CAST(sum(old) AS BIGINT) AS rows_before, CAST(sum(new) AS BIGINT) AS rows_after,
       CAST(sum(greatest(old - new, 0)) AS BIGINT) AS rows_removed,
       CAST(sum(greatest(new - old, 0)) AS BIGINT) AS rows_added
FROM ({" UNION ALL ".join(_retraction_row_counts_sql(*table) for table in _LOADED_ROWS.items())})
GROUP BY table_name, load_date
"""
