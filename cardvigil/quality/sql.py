"""DuckDB reference queries for the data quality checks. Tests run them on the source tables for expected results."""

from cardvigil.loads import sql as loads
from cardvigil.plans.sql import DAILY_REPLAY_SQL
from cardvigil.rules.sql import CARD_OWNERS_SQL, FRAUD_REPORT_SQL, HITS_SQL
from cardvigil.sources.sql import INBOX_MANIFEST_SQL

MISSING_FILES_SQL = f"""
WITH sent AS (
    SELECT DISTINCT string_split(file_path, '/')[2] AS office, batch_date, feed FROM ({INBOX_MANIFEST_SQL})
    WHERE status = 'ready' AND len(string_split(file_path, '/')) >= 3),
owed AS (
    SELECT office, batch_date, unnest(['transactions', 'terminals', 'blacklist']) AS feed
    FROM (SELECT DISTINCT office, unnest((SELECT list(DISTINCT batch_date) FROM sent)) AS batch_date FROM sent))
SELECT *, (SELECT count(*) FROM sent WHERE sent.batch_date = gaps.batch_date AND sent.feed = gaps.feed)
          AS offices_delivered
FROM (SELECT * FROM owed EXCEPT SELECT * FROM sent) gaps
"""

AMOUNT_FORMATS_SQL = f"""
SELECT amount, {loads.AMOUNT_SQL} AS cleaned, {loads.NUMBER_SQL} AS amt, count(*) AS row_count
FROM card_transactions WHERE amount IS NOT NULL GROUP BY amount
"""


def _length_checks(**limits: int) -> list[tuple[str, str, str]]:
    return [
        (column, "too_long", f"length({column}) > {limit}")
        for column, limit in limits.items()
    ]


def _key_checks(key: str) -> list[tuple[str, str, str]]:
    is_duplicate = f"count({key}) OVER (PARTITION BY file_date, {key}) > 1"
    return [(key, "null_key", f"{key} IS NULL"), (key, "repeated_key", is_duplicate)]


_CHECKS = {
    ("transactions", "card_transactions"): [
        *_key_checks("transaction_id"),
        (
            "amount",
            "bad_number",
            f"amount IS NOT NULL AND ({loads.NUMBER_SQL}) IS NULL",
        ),
        *_length_checks(
            transaction_id=11, card_num=20, oper_type=8, oper_result=7, terminal=5
        ),
    ],
    ("terminals", "terminal_lists"): [
        *_key_checks("terminal_id"),
        *_length_checks(
            terminal_id=5, terminal_type=3, terminal_city=20, terminal_address=50
        ),
    ],
    ("blacklist", "passport_blacklist"): _length_checks(passport=15),
}

FEED_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_date, '{column}' AS column_name, '{violation}' AS violation, count(*) AS row_count
        FROM (SELECT file_date, {condition} AS offends FROM {table}) WHERE offends GROUP BY file_date"""
    for (feed, table), checks in _CHECKS.items()
    for column, violation, condition in checks
)

_CONTENT_COLUMNS = [
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
]

TRANSACTION_CONFLICTS_SQL = f"""
SELECT transaction_id, count(DISTINCT row({", ".join(_CONTENT_COLUMNS)})) AS variants, count(*) AS row_count,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       concat_ws(',', {", ".join(f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _CONTENT_COLUMNS)})
       AS differing_columns,
       min(batch_date) AS loaded_on
FROM (SELECT * REPLACE (amt AS amount) FROM ({loads.VALIDATED_TRANSACTIONS_SQL}) WHERE is_valid)
LEFT JOIN (SELECT trans_id, batch_date FROM ({loads.TRANSACTION_FACTS_SQL})) ON trans_id = transaction_id
GROUP BY transaction_id HAVING variants > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT batch_date, CAST(batch_date - CAST(trans_date AS DATE) AS INTEGER) AS delay_days, count(*) AS transactions,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(28, 2)) AS total_amt,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS share
FROM ({loads.TRANSACTION_FACTS_SQL}) WHERE trans_date IS NOT NULL GROUP BY batch_date, delay_days
"""

ORPHANS_SQL = f"""
SELECT * FROM (
    SELECT trans_id, batch_date, amt,
           CASE WHEN card_num IS NULL THEN 'no_card'
                WHEN card_key IN (SELECT card_key FROM ({CARD_OWNERS_SQL})) THEN NULL
                WHEN card_key IN (SELECT trim(card_num, ' ') FROM bank_cards JOIN bank_accounts USING (account))
                    THEN 'unknown_client'
                WHEN card_key IN (SELECT trim(card_num, ' ') FROM bank_cards) THEN 'unknown_account'
                ELSE 'unknown_card' END AS owner_gap,
           CASE WHEN terminal IS NULL THEN 'no_terminal' WHEN terminal_id IS NULL THEN 'unknown_terminal'
                WHEN terminal_city IS NULL THEN 'no_city' END AS city_gap
    FROM ({loads.KEYED_FACTS_SQL})
    LEFT JOIN (SELECT * FROM ({loads.TERMINAL_HISTORY_SQL}) WHERE NOT deleted_flg) ON terminal = terminal_id)
WHERE owner_gap IS NOT NULL OR city_gap IS NOT NULL
"""


def _drift_sql(
    dimension: str, history_sql: str, keys: tuple[str, str], attributes: dict[str, str]
) -> str:
    """Build a dimension's drift query. ``keys`` and ``attributes`` map warehouse columns to source columns."""
    from_clause = f"""FROM ({history_sql}) stored LEFT JOIN bank_{dimension} found ON stored.{keys[0]} = found.{keys[1]}
                 WHERE NOT deleted_flg"""
    comparison_structs = ", ".join(
        f"""{{'attribute': '{source_column}', 'warehouse_value': CAST(stored.{warehouse_column} AS VARCHAR),
              'source_value': CAST(found.{source_column} AS VARCHAR)}}"""
        for warehouse_column, source_column in attributes.items()
    )
    return f"""
    SELECT * FROM (SELECT '{dimension}' AS dimension, stored.{keys[0]} AS business_key,
                          unnest([{comparison_structs}], recursive := true) {from_clause} AND found.{keys[1]} IS NOT NULL)
    WHERE warehouse_value IS DISTINCT FROM source_value
    UNION ALL
    SELECT '{dimension}', stored.{keys[0]}, 'missing_in_source', NULL, NULL {from_clause} AND found.{keys[1]} IS NULL
    """


DIMENSION_DRIFT_SQL = " UNION ALL ".join(
    [
        _drift_sql(
            "clients",
            loads.CLIENT_HISTORY_SQL,
            ("client_id", "client_id"),
            {name: name for name in loads.CLIENT_ATTRIBUTES},
        ),
        _drift_sql(
            "accounts",
            loads.ACCOUNT_HISTORY_SQL,
            ("account_num", "account"),
            {"valid_to": "valid_to", "client": "client"},
        ),
        _drift_sql(
            "cards",
            loads.CARD_HISTORY_SQL,
            ("cards_num", "card_num"),
            {"account_num": "account"},
        ),
    ]
)

HINDSIGHT_DIFFERENCES_SQL = f"""
SELECT event_dt, passport, fio, phone, event_type, min(side) AS verdict, count(*) AS row_count
FROM (SELECT *, 'missed' AS side FROM ({FRAUD_REPORT_SQL})
      UNION ALL BY NAME SELECT *, 'withdrawn' AS side FROM ({DAILY_REPLAY_SQL}))
GROUP BY event_dt, passport, fio, phone, event_type HAVING count(DISTINCT side) = 1
"""

# DuckDB measures edit distance in bytes, so check for at most one character edit explicitly.
DUPLICATE_CLIENTS_SQL = """
WITH people AS (
    SELECT client_id, passport_num, date_of_birth, lower(trim(first_name, ' ')) AS given,
           lower(trim(last_name, ' ')) AS family
    FROM bank_clients WHERE given <> '' AND family <> '')
SELECT a.client_id AS client_a, b.client_id AS client_b, IF(a.family = b.family, 0, 1) AS name_distance,
       coalesce(a.passport_num = b.passport_num, false) AS same_passport
FROM people a JOIN people b USING (date_of_birth, given)
WHERE a.client_id < b.client_id AND list_bool_or([
    left(a.family, i) = left(b.family, i)
    AND (substr(a.family, i + 2) IN (substr(b.family, i + 2), substr(b.family, i + 1))
         OR substr(a.family, i + 1) = substr(b.family, i + 2))
    FOR i IN range(length(a.family) + 1)])
"""

DOUBLE_CHARGES_SQL = f"""
SELECT trans_id, lag(trans_id) OVER charges AS previous_trans_id, card_key, terminal, amt, trans_date,
       lag(trans_date) OVER charges AS previous_dt
FROM ({loads.KEYED_FACTS_SQL})
WHERE oper_result = 'SUCCESS' AND card_key IS NOT NULL AND terminal IS NOT NULL AND oper_type IS NOT NULL
  AND amt IS NOT NULL AND trans_date IS NOT NULL
WINDOW charges AS (PARTITION BY card_key, terminal, oper_type, amt ORDER BY trans_date, trans_id)
QUALIFY trans_date <= previous_dt + INTERVAL 60 SECOND
"""

DELISTED_HITS_SQL = f"""
WITH hits AS (
    SELECT trans_id, client_id, trans_date, passport_num, passport_valid_to,
           (SELECT max(file_date) FROM passport_blacklist WHERE file_date <= CAST(trans_date AS DATE)) AS list_date
    FROM ({HITS_SQL}) JOIN bank_clients USING (client_id) WHERE rule = 'bad_passport'),
dropped AS (
    SELECT *, (SELECT max(file_date) FROM passport_blacklist WHERE passport = passport_num AND file_date < list_date)
                  AS last_listed_on
    FROM hits WHERE NOT EXISTS (FROM passport_blacklist WHERE passport = passport_num AND file_date = list_date))
SELECT trans_id, client_id, trans_date, passport_num AS passport, last_listed_on,
       (SELECT min(file_date) FROM passport_blacklist WHERE file_date > last_listed_on) AS delisted_on,
       coalesce(passport_valid_to <= trans_date, false) AS is_expired
FROM dropped WHERE last_listed_on IS NOT NULL
"""
