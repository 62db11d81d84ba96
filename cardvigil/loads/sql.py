"""DuckDB reference queries over the source tables. Tests compare the output of the loads against them."""

AMOUNT_SQL = "regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g')"

# Rounding needs only three decimal places; the rest are truncated so that input of any length can be parsed.
NUMBER_SQL = f"""
CASE WHEN regexp_full_match({AMOUNT_SQL}, '[0-9]+[.]?[0-9]*|[.][0-9]+')
     THEN try_cast(round(try_cast('0' || regexp_extract({AMOUNT_SQL}, '^0*([0-9]*([.][0-9]{{1,3}})?)', 1)
                                  AS DECIMAL(38, 3)), 2) AS DECIMAL(18, 2)) END
"""

VALIDATED_TRANSACTIONS_SQL = f"""
SELECT *, transaction_id IS NOT NULL AND (amount IS NULL OR amt IS NOT NULL)
          AND NOT coalesce(length(transaction_id) > 11 OR length(card_num) > 20 OR length(oper_type) > 8
                           OR length(oper_result) > 7 OR length(terminal) > 5, false) AS is_valid
FROM (SELECT *, {NUMBER_SQL} AS amt FROM card_transactions)
"""

CONSISTENT_TRANSACTIONS_SQL = f"""
SELECT * FROM (
    SELECT DISTINCT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type, amt,
           oper_result, terminal, file_date AS batch_date
    FROM ({VALIDATED_TRANSACTIONS_SQL}) WHERE is_valid)
QUALIFY count(*) OVER (PARTITION BY trans_id, batch_date) = 1
"""

TRANSACTION_FACTS_SQL = f"""
SELECT * FROM ({CONSISTENT_TRANSACTIONS_SQL}) QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY batch_date) = 1
"""

KEYED_FACTS_SQL = (
    f"SELECT *, trim(card_num, ' ') AS card_key FROM ({TRANSACTION_FACTS_SQL})"
)

STAGED_TRANSACTIONS_SQL = f"""
SELECT trans_id AS transaction_id, trans_date AS transaction_date, amt AS amount, card_num, oper_type, oper_result,
       terminal
FROM ({CONSISTENT_TRANSACTIONS_SQL}) WHERE batch_date = (SELECT max(file_date) FROM card_transactions)
"""


def blacklist_entries_sql(load_order: str) -> str:
    """Return SQL for the blacklist entries, loading deliveries in order of the ``load_order`` expression."""
    return f"""
    SELECT passport AS passport_num, entry_date AS entry_dt, file_date AS batch_date
    FROM passport_blacklist WHERE passport IS NULL OR length(passport) <= 15
    QUALIFY rank() OVER (PARTITION BY passport, entry_date ORDER BY {load_order}) = 1
    """


BLACKLIST_ENTRIES_SQL = blacklist_entries_sql("file_date")

LOAD_WATERMARKS_SQL = """
SELECT 'stg_' || feed AS table_name, CAST(coalesce(newest, DATE '1900-01-01') AS TIMESTAMP) AS max_update_dt
FROM (VALUES ('transactions', (SELECT max(file_date) FROM card_transactions)),
             ('terminals', (SELECT max(file_date) FROM terminal_lists)),
             ('blacklist', (SELECT max(file_date) FROM passport_blacklist)),
             ('clients', NULL), ('accounts', NULL), ('cards', NULL)) AS marks(feed, newest)
"""


def _merge_outcomes_sql(
    snapshots_sql: str, attributes: list[str], comparison_op: str = "<>"
) -> str:
    """Return SQL for the merge outcome of every source row, recursing over each key's snapshots in load order.

    ``snapshots_sql`` must select id, the attributes, changed_on, load_name and load_order.
    """
    columns = ", ".join(attributes)
    has_changed = " OR ".join(
        f"seen.{name} {comparison_op} state.{name}" for name in attributes
    )
    next_values = ", ".join(
        f"IF(verdict = 'changed', seen.{name}, state.{name})" for name in attributes
    )
    return f"""
    WITH RECURSIVE
    numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_order) AS step FROM ({snapshots_sql})),
    walk AS (
        SELECT id, step, load_name, 'new' AS outcome, {columns}, coalesce(changed_on, DATE '1900-01-01') AS since
        FROM numbered WHERE step = 1
        UNION ALL
        SELECT seen.id, seen.step, seen.load_name,
               CASE WHEN ({has_changed}) IS NOT TRUE THEN 'unchanged'
                    WHEN seen.changed_on >= state.since THEN 'changed' ELSE 'rejected' END AS verdict,
               {next_values}, IF(verdict = 'changed', seen.changed_on, state.since)
        FROM walk state JOIN numbered seen ON seen.id = state.id AND seen.step = state.step + 1)
    SELECT * FROM walk
    """


def _versions(outcomes_sql: str, key: str, attributes: list[str]) -> str:
    return f"""
    SELECT id AS {key}, CAST(row_number() OVER in_order AS INTEGER) AS version_no, {", ".join(attributes)},
           since AS effective_from, lead(since, 1, DATE '3000-01-01') OVER in_order AS effective_to,
           lead(step) OVER in_order IS NOT NULL AS deleted_flg
    FROM ({outcomes_sql}) WHERE outcome IN ('new', 'changed')
    WINDOW in_order AS (PARTITION BY id ORDER BY step)
    """


def _bank_snapshots_sql(extracts_table: str, current_table: str, columns: str) -> str:
    return f"""
    SELECT {columns}, CAST(update_dt AS DATE) AS changed_on,
           coalesce(CAST(extract_date AS VARCHAR), 'tonight') AS load_name,
           coalesce(extract_date, DATE 'infinity') AS load_order
    FROM (SELECT * FROM {extracts_table} UNION ALL BY NAME SELECT * FROM {current_table})
    """


CLIENT_ATTRIBUTES = [
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
]
_ACCOUNT_ATTRIBUTES = ["valid_to", "client"]
_TERMINAL_ATTRIBUTES = ["terminal_type", "terminal_city", "terminal_address"]
_CLIENT_SNAPSHOTS_SQL = _bank_snapshots_sql(
    "client_extracts",
    "bank_clients",
    f"client_id AS id, {', '.join(CLIENT_ATTRIBUTES)}",
)

CLIENT_OUTCOMES_SQL = _merge_outcomes_sql(_CLIENT_SNAPSHOTS_SQL, CLIENT_ATTRIBUTES)
ACCOUNT_OUTCOMES_SQL = _merge_outcomes_sql(
    _bank_snapshots_sql(
        "account_extracts", "bank_accounts", "account AS id, valid_to, client"
    ),
    _ACCOUNT_ATTRIBUTES,
)
CARD_OUTCOMES_SQL = _merge_outcomes_sql(
    _bank_snapshots_sql(
        "card_extracts", "bank_cards", "card_num AS id, account AS account_num"
    ),
    ["account_num"],
)

CLIENT_HISTORY_SQL = _versions(CLIENT_OUTCOMES_SQL, "client_id", CLIENT_ATTRIBUTES)
NULL_AWARE_CLIENT_HISTORY_SQL = _versions(
    _merge_outcomes_sql(_CLIENT_SNAPSHOTS_SQL, CLIENT_ATTRIBUTES, "IS DISTINCT FROM"),
    "client_id",
    CLIENT_ATTRIBUTES,
)
ACCOUNT_HISTORY_SQL = _versions(
    ACCOUNT_OUTCOMES_SQL, "account_num", _ACCOUNT_ATTRIBUTES
)
CARD_HISTORY_SQL = _versions(CARD_OUTCOMES_SQL, "cards_num", ["account_num"])

ACCEPTED_TERMINALS_SQL = """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_date, count(*) AS copies
FROM terminal_lists
WHERE length(terminal_id) <= 5
  AND NOT coalesce(length(terminal_type) > 3 OR length(terminal_city) > 20 OR length(terminal_address) > 50, false)
GROUP BY terminal_id, terminal_type, terminal_city, terminal_address, file_date
QUALIFY count(*) OVER (PARTITION BY terminal_id, file_date) = 1
"""


def terminal_history_sql(load_order: str) -> str:
    """Return SQL for the terminal history, applying snapshots in order of the ``load_order`` expression."""
    snapshots_sql = f"""SELECT *, terminal_id AS id, file_date AS changed_on, file_date AS load_name, {load_order} AS load_order
                FROM ({ACCEPTED_TERMINALS_SQL})"""
    return _versions(
        _merge_outcomes_sql(snapshots_sql, _TERMINAL_ATTRIBUTES),
        "terminal_id",
        _TERMINAL_ATTRIBUTES,
    )


TERMINAL_HISTORY_SQL = terminal_history_sql("file_date")

# Each run of consecutive snapshots that contain a terminal is one active period, with its own history.
_TERMINAL_ACTIVE_PERIODS_SQL = f"""
WITH dates AS (SELECT DISTINCT file_date FROM terminal_lists),
missing AS (
    SELECT terminal_id, dates.file_date
    FROM (SELECT terminal_id, min(file_date) AS first_listed FROM terminal_lists GROUP BY ALL)
    JOIN dates ON dates.file_date > first_listed
    EXCEPT SELECT terminal_id, file_date FROM terminal_lists)
SELECT listed.*, file_date AS changed_on, file_date AS load_name, file_date AS load_order,
       {{'terminal': terminal_id,
         'removed_on': (SELECT coalesce(min(file_date), DATE 'infinity') FROM missing
                        WHERE missing.terminal_id = listed.terminal_id AND missing.file_date > listed.file_date)}} AS id
FROM ({ACCEPTED_TERMINALS_SQL}) listed
"""

TERMINAL_HISTORY_WITH_REMOVALS_SQL = f"""
SELECT life.terminal AS terminal_id,
       CAST(row_number() OVER (PARTITION BY life.terminal ORDER BY effective_from) AS INTEGER) AS version_no,
       terminal_type, terminal_city, terminal_address, effective_from,
       IF(end_reason = 'removed', life.removed_on, effective_to) AS effective_to,
       end_reason IS NOT NULL AS deleted_flg, end_reason
FROM (SELECT *, CASE WHEN deleted_flg THEN 'changed' WHEN isfinite(life.removed_on) THEN 'removed' END AS end_reason
      FROM ({_versions(_merge_outcomes_sql(_TERMINAL_ACTIVE_PERIODS_SQL, _TERMINAL_ATTRIBUTES), "life", _TERMINAL_ATTRIBUTES)}))
"""
