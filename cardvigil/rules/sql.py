"""DuckDB reference SQL for the fraud rules, used as a test oracle. Uses self-joins instead of running counts."""

from cardvigil.loads.sql import (
    ACCOUNT_HISTORY_SQL,
    BLACKLIST_ENTRIES_SQL,
    CARD_HISTORY_SQL,
    CLIENT_HISTORY_SQL,
    KEYED_FACTS_SQL,
    TERMINAL_HISTORY_SQL,
)
from cardvigil.rules.screening import RULE_LABELS, RULES

FULL_NAME_SQL = "coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '')"

CARD_OWNERS_SQL = f"""
SELECT card_num, trim(card_num, ' ') AS card_key, account AS account_num, valid_to, client_id,
       passport_num AS passport, passport_valid_to, {FULL_NAME_SQL} AS fio, phone
FROM bank_cards JOIN bank_accounts USING (account) JOIN bank_clients ON client = client_id
"""

ALL_VERSION_OWNERS_SQL = f"""
SELECT cards_num AS card_num, trim(cards_num, ' ') AS card_key, account_num, valid_to, client_id,
       passport_num AS passport, passport_valid_to, {FULL_NAME_SQL} AS fio, phone,
       accounts.deleted_flg OR clients.deleted_flg AS is_former
FROM (SELECT * FROM ({CARD_HISTORY_SQL}) WHERE NOT deleted_flg)
JOIN ({ACCOUNT_HISTORY_SQL}) accounts USING (account_num)
JOIN ({CLIENT_HISTORY_SQL}) clients ON client = client_id
"""

CITIES_SQL = f"""
SELECT terminal_id AS terminal, terminal_city FROM ({TERMINAL_HISTORY_SQL})
WHERE NOT deleted_flg AND terminal_city IS NOT NULL
"""


def chains_sql(minutes: int = 20, min_rejects: int = 3) -> str:
    """Build two CTEs over ``judged``: ``steps`` (ordered transactions) and ``chains`` (all qualifying sequences)."""
    return f"""
    steps AS (
        SELECT *, count(*) OVER so_far AS step, count(*) FILTER (WHERE NOT falls) OVER so_far AS rises,
               count(*) FILTER (WHERE oper_result = 'REJECT') OVER so_far AS rejects
        FROM (SELECT *, coalesce(amt < lag(amt) OVER (PARTITION BY report_day, card_key ORDER BY trans_date, trans_id),
                                 false) AS falls
              FROM judged WHERE card_key IS NOT NULL AND trans_date >= report_day)
        WINDOW so_far AS (PARTITION BY report_day, card_key ORDER BY trans_date, trans_id)),
    chains AS (
        SELECT report_day, card_key, rises, head.step AS first_step, tail.step AS last_step,
               tail.step = max(tail.step) OVER (PARTITION BY report_day, card_key, head.step) AS is_longest
        FROM steps head JOIN steps tail USING (report_day, card_key, rises)
        WHERE tail.step > head.step AND tail.oper_result = 'SUCCESS'
          AND tail.trans_date <= head.trans_date + INTERVAL {minutes} MINUTE
          AND tail.rejects - head.rejects + IF(head.oper_result = 'REJECT', 1, 0) >= {min_rejects})
    """


def amount_guessing_hits_sql(minutes: int = 20, min_rejects: int = 3) -> str:
    """Build a query for the transactions in ``judged`` flagged by the amount-guessing rule."""
    return f"""
    WITH {chains_sql(minutes, min_rejects)}
    SELECT DISTINCT steps.* FROM steps JOIN chains USING (report_day, card_key, rises)
    WHERE (oper_result = 'REJECT' AND step >= first_step AND step < last_step) OR (is_longest AND step = last_step)
    """


def different_cities_hits_sql(minutes: int = 60) -> str:
    """Build a query for the rows in ``uses`` whose passport also appears in another city within ``minutes``."""
    return f"""
    SELECT * FROM uses here WHERE EXISTS (
        SELECT 1 FROM uses there
        WHERE there.report_day = here.report_day AND there.passport = here.passport
          AND there.terminal_city <> here.terminal_city
          AND there.trans_date BETWEEN here.trans_date - INTERVAL {minutes} MINUTE
                                   AND here.trans_date + INTERVAL {minutes} MINUTE)
    """


def rule_inputs_sql(
    facts_sql: str,
    cities_sql: str = CITIES_SQL,
    blacklist_sql: str = BLACKLIST_ENTRIES_SQL,
) -> str:
    """Build the CTEs required by `report_sql`, using current card owners and the full blacklist."""
    return f"""
    judged AS ({facts_sql}),
    entries AS (SELECT *, DATE '-infinity' AS known_from FROM ({blacklist_sql})),
    uses AS (SELECT judged.* EXCLUDE (card_num), owners.* EXCLUDE (card_key), terminal_city
             FROM judged JOIN ({CARD_OWNERS_SQL}) owners USING (card_key) LEFT JOIN ({cities_sql}) USING (terminal))
    """


def _hits_sql_by_rule(passport_uses: str = "uses") -> dict[str, str]:
    return {
        "bad_passport": f"""SELECT held.* FROM {passport_uses} held
                            JOIN entries ON passport = passport_num AND known_from <= report_day
                            WHERE trans_date >= least(entry_dt, passport_valid_to)""",
        "expired_contract": "SELECT * FROM uses WHERE trans_date >= valid_to",
        "different_cities": different_cities_hits_sql(),
        "amount_guessing": f"SELECT uses.* FROM uses JOIN ({amount_guessing_hits_sql()}) USING (report_day, trans_id)",
    }


_DEDUP_SELECT_BY_RULE = {
    "different_cities": "DISTINCT report_day, trans_date, passport, fio, phone",
    "amount_guessing": "DISTINCT report_day, trans_date, passport, fio, phone, card_num, oper_result",
}


def report_sql(
    input_ctes: str,
    rules=RULES,
    run_date: str = "2024-03-03",
    passport_uses: str = "uses",
) -> str:
    """Build the report query, including ``batch_date``, from the ``judged``, ``uses`` and ``entries`` CTEs."""
    hit_queries = _hits_sql_by_rule(passport_uses)
    alerts_sql = " UNION ALL ".join(
        f"""SELECT trans_date AS event_dt, passport, fio, phone, '{RULE_LABELS[rule]}' AS event_type,
                   TIMESTAMP '{run_date}' AS report_dt, report_day AS batch_date
            FROM (SELECT {_DEDUP_SELECT_BY_RULE.get(rule, "*")} FROM ({hit_queries[rule]})) WHERE trans_date >= report_day"""
        for rule in rules
    )
    return f"WITH {input_ctes} {alerts_sql}"


def drop_batch_date_sql(report_query: str) -> str:
    return f"SELECT * EXCLUDE (batch_date) FROM ({report_query})"


ALL_FACTS_WITH_REPORT_DAY_SQL = (
    f"SELECT *, DATE '1900-01-01' AS report_day FROM ({KEYED_FACTS_SQL})"
)
ALL_RULE_INPUTS_SQL = rule_inputs_sql(ALL_FACTS_WITH_REPORT_DAY_SQL)

FRAUD_REPORT_SQL = drop_batch_date_sql(report_sql(ALL_RULE_INPUTS_SQL))
BAD_PASSPORT_SQL = drop_batch_date_sql(
    report_sql(ALL_RULE_INPUTS_SQL, ["bad_passport"])
)
EXPIRED_CONTRACT_SQL = drop_batch_date_sql(
    report_sql(ALL_RULE_INPUTS_SQL, ["expired_contract"])
)
DIFFERENT_CITIES_SQL = drop_batch_date_sql(
    report_sql(ALL_RULE_INPUTS_SQL, ["different_cities"])
)
AMOUNT_GUESSING_SQL = drop_batch_date_sql(
    report_sql(ALL_RULE_INPUTS_SQL, ["amount_guessing"])
)

ALL_VERSION_PASSPORT_USES_SQL = f"""
(SELECT report_day, trans_date, holders.* FROM judged JOIN ({ALL_VERSION_OWNERS_SQL}) holders USING (card_key))
"""
BAD_PASSPORT_ALL_VERSIONS_SQL = drop_batch_date_sql(
    report_sql(
        ALL_RULE_INPUTS_SQL,
        ["bad_passport"],
        passport_uses=ALL_VERSION_PASSPORT_USES_SQL,
    )
)

INVALID_PASSPORTS_SQL = f"""
WITH {ALL_RULE_INPUTS_SQL}
SELECT DISTINCT * FROM (
    SELECT trans_id, client_id, trans_date AS event_dt, passport, fio, phone,
           EXISTS (SELECT 1 FROM entries WHERE passport_num = passport AND entry_dt <= trans_date) AS is_blacklisted,
           coalesce(passport_valid_to <= trans_date, false) AS is_expired
    FROM uses)
WHERE is_blacklisted OR is_expired
"""

HITS_SQL = f"WITH {ALL_RULE_INPUTS_SQL} " + " UNION ".join(
    f"""SELECT trans_id, client_id, '{rule}' AS rule, trans_date, card_key, terminal, amt, oper_result
        FROM ({hit_query}) WHERE trans_date >= report_day"""
    for rule, hit_query in _hits_sql_by_rule().items()
)

GUESSING_CHAINS_SQL = f"""
WITH judged AS ({ALL_FACTS_WITH_REPORT_DAY_SQL}), {chains_sql()},
outermost AS (
    SELECT * FROM chains inside WHERE NOT EXISTS (
        SELECT 1 FROM chains around
        WHERE around.card_key = inside.card_key AND around.rises = inside.rises
          AND around.first_step <= inside.first_step AND around.last_step >= inside.last_step
          AND around.last_step - around.first_step > inside.last_step - inside.first_step))
SELECT arg_min(trans_id, step) AS first_trans_id, arg_max(trans_id, step) AS last_trans_id, card_key,
       min(trans_date) AS start_dt, max(trans_date) AS end_dt, count(*) AS attempts,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects, max(amt) AS first_amt,
       CAST(sum(amt) FILTER (WHERE oper_result = 'SUCCESS') AS DECIMAL(28, 2)) AS taken_amt
FROM outermost JOIN steps USING (card_key, rises)
WHERE step BETWEEN first_step AND last_step
GROUP BY card_key, first_step
"""
