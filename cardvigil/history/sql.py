"""Reference DuckDB SQL over the source tables, used by the tests to verify the history queries."""

from cardvigil.loads import sql as loads
from cardvigil.rules.sql import (
    ALL_FACTS_WITH_REPORT_DAY_SQL,
    FULL_NAME_SQL,
    report_sql,
    drop_batch_date_sql,
)

CLIENT_CHANGES_SQL = f"WITH versions AS ({loads.CLIENT_HISTORY_SQL}) " + " UNION ALL ".join(
    f"""SELECT client_id, later.version_no, '{name}' AS attribute, later.effective_from AS changed_on,
               CAST(earlier.{name} AS VARCHAR) AS old_value, CAST(later.{name} AS VARCHAR) AS new_value
        FROM versions later JOIN versions earlier USING (client_id)
        WHERE later.version_no = earlier.version_no + 1 AND later.{name} IS DISTINCT FROM earlier.{name}"""
    for name in loads.CLIENT_ATTRIBUTES
)

CLIENT_CARD_PAIRS_SQL = f"""
SELECT client_id, cards_num, count(*) AS card_versions, bool_or(NOT cards.deleted_flg) AS is_current
FROM ({loads.CARD_HISTORY_SQL}) cards
JOIN ({loads.ACCOUNT_HISTORY_SQL}) accounts USING (account_num)
JOIN ({loads.CLIENT_HISTORY_SQL}) clients ON client = client_id
WHERE NOT accounts.deleted_flg AND NOT clients.deleted_flg
GROUP BY client_id, cards_num
"""

OWNERSHIP_PERIODS_SQL = f"""
WITH pieces AS (
    SELECT cards_num, client AS client_id, greatest(cards.effective_from, accounts.effective_from) AS held_from,
           least(cards.effective_to, accounts.effective_to) AS held_to
    FROM ({loads.CARD_HISTORY_SQL}) cards JOIN ({loads.ACCOUNT_HISTORY_SQL}) accounts USING (account_num)
    WHERE client IS NOT NULL AND held_from < held_to),
starts AS (SELECT cards_num, client_id, held_from FROM pieces EXCEPT SELECT cards_num, client_id, held_to FROM pieces),
ends AS (SELECT cards_num, client_id, held_to FROM pieces EXCEPT SELECT cards_num, client_id, held_from FROM pieces)
SELECT cards_num, held_from, min(held_to) AS held_to, client_id
FROM starts JOIN ends USING (cards_num, client_id) WHERE ends.held_to > held_from
GROUP BY cards_num, held_from, client_id
"""


def _as_of_condition(table_alias: str) -> str:
    return f"trans_date >= {table_alias}.effective_from AND trans_date < {table_alias}.effective_to"


_FACTS_AS_OF_SQL = f"""
SELECT facts.* EXCLUDE (card_num), cards_num AS card_num, cards.account_num, valid_to, client AS client_id,
       passport_num AS passport, passport_valid_to, {FULL_NAME_SQL} AS fio, phone, terminal_city,
       clients.client_id IS NOT NULL AS has_owner
FROM ({ALL_FACTS_WITH_REPORT_DAY_SQL}) facts
LEFT JOIN ({loads.CARD_HISTORY_SQL}) cards ON card_key = trim(cards_num, ' ') AND {_as_of_condition("cards")}
LEFT JOIN ({loads.ACCOUNT_HISTORY_SQL}) accounts ON accounts.account_num = cards.account_num AND {_as_of_condition("accounts")}
LEFT JOIN ({loads.CLIENT_HISTORY_SQL}) clients ON clients.client_id = client AND {_as_of_condition("clients")}
LEFT JOIN ({loads.TERMINAL_HISTORY_SQL}) terminals ON terminal_id = terminal AND {_as_of_condition("terminals")}
"""

TRANSACTION_MART_SQL = f"""
SELECT trans_id, card_num AS cards_num, trans_date, amt, account_num, valid_to, client_id, passport,
       passport_valid_to, phone, terminal_city
FROM ({_FACTS_AS_OF_SQL})
"""

REPORT_AS_OF_SQL = drop_batch_date_sql(report_sql(f"""
    judged AS ({ALL_FACTS_WITH_REPORT_DAY_SQL}),
    entries AS (SELECT *, DATE '-infinity' AS known_from FROM ({loads.BLACKLIST_ENTRIES_SQL})),
    uses AS (SELECT * FROM ({_FACTS_AS_OF_SQL}) WHERE has_owner)
    """))
