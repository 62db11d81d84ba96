"""Detect duplicates that key-based deduplication misses because their ids differ."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_SUCCESS
from cardvigil.functions.times import interval_literal
from cardvigil.operators.similarity import find_one_edit_pairs
from cardvigil.operators.timeline import Timeline
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import materialize


def find_duplicate_clients(clients_df: DataFrame) -> DataFrame:
    """Return client pairs with the same birth date and first name whose last names are at most one edit apart.

    Names are matched first and then joined back to clients, which avoids generating non-matching client pairs.
    """
    blocking_keys = ["date_of_birth", "first_name"]
    normalized_df = clients_df.selectExpr(
        "client_id",
        "passport_num",
        "date_of_birth",
        "lower(trim(first_name)) AS first_name",
        "lower(trim(last_name)) AS text",
    ).filter("date_of_birth IS NOT NULL AND first_name != '' AND text != ''")
    exact_matches_df = aggregate_by(
        normalized_df, [*blocking_keys, "text"], "count(*) AS clients"
    ).filter("clients > 1")
    pairs_df = union_all(
        [
            find_one_edit_pairs(normalized_df, blocking_keys, "text"),
            exact_matches_df.selectExpr(
                *blocking_keys, "text AS text_a", "text AS text_b"
            ),
        ]
    )
    for side in "ab":
        side_clients_df = normalized_df.selectExpr(
            *blocking_keys,
            f"text AS text_{side}",
            f"client_id AS id_{side}",
            f"passport_num AS passport_{side}",
        )
        pairs_df = pairs_df.join(
            side_clients_df.hint("merge"), [*blocking_keys, f"text_{side}"]
        )
    return pairs_df.filter("text_a != text_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS client_a",
        "greatest(id_a, id_b) AS client_b",
        "int(text_a != text_b) AS name_distance",
        "(passport_a = passport_b) IS TRUE AS same_passport",
    )


def find_duplicate_charges(facts_df: DataFrame, within: timedelta) -> DataFrame:
    """Return successful transactions at most ``within`` after one with the same card, terminal, type and amount."""
    charge_keys = ["card_key", "terminal", "oper_type", "amt"]
    charges_df = materialize(
        facts_df.filter(IS_SUCCESS).selectExpr("trans_id", "trans_date", *charge_keys)
    )
    return (
        Timeline(charges_df, charge_keys, "trans_date", "trans_id")
        .with_previous({"previous_trans_id": "trans_id", "previous_dt": "trans_date"})
        .filter(f"trans_date - previous_dt <= {interval_literal(within)}")
        .selectExpr(
            "trans_id",
            "previous_trans_id",
            "card_key",
            "terminal",
            "amt",
            "trans_date",
            "previous_dt",
        )
    )
