"""Reconcile the warehouse and its reports against their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.text import card_key
from cardvigil.operators.scd2 import get_current_versions, struct_diff_sql
from cardvigil.runtime.frames import select_and_rename, aggregate_by, union_all
from cardvigil.runtime.scratch import materialize_all
from cardvigil.specs import DimensionSpec


def find_orphans(
    facts: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    terminals: DataFrame,
) -> DataFrame:
    """Return facts that rules skip because they have no owner or city, with the first lookup that failed.

    ``cards``, ``accounts`` and ``clients`` are the bank's source tables; ``terminals`` is the SCD2 history.
    """
    card_links_df = cards.join(
        accounts.selectExpr("account", "client", "true AS has_account"),
        "account",
        "left",
    ).join(
        clients.selectExpr("client_id AS client", "true AS has_client"),
        "client",
        "left",
    )
    known_cards_df, known_terminals_df = materialize_all(
        aggregate_by(
            card_links_df.selectExpr(
                f"{card_key('card_num')} AS card_key", "has_account", "has_client"
            ),
            ["card_key"],
            "count(has_account) > 0 AS has_account",
            "count(has_client) > 0 AS has_client",
        ),
        get_current_versions(terminals).selectExpr(
            "terminal_id AS terminal", "terminal_city IS NOT NULL AS has_city"
        ),
    )
    return (
        facts.join(known_cards_df, "card_key", "left")
        .join(known_terminals_df, "terminal", "left")
        .selectExpr(
            "trans_id",
            "batch_date",
            "amt",
            """CASE WHEN card_key IS NULL THEN 'no_card'
                    WHEN has_account IS NULL THEN 'unknown_card'
                    WHEN NOT has_account THEN 'unknown_account'
                    WHEN NOT has_client THEN 'unknown_client' END AS owner_gap""",
            """CASE WHEN terminal IS NULL THEN 'no_terminal'
                    WHEN has_city IS NULL THEN 'unknown_terminal'
                    WHEN NOT has_city THEN 'no_city' END AS city_gap""",
        )
        .filter("owner_gap IS NOT NULL OR city_gap IS NOT NULL")
    )


def detect_drift(
    history_df: DataFrame, source_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return differences between the current versions and the source, caused by rejected or null-only changes."""
    attributes_expr = f"struct({', '.join(spec.attributes)})"
    source_names = {name: spec.source_names[name] for name in spec.attributes}
    missing_expr = "array(named_struct('attribute', 'missing_in_source', 'old_value', NULL, 'new_value', NULL))"
    return (
        get_current_versions(history_df)
        .selectExpr(spec.key, f"{attributes_expr} AS stored")
        .join(
            select_and_rename(source_df, spec.mapping).selectExpr(
                spec.key, f"{attributes_expr} AS found"
            ),
            spec.key,
            "left",
        )
        .selectExpr(
            f"'{spec.name}' AS dimension",
            f"{spec.key} AS business_key",
            f"inline(IF(found IS NULL, {missing_expr}, {struct_diff_sql('stored', 'found', source_names)}))"
            " AS (attribute, warehouse_value, source_value)",
        )
    )


def diff_reports(retrospective_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return alerts only in the retrospective report (``missed``) or only in the daily reports (``withdrawn``)."""
    alert_keys = ["event_dt", "passport", "fio", "phone", "event_type"]
    combined_df = union_all(
        [
            retrospective_df.selectExpr(*alert_keys, "true AS in_hindsight"),
            daily_df.selectExpr(*alert_keys),
        ]
    )
    return (
        aggregate_by(
            combined_df,
            alert_keys,
            "count(in_hindsight) AS in_hindsight",
            "count(*) AS row_count",
        )
        .filter("in_hindsight IN (0, row_count)")
        .selectExpr(
            *alert_keys,
            "IF(in_hindsight > 0, 'missed', 'withdrawn') AS verdict",
            "row_count",
        )
    )
