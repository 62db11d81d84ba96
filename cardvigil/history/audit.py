"""Audit queries over SCD2 histories: attribute changes and card ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.periods import (
    PERIOD_COLUMNS,
    merge_adjacent,
    temporal_left_join,
)
from cardvigil.operators.scd2 import get_current_versions, struct_diff_sql
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by
from cardvigil.specs import DimensionSpec


def build_change_log(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row for each attribute that changed between consecutive versions."""
    attributes_sql = f"struct({', '.join(spec.attributes)})"
    changes_sql = struct_diff_sql(
        "earlier", "later", {name: name for name in spec.attributes}
    )
    return (
        history.selectExpr(
            "*",
            f"{attributes_sql} AS later",
            f"lag({attributes_sql}) OVER (PARTITION BY {spec.key} ORDER BY version_no) AS earlier",
        )
        .filter("earlier IS NOT NULL")
        .selectExpr(spec.key, "version_no", "effective_from", f"inline({changes_sql})")
        .selectExpr(
            spec.key,
            "version_no",
            "attribute",
            "effective_from AS changed_on",
            "old_value",
            "new_value",
        )
    )


def get_client_cards(
    card_history: DataFrame, account_history: DataFrame, client_history: DataFrame
) -> DataFrame:
    """Return every card ever linked to an account that each client currently owns."""
    linked_cards = allow_skew_split(
        card_history.selectExpr("cards_num", "account_num", "deleted_flg")
        .join(
            get_current_versions(account_history).selectExpr(
                "account_num", "client AS client_id"
            ),
            "account_num",
        )
        .join(get_current_versions(client_history).selectExpr("client_id"), "client_id")
    )
    return aggregate_by(
        linked_cards,
        ["client_id", "cards_num"],
        "count(*) AS card_versions",
        "bool_or(NOT deleted_flg) AS is_current",
    )


def compute_ownership_periods(
    card_history: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Return continuous ownership periods per card and client, merging adjacent periods across accounts."""
    ownership = temporal_left_join(
        card_history.selectExpr("cards_num", "account_num", *PERIOD_COLUMNS),
        account_history.selectExpr(
            "account_num", "client AS client_id", *PERIOD_COLUMNS
        ),
        "account_num",
    )
    return merge_adjacent(
        ownership.filter("client_id IS NOT NULL"), ["cards_num", "client_id"]
    ).selectExpr(
        "cards_num",
        "effective_from AS held_from",
        "effective_to AS held_to",
        "client_id",
    )
