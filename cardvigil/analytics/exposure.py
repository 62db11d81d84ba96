"""Exposure from backdated blacklist entries, and upcoming passport and contract expirations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_SUCCESS, total
from cardvigil.functions.times import date_literal, midnight_literal
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import materialize


def compute_backdated_exposure(
    facts: DataFrame, owners: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Sum spending per client passport between the effective and arrival dates of a late blacklist entry."""
    group_cols = ["passport", "blocked_from", "known_on"]
    dated_entries = blacklist.filter("entry_dt IS NOT NULL").withColumnRenamed(
        "passport_num", "passport"
    )
    late_entries = aggregate_by(
        dated_entries,
        ["passport"],
        "min(entry_dt) AS blocked_from",
        "min(batch_date) AS known_on",
    ).filter("blocked_from < known_on")
    cards = materialize(
        owners.join(allow_skew_split(late_entries), "passport")
        .selectExpr(*group_cols, "card_key")
        .distinct()
    )
    exposed_transactions = (
        facts.filter(IS_SUCCESS)
        .join(cards, "card_key")
        .filter("date(trans_date) >= blocked_from AND date(trans_date) < known_on")
        .selectExpr(*group_cols, "trans_id", "amt")
    )
    return aggregate_by(
        union_all([exposed_transactions, cards]),
        group_cols,
        "count(trans_id) AS transactions",
        f"{total('amt')} AS total_amt",
    )


def find_expiring_documents(
    facts: DataFrame,
    owners: DataFrame,
    run_date: date,
    horizon_days: int,
    recent_days: int = 30,
) -> DataFrame:
    """Find contracts and passports expiring within ``horizon_days``, with each card's recent transaction count."""
    documents = owners.selectExpr(
        "*",
        "stack(2, 'contract', valid_to, 'passport', passport_valid_to) AS (document, expires_on)",
    ).selectExpr("*", f"datediff(expires_on, {date_literal(run_date)}) AS days_left")
    recent_facts = facts.filter(
        f"trans_date >= {midnight_literal(run_date - timedelta(recent_days))} AND trans_date < {midnight_literal(run_date)}"
    )
    return (
        documents.filter(f"days_left BETWEEN 0 AND {horizon_days}")
        .join(
            aggregate_by(recent_facts, ["card_key"], "count(*) AS uses"),
            "card_key",
            "left",
        )
        .selectExpr(
            "card_num",
            "document",
            "client_id",
            "phone",
            "expires_on",
            "days_left",
            "nvl(uses, 0) AS recent_transactions",
        )
    )
