"""Card usage analytics: velocity features, city-to-city hops and common points of purchase."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_REJECT, IS_SUCCESS
from cardvigil.functions.times import from_epoch_micros, to_micros, interval_literal
from cardvigil.operators.skew import allow_skew_split
from cardvigil.operators.timeline import Timeline
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize, materialize_all
from cardvigil.specs import TOTAL_TYPE

VELOCITY_FEATURES = {
    "count_1h": ("1", timedelta(hours=1)),
    "count_24h": ("1", timedelta(hours=24)),
    "rejects_20m": (f"int({IS_REJECT})", timedelta(minutes=20)),
    "success_amt_24h": (f"IF({IS_SUCCESS}, nvl(amt, 0), 0)", timedelta(hours=24)),
}


def compute_velocity_features(facts: DataFrame) -> DataFrame:
    """Compute trailing-window card activity for each transaction, excluding rows with the same timestamp."""
    transactions = materialize(
        facts.selectExpr("trans_id", "card_key", "trans_date", "amt", "oper_result")
    )
    return (
        Timeline(transactions, ["card_key"], "trans_date", "trans_id")
        .with_trailing_sums(VELOCITY_FEATURES)
        .selectExpr(
            "trans_id",
            "card_key",
            "trans_date",
            "count_1h",
            "count_24h",
            "rejects_20m",
            f"CAST(success_amt_24h AS {TOTAL_TYPE}) AS success_amt_24h",
            f"{from_epoch_micros('previous_micros')} AS previous_dt",
        )
    )


def aggregate_city_hops(
    facts: DataFrame, owners: DataFrame, cities: DataFrame, within: timedelta
) -> DataFrame:
    """Aggregate hop counts and durations per city pair, based on each passport's consecutive transactions."""
    passports, cities = materialize_all(
        owners.selectExpr("card_key", "passport").distinct(), cities
    )
    transactions = facts.join(cities, "terminal").join(passports, "card_key")
    transactions = materialize(
        transactions.selectExpr(
            "passport", "trans_date", "trans_id", "terminal_city AS to_city"
        )
    )
    hops = (
        Timeline(transactions, ["passport"], "trans_date", "trans_id")
        .with_previous({"from_city": "to_city", "left_at": "micros"})
        .filter(f"from_city != to_city AND micros - left_at <= {to_micros(within)}")
    )
    return aggregate_by(
        hops,
        ["from_city", "to_city"],
        "count(*) AS hops",
        "count(DISTINCT passport) AS passports",
        "min(micros - left_at) / 1e6 AS min_seconds",
        "avg(micros - left_at) / 1e6 AS mean_seconds",
    )


def find_common_purchase_points(
    facts: DataFrame, labels: DataFrame, look_back: timedelta, min_victims: int
) -> DataFrame:
    """Find terminals used by at least ``min_victims`` cards shortly before their first confirmed fraud."""
    transactions = facts.filter("card_key IS NOT NULL AND trans_date IS NOT NULL")
    transactions = materialize(
        transactions.selectExpr("trans_id", "card_key", "terminal", "trans_date")
    )
    frauds = transactions.join(labels.filter("is_fraud"), "trans_id", "left_semi")
    first_frauds = materialize(
        aggregate_by(frauds, ["card_key"], "min(trans_date) AS first_fraud")
    )
    terminal_cards = aggregate_by(
        allow_skew_split(
            transactions.filter("terminal IS NOT NULL").join(
                first_frauds, "card_key", "left"
            )
        ),
        ["terminal", "card_key"],
        f"bool_or(trans_date < first_fraud AND trans_date >= first_fraud - {interval_literal(look_back)}) AS is_victim",
    )
    return (
        aggregate_by(
            terminal_cards,
            ["terminal"],
            "count_if(is_victim) AS victim_cards",
            "count(*) AS all_cards",
        )
        .filter(f"victim_cards >= {min_victims}")
        .selectExpr("*", "victim_cards / all_cards AS victim_share")
    )
