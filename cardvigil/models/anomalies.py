"""Unsupervised anomaly scoring of transactions against per-card profiles.

A profile consists of a few counts and sums. The score sums the surprisal of a transaction's amount,
hour, result, city and time since the previous transaction. Profiles are smoothed toward the global
mean, which gives sensible estimates for cards with little history and makes scores comparable across cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.amounts import IS_REJECT
from cardvigil.functions.times import is_night
from cardvigil.operators.timeline import Timeline
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

# Weight of the global prior, as an equivalent number of a card's own transactions.
PRIOR_FACTS = 5

# A card is salted only if it has at least 1/N of all transactions, which bounds the number of hot cards.
_NUM_SALT_BUCKETS = 1024

_MIN_VARIANCE = 0.05
_MIN_PROBABILITY = 0.001
_MAX_GAP_SECONDS = 86_400

# Expressions summed per card; dividing each sum by the transaction count gives the card's mean.
_FEATURES = {
    "log_amt": "log_amt",
    "log_amt_squared": "log_amt * log_amt",
    "log_pause": "log_pause",
    "log_pause_squared": "log_pause * log_pause",
    "night": "double(night)",
    "reject": "double(reject)",
}


def extract_features(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Materialize features for facts with a card, time and amount. For incremental runs, include the previous day."""
    enriched = facts.filter("amt IS NOT NULL").join(cities, "terminal", "left")
    enriched = materialize(
        enriched.selectExpr(
            "trans_id", "card_key", "trans_date", "amt", "oper_result", "terminal_city"
        )
    )
    return materialize(
        Timeline(enriched, ["card_key"], "trans_date", "trans_id")
        .with_previous({"previous_micros": "micros"})
        .selectExpr(
            "trans_id",
            "card_key",
            "terminal_city",
            "ln(1 + amt) AS log_amt",
            f"ln(1 + least((micros - previous_micros) / 1e6, {_MAX_GAP_SECONDS})) AS log_pause",
            f"{is_night('trans_date')} AS night",
            f"{IS_REJECT} AS reject",
        )
    )


def fit_card_profiles(warehouse: Warehouse, features: DataFrame) -> None:
    """Compute and store each card's profile and its transaction count per city."""
    profile_table, city_table = _get_model_tables(warehouse)
    sum_exprs = (f"sum({expr}) AS sum_{name}" for name, expr in _FEATURES.items())
    with_city = features.filter("terminal_city IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        lambda: profile_table.replace(
            aggregate_by(features, ["card_key"], "count(*) AS facts", *sum_exprs)
        ),
        lambda: city_table.replace(
            aggregate_by(with_city, ["card_key", "terminal_city"], "count(*) AS visits")
        ),
    )


def score(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score transactions against the stored card profiles. Cards without one fall back to the global means."""
    profiles, city_counts = (table.read() for table in _get_model_tables(warehouse))
    global_means = profiles.selectExpr(
        *(f"nvl(sum(sum_{name}) / sum(facts), 0) AS {name}" for name in _FEATURES)
    ).first()
    smoothed_means = (
        f"(nvl(sum_{name}, 0) + {PRIOR_FACTS * global_means[name]!r}D) / (nvl(facts, 0) + {PRIOR_FACTS}) AS usual_{name}"
        for name in _FEATURES
    )

    def z_score_sql(feature: str) -> str:
        variance = f"greatest(usual_{feature}_squared - usual_{feature} * usual_{feature}, {_MIN_VARIANCE})"
        return f"({feature} - usual_{feature}) / sqrt({variance})"

    def event_surprisal_sql(event: str, probability: str) -> str:
        return f"IF({event}, -ln(greatest({probability}, {_MIN_PROBABILITY})), 0)"

    surprisal_terms = [
        _tail_surprisal_sql(z_score_sql("log_amt")),
        _tail_surprisal_sql(f"-{z_score_sql('log_pause')}"),
        event_surprisal_sql("night", "usual_night"),
        event_surprisal_sql("reject", "usual_reject"),
        event_surprisal_sql(
            "terminal_city IS NOT NULL",
            "(nvl(visits, 0) + 0.5D) / (nvl(facts, 0) + 0.5D)",
        ),
    ]
    features, profiles, city_counts = _salt_hot_cards(features, profiles, city_counts)
    return (
        features.join(profiles, ["card_key", "shard"], "left")
        .join(city_counts, ["card_key", "shard", "terminal_city"], "left")
        .selectExpr("*", *smoothed_means)
        .selectExpr(
            "trans_id", "card_key", f"{' + '.join(surprisal_terms)} AS anomaly_score"
        )
    )


def _salt_hot_cards(
    features: DataFrame, profiles: DataFrame, city_counts: DataFrame
) -> tuple[DataFrame, ...]:
    """Salt hot cards and replicate their model rows per shard, so no single task sorts all of a card's facts."""
    rows_per_shard = profiles.selectExpr(
        f"greatest(sum(facts) DIV {_NUM_SALT_BUCKETS}, {_NUM_SALT_BUCKETS})"
    ).first()[0]
    hot_cards = F.broadcast(
        profiles.selectExpr(
            "card_key", f"facts DIV {rows_per_shard} AS last_shard"
        ).filter("last_shard > 0")
    )

    def with_shard(rows: DataFrame, shard_expr: str) -> DataFrame:
        return rows.join(hot_cards, "card_key", "left").selectExpr(
            *rows.columns, f"{shard_expr} AS shard"
        )

    replicated = (
        with_shard(rows, "explode(sequence(0, nvl(last_shard, 0)))").hint("merge")
        for rows in (profiles, city_counts)
    )
    return (
        with_shard(features, "pmod(xxhash64(trans_id), nvl(last_shard, 0) + 1)"),
        *replicated,
    )


def _tail_surprisal_sql(z_score: str) -> str:
    """Return SQL for the negative log of a z-score's upper-tail probability, using a logistic approximation."""
    return f"ln(1 + exp(1.7D * {z_score}))"


def _get_model_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    sum_columns = {f"sum_{name}": "double" for name in _FEATURES}
    return (
        warehouse.table(
            "model_card_habits",
            {"card_key": "string", "facts": "bigint", **sum_columns},
        ),
        warehouse.table(
            "model_card_cities",
            {"card_key": "string", "terminal_city": "string", "visits": "bigint"},
        ),
    )
