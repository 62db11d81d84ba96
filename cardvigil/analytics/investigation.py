"""Summaries, rankings, cases and samples of rule hits. A transaction with multiple hits is counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.amounts import IS_SUCCESS, total
from cardvigil.operators.sessions import with_session_no
from cardvigil.rules.screening import RULES
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize


def _pivot_hits_by_transaction(hits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot hits to one row per group and transaction, with a boolean column for each rule."""
    fact_cols = ["trans_id", "trans_date", "card_key", "amt", "oper_result"]
    return aggregate_by(
        hits,
        [*group_cols, *fact_cols],
        *(f"bool_or(rule = '{rule}') AS {rule}" for rule in RULES),
    )


def build_daily_summary(hits: DataFrame) -> DataFrame:
    """Aggregate transactions, clients, cards and amounts by day and rule, using 'all' as the subtotal key."""
    group_cols = ["event_day", "rule"]
    exploded_hits = (
        materialize(hits)
        .selectExpr("*", "explode(array(string(date(trans_date)), 'all')) AS event_day")
        .selectExpr("* EXCEPT (rule)", "explode(array(rule, 'all')) AS rule")
    )
    volumes = aggregate_by(
        exploded_hits.selectExpr(
            *group_cols, "trans_id", "card_key", "amt", "oper_result"
        ).distinct(),
        group_cols,
        "count(*) AS transactions",
        "count(DISTINCT card_key) AS cards",
        f"{total('amt', IS_SUCCESS)} AS success_amt",
    )
    client_counts = aggregate_by(
        exploded_hits, group_cols, "count(DISTINCT client_id) AS clients"
    )
    return volumes.join(client_counts, group_cols).selectExpr(
        *group_cols, "transactions", "clients", "cards", "success_amt"
    )


def rank_clients_by_risk(hits: DataFrame, owners: DataFrame, top: int) -> DataFrame:
    """Return the top clients by number of rules triggered, breaking ties by successful flagged amount."""
    client_stats = aggregate_by(
        _pivot_hits_by_transaction(hits, ["client_id"]),
        ["client_id"],
        f"{' + '.join(f'int(bool_or({rule}))' for rule in RULES)} AS rules_tripped",
        "count(*) AS transactions",
        f"{total('amt', IS_SUCCESS)} AS success_amt",
        "max(trans_date) AS last_hit_dt",
    )
    # orderBy + limit takes the top N per task, so only a few rows reach the single-partition window.
    top_clients = client_stats.orderBy(
        F.desc("rules_tripped"), F.desc("success_amt"), "client_id"
    ).limit(top)
    ranked = top_clients.selectExpr(
        "*",
        "row_number() OVER (ORDER BY rules_tripped DESC, success_amt DESC, client_id) AS risk_rank",
    )
    return (
        ranked.join(owners, "client_id")
        .selectExpr("client_id", "risk_rank", "fio", "phone", *client_stats.columns[1:])
        .distinct()
    )


def find_terminal_hotspots(
    hits: DataFrame, facts: DataFrame, cities: DataFrame, top: int
) -> DataFrame:
    """Return each city's top terminals by flagged transactions, breaking ties by fewest total transactions."""
    window_spec = (
        "PARTITION BY terminal_city ORDER BY flagged DESC, transactions, terminal"
    )
    return (
        aggregate_by(hits, ["terminal"], "count(DISTINCT trans_id) AS flagged")
        .join(aggregate_by(facts, ["terminal"], "count(*) AS transactions"), "terminal")
        .join(cities, "terminal")
        .selectExpr(
            "terminal AS terminal_id",
            "terminal_city",
            f"row_number() OVER ({window_spec}) AS city_rank",
            "flagged",
            "transactions",
            "flagged / transactions AS flagged_share",
        )
        .filter(f"city_rank <= {top}")
    )


def group_hits_into_cases(hits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each client's hits into cases, starting a new case when the gap exceeds ``max_gap``."""
    case_keys = ["client_id", "case_no"]
    sessionized = with_session_no(
        materialize(hits), ["client_id"], max_gap, "trans_date"
    )
    rule_names_sql = ", ".join(
        f"IF(bool_or({rule}), '{rule}', NULL)" for rule in sorted(RULES)
    )
    return aggregate_by(
        _pivot_hits_by_transaction(
            sessionized.withColumnRenamed("session_no", "case_no"), case_keys
        ),
        case_keys,
        "min(trans_date) AS opened_dt",
        "max(trans_date) AS last_dt",
        "count(*) AS transactions",
        "count(DISTINCT card_key) AS cards",
        f"concat_ws(',', {rule_names_sql}) AS rules",
        f"{total('amt', IS_SUCCESS)} AS success_amt",
    )


def stratified_sample(hits: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` transactions per rule and day, with weights that sum to the stratum size.

    Rows with the lowest hashes are selected, so the sample is deterministic regardless of row order
    and Spark discards most of each stratum before the shuffle.
    """
    stratum_cols = ["rule", "event_day"]
    candidates = materialize(
        hits.selectExpr("rule", "trans_id", "date(trans_date) AS event_day").distinct()
    )
    rank_expr = f"row_number() OVER (PARTITION BY rule, event_day ORDER BY xxhash64({seed}, rule, trans_id), trans_id)"
    return (
        candidates.selectExpr("*", f"{rank_expr} AS draw")
        .filter(f"draw <= {size}")
        .join(
            aggregate_by(candidates, stratum_cols, "count(*) AS stratum_size"),
            stratum_cols,
        )
        .selectExpr(
            "rule",
            "trans_id",
            "event_day",
            "stratum_size",
            f"stratum_size / least(stratum_size, {size}) AS weight",
        )
    )
