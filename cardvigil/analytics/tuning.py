"""Rule quality metrics and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.times import midnight_literal
from cardvigil.rules.cities import flag_different_cities
from cardvigil.rules.guessing import find_decreasing_amount_runs, flag_in_runs
from cardvigil.rules.screening import RULES, RuleInputs
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import create_local_df, aggregate_by, union_all
from cardvigil.runtime.scratch import materialize
from cardvigil.specs import MIN_DATE

_SETTING_COLUMNS = {"rule": "string", "window_minutes": "int", "min_rejects": "int"}
_IS_REPORTABLE = f"trans_date >= {midnight_literal(MIN_DATE)}"


def sweep_thresholds(
    rule_inputs: RuleInputs,
    city_minutes: Sequence[int],
    guessing_minutes: Sequence[int],
    min_rejects: Sequence[int],
) -> DataFrame:
    """Count the transactions and clients flagged by the two time-window rules under each setting.

    Each rule scans all facts once, using its loosest setting. Stricter settings can only
    flag a subset of the resulting candidates.
    """
    spark = rule_inputs.facts.sparkSession
    settings = [("different_cities", minutes, 0) for minutes in city_minutes]
    settings += [
        ("amount_guessing", minutes, rejects)
        for minutes in guessing_minutes
        for rejects in min_rejects
    ]
    flagged_dfs = run_concurrently(
        spark,
        lambda: _sweep_city_rule(rule_inputs, city_minutes),
        lambda: _sweep_guessing_rule(rule_inputs, guessing_minutes, min_rejects),
    )
    hits = (
        df.selectExpr(*_SETTING_COLUMNS, "trans_id", "client_id") for df in flagged_dfs
    )
    return aggregate_by(
        union_all([*hits, create_local_df(spark, settings, _SETTING_COLUMNS)]),
        list(_SETTING_COLUMNS),
        "count(DISTINCT trans_id) AS transactions",
        "count(DISTINCT client_id) AS clients",
    )


def evaluate_rules(hits: DataFrame, facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall over labeled transactions, per rule and overall."""
    flags = aggregate_by(
        hits,
        ["trans_id"],
        *(f"bool_or(rule = '{rule}') AS by_{rule}" for rule in RULES),
    )
    labeled_facts = labels.join(facts.selectExpr("trans_id"), "trans_id").join(
        flags.selectExpr("*", "true AS by_any"), "trans_id", "left"
    )
    matrices_sql = ", ".join(
        f"""struct('{rule}' AS rule,
                   count_if(by_{rule} AND is_fraud) AS true_positives,
                   count_if(by_{rule} AND NOT is_fraud) AS false_positives,
                   count_if(by_{rule} IS NOT TRUE AND is_fraud) AS false_negatives,
                   count_if(by_{rule} IS NOT TRUE AND NOT is_fraud) AS true_negatives)"""
        for rule in (*RULES, "any")
    )
    return (
        aggregate_by(labeled_facts, [], f"array({matrices_sql}) AS matrices")
        .selectExpr("inline(matrices)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS hit_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS hit_recall",
        )
    )


def _sweep_city_rule(rule_inputs: RuleInputs, windows: Sequence[int]) -> DataFrame:
    transactions = rule_inputs.facts.join(rule_inputs.cities, "terminal").join(
        rule_inputs.owners, "card_key"
    )
    transactions = materialize(
        transactions.selectExpr(
            "trans_id", "client_id", "passport", "trans_date", "terminal_city"
        )
    )
    candidates = materialize(
        flag_different_cities(transactions, timedelta(minutes=max(windows)))
    )
    return union_all(
        (
            candidates
            if minutes == max(windows)
            else flag_different_cities(candidates, timedelta(minutes=minutes))
        ).selectExpr(
            "*",
            "'different_cities' AS rule",
            f"{minutes} AS window_minutes",
            "0 AS min_rejects",
        )
        for minutes in windows
    ).filter(_IS_REPORTABLE)


def _sweep_guessing_rule(
    rule_inputs: RuleInputs, windows: Sequence[int], min_rejects: Sequence[int]
) -> DataFrame:
    facts = rule_inputs.facts.filter(_IS_REPORTABLE)
    thresholds = ", ".join(map(str, min_rejects))
    runs = materialize(
        find_decreasing_amount_runs(
            facts, timedelta(minutes=max(windows)), min(min_rejects)
        )
    )
    runs_by_threshold = runs.selectExpr(
        "*", f"explode(array({thresholds})) AS min_rejects"
    ).selectExpr("* EXCEPT (run)", "struct(run, min_rejects) AS run")
    flagged = union_all(
        flag_in_runs(
            runs_by_threshold, timedelta(minutes=minutes), "min_rejects"
        ).selectExpr("*", "'amount_guessing' AS rule", f"{minutes} AS window_minutes")
        for minutes in windows
    )
    return flagged.join(rule_inputs.owners, "card_key")
