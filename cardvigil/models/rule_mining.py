"""Mine short, interpretable rules for confirmed fraud that the fixed rules miss.

Uses sequential covering: find the best conjunction of simple conditions by beam search, remove
the examples it covers, and repeat. Each example is encoded as a bitmask of the conditions it
satisfies, and examples are pre-aggregated by mask. Each search step is then a single aggregation
that returns one row per candidate rule rather than one per example.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.functions.times import midnight_literal
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize

# Candidate SQL predicates on the transaction features. A bitmask holds at most 63.
CONDITIONS = (
    *(f"amt >= {amount}" for amount in (1000, 2000, 5000, 10000, 20000)),
    *(f"times_usual_amt >= {factor}" for factor in (1.5, 2, 3, 5, 10)),
    *(f"minutes_since_previous <= {minutes}" for minutes in (1, 5, 15, 60)),
    *(f"count_1h >= {count}" for count in (1, 2, 4)),
    *(f"count_24h >= {count}" for count in (3, 6, 12)),
    *(f"count_24h <= {count}" for count in (5, 20)),
    *(f"rejects_20m >= {count}" for count in (1, 2)),
    *(f"usual_city_share <= {share}" for share in (0.05, 0.2, 0.5)),
    *(f"earlier_in_city <= {count}" for count in (0, 3)),
    *(f"usual_night_share <= {share}" for share in (0.1, 0.3)),
    *(
        f"{flag} = {value}"
        for flag in ("is_reject", "is_withdrawal", "is_payment")
        for value in (0, 1)
    ),
    "elsewhere_1h >= 1",
    "hour < 6",
    "hour >= 22",
)

BEAM_WIDTH = 8
MIN_FRAUDS = 3

# A rule's precision must be at least MIN_LIFT times the base rate, and an extra condition must
# improve its score by a factor of MIN_IMPROVEMENT.
MIN_LIFT = 2
MIN_IMPROVEMENT = 1.02


def mine_rules(
    examples: DataFrame, split_date: date, max_rules: int = 5, max_conditions: int = 3
) -> DataFrame:
    """Learn rules from the examples before ``split_date`` and evaluate them on the held-out remainder.

    ``examples`` holds transaction features labelled with ``is_fraud``. Each ``rule`` is a SQL predicate
    on those features. Metrics are per rule, except ``held_out_recall_so_far``, which is the
    cumulative held-out recall of the rule and all preceding rules.
    """
    mask_expr = " + ".join(
        f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(CONDITIONS)
    )
    mask_counts = materialize(
        aggregate_by(
            examples.selectExpr(
                f"{mask_expr} AS mask",
                f"trans_date >= {midnight_literal(split_date)} AS held_out",
                "is_fraud",
            ),
            ["mask", "held_out"],
            "count(*) AS examples",
            "count_if(is_fraud) AS frauds",
        )
    )
    rules: list[int] = []
    while len(rules) < max_rules:
        rule = _find_best_rule(
            mask_counts.filter(f"NOT held_out AND NOT {_matches_any(rules)}"),
            max_conditions,
        )
        if rule is None:
            break
        rules.append(rule)
    return _evaluate_rules(mask_counts, rules)


def _matches_any(rules: Sequence[int]) -> str:
    return f"({' OR '.join(f'mask & {rule}L = {rule}L' for rule in rules) or 'false'})"


def _find_best_rule(mask_counts: DataFrame, max_conditions: int) -> int | None:
    beam, best_rule, best_score = [0], None, 0.0
    for _ in range(max_conditions):
        candidates = {
            rule | 1 << bit for rule in beam for bit in range(len(CONDITIONS))
        } - set(beam)
        coverage = _compute_coverage(mask_counts, [0, *candidates])
        total_examples, total_frauds = coverage.pop(0, (1, 0))
        base_rate = total_frauds / total_examples
        scores = {
            rule: _score_rule(*counts, base_rate)
            for rule, counts in coverage.items()
            if counts[1] >= MIN_FRAUDS
        }
        beam = sorted(scores, key=lambda rule: (-scores[rule], rule))[:BEAM_WIDTH]
        for rule in beam:
            meets_min_lift = (
                _wilson_lower_bound(*coverage[rule]) >= MIN_LIFT * base_rate
            )
            if meets_min_lift and scores[rule] > MIN_IMPROVEMENT * best_score:
                best_rule, best_score = rule, scores[rule]
    return best_rule


def _compute_coverage(
    mask_counts: DataFrame, rules: Sequence[int]
) -> dict[int, tuple[int, int]]:
    """Return the number of examples and frauds matched by each rule."""
    rule_literals = ", ".join(f"{rule}L" for rule in rules)
    matched = mask_counts.selectExpr(
        "*",
        f"explode(filter(array({rule_literals}), rule -> mask & rule = rule)) AS rule",
    )
    counts = aggregate_by(matched, ["rule"], "sum(examples)", "sum(frauds)").collect()
    return {
        rule: (num_examples, num_frauds) for rule, num_examples, num_frauds in counts
    }


def _wilson_lower_bound(num_examples: int, num_frauds: int) -> float:
    """Return the lower bound of the Wilson score interval (z = 2), which penalises small samples."""
    return (
        num_frauds
        + 2
        - 2 * math.sqrt(num_frauds * (num_examples - num_frauds) / num_examples + 1)
    ) / (num_examples + 4)


def _score_rule(num_examples: int, num_frauds: int, base_rate: float) -> float:
    """Score a rule, favouring precision over recall because false positives cost analyst time."""
    return math.sqrt(num_frauds) * (
        _wilson_lower_bound(num_examples, num_frauds) - base_rate
    )


def _evaluate_rules(mask_counts: DataFrame, rules: Sequence[int]) -> DataFrame:
    def build_rule_struct(rule_no: int, rule: int) -> str:
        predicate = " AND ".join(
            condition for bit, condition in enumerate(CONDITIONS) if rule >> bit & 1
        )
        return f"({rule_no}, {quoted(predicate)}, {_matches_any([rule])}, {_matches_any(rules[:rule_no])})"

    rule_structs = ", ".join(
        build_rule_struct(rule_no, rule) for rule_no, rule in enumerate(rules, start=1)
    )
    schema = (
        "array<struct<rule_no: int, rule: string, matches: boolean, caught: boolean>>"
    )
    return aggregate_by(
        mask_counts.selectExpr("*", f"inline(CAST(array({rule_structs}) AS {schema}))"),
        ["rule_no", "rule"],
        "sum(IF(matches AND NOT held_out, examples, 0)) AS training_matches",
        "sum(IF(matches AND NOT held_out, frauds, 0)) AS training_frauds",
        "sum(IF(matches AND held_out, examples, 0)) AS held_out_matches",
        "sum(IF(matches AND held_out, frauds, 0)) AS held_out_frauds",
        "try_divide(held_out_frauds, held_out_matches) AS held_out_precision",
        "try_divide(sum(IF(caught AND held_out, frauds, 0)), sum(IF(held_out, frauds, 0))) AS held_out_recall_so_far",
    )
