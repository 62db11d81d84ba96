"""SQL expressions for parsing and summing monetary amounts."""

from __future__ import annotations

from cardvigil.specs import AMOUNT_TYPE, TOTAL_TYPE

# Null-safe, exact-match predicates for the two operation results used by rules and totals.
IS_SUCCESS = "oper_result <=> 'SUCCESS'"
IS_REJECT = "oper_result <=> 'REJECT'"


def clean_amount(text: str) -> str:
    """Replace commas with decimal points and strip all other non-digit characters, including signs."""
    return f"regexp_replace(replace({text}, ',', '.'), '[^0-9.]', '')"


def parse_amount(text: str) -> str:
    """Clean a string and cast it to a decimal, rounded half up to two places; null if invalid."""
    return f"try_cast({clean_amount(text)} AS {AMOUNT_TYPE})"


def total(amount: str, condition: str = "true") -> str:
    """Sum the non-null amounts in rows matching ``condition``; 0 if there are none."""
    return f"CAST(coalesce(sum(IF({condition}, {amount}, NULL)), 0) AS {TOTAL_TYPE})"
