"""Approximate quantiles and heavy hitters. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from cardvigil.functions.text import card_key
from cardvigil.runtime.frames import aggregate_by
from cardvigil.specs import AMOUNT_TYPE

PERCENTILES = (50, 90, 99)

# The sketch uses doubles, which lose cent precision for large amounts, but it depends only on sort order.
# Encode the cents losslessly as an order-preserving double: low bits in the mantissa, high bits in the exponent.
_LOW_BITS = 50
_LEADING_ONE = 2**52
_CENTS = "bigint(amt * 100)"
_ORDER_KEY = f"double({_LEADING_ONE} + pmod({_CENTS}, {2**_LOW_BITS})) * pow(2, shiftright({_CENTS}, {_LOW_BITS}))"


def _decode_amount(key: str) -> str:
    exponent = f"bigint(round(log2({key} / {_LEADING_ONE})))"
    cents = f"shiftleft({exponent}, {_LOW_BITS}) + bigint({key} / pow(2, {exponent})) - {_LEADING_ONE}"
    return f"CAST(CAST({cents} AS decimal(20,0)) / 100 AS {AMOUNT_TYPE})"


def compute_amount_quantiles(
    facts_df: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Compute the exact count, min and max and approximate `PERCENTILES` per operation type and result.

    Percentiles are actual amounts from the group, not interpolated values.
    """
    group_columns = ["oper_type", "oper_result"]
    non_null_df = facts_df.filter(
        "amt IS NOT NULL AND oper_type IS NOT NULL AND oper_result IS NOT NULL"
    )
    probabilities = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    summaries_df = aggregate_by(
        non_null_df,
        group_columns,
        "count(*) AS transactions",
        "min(amt) AS min_amt",
        "max(amt) AS max_amt",
        f"percentile_approx({_ORDER_KEY}, array({probabilities}), {math.ceil(1 / rank_error)}) AS keys",
    )
    percentile_exprs = (
        f"{_decode_amount(f'keys[{i}]')} AS p{percentile}"
        for i, percentile in enumerate(PERCENTILES)
    )
    return summaries_df.selectExpr(
        *group_columns, "transactions", "min_amt", *percentile_exprs, "max_amt"
    )


def find_heavy_hitters(transactions_df: DataFrame, share: float) -> DataFrame:
    """Find the most frequent cards and terminals in raw transactions, in one pass and without shuffling keys.

    Reports every key with a relative frequency of at least ``share``, and none below ``share / 2``.
    """
    threshold = 0.75 * share
    # The frequent-items sketch's error is at most 3.5 / max_items_tracked of the row count: ``share / 10`` here.
    max_items_tracked = math.ceil(35 / share)
    k = math.ceil(2 / share)
    keys = {"card": card_key("card_num"), "terminal": "terminal"}
    sketch_exprs = ", ".join(
        f"'{name}', approx_top_k({key}, {k}, {max_items_tracked})"
        for name, key in keys.items()
    )
    return (
        aggregate_by(
            transactions_df,
            [],
            "count(*) AS all_rows",
            f"map({sketch_exprs}) AS frequent",
        )
        .selectExpr("all_rows", "explode(frequent) AS (key_type, items)")
        .selectExpr(
            "all_rows", "key_type", "inline(items) AS (key_value, estimated_rows)"
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {threshold}D * all_rows")
        .drop("all_rows")
    )
