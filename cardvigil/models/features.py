"""Point-in-time transaction features.

Every feature uses only the transaction itself and strictly earlier transactions on the same card,
so a model trained on them can score transactions as they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_REJECT
from cardvigil.functions.times import is_night
from cardvigil.operators.timeline import Timeline
from cardvigil.runtime.scratch import materialize

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_HABIT = timedelta(days=90)

# Log amounts are summed as integer thousandths, so results do not depend on summation order.
_CARD_SUMS = {
    "count_1h": ("1", _HOUR),
    "count_24h": ("1", _DAY),
    "count_90d": ("1", _HABIT),
    "rejects_20m": (f"int({IS_REJECT})", timedelta(minutes=20)),
    "nights_90d": (f"int({is_night('trans_date')})", _HABIT),
    "amounts_90d": ("int(amt IS NOT NULL)", _HABIT),
    "log_amounts_90d": ("nvl(bigint(1000 * ln(1 + amt)), 0)", _HABIT),
}
_CITY_SUMS = {"in_city_1h": ("1", _HOUR), "in_city_90d": ("1", _HABIT)}

FEATURES = {
    "amt": "amt",
    "hour": "hour(trans_date)",
    "is_reject": IS_REJECT,
    "is_withdrawal": "oper_type <=> 'WITHDRAW'",
    "is_payment": "oper_type <=> 'PAYMENT'",
    "count_1h": "IF(has_card, count_1h, NULL)",
    "count_24h": "IF(has_card, count_24h, NULL)",
    "count_90d": "IF(has_card, count_90d, NULL)",
    "rejects_20m": "IF(has_card, rejects_20m, NULL)",
    "minutes_since_previous": "IF(has_card, pause / 6e7, NULL)",
    "times_usual_amt": "IF(has_card, (1 + amt) / exp(try_divide(log_amounts_90d, 1000 * amounts_90d)), NULL)",
    "usual_night_share": "IF(has_card, try_divide(nights_90d, count_90d), NULL)",
    "elsewhere_1h": "IF(has_card AND has_city, count_1h - in_city_1h, NULL)",
    "earlier_in_city": "IF(has_card AND has_city, in_city_90d, NULL)",
    "usual_city_share": "IF(has_card AND has_city, try_divide(in_city_90d, count_90d), NULL)",
}


def build_transaction_features(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return ``trans_id``, ``trans_date`` and `FEATURES` for each fact with a timestamp; unknown values are null."""
    enriched = materialize(
        facts.filter("trans_date IS NOT NULL")
        .join(cities, "terminal", "left")
        .selectExpr(
            "trans_id",
            "trans_date",
            "amt",
            "oper_type",
            "oper_result",
            "card_key IS NOT NULL AS has_card",
            "terminal_city IS NOT NULL AS has_city",
            "nvl(card_key, '') AS card",
            "nvl(terminal_city, '') AS city",
        )
    )
    with_city_sums = Timeline(
        enriched, ["card", "city"], "trans_date", "trans_id"
    ).with_trailing_sums(_CITY_SUMS)
    with_city_sums = materialize(with_city_sums.drop("micros", "previous_micros"))
    # Compute the many per-card sums last, so they are neither materialized nor shuffled.
    with_card_sums = Timeline(
        with_city_sums, ["card"], "trans_date", "trans_id"
    ).with_trailing_sums(_CARD_SUMS)
    return with_card_sums.selectExpr(
        "*", "micros - previous_micros AS pause"
    ).selectExpr(
        "trans_id",
        "trans_date",
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )
