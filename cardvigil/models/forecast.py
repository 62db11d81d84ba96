"""Daily transaction volume forecasts per city.

Small cities are too noisy to estimate their own weekly seasonality, so the bank-wide total is
forecast from weekday and weekly growth, then allocated to cities by their historical share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame

from cardvigil.functions.times import date_literal
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize

_WEEK = timedelta(days=7)


def forecast_city_volumes(
    facts: DataFrame,
    cities: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int,
) -> DataFrame:
    """Train on ``first_day`` through ``last_day``, and return forecast and actual counts for the following days."""
    training_days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    forecast_days = [last_day + timedelta(offset + 1) for offset in range(horizon_days)]
    in_range = facts.selectExpr("terminal", "date(trans_date) AS event_day").filter(
        f"event_day BETWEEN {date_literal(first_day)} AND {date_literal(forecast_days[-1])}"
    )
    counts = materialize(
        aggregate_by(
            in_range.join(cities, "terminal"),
            ["terminal_city", "event_day"],
            "count(*) AS actual",
        )
    )

    history = counts.filter(f"event_day <= {date_literal(last_day)}")
    totals = dict.fromkeys(training_days, 0) | dict(
        aggregate_by(history, ["event_day"], "sum(actual)").collect()
    )
    daily_factors_sql = ", ".join(
        f"({date_literal(day)}, {_forecast_total(totals, day) / max(sum(totals.values()), 1)!r}D)"
        for day in forecast_days
    )
    return (
        aggregate_by(history, ["terminal_city"], "sum(actual) AS past_facts")
        .selectExpr("*", f"inline(array({daily_factors_sql})) AS (event_day, factor)")
        .join(counts, ["terminal_city", "event_day"], "left")
        .selectExpr(
            "terminal_city",
            "event_day",
            "nvl(actual, 0) AS actual",
            "past_facts * factor AS forecast",
        )
    )


def _forecast_total(totals: Mapping[date, int], day: date) -> float:
    """Extrapolate same-weekday totals to ``day`` by weekly growth. Medians make this robust to one bad delivery."""
    weekly_ratios = [
        count / totals[past_day - _WEEK]
        for past_day, count in totals.items()
        if count and totals.get(past_day - _WEEK)
    ]
    growth = median(weekly_ratios or [1.0])
    reference_days = [
        past_day for past_day in totals if past_day.weekday() == day.weekday()
    ] or list(totals)
    return median(
        totals[past_day] * growth ** ((day - past_day) / _WEEK)
        for past_day in reference_days
    )
