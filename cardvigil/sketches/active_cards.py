"""Estimate distinct active cards for any date range from one HyperLogLog sketch per city and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cardvigil.functions.times import date_literal
from cardvigil.runtime.frames import aggregate_by
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

SUMMARY_COLUMNS = {
    "terminal_city": "string",
    "event_day": "date",
    "transactions": "bigint",
    "cards": "binary",
}

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def store_daily_summaries(
    warehouse: Warehouse, facts_df: DataFrame, cities_df: DataFrame
) -> Table:
    """Store the exact transaction count and an HLL sketch of cards per city and day."""
    enriched_df = facts_df.filter(
        "card_key IS NOT NULL AND trans_date IS NOT NULL"
    ).join(cities_df, "terminal")
    # Hash the key because sketches ignore empty strings, and a card number of only spaces must still be counted.
    summaries_df = aggregate_by(
        enriched_df.selectExpr(
            "terminal_city",
            "date(trans_date) AS event_day",
            "xxhash64(card_key) AS card",
        ),
        ["terminal_city", "event_day"],
        "count(*) AS transactions",
        f"hll_sketch_agg(card, {HLL_LG_CONFIG_K}) AS cards",
    )
    table = warehouse.table("summary_city_days", SUMMARY_COLUMNS)
    table.replace(summaries_df)
    return table


def count_active_cards_between(
    summaries_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the transaction count and estimated distinct cards per city for an inclusive date range."""
    return aggregate_by(
        summaries_df.filter(
            f"event_day BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
        ),
        ["terminal_city"],
        "sum(transactions) AS transactions",
        "hll_sketch_estimate(hll_union_agg(cards)) AS cards",
    )


def count_rolling_active_cards(summaries_df: DataFrame, days: int) -> DataFrame:
    """Estimate daily and rolling ``days``-day distinct card counts for each city and day with transactions."""
    exploded_df = summaries_df.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    ).selectExpr("* EXCEPT (event_day)", "event_day + age AS event_day")
    return aggregate_by(
        exploded_df,
        ["terminal_city", "event_day"],
        "max(IF(age = 0, transactions, NULL)) AS transactions",
        "max(IF(age = 0, hll_sketch_estimate(cards), NULL)) AS cards_1d",
        f"hll_sketch_estimate(hll_union_agg(cards)) AS cards_{days}d",
    ).filter("transactions IS NOT NULL")
