"""Denormalized transaction mart: facts with card, account, client and city as of the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.periods import point_in_time_join
from cardvigil.specs import AMOUNT_TYPE
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

MART_COLUMNS = {
    "trans_id": "string",
    "cards_num": "string",
    "trans_date": "timestamp_ntz",
    "amt": AMOUNT_TYPE,
    "account_num": "string",
    "valid_to": "date",
    "client_id": "string",
    "passport": "string",
    "passport_valid_to": "date",
    "phone": "string",
    "terminal_city": "string",
    "trans_day": "date",
}


def build_mart(
    warehouse: Warehouse, facts: DataFrame, owners: DataFrame, cities: DataFrame
) -> Table:
    """Join facts to the owner and city histories and write the mart, partitioned by transaction day.

    All facts are retained. Dimension columns are null when no version was effective on that day.
    """
    dated_facts = facts.selectExpr("*", "date(trans_date) AS trans_day")
    enriched_facts = point_in_time_join(
        point_in_time_join(dated_facts, cities, "terminal", "trans_day", "left"),
        owners,
        "card_key",
        "trans_day",
        "left",
    )
    mart = warehouse.table("mart_transactions", MART_COLUMNS, partition_by="trans_day")
    mart.replace(enriched_facts.withColumnRenamed("card_num", "cards_num"))
    return mart
