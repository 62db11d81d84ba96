"""The state of a warehouse at a glance, for the morning check and after a recovery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.warehouse.layout import Warehouse

# The business tables, with the load mark that applies to each.
_WATERMARK_SOURCES = {
    "dim_clients": None,
    "dim_accounts": None,
    "dim_cards": None,
    "dim_terminals": "stg_terminals",
    "fact_transactions": "stg_transactions",
    "fact_blacklist": "stg_blacklist",
    "rep_fraud": None,
}


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """For each history, fact table and the report: its rows, its current versions and its load mark."""
    counts = []
    for name, mark in _WATERMARK_SOURCES.items():
        table = warehouse.tables[name]
        current_rows = (
            "count_if(NOT deleted_flg)"
            if "deleted_flg" in table.columns
            else "CAST(NULL AS bigint)"
        )
        counts.append(
            table.read().selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"{current_rows} AS current_rows",
                f"'{mark or ''}' AS mark",
            )
        )
    marks = warehouse.marks.read().selectExpr(
        "table_name AS mark", "max_update_dt AS load_mark"
    )
    return union_all(counts).join(marks, "mark", "left").drop("mark")


def get_published_status(session: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Rows, current versions and latest date of the business tables and marks, by plain SQL on their names."""

    def status(table: str) -> str:
        is_history = table.startswith("dim_")
        latest = (
            "effective_from"
            if is_history
            else "max_update_dt" if table == "meta_load_marks" else "batch_date"
        )
        return f"""SELECT '{table.removeprefix("meta_")}' AS table_name, count(*) AS row_count,
                          bigint({"count_if(NOT deleted_flg)" if is_history else "NULL"}) AS current_rows,
                          date(max({latest})) AS latest_date
                   FROM {names[table]}"""

    return session.sql(
        " UNION ALL ".join(map(status, [*_WATERMARK_SOURCES, "meta_load_marks"]))
    )


def count_rejection_reasons(warehouse: Warehouse) -> DataFrame:
    """How much of each source's deliveries lies in the quarantine, by date and reason."""
    return aggregate_by(
        warehouse.quarantine.read(),
        ["source", "batch_date", "reason"],
        "count(*) AS row_count",
    )
