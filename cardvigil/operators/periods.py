"""Temporal joins on effective-dated rows.

A validity period is the half-open date range [``effective_from``, ``effective_to``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.runtime.frames import aggregate_by, union_all

PERIOD_COLUMNS = ("effective_from", "effective_to")

# Sentinel dates before and after any date that can occur in the data.
MIN_DATE = "DATE'-9999-01-01'"
MAX_DATE = "DATE'+99999-01-01'"


def point_in_time_join(
    rows: DataFrame, lookup: DataFrame, key: str, date_column: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the ``lookup`` rows that have the same key and are valid as of ``date_column``.

    A table without period columns is treated as always valid. This is an equi-join on the key,
    and each key has few periods, so the range condition checks only a few candidates per row.
    """
    if not set(PERIOD_COLUMNS) <= set(lookup.columns):
        return rows.join(lookup, key, how)
    join_condition = f"{key} = lookup_key AND {date_column} >= effective_from AND {date_column} < effective_to"
    return rows.join(
        lookup.withColumnRenamed(key, "lookup_key"), F.expr(join_condition), how
    ).drop("lookup_key", *PERIOD_COLUMNS)


def temporal_left_join(periods: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Left join ``periods`` to ``versions`` on ``key``, splitting each period at version boundaries.

    Date ranges not covered by any version are kept, with nulls in the version columns.
    Versions of the same key must not overlap. Empty periods are dropped.
    """
    filled_versions = _fill_gaps(
        versions.filter("effective_from < effective_to"), key
    ).withColumnsRenamed(
        {
            key: "version_key",
            "effective_from": "version_from",
            "effective_to": "version_to",
        }
    )
    overlap_condition = f"{key} = version_key AND version_from < effective_to AND effective_from < version_to"
    return (
        periods.filter("effective_from < effective_to")
        .join(filled_versions, F.expr(overlap_condition), "left")
        .withColumns(
            {
                "effective_from": F.expr("greatest(effective_from, version_from)"),
                "effective_to": F.expr("least(effective_to, version_to)"),
            }
        )
        .drop("version_key", "version_from", "version_to")
    )


def merge_adjacent(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge contiguous periods that have the same keys."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY effective_from"
    runs = periods.selectExpr(
        "*", f"NOT lag(effective_to) OVER ({window}) <=> effective_from AS opens"
    ).selectExpr("*", f"count_if(opens) OVER ({window}) AS run")
    return aggregate_by(
        runs,
        [*keys, "run"],
        "min(effective_from) AS effective_from",
        "max(effective_to) AS effective_to",
    ).drop("run")


def _fill_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Add a row with null attributes for every gap before, between and after each key's versions."""
    window = f"OVER (PARTITION BY {key} ORDER BY effective_from)"
    gaps = (
        versions.selectExpr(
            "*",
            f"lag(effective_to, 1, {MIN_DATE}) {window} AS gap_from",
            f"IF(lead(effective_from) {window} IS NULL, {MAX_DATE}, NULL) AS gap_to",
        )
        .selectExpr(
            key,
            "stack(2, gap_from, effective_from, effective_to, gap_to) AS (effective_from, effective_to)",
        )
        .filter("effective_from < effective_to")
    )
    return union_all([versions, gaps])
