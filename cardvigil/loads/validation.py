"""Cleaning and validation of delivered rows against their feed specification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import parse_amount
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.specs import FEEDS, FeedSpec


class DeliveryValidationError(ValueError):
    """Raised when a strict load finds constraint violations, before anything is written."""


def _row_checks(feed: FeedSpec) -> dict[tuple[str, str], str]:
    """Map each (column, violation) pair to the SQL predicate that detects it in the output of `_clean_rows`."""
    checks = {(feed.key, "null_key"): f"{feed.key} IS NULL"} if feed.key else {}
    checks |= {
        (name, "bad_number"): f"{name} IS NOT NULL AND {name}_number IS NULL"
        for name in feed.numeric_columns
    }
    return checks | {
        (name, "too_long"): f"length({name}) > {limit}"
        for name, limit in feed.max_lengths.items()
    }


def _clean_rows(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse numeric columns, using ``explode`` to stop Spark from parsing them again for each filter."""
    for name in feed.numeric_columns:
        rows = rows.selectExpr(
            "*", f"explode(array({parse_amount(name)})) AS {name}_number"
        )
    return rows


def prepare(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Clean delivered rows, rename the feed's columns to their warehouse names, and drop the others.

    Adds ``batch_date``, the first validation error (``problem``) and, for the quarantine,
    the source ``file_path`` if known and the raw record (``delivered``).
    """
    violation_cases = " ".join(
        f"WHEN {predicate} THEN '{violation}:{name}'"
        for (name, violation), predicate in _row_checks(feed).items()
    )
    cleaned_columns = {
        name: f"{name}_number" if name in feed.numeric_columns else name
        for name in feed.columns
    }
    return _clean_rows(rows, feed).selectExpr(
        *(
            f"{column} AS {feed.renames.get(name, name)}"
            for name, column in cleaned_columns.items()
        ),
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in feed.absent.items()
        ),
        "file_date AS batch_date",
        (
            f"CASE {violation_cases} END AS problem"
            if violation_cases
            else "CAST(NULL AS string) AS problem"
        ),
        (
            "file_path"
            if "file_path" in rows.columns
            else "CAST(NULL AS string) AS file_path"
        ),
        f"struct({', '.join(feed.columns)}) AS delivered",
    )


def aggregate_per_key(prepared: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return one row per key and batch date, with the ``least`` and ``greatest`` content of its valid rows.

    The two are equal if and only if those rows agree, and null if there are no valid rows. They are
    aggregated map-side, so even a heavily duplicated key shuffles only one row per task.
    """
    key = feed.renames.get(feed.key, feed.key)
    content = f"IF(problem IS NULL, struct({', '.join(name for name in feed.warehouse_columns if name != key)}), NULL)"
    keyed = prepared.filter(f"{key} IS NOT NULL").selectExpr(
        key, "batch_date", f"{content} AS content"
    )
    return aggregate_by(
        keyed, [key, "batch_date"], "min(content) AS least", "max(content) AS greatest"
    )


def get_accepted_rows(prepared: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the valid rows. For a keyed feed, deduplicate by key and batch date and drop conflicting rows."""
    if feed.key is None:
        return prepared.filter("problem IS NULL").selectExpr(
            *feed.warehouse_columns, "batch_date"
        )
    key = feed.renames.get(feed.key, feed.key)
    return (
        aggregate_per_key(prepared, feed)
        .filter("least = greatest")
        .selectExpr(key, "least.*", "batch_date")
    )


def to_quarantine_rows(prepared: DataFrame, reason: str = "problem") -> DataFrame:
    """Return the rows whose ``reason`` expression is not null, in the quarantine schema."""
    return prepared.selectExpr(
        "batch_date", "file_path", f"{reason} AS reason", "to_json(delivered) AS record"
    ).filter("reason IS NOT NULL")


def count_violations(
    feeds: Mapping[str, DataFrame], specs: Mapping[str, FeedSpec] = FEEDS
) -> DataFrame:
    """Count the rows that violate each constraint, per feed, date and column. Checks are independent."""
    return union_all(
        _count_feed_violations(rows, specs[name]) for name, rows in feeds.items()
    )


def raise_on_violations(
    feeds: Mapping[str, DataFrame], specs: Mapping[str, FeedSpec]
) -> None:
    """Raise `DeliveryValidationError` if any row violates a constraint. Used in strict mode."""
    group_keys = ["feed", "column_name", "violation"]
    aggregations = ("sum(row_count) AS rows", "min(file_date) AS since")
    if violations := aggregate_by(
        count_violations(feeds, specs), group_keys, *aggregations
    ).collect():
        messages = (
            f"{v.feed}.{v.column_name}: {v.violation} in {v.rows} rows, first on {v.since}"
            for v in sorted(violations)
        )
        raise DeliveryValidationError("; ".join(messages))


def _count_feed_violations(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    count_exprs = {
        check: f"count_if({predicate})"
        for check, predicate in _row_checks(feed).items()
    }
    daily_counts = aggregate_by(
        _clean_rows(rows, feed),
        ["file_date"],
        f"{_violation_array_sql(count_exprs)} AS found",
    )
    if feed.key:
        key_counts = aggregate_by(
            rows.filter(f"{feed.key} IS NOT NULL"),
            ["file_date", feed.key],
            "count(*) AS copies",
        )
        duplicates_expr = _violation_array_sql(
            {(feed.key, "repeated_key"): "sum(copies)"}
        )
        daily_counts = daily_counts.unionByName(
            aggregate_by(
                key_counts.filter("copies > 1"),
                ["file_date"],
                f"{duplicates_expr} AS found",
            )
        )
    return daily_counts.selectExpr(
        f"'{feed.name}' AS feed", "file_date", "inline(found)"
    ).filter("row_count > 0")


def _violation_array_sql(count_exprs: Mapping[tuple[str, str], str]) -> str:
    entries = (
        f"struct('{name}' AS column_name, '{violation}' AS violation, {count_expr} AS row_count)"
        for (name, violation), count_expr in count_exprs.items()
    )
    return f"array({', '.join(entries)})"
