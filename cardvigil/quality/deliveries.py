"""Completeness, timeliness and consistency checks for feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import clean_amount, parse_amount, total
from cardvigil.functions.text import quoted
from cardvigil.functions.times import date_literal
from cardvigil.loads.transactions import CONTENT_COLUMNS
from cardvigil.loads.validation import prepare
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize
from cardvigil.specs import FEEDS, TRANSACTION_FEED


def find_missing_files(files_df: DataFrame) -> DataFrame:
    """Return each office, date and feed that has no ready file in the classified inbox.

    The office is the second path segment. Every office with a ready file is expected to deliver every feed
    for every date that any office delivered.
    """
    delivered_df = materialize(
        files_df.filter("status = 'ready' AND array_size(split(file_path, '/')) >= 3")
        .selectExpr("split(file_path, '/')[1] AS office", "batch_date", "feed")
        .distinct()
    )
    # There are only three counts per day, so the expected deliveries can be inlined in the plan as a literal.
    count_rows = aggregate_by(
        delivered_df, ["batch_date", "feed"], "count(*)"
    ).collect()
    office_counts = {
        (day, feed): office_count for day, feed, office_count in count_rows
    }
    expected_sql = ", ".join(
        f"({date_literal(day)}, {quoted(feed)}, {office_counts.get((day, feed), 0)}L)"
        for day in sorted({day for day, _ in office_counts})
        for feed in FEEDS
    )
    expected_sql = f"CAST(array({expected_sql}) AS array<struct<batch_date: date, feed: string, offices_delivered: bigint>>)"
    expected_df = (
        delivered_df.selectExpr("office")
        .distinct()
        .selectExpr("office", f"inline({expected_sql})")
    )
    return expected_df.join(delivered_df, ["office", "batch_date", "feed"], "left_anti")


def profile_amount_formats(df: DataFrame) -> DataFrame:
    """Return each distinct raw amount with its cleaned string, parsed value and row count."""
    return aggregate_by(
        df.filter("amount IS NOT NULL"), ["amount"], "count(*) AS row_count"
    ).selectExpr(
        "amount",
        f"{clean_amount('amount')} AS cleaned",
        f"{parse_amount('amount')} AS amt",
        "row_count",
    )


def find_conflicts(df: DataFrame) -> DataFrame:
    """Return transaction ids that have conflicting valid rows, with the columns that differ."""
    valid_df = prepare(df, TRANSACTION_FEED).filter("problem IS NULL")
    valid_df = valid_df.selectExpr(
        "trans_id", "batch_date", f"struct({', '.join(CONTENT_COLUMNS)}) AS content"
    )
    # Duplicate ids are rare. Find them using only the id column to avoid shuffling wide rows.
    id_counts_df = aggregate_by(
        df.selectExpr("transaction_id AS trans_id"), ["trans_id"], "count(*) AS copies"
    )
    candidates_df = materialize(
        valid_df.join(
            materialize(id_counts_df.filter("copies > 1")), "trans_id", "left_semi"
        )
    )

    # Wrap each value in a struct so that min and max don't ignore nulls.
    diff_exprs = (
        f"IF(min(struct(content.{name})) != max(struct(content.{name})), '{source_name}', NULL)"
        for name, source_name in TRANSACTION_FEED.delivered_names.items()
        if name in CONTENT_COLUMNS
    )
    summary_df = aggregate_by(
        candidates_df,
        ["trans_id"],
        "count(DISTINCT content) AS variants",
        "count(*) AS row_count",
        "min(batch_date) AS first_file_date",
        "max(batch_date) AS last_file_date",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns",
    )
    consistent_df = aggregate_by(
        candidates_df,
        ["trans_id", "batch_date"],
        "min(content) = max(content) AS agree",
    ).filter("agree")
    load_dates_df = aggregate_by(
        consistent_df, ["trans_id"], "min(batch_date) AS loaded_on"
    )
    return (
        summary_df.filter("variants > 1")
        .join(load_dates_df, "trans_id", "left")
        .withColumnRenamed("trans_id", "transaction_id")
    )


def summarize_delays(facts_df: DataFrame) -> DataFrame:
    """Return the distribution of arrival delays in days per delivery date; negative means future-dated."""
    delays_df = facts_df.filter("trans_date IS NOT NULL").selectExpr(
        "*", "datediff(batch_date, date(trans_date)) AS delay_days"
    )
    return aggregate_by(
        delays_df,
        ["batch_date", "delay_days"],
        "count(*) AS transactions",
        f"{total('amt')} AS total_amt",
    ).selectExpr(
        "*", "transactions / sum(transactions) OVER (PARTITION BY batch_date) AS share"
    )
