"""Data quality queries for deliveries, dimension histories and reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.loads.transactions import build_transaction_facts
from cardvigil.loads.validation import count_violations
from cardvigil.operators.periods import MAX_DATE
from cardvigil.operators.scd2 import get_current_versions
from cardvigil.quality import deliveries, duplicates, reconciliation
from cardvigil.rules.owners import select_terminal_cities
from cardvigil.rules.screening import RuleInputs, RuleEvaluator
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import collect_distinct_dates, union_all
from cardvigil.runtime.scratch import materialize_all
from cardvigil.specs import BANK_DIMENSIONS, CLIENTS, TERMINALS, TRANSACTION_FEED


def clean_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct raw amount in the feed with its parsed value, if any."""
    return deliveries.profile_amount_formats(
        Dataset(spark, sf_dir).feed("transactions")
    )


def feed_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deliveries that a strict load (``load_deliveries(..., strict=True)``) would reject, and why."""
    return count_violations(Dataset(spark, sf_dir).feeds())


def transaction_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction ids that were delivered with conflicting values."""
    return deliveries.find_conflicts(Dataset(spark, sf_dir).feed("transactions"))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize transaction arrival delays; the daily cutoff excludes late arrivals from the report."""
    return deliveries.summarize_delays(Dataset(spark, sf_dir).facts())


def orphan_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions the rules can't evaluate because a card, account, client, terminal or city is missing."""
    dataset = Dataset(spark, sf_dir)
    return reconciliation.find_orphans(
        dataset.facts(), terminals=dataset.history(TERMINALS), **dataset.bank()
    )


def dimension_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values that differ between the current dimension versions and the latest bank tables."""
    dataset = Dataset(spark, sf_dir)
    return union_all(
        reconciliation.detect_drift(
            dataset.history(spec), dataset.bank_table(spec), spec
        )
        for spec in BANK_DIMENSIONS
    )


def replay_missed_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts the daily reports missed due to late files or midnight cutoffs, and alerts that no longer apply."""
    dataset = Dataset(spark, sf_dir)
    facts_df, owners_df, terminals_df, blacklist_df = materialize_all(
        dataset.facts().drop("oper_type"),
        dataset.owners(),
        dataset.history(TERMINALS),
        dataset.blacklist(),
    )
    retrospective_inputs = RuleInputs(
        facts_df,
        owners_df,
        select_terminal_cities(get_current_versions(terminals_df)),
        blacklist_df,
    )
    point_in_time_inputs = RuleInputs(
        facts_df.withColumnRenamed("batch_date", "known_from"),
        owners_df,
        select_terminal_cities(
            terminals_df,
            "effective_from",
            f"IF(deleted_flg, effective_to, {MAX_DATE}) AS effective_to",
        ),
        blacklist_df.selectExpr(
            "*", "batch_date AS effective_from", f"{MAX_DATE} AS effective_to"
        ),
    )
    days = collect_distinct_dates(dataset.feed("transactions"), "file_date") or [
        RUN_DATE
    ]
    reports = run_concurrently(
        spark,
        lambda: RuleEvaluator.since(retrospective_inputs).report(RUN_DATE),
        lambda: RuleEvaluator.daily(point_in_time_inputs, days).report(RUN_DATE),
    )
    return reconciliation.diff_reports(*reports)


def duplicate_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find people registered under two client ids, which could let them evade the passport rules."""
    return duplicates.find_duplicate_clients(Dataset(spark, sf_dir).bank_table(CLIENTS))


def double_charges(
    spark: SparkSession, sf_dir: str, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find transactions that were charged twice under different ids."""
    return duplicates.find_duplicate_charges(Dataset(spark, sf_dir).facts(), within)
