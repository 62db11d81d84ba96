"""Query entry points that run the fraud rules over all batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.functions.times import midnight_literal
from cardvigil.operators.scd2 import get_current_versions
from cardvigil.rules.documents import flag_invalid_passport
from cardvigil.rules.guessing import find_guessing_chains
from cardvigil.rules.owners import join_card_owners
from cardvigil.rules.screening import (
    DEFAULT_SETTINGS,
    RuleInputs,
    RuleSettings,
    RuleEvaluator,
)
from cardvigil.runtime.scratch import materialize_all
from cardvigil.specs import ACCOUNTS, CARDS, CLIENTS, MIN_DATE
from cardvigil.warehouse.layout import Warehouse


def card_owners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each card with its account and client."""
    return Dataset(spark, sf_dir).owners()


def fraud_report(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the alerts from all four rules in the report table in a single write, and return them."""
    report_table = Warehouse.temporary(spark).report
    report_table.replace_partitions(
        RuleEvaluator.since(Dataset(spark, sf_dir).evidence(), cutoff).report(run_date),
        [cutoff],
    )
    return report_table.read().drop("batch_date")


def fraud_bad_passport(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return alerts for passports on the blacklist that were blocked or expired at transaction time."""
    return _alerts(Dataset(spark, sf_dir), "bad_passport", cutoff, run_date)


def fraud_expired_contract(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return alerts for transactions on accounts with an expired contract."""
    return _alerts(Dataset(spark, sf_dir), "expired_contract", cutoff, run_date)


def fraud_different_cities(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return alerts for passports with transactions in two cities within an hour."""
    return _alerts(Dataset(spark, sf_dir), "different_cities", cutoff, run_date)


def fraud_amount_guessing(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return alerts for cards on which decreasing amounts are attempted until one succeeds."""
    return _alerts(Dataset(spark, sf_dir), "amount_guessing", cutoff, run_date)


def fraud_bad_passport_all_versions(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return passport alerts, including those for former account holders and clients' previous passports."""
    dataset = Dataset(spark, sf_dir)
    historical_owners = join_card_owners(
        get_current_versions(dataset.history(CARDS)),
        dataset.history(ACCOUNTS),
        dataset.history(CLIENTS),
    )
    holders, blacklist = materialize_all(historical_owners, dataset.blacklist())
    evaluator = RuleEvaluator.since(
        RuleInputs(dataset.facts(), holders, blacklist=blacklist), cutoff
    )
    return evaluator.report(run_date, ["bad_passport"]).drop("batch_date")


def fraud_bad_passport_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction and client with a blocked or expired passport, along with the reason.

    Expired passports are included even if they have no blacklist entry.
    """
    inputs = Dataset(spark, sf_dir).evidence(["bad_passport"])
    enriched_facts = inputs.facts.join(inputs.owners, "card_key").selectExpr(
        "trans_id",
        "client_id",
        "trans_date",
        "passport",
        "fio",
        "phone",
        "passport_valid_to",
    )
    flagged = flag_invalid_passport(enriched_facts, inputs.blacklist)
    return flagged.drop("passport_valid_to").withColumnRenamed("trans_date", "event_dt")


def fraud_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per transaction, client and triggered rule."""
    return Dataset(spark, sf_dir).hits()


def amount_guessing_chains(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = MIN_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per amount-guessing attack, with its attempt count and total successfully charged amount."""
    facts = Dataset(spark, sf_dir).stored_facts(
        "trans_id", "trans_date", "card_key", "amt", "oper_result"
    )
    return find_guessing_chains(
        facts.filter(f"trans_date >= {midnight_literal(cutoff)}"),
        settings.guessing_window,
        settings.min_rejects,
    )


def _alerts(dataset: Dataset, rule: str, cutoff: date, run_date: date) -> DataFrame:
    return (
        RuleEvaluator.since(dataset.evidence([rule]), cutoff)
        .report(run_date, [rule])
        .drop("batch_date")
    )
