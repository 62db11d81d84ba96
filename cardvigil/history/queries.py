"""Predefined queries over the SCD2 histories built from all extracts and the current bank tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.history import audit
from cardvigil.history.mart import build_mart
from cardvigil.operators.periods import PERIOD_COLUMNS
from cardvigil.rules.owners import build_owner_history, select_terminal_cities
from cardvigil.rules.screening import RuleInputs, RuleEvaluator
from cardvigil.runtime.scratch import materialize_all
from cardvigil.specs import ACCOUNTS, CARDS, CLIENTS, MIN_DATE, TERMINALS
from cardvigil.warehouse.layout import Warehouse


def client_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client attribute change with its date, old value and new value."""
    return audit.build_change_log(Dataset(spark, sf_dir).history(CLIENTS), CLIENTS)


def client_card_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every card ever linked to an account that each client currently owns."""
    dataset = Dataset(spark, sf_dir)
    return audit.get_client_cards(
        dataset.history(CARDS), dataset.history(ACCOUNTS), dataset.history(CLIENTS)
    )


def card_ownership_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ownership periods for each card and client."""
    dataset = Dataset(spark, sf_dir)
    return audit.compute_ownership_periods(
        dataset.history(CARDS), dataset.history(ACCOUNTS)
    )


def transactions_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and read the mart of all transactions with point-in-time card, account, client and city attributes."""
    dataset = Dataset(spark, sf_dir)
    owners, cities = materialize_all(
        _load_owner_periods(dataset), _load_city_periods(dataset)
    )
    return (
        build_mart(Warehouse.temporary(spark), dataset.facts(), owners, cities)
        .read()
        .drop("trans_day")
    )


def fraud_report_as_of(
    spark: SparkSession, sf_dir: str, cutoff: date = MIN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the fraud report using owner, document and city attributes as of each transaction date."""
    dataset = Dataset(spark, sf_dir)
    owners = _load_owner_periods(dataset).filter("fio IS NOT NULL")
    facts = dataset.facts().drop("oper_type", "batch_date")
    rule_inputs = RuleInputs(
        *materialize_all(
            facts, owners, _load_city_periods(dataset), dataset.blacklist()
        )
    )
    return RuleEvaluator.since(rule_inputs, cutoff).report(run_date).drop("batch_date")


def _load_owner_periods(dataset: Dataset) -> DataFrame:
    return build_owner_history(
        *materialize_all(*map(dataset.history, (CARDS, ACCOUNTS, CLIENTS)))
    )


def _load_city_periods(dataset: Dataset) -> DataFrame:
    return select_terminal_cities(dataset.history(TERMINALS), *PERIOD_COLUMNS)
