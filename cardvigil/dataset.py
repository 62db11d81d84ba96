"""Read a directory of raw source tables and derive warehouse DataFrames from them.

Each package's predefined queries (its ``queries`` module) take such a directory. It contains one
Parquet file or directory per table: the archived rows of the three feeds, current and historical
snapshots of the bank tables, unprocessed inbox files, and the analysts' review labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardvigil.loads.blacklist import get_new_blacklist_entries
from cardvigil.loads.dimensions import build_bank_history, build_terminal_history
from cardvigil.loads.transactions import build_transaction_facts
from cardvigil.operators import scd2
from cardvigil.operators.periods import MAX_DATE
from cardvigil.rules.owners import (
    join_card_owners,
    select_terminal_cities,
    with_card_key,
)
from cardvigil.rules.screening import RULES, RuleInputs, RuleEvaluator
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import to_ddl, select_and_rename
from cardvigil.runtime.scratch import materialize
from cardvigil.specs import BANK_DIMENSIONS, FEEDS, TERMINALS, Columns, DimensionSpec

RUN_DATE = date(2024, 3, 3)
"""Default run date for the predefined queries."""

_FEED_TABLES = {
    "transactions": "card_transactions",
    "terminals": "terminal_lists",
    "blacklist": "passport_blacklist",
}
_EXTRACT_TABLES = {
    "clients": "client_extracts",
    "accounts": "account_extracts",
    "cards": "card_extracts",
}


class Dataset:
    """Reader for the source tables in a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = data_dir

    def _table(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def feed(self, name: str) -> DataFrame:
        """Read all delivered rows of a feed, including their ``file_date``."""
        return self._table(_FEED_TABLES[name], FEEDS[name].delivery_columns)

    def feeds(self, condition: str = "true") -> dict[str, DataFrame]:
        return {name: self.feed(name).filter(condition) for name in FEEDS}

    def bank_table(self, spec: DimensionSpec) -> DataFrame:
        return self._table(f"bank_{spec.name}", spec.source_columns)

    def bank(self) -> dict[str, DataFrame]:
        """Read the current snapshots of the three bank tables."""
        return {spec.name: self.bank_table(spec) for spec in BANK_DIMENSIONS}

    def extracts(self, spec: DimensionSpec) -> DataFrame:
        """Read the historical full snapshots of a bank table, including their ``extract_date``."""
        return self._table(
            _EXTRACT_TABLES[spec.name], {**spec.source_columns, "extract_date": "date"}
        )

    def inbox_files(self) -> DataFrame:
        return self._table(
            "inbox_files", {"file_path": "string", "file_bytes": "binary"}
        )

    def resent_files(self) -> DataFrame:
        """Read the files that arrive after the current run. Some reuse paths from `inbox_files`."""
        return self._table(
            "resent_files", {"file_path": "string", "file_bytes": "binary"}
        )

    def verdicts(self) -> DataFrame:
        """Read the analysts' review labels: ``trans_id``, ``review_date`` and ``is_fraud``."""
        columns = {
            "transaction_id": "string",
            "review_date": "date",
            "is_fraud": "boolean",
        }
        return self._table("review_labels", columns).withColumnRenamed(
            "transaction_id", "trans_id"
        )

    def facts(self) -> DataFrame:
        """Build transaction facts from all deliveries, replacing the card number with ``card_key``."""
        return with_card_key(build_transaction_facts(self.feed("transactions")))

    def stored_facts(self, *columns: str) -> DataFrame:
        """Materialize the given columns of `facts` for jobs that read them more than once."""
        return materialize(self.facts().selectExpr(*columns))

    def blacklist(self) -> DataFrame:
        return get_new_blacklist_entries(self.feed("blacklist"))

    def history(self, spec: DimensionSpec) -> DataFrame:
        """Build a dimension's SCD2 history. The current bank snapshot is ordered after all extracts."""
        if spec is TERMINALS:
            return build_terminal_history(self.feed("terminals"))
        current_snapshot = self.bank_table(spec).selectExpr(
            "*", f"{MAX_DATE} AS extract_date"
        )
        return build_bank_history(
            self.extracts(spec).unionByName(current_snapshot), spec
        )

    def owners(self) -> DataFrame:
        """Return each card's owner according to the current bank tables."""
        return join_card_owners(
            **{
                spec.name: select_and_rename(self.bank_table(spec), spec.mapping)
                for spec in BANK_DIMENSIONS
            }
        )

    def cities(self) -> DataFrame:
        """Return each terminal's current city."""
        return select_terminal_cities(
            scd2.get_current_versions(self.history(TERMINALS))
        )

    def evidence(self, rules: Sequence[str] = RULES) -> RuleInputs:
        """Build the inputs for the given rules concurrently, materializing those that are read repeatedly."""
        columns = (
            "trans_id",
            "trans_date",
            "card_key",
            "terminal",
            "amt",
            "oper_result",
        )
        is_single_pass = len(rules) == 1 and "amount_guessing" not in rules
        loaders = {
            "facts": (
                self.facts if is_single_pass else lambda: self.stored_facts(*columns)
            ),
            "owners": lambda: materialize(self.owners()),
        }
        if "different_cities" in rules:
            loaders["cities"] = lambda: materialize(self.cities())
        if "bad_passport" in rules:
            loaders["blacklist"] = lambda: materialize(self.blacklist())
        return RuleInputs(
            **dict(
                zip(
                    loaders,
                    run_concurrently(self.spark, *loaders.values()),
                    strict=True,
                )
            )
        )

    def hits(self) -> DataFrame:
        """Evaluate all four rules over all facts and return the hits."""
        return RuleEvaluator.since(self.evidence()).hits()
