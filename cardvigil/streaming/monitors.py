"""Tables derived from the fact table: alerts, reject windows and card sessions.

After every load, a monitor's table matches a full batch recomputation over all stored facts,
including late-arriving ones. Updates are incremental: only rows near the new facts are recomputed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_REJECT, IS_SUCCESS, total
from cardvigil.functions.text import quoted
from cardvigil.functions.times import (
    date_literal,
    date_sequence,
    epoch_micros,
    from_epoch_micros,
    is_effective_at,
    to_micros,
    interval_literal,
    time_bucket,
)
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.operators.sessions import merge_sessions
from cardvigil.plans.reporting import read_terminal_cities, read_card_owners
from cardvigil.rules.cities import flag_different_cities
from cardvigil.rules.documents import flag_expired_contract
from cardvigil.rules.guessing import flag_amount_guessing
from cardvigil.rules.owners import with_card_key
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleSettings
from cardvigil.runtime.frames import collect_distinct_dates, aggregate_by
from cardvigil.runtime.scratch import materialize, materialize_all
from cardvigil.specs import AMOUNT_TYPE, MIN_DATE, TOTAL_TYPE, Columns
from cardvigil.streaming.vicinity import AffectedTimeSlots
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

_IS_REPORTABLE = is_effective_at(date_literal(MIN_DATE), "trans_date")


class Monitor(ABC):
    """An incrementally maintained table partitioned by ``event_day``, the date of its ``time`` column."""

    name: ClassVar[str]
    columns: ClassVar[Columns]
    time: ClassVar[str] = "event_dt"

    @abstractmethod
    def update(self, warehouse: Warehouse, load_id: str) -> None:
        """Update the table from a load's rows in a single write, using ``load_id`` as the write ID."""

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._table(warehouse).read().drop("event_day")

    def _table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            self.name, {**self.columns, "event_day": "date"}, partition_by="event_day"
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns, f"date({self.time}) AS event_day")

    def _recompute(
        self,
        warehouse: Warehouse,
        load_id: str,
        key: str,
        slot_width: timedelta,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Refresh a table whose rows depend only on facts with the same key within ``slot_width``.

        New facts can change rows up to one slot away, which in turn depend on facts up to two slots away.
        """
        table = self._table(warehouse)
        whole_days = _find_mostly_new_days(warehouse, load_id)
        affected_slots = AffectedTimeSlots(
            _read_new_facts(warehouse, load_id),
            key,
            slot_width,
            reach=2,
            whole_days=whole_days,
        )
        input_facts = affected_slots.inside(
            _read_facts_for_days(warehouse, affected_slots.days), "trans_date", reach=2
        )
        recomputed = affected_slots.inside(
            materialize(self._dated(transform(input_facts))), self.time, reach=1
        )
        unaffected = affected_slots.outside(
            table.read_partitions(affected_slots.days), self.time, reach=1
        )
        table.replace_partitions(
            recomputed.unionByName(unaffected), affected_slots.days, load_id
        )


def _read_new_facts(warehouse: Warehouse, load_id: str) -> DataFrame:
    return with_card_key(warehouse.transactions.written_by(load_id))


def _read_facts_for_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    return with_card_key(warehouse.transactions.read_partitions(days))


def _find_mostly_new_days(warehouse: Warehouse, load_id: str) -> list[date]:
    """Return the days where the load added at least half the facts. These are cheaper to recompute than to filter."""
    facts = _read_facts_for_days(
        warehouse,
        collect_distinct_dates(_read_new_facts(warehouse, load_id), "trans_day"),
    )
    new_fact_ratios = aggregate_by(
        facts, ["trans_day"], f"avg(int(load_id = {quoted(load_id)})) AS share"
    )
    return collect_distinct_dates(new_fact_ratios.filter("share >= 0.5"), "trans_day")


class ExpiredContractAlerts(Monitor):
    """One alert per transaction and account with an expired contract."""

    name = "alerts_expired_contract"
    columns: ClassVar[Columns] = {
        "trans_id": "string",
        "account_num": "string",
        "event_dt": "timestamp_ntz",
        "valid_to": "date",
        "passport": "string",
        "fio": "string",
        "phone": "string",
        "batch_date": "date",
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        new_facts = _read_new_facts(warehouse, load_id)
        max_epoch_day = new_facts.selectExpr(
            "nvl(unix_date(max(trans_day)), 0)"
        ).first()[0]
        expired = read_card_owners(warehouse).filter(
            f"valid_to <= date_from_unix_date({max_epoch_day})"
        )
        accounts = materialize(expired.drop("card_num").distinct())
        alerts = flag_expired_contract(
            bloom_prefilter(new_facts, accounts, "card_key").join(accounts, "card_key")
        )
        self._table(warehouse).append(
            self._dated(alerts.withColumnRenamed("trans_date", "event_dt")), load_id
        )


class BadPassportAlerts(Monitor):
    """One alert per transaction and client matching a blacklist entry, regardless of arrival order."""

    name = "alerts_bad_passport"
    columns: ClassVar[Columns] = {
        "trans_id": "string",
        "client_id": "string",
        "event_dt": "timestamp_ntz",
        "passport": "string",
        "detected_on": "date",
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        # Keep the earliest entry per passport and blacklist delivery, since it matches everything the later ones do.
        blacklist_entries = aggregate_by(
            warehouse.blacklist.read().withColumnsRenamed(
                {"passport_num": "passport", "batch_date": "listed_on"}
            ),
            ["passport", "listed_on", "load_id"],
            "min(entry_dt) AS entry_dt",
        )
        blacklisted_cards = materialize(
            read_card_owners(warehouse)
            .join(blacklist_entries, "passport")
            .selectExpr(
                "card_key",
                "client_id",
                "passport",
                "listed_on",
                "least(entry_dt, passport_valid_to) AS invalid_from",
                f"load_id = {quoted(load_id)} AS is_new",
            )
        )
        matches = _read_new_facts(warehouse, load_id).join(
            blacklisted_cards, "card_key"
        )
        table = self._table(warehouse)
        if (
            backfill_start := blacklisted_cards.filter("is_new")
            .selectExpr("min(invalid_from)")
            .first()[0]
        ):
            start_literal = date_literal(backfill_start)
            prior_facts = with_card_key(
                warehouse.transactions.before(load_id).filter(
                    f"trans_day >= {start_literal}"
                )
            )
            backfill_matches = prior_facts.join(
                blacklisted_cards.filter("is_new"), "card_key"
            ).join(
                table.read().filter(f"event_day >= {start_literal}"),
                ["trans_id", "client_id"],
                "left_anti",
            )
            matches = matches.unionByName(backfill_matches)
        alerts = aggregate_by(
            matches.filter(
                is_effective_at("invalid_from", "trans_date")
            ).withColumnRenamed("trans_date", "event_dt"),
            ["trans_id", "client_id", "event_dt", "passport"],
            "min(greatest(batch_date, listed_on)) AS detected_on",
        )
        table.append(self._dated(alerts), load_id)


@dataclass(frozen=True)
class DifferentCitiesAlerts(Monitor):
    """One alert per transaction and passport also used in another city within the window. Alerts are append-only."""

    settings: RuleSettings = DEFAULT_SETTINGS

    name = "alerts_different_cities"
    columns: ClassVar[Columns] = {
        "trans_id": "string",
        "passport": "string",
        "event_dt": "timestamp_ntz",
        "terminal_city": "string",
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        passports, cities = materialize_all(
            read_card_owners(warehouse).selectExpr("card_key", "passport").distinct(),
            read_terminal_cities(warehouse),
        )

        def enrich_facts(facts: DataFrame) -> DataFrame:
            facts_with_city = facts.join(cities, "terminal").join(passports, "card_key")
            return facts_with_city.selectExpr(
                "trans_id", "passport", "trans_date", "terminal_city", "trans_day"
            )

        table = self._table(warehouse)
        window = self.settings.city_window
        whole_days = _find_mostly_new_days(warehouse, load_id)
        affected_slots = AffectedTimeSlots(
            enrich_facts(_read_new_facts(warehouse, load_id)),
            "passport",
            window,
            reach=1,
            whole_days=whole_days,
        )
        input_facts = affected_slots.inside(
            enrich_facts(_read_facts_for_days(warehouse, affected_slots.days)),
            "trans_date",
            reach=1,
        )
        flagged = flag_different_cities(materialize(input_facts), window).filter(
            _IS_REPORTABLE
        )
        alerts = flagged.join(
            table.read_partitions(affected_slots.days),
            ["trans_id", "passport"],
            "left_anti",
        )
        table.append(
            self._dated(alerts.withColumnRenamed("trans_date", "event_dt")), load_id
        )


@dataclass(frozen=True)
class AmountGuessingAlerts(Monitor):
    """One alert per fact in an amount-guessing chain. Late facts can complete it, or break it and retract its alerts."""

    settings: RuleSettings = DEFAULT_SETTINGS

    name = "alerts_amount_guessing"
    columns: ClassVar[Columns] = {
        "trans_id": "string",
        "card_key": "string",
        "event_dt": "timestamp_ntz",
        "amt": AMOUNT_TYPE,
        "oper_result": "string",
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        self._recompute(
            warehouse, load_id, "card_key", self.settings.guessing_window, self._alerts
        )

    def _alerts(self, facts: DataFrame) -> DataFrame:
        facts = materialize(
            facts.filter(_IS_REPORTABLE).selectExpr(
                "trans_id", "card_key", "trans_date", "amt", "oper_result"
            )
        )
        flagged = flag_amount_guessing(
            facts, self.settings.guessing_window, self.settings.min_rejects
        )
        return flagged.withColumnRenamed("trans_date", "event_dt")


@dataclass(frozen=True)
class TerminalRejectWindows(Monitor):
    """Sliding windows with a high reject rate per terminal. Windows start every ``slide`` and last ``2 * slide``."""

    slide: timedelta = timedelta(minutes=30)
    min_rejects: int = 3
    min_share: float = 0.5

    name = "terminal_reject_windows"
    time = "window_start"
    columns: ClassVar[Columns] = {
        "terminal": "string",
        "window_start": "timestamp_ntz",
        "transactions": "bigint",
        "rejects": "bigint",
        "rejected_amt": TOTAL_TYPE,
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        self._recompute(warehouse, load_id, "terminal", self.slide, self._windows)

    def _windows(self, facts: DataFrame) -> DataFrame:
        windowed_facts = (
            facts.selectExpr(
                "*", f"{time_bucket(epoch_micros('trans_date'), self.slide)} AS slot"
            )
            .selectExpr("*", "explode(array(slot - 1, slot)) AS first_slot")
            .selectExpr(
                "*",
                f"{from_epoch_micros(f'first_slot * {to_micros(self.slide)}')} AS window_start",
            )
        )
        # Rejects are rare, so count them first and fully aggregate only the windows that reach the threshold.
        rejects = (
            windowed_facts.filter(IS_REJECT) if self.min_rejects > 0 else windowed_facts
        )
        reject_counts = aggregate_by(
            rejects, ["terminal", "first_slot"], "count(*) AS rejects"
        )
        candidate_windows = materialize(
            reject_counts.filter(f"rejects >= {self.min_rejects}")
        )
        return aggregate_by(
            bloom_prefilter(
                windowed_facts, candidate_windows, "xxhash64(terminal, first_slot)"
            ),
            ["terminal", "window_start"],
            "count(*) AS transactions",
            f"count_if({IS_REJECT}) AS rejects",
            f"{total('amt', IS_REJECT)} AS rejected_amt",
        ).filter(
            f"rejects >= {self.min_rejects} AND rejects >= {self.min_share} * transactions"
        )


@dataclass(frozen=True)
class CardSessions(Monitor):
    """Activity sessions per card. Inactivity of ``gap`` or longer ends a session.

    Facts are never deleted, so sessions only grow and merge. New facts are merged with nearby
    stored sessions, without rereading old facts.
    """

    gap: timedelta = timedelta(minutes=20)

    name = "card_sessions"
    time = "end_dt"
    columns: ClassVar[Columns] = {
        "card_key": "string",
        "start_dt": "timestamp_ntz",
        "end_dt": "timestamp_ntz",
        "transactions": "bigint",
        "rejects": "bigint",
        "success_amt": TOTAL_TYPE,
    }

    def update(self, warehouse: Warehouse, load_id: str) -> None:
        new_facts = _read_new_facts(warehouse, load_id).filter(
            "card_key IS NOT NULL AND trans_date IS NOT NULL"
        )
        first_day = new_facts.selectExpr("min(trans_day)").first()[0]
        if first_day is None:
            return
        table = self._table(warehouse)
        stored_sessions = table.read_partitions(
            [
                day
                for day in table.days()
                if first_day - day < self.gap + timedelta(days=1)
            ]
        )
        last_end_date = date_literal(max(table.days(), default=date.min))
        overlapping_facts = new_facts.filter(
            f"date(trans_date - {interval_literal(self.gap)}) <= {last_end_date}"
        )
        affected_card_days = materialize(
            overlapping_facts.selectExpr("card_key", "trans_day AS day").distinct()
        )
        padded_dates = date_sequence(
            f"start_dt - {interval_literal(self.gap)}",
            f"end_dt + {interval_literal(self.gap)}",
        )
        sessions_by_day = stored_sessions.selectExpr(
            "*", f"explode({padded_dates}) AS day"
        )
        candidates = bloom_prefilter(
            sessions_by_day, affected_card_days, "xxhash64(card_key, day)"
        )
        reopened_sessions = materialize(
            candidates.join(affected_card_days, ["card_key", "day"])
            .drop("day")
            .distinct()
        )
        partial_sessions = reopened_sessions.unionByName(
            self._dated(self._singles(new_facts))
        )

        max_gap = self.gap - timedelta(microseconds=1)
        sum_columns = ["transactions", "rejects", "success_amt"]
        merged = merge_sessions(
            partial_sessions, ["card_key"], max_gap, "start_dt", "end_dt", sum_columns
        )

        # A merged session has the end time of one of its partial sessions, so no other partition can change.
        days = collect_distinct_dates(partial_sessions, "event_day")
        unaffected = table.read_partitions(days).join(
            reopened_sessions, ["card_key", "start_dt"], "left_anti"
        )
        table.replace_partitions(
            self._dated(merged).unionByName(unaffected), days, load_id
        )

    @staticmethod
    def _singles(facts: DataFrame) -> DataFrame:
        return facts.selectExpr(
            "card_key",
            "trans_date AS start_dt",
            "trans_date AS end_dt",
            "1L AS transactions",
            f"bigint({IS_REJECT}) AS rejects",
            f"IF({IS_SUCCESS}, nvl(amt, 0), 0) AS success_amt",
        )
