"""Evaluate the four fraud rules for one or many report dates in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from cardvigil.functions.times import (
    date_literal,
    is_effective_at,
    interval_literal,
    is_in_dates,
    midnight_literal,
)
from cardvigil.operators.periods import point_in_time_join
from cardvigil.rules import documents
from cardvigil.rules.cities import flag_different_cities
from cardvigil.rules.guessing import flag_amount_guessing
from cardvigil.runtime.concurrency import memoize, run_concurrently
from cardvigil.runtime.frames import union_all
from cardvigil.runtime.scratch import materialize
from cardvigil.specs import MIN_DATE

# Maps each rule to the label shown in the report for the bank's security staff.
RULE_LABELS = {
    "bad_passport": "Заблокированный или просроченный паспорт",
    "expired_contract": "Недействующий договор",
    "different_cities": "Операции в разных городах за короткое время",
    "amount_guessing": "Попытка подбора суммы",
}
RULES = tuple(RULE_LABELS)

_IS_REPORTABLE = is_effective_at("report_day", "trans_date")

# Output columns for alerts and hits, and the columns used to deduplicate guessing attempts.
_ALERT_COLUMNS = ("report_day", "trans_date", "passport", "fio", "phone")
_HIT_COLUMNS = (
    "trans_id",
    "client_id",
    "trans_date",
    "card_key",
    "terminal",
    "amt",
    "oper_result",
)
_ATTEMPT_COLUMNS = ("report_day", "lookup_day", "card_key", "trans_date", "oper_result")

# Additional columns that each rule needs from the enriched facts.
_RULE_INPUT_COLUMNS = {
    "bad_passport": ("lookup_day", "passport", "passport_valid_to", "is_listed"),
    "expired_contract": ("valid_to",),
    "different_cities": ("passport", "terminal_city"),
}


@dataclass(frozen=True)
class RuleSettings:
    """Rule thresholds. All bounds are inclusive.

    By default the passport rule reports only passports on the blacklist, once per entry and holder.
    With ``any_invalid_passport`` it also reports other expired passports, once per transaction and client.
    """

    city_window: timedelta = timedelta(hours=1)
    guessing_window: timedelta = timedelta(minutes=20)
    min_rejects: int = 3
    any_invalid_passport: bool = False


DEFAULT_SETTINGS = RuleSettings()


@dataclass(frozen=True)
class RuleInputs:
    """Input tables for the rules. Tables that the selected rules don't need may be omitted.

    Owners, cities and blacklist entries may have validity periods, in which case `RuleEvaluator`
    determines the as-of date for the lookup.

    Attributes:
        facts: Transaction facts with their ``card_key``.
        passport_holders: Owners for the passport rule, if it should include former holders and passports.
    """

    facts: DataFrame
    owners: DataFrame
    cities: DataFrame | None = None
    blacklist: DataFrame | None = None
    passport_holders: DataFrame | None = None


class RuleEvaluator:
    """Applies the fraud rules to transaction facts. Create an instance with `since` or `daily`.

    Every fact carries the ``report_day`` for which it is evaluated. Report days are evaluated
    independently, and transactions before the report day are never reported.
    """

    def __init__(
        self,
        inputs: RuleInputs,
        settings: RuleSettings,
        bounded_days: Collection[date] = (),
    ):
        self._evidence = inputs
        self._all_owners = inputs.owners.hint("merge")
        self._settings = settings
        self._confined = bounded_days

    @classmethod
    def since(
        cls,
        inputs: RuleInputs,
        cutoff: date = MIN_DATE,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ) -> RuleEvaluator:
        """Create an evaluator for a single report from ``cutoff`` onward, with lookups as of each transaction date."""
        facts = inputs.facts.filter(
            f"trans_date >= {midnight_literal(cutoff)} - {interval_literal(settings.city_window)}"
        )
        facts = facts.selectExpr(
            "*",
            f"{date_literal(cutoff)} AS report_day",
            "date(trans_date) AS lookup_day",
        )
        return cls(replace(inputs, facts=facts), settings)

    @classmethod
    def daily(
        cls,
        inputs: RuleInputs,
        days: Collection[date],
        settings: RuleSettings = DEFAULT_SETTINGS,
        bounded_days: Collection[date] = (),
    ) -> RuleEvaluator:
        """Create an evaluator for one report per day, using that day as both the cutoff and the lookup date.

        A fact is visible from its ``known_from`` date, or always if that is null. It is relevant only
        up to its transaction date, so nearly every fact is evaluated once, regardless of the number of days.
        Reports for ``bounded_days`` exclude transactions after the report day.
        """
        first_day = f"greatest(known_from, {date_literal(min(days))})"
        last_day = f"least(date(trans_date + {interval_literal(settings.city_window)}), {date_literal(max(days))})"
        max_window = interval_literal(
            max(settings.city_window, settings.guessing_window)
        )
        facts = (
            inputs.facts.filter(f"trans_date IS NOT NULL AND {first_day} <= {last_day}")
            .selectExpr(
                "*",
                f"explode(sequence(unix_date({first_day}), unix_date({last_day}))) AS day_no",
            )
            .selectExpr(
                "* EXCEPT (day_no, known_from)",
                "date_from_unix_date(day_no) AS report_day",
            )
            .filter(is_in_dates("report_day", days))
            .filter(
                f"NOT ({is_in_dates('report_day', bounded_days)} AND date(trans_date - {max_window}) > report_day)"
            )
            .selectExpr("*", "report_day AS lookup_day")
        )
        return cls(replace(inputs, facts=facts), settings, bounded_days)

    def report(self, run_date: date, rules: Sequence[str] = RULES) -> DataFrame:
        """Return the fraud report rows, with the report day as ``batch_date``."""
        get_enriched_facts = memoize(partial(self._uses, rules, _ALERT_COLUMNS))
        rule_fns = {
            "bad_passport": lambda: self._with_bad_passport(
                get_enriched_facts, documents.match_blacklist_entries
            ),
            "expired_contract": lambda: documents.flag_expired_contract(
                get_enriched_facts()
            ),
            "different_cities": lambda: self._in_different_cities(get_enriched_facts())
            .selectExpr(*_ALERT_COLUMNS)
            .distinct(),
            "amount_guessing": lambda: self._with_owners(
                materialize(self._guesses().selectExpr(*_ATTEMPT_COLUMNS).distinct())
            ),
        }
        label_cases = " ".join(
            f"WHEN '{rule}' THEN '{RULE_LABELS[rule]}'" for rule in rules
        )
        return (
            self._run({rule: rule_fns[rule] for rule in rules}, _ALERT_COLUMNS)
            .filter(
                f"NOT ({is_in_dates('report_day', self._confined)} AND date(trans_date) > report_day)"
            )
            .selectExpr(
                "trans_date AS event_dt",
                "passport",
                "fio",
                "phone",
                f"CASE rule {label_cases} END AS event_type",
                f"{midnight_literal(run_date)} AS report_dt",
                "report_day AS batch_date",
            )
        )

    def hits(self, rules: Sequence[str] = RULES) -> DataFrame:
        """Return the report's underlying detail: one row per transaction, client and triggered rule."""
        get_enriched_facts = memoize(partial(self._uses, rules, _HIT_COLUMNS))
        rule_fns = {
            "bad_passport": lambda: self._with_bad_passport(
                get_enriched_facts, documents.flag_blacklisted_passport
            ),
            "expired_contract": lambda: documents.flag_expired_contract(
                get_enriched_facts()
            ),
            "different_cities": lambda: self._in_different_cities(get_enriched_facts()),
            "amount_guessing": lambda: self._with_owners(materialize(self._guesses())),
        }
        hits = self._run({rule: rule_fns[rule] for rule in rules}, _HIT_COLUMNS)
        return hits.selectExpr(
            "trans_id", "client_id", "rule", "* EXCEPT (trans_id, client_id, rule)"
        ).distinct()

    def _run(
        self, rule_fns: Mapping[str, Callable[[], DataFrame]], columns: Sequence[str]
    ) -> DataFrame:
        results = run_concurrently(
            self._evidence.facts.sparkSession, *rule_fns.values()
        )
        return union_all(
            df.filter(_IS_REPORTABLE).selectExpr(*columns, f"'{rule}' AS rule")
            for rule, df in zip(rule_fns, results, strict=True)
        )

    def _with_owners(
        self, facts: DataFrame, owners: DataFrame | None = None
    ) -> DataFrame:
        """Join facts to ``owners``, defaulting to all of the bank's card owners.

        The full owners table is far larger than its compressed files suggest, so it is not broadcast.
        """
        return point_in_time_join(
            facts,
            self._all_owners if owners is None else owners,
            "card_key",
            "lookup_day",
        )

    def _uses(self, rules: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Build the large facts-to-owners join shared by three rules, materializing it unless it is read only once."""
        facts = self._evidence.facts
        owners = self._all_owners
        if "bad_passport" in rules and self._evidence.passport_holders is None:
            owners = materialize(
                documents.with_blacklist_flag(
                    self._evidence.owners, self._evidence.blacklist
                )
            )
            # Skip the merge hint when the passport rule runs alone, as it reads only the few blacklisted owners.
            owners = owners.hint("merge") if len(rules) > 1 else owners
        if "different_cities" in rules:
            facts = point_in_time_join(
                facts, self._evidence.cities, "terminal", "lookup_day", "left"
            )
        elif len(rules) == 1:
            return self._with_owners(facts, owners)
        enriched_facts = self._with_owners(facts, owners)
        required_columns = {
            "report_day",
            *columns,
            *(name for rule in rules for name in _RULE_INPUT_COLUMNS.get(rule, ())),
        }
        return materialize(
            enriched_facts.selectExpr(
                *(name for name in enriched_facts.columns if name in required_columns)
            )
        )

    def _in_different_cities(self, enriched_facts: DataFrame) -> DataFrame:
        return flag_different_cities(
            enriched_facts, self._settings.city_window, ["passport", "report_day"]
        )

    def _guesses(self) -> DataFrame:
        facts = self._evidence.facts.filter(_IS_REPORTABLE)
        settings = self._settings
        return flag_amount_guessing(
            facts,
            settings.guessing_window,
            settings.min_rejects,
            ["card_key", "report_day"],
        )

    def _with_bad_passport(
        self,
        get_enriched_facts: Callable[[], DataFrame],
        flag_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        facts = self._evidence.facts
        blacklist = self._evidence.blacklist
        holders = self._evidence.passport_holders
        if self._settings.any_invalid_passport:
            clients = self._all_owners.drop("card_num", "account_num", "valid_to")
            return documents.flag_invalid_passport(
                self._with_owners(facts, clients), blacklist
            )
        return flag_fn(
            (
                get_enriched_facts().filter("is_listed")
                if holders is None
                else self._with_owners(facts, holders)
            ),
            blacklist,
        )
