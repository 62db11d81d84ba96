"""The two document validity rules: blacklisted or expired passports, and expired contracts.

A document is invalid from 00:00 on its expiry or blacklist entry date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.times import is_effective_at
from cardvigil.operators.periods import PERIOD_COLUMNS, point_in_time_join
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by

_IS_BLACKLISTED = is_effective_at("entry_dt", "trans_date")
_IS_EXPIRED = is_effective_at("passport_valid_to", "trans_date")
_IS_INVALID = f"{_IS_BLACKLISTED} OR {_IS_EXPIRED}"


def flag_expired_contract(uses: DataFrame) -> DataFrame:
    """Return transactions made on or after the account's contract end date."""
    return uses.filter(is_effective_at("valid_to", "trans_date"))


def with_blacklist_flag(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``is_listed`` for the few owners with a blacklist entry. Only their transactions need the blacklist join."""
    blacklisted_passports = blacklist.selectExpr(
        "passport_num AS passport", "true AS is_listed"
    ).distinct()
    return owners.join(allow_skew_split(blacklisted_passports), "passport", "left")


def flag_blacklisted_passport(uses: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return transactions whose passport has a blacklist entry and was blocked or expired at transaction time.

    Multiple entries for a passport do not produce duplicate rows.
    """
    return point_in_time_join(
        uses, _get_earliest_entries(blacklist), "passport", "lookup_day"
    ).filter(_IS_INVALID)


def match_blacklist_entries(uses: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Like `flag_blacklisted_passport`, but return one row per matching blacklist entry.

    Duplicate entries are collapsed to a count before the join and exploded again after filtering.
    """
    entry_counts = aggregate_by(
        _rename_passport_key(blacklist),
        ["passport", "entry_dt", *_get_period_columns(blacklist)],
        "count(*) AS copies",
    )
    matches = point_in_time_join(uses, entry_counts, "passport", "lookup_day").filter(
        _IS_INVALID
    )
    return matches.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copy"
    )


def flag_invalid_passport(uses: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the distinct rows with a blocked or expired passport, whether or not it has a blacklist entry.

    ``is_blacklisted`` and ``is_expired`` give the reason.
    """
    joined = allow_skew_split(
        point_in_time_join(
            uses, _get_earliest_entries(blacklist), "passport", "lookup_day", "left"
        )
    )
    return aggregate_by(
        joined.filter(_IS_INVALID),
        uses.columns,
        f"bool_or(({_IS_BLACKLISTED}) IS TRUE) AS is_blacklisted",
        f"bool_or(({_IS_EXPIRED}) IS TRUE) AS is_expired",
    )


def _get_period_columns(blacklist: DataFrame) -> list[str]:
    """Return the validity period columns, if any. Daily reports use them to hide an entry before its arrival date."""
    return [name for name in PERIOD_COLUMNS if name in blacklist.columns]


def _rename_passport_key(blacklist: DataFrame) -> DataFrame:
    return blacklist.withColumnRenamed("passport_num", "passport")


def _get_earliest_entries(blacklist: DataFrame) -> DataFrame:
    return allow_skew_split(
        aggregate_by(
            _rename_passport_key(blacklist),
            ["passport", *_get_period_columns(blacklist)],
            "min(entry_dt) AS entry_dt",
        )
    )
