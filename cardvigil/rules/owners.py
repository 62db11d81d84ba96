"""Dimension lookups for card owners and terminal cities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.text import card_key, full_name
from cardvigil.operators.periods import PERIOD_COLUMNS, temporal_left_join
from cardvigil.operators.skew import allow_skew_split


def with_card_key(facts: DataFrame) -> DataFrame:
    """Replace ``card_num`` with ``card_key``, the join key between facts and card owners."""
    return facts.selectExpr(
        "* EXCEPT (card_num)", f"{card_key('card_num')} AS card_key"
    )


def join_card_owners(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join each card to its account and client, dropping cards where either is missing.

    Pass current versions to get current owners, or full histories to get every combination of versions.
    Card numbers that differ only in leading or trailing spaces share a ``card_key``, so a transaction
    can match several owners.

    The three tables grow together and are far larger than their compressed files suggest, so none is broadcast.
    """
    accounts = _select_accounts(accounts).hint("merge")
    clients = _select_clients(clients).hint("merge")
    owners = allow_skew_split(
        _select_cards(cards).join(accounts, "account_num").join(clients, "client_id")
    )
    return owners.selectExpr(
        "card_num",
        "card_key",
        "account_num",
        "valid_to",
        "client_id",
        "passport",
        "passport_valid_to",
        "fio",
        "phone",
    )


def build_owner_history(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Combine the three SCD2 histories into periods in which card, account and client are all unchanged.

    Facts then need one join instead of three. Where an account or a client has no version, its
    columns are null; ``fio`` is null if and only if no client version was found.
    """
    cards_with_accounts = temporal_left_join(
        _select_cards(cards, *PERIOD_COLUMNS),
        _select_accounts(accounts, *PERIOD_COLUMNS),
        "account_num",
    )
    return temporal_left_join(
        cards_with_accounts, _select_clients(clients, *PERIOD_COLUMNS), "client_id"
    )


def select_terminal_cities(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``terminal``, ``terminal_city`` and any extra columns from terminal versions with a non-null city."""
    return versions.selectExpr(
        "terminal_id AS terminal", "terminal_city", *extra_columns
    ).filter("terminal_city IS NOT NULL")


def _select_cards(cards: DataFrame, *extra_columns: str) -> DataFrame:
    return cards.selectExpr(
        "cards_num AS card_num",
        f"{card_key('cards_num')} AS card_key",
        "account_num",
        *extra_columns,
    )


def _select_accounts(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    return accounts.selectExpr(
        "account_num", "valid_to", "client AS client_id", *extra_columns
    )


def _select_clients(clients: DataFrame, *extra_columns: str) -> DataFrame:
    return clients.selectExpr(
        "client_id",
        "passport_num AS passport",
        "passport_valid_to",
        f"{full_name()} AS fio",
        "phone",
        *extra_columns,
    )
