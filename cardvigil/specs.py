"""Specifications for the warehouse's sources: three dated file feeds and three bank tables.

These specs drive reading, validation, staging and SCD Type 2 history tracking. The ones defined
here are the defaults; pass custom specs to onboard a provider with different files or columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# Sentinel dates for dimension histories and load watermarks.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(3000, 1, 1)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """Specification for a feed delivered as dated files.

    Attributes:
        file_pattern: Regex matched against the start of the file name. Its first group captures
            the date in DDMMYYYY format.
        separator: Field delimiter for text files.
        columns: Schema of the feed as delivered.
        key: The column that identifies a row within one delivery, if any.
        max_lengths: Maximum length in characters per column; rows with longer values are invalid.
        numeric_columns: String columns that are cleaned and parsed as amounts.
        renames: Mapping of feed column names to warehouse column names, where they differ.
        headers: Mapping of feed column names to file headers, where they differ.
        absent: Warehouse columns that this provider doesn't deliver. They are stored as null.
    """

    name: str
    file_pattern: str
    separator: str
    columns: Columns
    key: str | None
    max_lengths: Mapping[str, int]
    numeric_columns: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)
    absent: Columns = field(default_factory=dict)

    @property
    def delivery_columns(self) -> Columns:
        """The feed schema plus ``file_date``, the date of the source file."""
        return {**self.columns, "file_date": "date"}

    @property
    def staging_columns(self) -> Columns:
        """The feed schema after numeric columns are parsed."""
        return {**self.columns, **dict.fromkeys(self.numeric_columns, AMOUNT_TYPE)}

    @property
    def warehouse_columns(self) -> Columns:
        return {
            self.renames.get(name, name): dtype
            for name, dtype in self.staging_columns.items()
        } | dict(self.absent)

    @property
    def delivered_names(self) -> dict[str, str]:
        """Mapping of warehouse column names to feed column names."""
        return {self.renames.get(name, name): name for name in self.columns}

    @property
    def header_names(self) -> list[str]:
        return [self.headers.get(name, name) for name in self.columns]


@dataclass(frozen=True, eq=False)
class DimensionSpec:
    """Specification for a source tracked as an SCD Type 2 dimension.

    Attributes:
        source_columns: Schema of a full source snapshot.
        mapping: Mapping of tracked source columns, including the key, to history column names.
        key: Name of the business key column in the history table.
        date_column: The source column that records when a row was last updated.
        null_is_a_value: Whether a transition to or from null counts as a change. By default only
            a difference between two non-null values does.
        track_removals: Whether to close the current version of a key missing from a snapshot.
    """

    name: str
    source_columns: Columns
    mapping: Mapping[str, str]
    key: str
    date_column: str
    null_is_a_value: bool = False
    track_removals: bool = False

    @property
    def source_names(self) -> dict[str, str]:
        """Mapping of tracked history column names to source column names."""
        return {target: source for source, target in self.mapping.items()}

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.mapping.values() if name != self.key]

    @property
    def version_columns(self) -> Columns:
        """The schema of a version record, as exposed to analysts."""
        types = {
            target: self.source_columns[source]
            for source, target in self.mapping.items()
        }
        return {
            self.key: types.pop(self.key),
            "version_no": "int",
            **types,
            "effective_from": "date",
            "effective_to": "date",
            "deleted_flg": "boolean",
        }


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


TRANSACTION_FEED = FeedSpec(
    name="transactions",
    file_pattern=r"transactions_([0-9]{8})\.txt",
    separator=";",
    columns={
        "transaction_id": "string",
        "transaction_date": "timestamp_ntz",
        "amount": "string",
        "card_num": "string",
        "oper_type": "string",
        "oper_result": "string",
        "terminal": "string",
    },
    key="transaction_id",
    max_lengths={
        "transaction_id": 11,
        "card_num": 20,
        "oper_type": 8,
        "oper_result": 7,
        "terminal": 5,
    },
    numeric_columns=("amount",),
    renames={
        "transaction_id": "trans_id",
        "transaction_date": "trans_date",
        "amount": "amt",
    },
)

TERMINAL_FEED = FeedSpec(
    name="terminals",
    file_pattern=r"terminals_([0-9]{8})\.xlsx",
    separator=";",
    columns={
        "terminal_id": "string",
        "terminal_type": "string",
        "terminal_city": "string",
        "terminal_address": "string",
    },
    key="terminal_id",
    max_lengths={
        "terminal_id": 5,
        "terminal_type": 3,
        "terminal_city": 20,
        "terminal_address": 50,
    },
)

BLACKLIST_FEED = FeedSpec(
    name="blacklist",
    file_pattern=r"passport_blacklist_([0-9]{8})\.xlsx",
    separator=";",
    columns={"passport": "string", "entry_date": "date"},
    key=None,
    max_lengths={"passport": 15},
    renames={"passport": "passport_num", "entry_date": "entry_dt"},
    headers={"entry_date": "date"},
)

FEEDS = {feed.name: feed for feed in (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)}

_AUDIT_COLUMNS = {"create_dt": "timestamp_ntz", "update_dt": "timestamp_ntz"}
_CLIENT_COLUMNS = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}

CLIENTS = DimensionSpec(
    name="clients",
    source_columns={**_CLIENT_COLUMNS, **_AUDIT_COLUMNS},
    mapping=_identity_mapping(*_CLIENT_COLUMNS),
    key="client_id",
    date_column="update_dt",
)

ACCOUNTS = DimensionSpec(
    name="accounts",
    source_columns={
        "account": "string",
        "valid_to": "date",
        "client": "string",
        **_AUDIT_COLUMNS,
    },
    mapping={"account": "account_num", **_identity_mapping("valid_to", "client")},
    key="account_num",
    date_column="update_dt",
)

CARDS = DimensionSpec(
    name="cards",
    source_columns={"card_num": "string", "account": "string", **_AUDIT_COLUMNS},
    mapping={"card_num": "cards_num", "account": "account_num"},
    key="cards_num",
    date_column="update_dt",
)

TERMINALS = DimensionSpec(
    name="terminals",
    source_columns={**TERMINAL_FEED.warehouse_columns, "batch_date": "date"},
    mapping=_identity_mapping(*TERMINAL_FEED.warehouse_columns),
    key="terminal_id",
    date_column="batch_date",
)

BANK_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
