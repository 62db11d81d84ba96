"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"

# Day zero of spreadsheet date serials.
_SERIAL_EPOCH = date(1899, 12, 30)


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def midnight_literal(day: date) -> str:
    return f"TIMESTAMP_NTZ'{day.isoformat()} 00:00:00'"


def is_in_dates(day: str, dates: Iterable[date]) -> str:
    literals = ", ".join(map(date_literal, dates))
    return f"{day} IN ({literals})" if literals else "false"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> str:
    seconds, micros = divmod(to_micros(duration), 1_000_000)
    return f"INTERVAL '{seconds}.{micros:06d}' SECOND"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch, for exact arithmetic and range frames."""
    return f"(({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND)"


def from_epoch_micros(micros: str) -> str:
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * ({micros}))"


def time_bucket(micros: str, width: timedelta) -> str:
    """Return the fixed-width bucket index for a time, using floor division to handle times before 1970."""
    return f"(({micros} - pmod({micros}, {to_micros(width)})) DIV {to_micros(width)})"


def date_sequence(start: str, end: str) -> str:
    """Build an array of dates from ``start`` to ``end``, inclusive. ``end`` must not precede ``start``."""
    epoch_days = f"sequence(unix_date(date({start})), unix_date(date({end})))"
    return f"transform({epoch_days}, number -> date_from_unix_date(number))"


def is_night(timestamp: str) -> str:
    return f"hour({timestamp}) < 6"


def is_effective_at(day: str, timestamp: str) -> str:
    """Check whether ``day`` at 00:00 is at or before ``timestamp``; null if either is null."""
    return f"{day} <= CAST({timestamp} AS date)"


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return rf"IF({text} RLIKE r'^{_ISO_DATE}\z', try_cast({text} AS date), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp with up to six fractional digits; null if invalid."""
    return rf"IF({text} RLIKE r'^{_ISO_DATE} {_ISO_TIME}\z', try_cast({text} AS timestamp_ntz), NULL)"


def parse_day_first_date(digits: str) -> str:
    """Parse a DDMMYYYY date, as used in source file names; null if invalid."""
    return parse_iso_date(
        f"concat(substr({digits}, 5), '-', substr({digits}, 3, 2), '-', substr({digits}, 1, 2))"
    )


def parse_serial_date(number: str) -> str:
    """Convert a spreadsheet date serial to a date, truncating the fraction; null outside years 1 to 9999."""
    serial = f"try_cast({number} AS double)"
    min_serial = (date.min - _SERIAL_EPOCH).days
    max_serial = (date.max - _SERIAL_EPOCH).days
    day = f"date_add({date_literal(_SERIAL_EPOCH)}, CAST({serial} AS int))"
    return f"IF({serial} >= {min_serial} AND {serial} < {max_serial + 1}, {day}, NULL)"
