"""SQL expressions for card numbers, names and string literals."""

from __future__ import annotations


def quoted(text: str) -> str:
    """Quote a string as a SQL literal, escaping ``$`` because Spark substitutes ``${...}`` even inside quotes."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def card_key(card_number: str) -> str:
    """Build the card join key by trimming surrounding spaces. Tabs and inner spaces are preserved."""
    return f"trim({card_number})"


def full_name(
    last: str = "last_name", first: str = "first_name", patronymic: str = "patronymic"
) -> str:
    """Join the three name parts with spaces. A null part is treated as empty and keeps its separator."""
    return f"concat_ws('', {last}, ' ', {first}, ' ', {patronymic})"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"
