"""Format list item markers: dashes, numbers, letters and Roman numerals."""

from __future__ import annotations

from string import ascii_lowercase

# Maps a list's HTML ``type`` attribute to its CSS list style.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
BULLETS = ("disc", "circle", "square")
LIST_STYLES = frozenset(
    {
        "none",
        "decimal-leading-zero",
        "lower-latin",
        "upper-latin",
        *BULLETS,
        *LIST_TYPES.values(),
    }
)

# Roman numerals by descending value.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}


def format_list_marker(style: str, number: int) -> str:
    """Return the marker for a list item. Numbers outside the style's range fall back to decimal, as in browsers."""
    if style == "none":
        return ""
    if style in BULLETS:
        return "- "
    case, _, system = style.partition("-")
    if system in ("alpha", "latin") and number > 0:
        label = _to_letters(number)
    elif system == "roman" and 0 < number < 4000:
        label = _to_roman(number)
    else:
        label = f"{number:02}" if system == "leading-zero" else str(number)
    return f"{label.upper() if case == 'upper' else label}. "


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in _ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label
