"""Decode crawled pages using the character encoding a browser would choose."""

from __future__ import annotations

import codecs
import re

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Encodings that browsers replace with a superset, keyed by Python codec name.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "iso8859-11": "cp874",
    "shift_jis": "cp932",
    "tis-620": "cp874",
    "utf-16": "utf-16-le",
}
_WEB_ENCODINGS = re.compile(
    r"utf-8|utf-16-.e|cp(?:866|874|932|949|125.)|iso8859-.+|koi8-.|mac-.+|big5hkscs|euc_jp|gb18030|iso2022_jp"
)
_COMMENT_OR_META = re.compile(
    rb"<!--.*?(?:-->|\Z)|(<meta[\s/][^>]*+)", re.IGNORECASE | re.DOTALL
)
_CHARSET = re.compile(
    r"""charset\s*+=\s*+["']?\s*+([\w.:-]{1,40})""", re.IGNORECASE | re.ASCII
)


def decode_page(page: bytes, content_type: str = "") -> str:
    """Decode a page using its byte order mark, HTTP ``content_type`` or ``meta`` tags, in that order of precedence.

    Unknown charset labels are ignored. Without a declared encoding, use UTF-8 if the bytes are valid (allowing
    a truncated final character) and fall back to Windows-1252 otherwise. Undecodable bytes become U+FFFD.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if page.startswith(bom):
            return page[len(bom) :].decode(encoding, "replace")
    if encoding := _parse_charset(content_type) or _find_meta_charset(page):
        return page.decode(encoding, "replace")
    try:
        codecs.getincrementaldecoder("utf-8")().decode(page, final=False)
    except UnicodeDecodeError:
        return page.decode("cp1252", "replace")
    return page.decode("utf-8", "replace")


def _find_meta_charset(page: bytes) -> str | None:
    """Return the first supported encoding declared in a ``meta`` tag, if any.

    UTF-16 is treated as UTF-8, since a page whose declaration is readable as single bytes cannot be UTF-16.
    """
    for match in _COMMENT_OR_META.finditer(page):
        if match[1] and (encoding := _parse_charset(match[1].decode("latin-1"))):
            return "utf-8" if encoding.startswith("utf-16") else encoding
    return None


def _parse_charset(text: str) -> str | None:
    if not (match := _CHARSET.search(text)):
        return None
    try:
        encoding = codecs.lookup(
            match[1].lower().removeprefix("x-").replace("windows-874", "cp874")
        ).name
    except LookupError:
        return None
    encoding = _ENCODING_SUPERSETS.get(encoding, encoding)
    return encoding if _WEB_ENCODINGS.fullmatch(encoding) else None
