"""Test HTML charset detection and decoding. The mislabeled and corrupt pages are synthetic."""

import pytest

from cardvigil.llm.html_charset import decode_page
from cardvigil.llm.html_text import extract_text, render
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns

CHARSET_CASES = {
    "meta tag": ("<meta charset='Windows-1251'>Привет".encode("cp1251"), "", "Привет"),
    "older meta tag": (
        '<META http-equiv=x content="text/html; charset=x-sjis">日本①'.encode("cp932"),
        "",
        "日本①",
    ),
    "header before tag": (
        "<meta charset=utf-8>Привет".encode("koi8-r"),
        "text/html; charset=KOI8-R",
        "Привет",
    ),
    "mark before header": (
        "\ufeffé😀".encode("utf-16-be"),
        "text/html; charset=latin1",
        "é😀",
    ),
    "latin as windows": (b"<meta charset=iso-8859-1>\x93a\x94", "", "“a”"),
    "commented out": ("<!-- <meta charset=koi8-r> -->é".encode(), "", "é"),
    "impossible claim": ("<meta charset=utf-16>é".encode(), "", "é"),
    "not encodings of pages": (
        "<meta charset=hex><meta charset=utf-7>+AGE-é".encode(),
        "charset=none",
        "+AGE-é",
    ),
    "undeclared windows": (b"caf\xe9 noir", "", "café noir"),
    "undeclared and cut off": ("é😀".encode()[:-1], "", "é\ufffd"),
    "empty": (b"", "", ""),
}


@pytest.mark.parametrize("name", CHARSET_CASES)
def test_detects_encoding(name):
    page, content_type, expected = CHARSET_CASES[name]
    assert render(decode_page(page, content_type)) == expected


def test_binary_pages_are_decoded_before_rendering(spark):
    rows = [*CHARSET_CASES.values(), (None, None, "")]
    pages_df = with_conflicting_columns(
        create_local_df(
            spark, rows, {"payload": "binary", "kind": "string", "expected": "string"}
        )
    )
    result_df = extract_text(pages_df, "payload", content_type="kind")
    assert result_df.filter("text = expected").count() == len(rows)
    assert (
        extract_text(pages_df.filter("kind = ''"), "payload")
        .filter("text != expected")
        .isEmpty()
    )
