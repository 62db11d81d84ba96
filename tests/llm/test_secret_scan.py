"""Test secret scanning and redaction. All keys and passwords are synthetic test data."""

import hashlib
import re
from random import Random

from pyspark.sql import functions as F

from cardvigil.llm import queries
from cardvigil.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from cardvigil.llm.secret_scan import RANDOM_KIND, find_secrets, redact_secrets
from tests.llm.corpus import with_conflicting_columns, documents, create_docs_df, sample
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NON_SECRETS = """AbstractSingletonProxyFactoryBean internationalization get_user_account_by_identifier 40817810099910004312
    /usr/local/share/applications/defaults XMLHttpRequestEventTarget DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT
    how-to-train-a-language-model-in-2024 ABABABABABABABABABABAB12 abcdefghijklmnopqrstuvwxyz0123456789
    convertUtf8ToUtf16LittleEndian ---------------------------- MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS""".split()


def find_spans_by_regex(text, whole_matches=False):
    spans = [
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_pattern_spans_match_reference_regexes(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        *"=: \"'",
        "AKIA",
        "ABCDEF12",
        "\n",
        "😀é",
    ]
    parts += ["0123abcd", "0123abcd", "token=", "secret: ", "x.y/z"]
    rng = Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    rows = find_secrets(documents(spark, texts)).collect()
    assert {span.kind for row in rows for span in row.secrets} >= PATTERNS.keys()
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != RANDOM_KIND
        ] == find_spans_by_regex(row.text)


def test_detects_random_keys_but_not_identifiers(spark):
    rng = Random(2)
    keys = [
        "".join(
            rng.choices(
                encoding.alphabet, k=encoding.min_length + rng.choice([8, 20, 60])
            )
        )
        for encoding in ENCODINGS * 40
    ]
    scanned_df = find_secrets(
        documents(spark, (f"é see {token} here" for token in keys + NON_SECRETS))
    )
    detected = {
        row.text[span.start : span.end]
        for row in scanned_df.collect()
        for span in row.secrets
        if span.kind == RANDOM_KIND
    }
    assert len(detected.intersection(keys)) >= 0.98 * len(keys)
    assert not [
        token for token in NON_SECRETS if any(part in token for part in detected)
    ]


def test_each_randomness_test_detects_its_target_pattern(spark):
    skewed = "1e1ee11e1eee11e11e1ee1e11ee1e1e1"
    mostly_digits = "30718294650817362945019283746505728193640a"
    alternating = "08192a3b4c5d6e7f" * 2
    ascending = "00112233445566778899aabbccddeeff"
    docs_df = documents(spark, [skewed, mostly_digits, alternating, ascending])
    p_values = [
        row[0]
        for row in docs_df.select(
            run_randomness_tests(docs_df.text, infer_encoding(docs_df.text)["alphabet"])
        ).collect()
    ]
    assert all(p_values[i][i] < 1e-4 for i in range(4))
    assert min(p_values[2][:2] + p_values[3][:2]) > 0.5


def test_redaction_masks_overlapping_spans_once_and_keeps_every_row(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015"
    rows = [
        (1, f"😀 token = '{key}'\ufeff and {key}"),
        (2, None),
        (3, ""),
        (None, key),
        (None, key),
        (4, "plain"),
    ]
    rows += [(5, f"﻿{key}﻿"), (6, f"é {key[:16]} " * 30_000)]
    rows += [(7, "/some/long/path/q7Zp2LxV9mKd4RtY8bWn3HsJ/")]
    expected = [
        (1, "😀 token = '#'\ufeff and #"),
        (2, None),
        (3, ""),
        (None, "#"),
        (None, "#"),
        (4, "plain"),
    ]
    expected += [(5, "\ufeff#\ufeff"), (6, "é # " * 30_000)]
    result_df = redact_secrets(
        with_conflicting_columns(create_docs_df(spark, rows)), mask="#"
    )
    redacted = collect_row_counts(result_df.filter("start = 'mine'"), "doc_id", "text")
    assert_same_rows([row for row in redacted.elements() if row[0] != 7], expected)
    assert "q7Zp" not in dict(list(redacted))[7]
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_sample_report_lists_pattern_spans_without_python_udfs_or_shuffles(spark):
    report_df = queries.secret_report(spark, get_data_dir("sf0.01"))
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = []
    for row in sample("documents"):
        spans = find_spans_by_regex(row["text"], whole_matches=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    assert_same_rows(collect_row_counts(report_df.drop("spans", "n_random")), expected)
    assert report_df.filter(F.col("n_random") > F.col("n_assign")).isEmpty()


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    texts = ["😀 Token = '0123456789abcdef' password: elevenchars", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_report(spark, str(tmp_path))
    spans_digest, empty_digest = (
        hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:27,hex:11:27", b"")
    )
    expected = [(1, 0, 1, spans_digest), (0, 0, 0, empty_digest)]
    assert_same_rows(
        collect_row_counts(report_df, "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )
