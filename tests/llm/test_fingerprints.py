"""Test fingerprints against a pure Python reference and check their algebraic properties."""

import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cardvigil.llm import fingerprints
from cardvigil.llm.fingerprints import (
    LANES,
    MODULUS,
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpus import with_conflicting_columns, documents, create_docs_df


def reference_fingerprint(text):
    paragraphs = filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    )
    digests = [hashlib.sha256(paragraph.encode()).digest() for paragraph in paragraphs]
    seeds = (
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
    )
    lanes = (
        [int.from_bytes(xxhash.xxh64_digest(d, seed)[:2], signed=True) for d in digests]
        for seed in seeds
    )
    return [sum(lane) % MODULUS for lane in lanes]


def of(text):
    return fingerprint(F.lit(text))


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    texts = [
        None,
        "",
        " \n\r\n",
        "a",
        "a",
        "é😀\r\n\n b\nb",
        "x" * 3_000_000,
        "\n".join(map(str, range(3000))),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(
            create_docs_df(spark, [(None, text) for text in texts])
        )
    )
    assert [
        row.fingerprint for row in result_df.filter("size = 'mine'").collect()
    ] == list(map(reference_fingerprint, texts))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_fingerprint_is_order_independent_and_updates_incrementally(spark):
    properties = [
        of("a\nb\nc") == of("c\n\na\nb"),
        of("a\na\nb") != of("a\nb"),
        fingerprints.insert(of("a\nb"), F.lit("c\na")) == of("a\na\nb\nc"),
        fingerprints.delete(of("a\na\nb"), F.lit("a")) == of("b\na"),
        fingerprints.insert(fingerprints.delete(of(""), F.lit("a")), F.lit("a"))
        == of(""),
        fingerprints.merge_fingerprints(of("a"), of("b")) == of("a\nb"),
        fingerprints.from_hex(fingerprints.to_hex(of("a"))) == of("a"),
    ]
    assert list(spark.range(1).select(*properties).first()) == [True] * len(properties)


def test_merge_by_key_matches_fingerprint_of_all_paragraphs(spark):
    fingerprints_df = with_fingerprints(
        create_docs_df(spark, [(1, "a\nb"), (1, "b"), (1, None), (None, "c")])
    )
    merged = dict(
        fingerprints.merge_fingerprints_by_key(fingerprints_df, ["doc_id"]).collect()
    )
    assert merged == {
        1: reference_fingerprint("b\nb\na"),
        None: reference_fingerprint("c"),
    }


def test_similarity_approximates_paragraph_jaccard(spark):
    def make_text(start):
        return "\n".join(map(str, range(start, start + 40)))

    shifts = [0, 1, 10, 20, 40]
    docs = documents(spark, [*map(make_text, shifts), None])
    scores = [
        row[0]
        for row in docs.select(
            estimate_similarity(fingerprint(docs.text), of(make_text(0)))
        ).collect()
    ]
    assert scores == pytest.approx(
        [(40 - shift) / (40 + shift) for shift in shifts] + [0], abs=0.15
    )
    assert scores[0] == 1 > scores[1] and min(scores) >= 0
    assert spark.range(1).select(estimate_similarity(of(""), of(" "))).first()[0] == 1
