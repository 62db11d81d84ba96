"""Find and redact credentials, with built-in functions only.

Three patterns catch secrets by their form. Beyond them, every long token is put through the tests of
`randomness`, and is a secret unless they discover structure in it. What counts as a discovery is
settled over the whole corpus by the Benjamini-Hochberg procedure, separately for each encoding and
class of lengths: where most tokens are identifiers a little evidence clears one, and where most are
keys it takes a lot. Texts are never shuffled; only a histogram of p-values is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardvigil.llm.columns import let, quoted_col, prefix_sums, sanitized_text_col
from cardvigil.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)


class SecretRule(NamedTuple):
    """Leftmost, non-overlapping matches of a pattern. The secret is a group that ends the match, if long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"
"""The kind of the spans that the statistical tests add."""

_MIN_TOKEN_LENGTH = min(encoding.min_length for encoding in ENCODINGS)
_TOKEN = f"[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}={{0,2}}"
_TOKEN_PART = f"[A-Za-z0-9]{{{_MIN_TOKEN_LENGTH},}}"
_LEVELS_PER_HALVING, _TOP_LEVEL = 4, 400


def find_secrets(
    documents: DataFrame,
    text: str = "text",
    spans: str = "secrets",
    false_discovery_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Add, or replace, ``spans``: an array of ``kind``, ``start`` and ``end``, by start, then in the order of `RULES`.

    Positions count code points from 0, ends excluded. Spans may overlap. Of the tokens that the tests
    clear, the expected share ``false_discovery_rate`` at most is random after all. The span of an assignment
    is its value; with ``whole_matches`` it begins at the name, as the pattern's match does.

    Every row gives one row, whatever its other columns hold. A null or empty text has no secrets. A
    token counts once towards the thresholds however often it is repeated, so copies change nothing.
    """
    thresholds = compute_discovery_thresholds(documents, text, false_discovery_rate)
    return documents.withColumn(
        spans,
        let(
            sanitized_text_col(text),
            lambda whole: find_secret_spans(whole, thresholds, whole_matches),
        ),
    )


def redact_secrets(
    documents: DataFrame,
    text: str = "text",
    spans: str = "secrets",
    false_discovery_rate: float = 0.01,
    mask: str = "[SECRET]",
) -> DataFrame:
    """`find_secrets`, with each stretch of overlapping spans replaced by ``mask``. A null text stays null."""
    masked = F.when(
        F.size(quoted_col(spans)) > 0,
        _mask_spans(sanitized_text_col(text), quoted_col(spans), mask),
    ).otherwise(quoted_col(text))
    return find_secrets(documents, text, spans, false_discovery_rate).withColumn(
        text, masked
    )


def compute_discovery_thresholds(
    documents: DataFrame, text: str, false_discovery_rate: float
) -> dict[str, int]:
    """For each stratum in which structure is discovered at all, the least level of evidence that is a discovery.

    Levels are p-values rounded up to a logarithmic grid, so the procedure runs on a histogram of
    bounded size, and its result has an entry per encoding and class of lengths at most.
    """
    tested = documents.select(
        F.inline(let(sanitized_text_col(text), _score_tokens))
    ).select("stratum", "level", "digest")
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("level"))) / F.sum("count").over(
        stratum
    )
    histogram = (
        tested.distinct().groupBy("stratum", "level").count().withColumn("share", share)
    )
    passing = histogram.filter(
        F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING)
        <= false_discovery_rate * F.col("share")
    )
    return dict(passing.groupBy("stratum").min("level").collect())


def find_secret_spans(
    text: Column, thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """The spans of one text under given thresholds, which lets a stream reuse those of a corpus."""
    limits = F.create_map(
        *(F.lit(part) for entry in {"": 0, **thresholds}.items() for part in entry)
    )

    def span(start: Column, order: int, end: Column, kind: str) -> Column:
        return F.struct(
            start.alias("start"),
            F.lit(order).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )

    def by_rule(order: int, rule: SecretRule) -> Column:
        def secret(match: Column) -> Column:
            return F.regexp_extract(match["text"], rule.pattern, rule.group)

        def located(match: Column) -> Column:
            length = F.length(match["text"] if whole_matches else secret(match))
            return span(match["end"] - length, order, match["end"], rule.kind)

        long_enough = F.filter(
            _find_matches(text, rule.pattern),
            lambda it: F.length(secret(it)) >= rule.min_length,
        )
        return F.transform(long_enough, located)

    def looks_random(token: Column) -> Column:
        return token["level"] < F.coalesce(
            F.try_element_at(limits, token["stratum"]), F.lit(_TOP_LEVEL)
        )

    random = F.transform(
        F.filter(_score_tokens(text), looks_random),
        lambda it: span(it["start"], len(RULES), it["end"], RANDOM_KIND),
    )
    ordered = F.sort_array(
        F.concat(*(by_rule(order, rule) for order, rule in enumerate(RULES)), random)
    )
    return F.transform(
        ordered,
        lambda it: F.struct(
            *(it[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """The ``text`` and ``end`` of each match. Ends follow from the lengths of the matches and of the gaps between."""

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = prefix_sums(
            F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match))
        )
        located = F.zip_with(
            found,
            ends,
            lambda match, end: F.struct(
                match.alias("text"), (end + offset).alias("end")
            ),
        )
        return F.when(F.size(found) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _score_tokens(text: Column) -> Column:
    """Each token that is long enough for its encoding, with its ``stratum`` and ``level`` of evidence for structure.

    The long parts of a token are tested on their own too, so that a path or prefix doesn't hide a key.
    """

    def with_parts(token: Column) -> Column:
        start = token["end"] - F.octet_length(token["text"])
        parts = F.filter(
            _find_matches(token["text"], _TOKEN_PART, start),
            lambda part: part["text"] != _strip_padding(token),
        )
        return F.concat(F.array(token), parts)

    def test(token: Column) -> Column:
        def verdict(body: Column, encoding: Column) -> Column:
            evidence = (
                -F.log2(
                    combine_p_values(run_randomness_tests(body, encoding["alphabet"]))
                )
                * _LEVELS_PER_HALVING
            )
            result = F.struct(
                (token["end"] - F.length(token["text"])).alias("start"),
                token["end"].alias("end"),
                F.xxhash64(body).alias("digest"),
                F.concat_ws(
                    ":", encoding["name"], F.floor(F.log2(F.length(body)))
                ).alias("stratum"),
                F.least(evidence, F.lit(_TOP_LEVEL)).cast("int").alias("level"),
            )
            return F.when(F.length(body) >= encoding["min_length"], result)

        return let(
            _strip_padding(token),
            lambda body: let(
                infer_encoding(body), lambda encoding: verdict(body, encoding)
            ),
        )

    tokens = F.flatten(F.transform(_find_matches(text, _TOKEN), with_parts))
    return F.filter(F.transform(tokens, test), lambda verdict: verdict.isNotNull())


def _strip_padding(token: Column) -> Column:
    return F.rtrim(token["text"], F.lit("="))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the stretches outside all spans with the mask.

    With starts and ends each sorted, such a stretch lies wherever an end comes before the next start.
    They are cut from a fixed-width encoding, in which finding a position doesn't mean scanning up to it.
    """
    starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    ends = F.concat(spans["start"], F.array(F.length(text)))
    between = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    byte_order_mark = F.lit("\ufeff".encode("utf-32-be"))

    def cut(wide: Column, stretch: Column) -> Column:
        part = F.substr(wide, 4 * stretch["start"] + 1, 4 * stretch["length"])
        return F.decode(F.concat(byte_order_mark, part), "UTF-32")

    outside = F.filter(between, lambda it: it["length"] >= 0)
    return F.array_join(
        let(
            F.encode(text, "UTF-32"),
            lambda wide: F.transform(outside, partial(cut, wide)),
        ),
        mask,
    )
