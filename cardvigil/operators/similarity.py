"""Find strings at edit distance 1 without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def find_one_edit_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return distinct pairs ``text_a`` < ``text_b`` that share the blocking keys and have edit distance 1.

    Each string is expanded into all its single-wildcard patterns, with the wildcard either inserted or
    replacing a character. Two different strings share a pattern if and only if they are one edit apart.
    The join key is a hash of the pattern, so the only false positives are collisions, which are filtered out.

    Spark estimates the patterns to be no larger than the input and would broadcast them, so a sort-merge join is forced.
    """
    suffix_sql = f"substr({text_col}, hole + covered + 1)"
    patterns_df = (
        df.selectExpr(*blocking_keys, text_col)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, 2 * length({text_col}))) AS form_no")
        .selectExpr("*", "CAST(form_no DIV 2 AS int) AS hole", "form_no & 1 AS covered")
        .selectExpr(
            *blocking_keys,
            text_col,
            f"xxhash64(hole, left({text_col}, hole), {suffix_sql}) AS form",
        )
    )
    return (
        patterns_df.withColumnRenamed(text_col, "text_a")
        .join(
            patterns_df.withColumnRenamed(text_col, "text_b").hint("merge"),
            [*blocking_keys, "form"],
        )
        .filter("text_a < text_b AND levenshtein(text_a, text_b, 1) = 1")
        .drop("form")
        .distinct()
    )
