"""Homomorphic fingerprints of the multiset of a text's paragraphs, with built-in functions only.

This is a lattice hash (Bellare and Micciancio, 1997). A paragraph's SHA-256 digest is stretched into a
vector of 16-bit lanes, and a fingerprint is the sum of such vectors modulo 2^32. So the order of
paragraphs doesn't matter, and one can be added or removed without seeing the others. Lanes are much
wider than what is added to them, so a fingerprint is also a random projection of its multiset, from
which `likeness` is read.

A paragraph is a line that isn't blank, without the spaces and tabs around it. A null or blank text has
none, and its fingerprint is all zeros. Functions of a null fingerprint give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.columns import let, quoted_col, total, temp_column_name

LANES = 128
MODULUS = 2**32
_HEX_DIGITS = 8


def with_fingerprints(
    documents: DataFrame, text: str = "text", lanes: int = LANES
) -> DataFrame:
    """Add, or replace, ``fingerprint``. Every row gives one row, whatever else it holds, and nothing is shuffled."""
    return documents.withColumn("fingerprint", fingerprint(quoted_col(text), lanes))


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """The fingerprint of a whole text: an array of ``lanes`` numbers below `MODULUS`."""
    return insert(F.array_repeat(F.lit(0).cast("long"), lanes), text)


def insert(vector: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` were added."""
    return _accumulate(vector, text, 1)


def delete(vector: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` were removed."""
    return _accumulate(vector, text, -1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """The fingerprint of the paragraphs of two texts together."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))


def merge_fingerprints_by_key(
    rows: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """One fingerprint for all rows of each key, such as a source or a shard. Lanes are summed before the shuffle."""
    lane = temp_column_name()
    value = temp_column_name()
    groups = [quoted_col(key) for key in keys]
    lanes = rows.select(*groups, F.posexplode(quoted_col(column)).alias(lane, value))
    lane_sum = F.sum(F.col(value).cast("decimal(20,0)")) % MODULUS
    sums = lanes.groupBy(*groups, lane).agg(lane_sum.cast("long").alias(value))
    return sums.groupBy(*groups).agg(
        F.sort_array(F.collect_list(F.struct(lane, value)))[value].alias(column)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """From 0 to 1: an estimate of the Jaccard similarity of two texts' paragraphs; 1 only for equal fingerprints.

    It is the Tanimoto coefficient of the two vectors. With 128 lanes its standard error is below 0.06.
    """

    def signed(value: Column) -> Column:
        return (F.pmod(value + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast(
            "double"
        )

    shared = total(F.zip_with(left, right, lambda a, b: signed(a) * signed(b)))
    apart = total(F.zip_with(left, right, lambda a, b: F.pow(signed(a - b), 2)))
    estimate = let(shared, lambda it: F.when(it <= 0, 0.0).otherwise(it / (it + apart)))
    return F.when(left == right, 1.0).otherwise(estimate)


def to_hex(vector: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(vector, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    lanes = F.regexp_extract_all(text, F.lit("." * _HEX_DIGITS), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


def _accumulate(start: Column, text: Column, sign: int) -> Column:
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    digests = F.transform(
        F.array_remove(lines, ""), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )

    def add(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda so_far, lane: so_far
            + sign * F.shiftright(F.xxhash64(lane, digest), 48),
        )

    return F.transform(
        F.aggregate(digests, start, add), lambda lane: F.pmod(lane, F.lit(MODULUS))
    )
