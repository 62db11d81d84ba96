"""A table-backed Bloom filter that scales with the set it represents.

This is a blocked Bloom filter: all bits for a value fall in one 64-bit word. Building it takes one
aggregation with map-side combining. Probing takes one equi-join, which Spark broadcasts for small filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by, union_all

WORD_COLUMNS = {"word_no": "bigint", "bits": "bigint", "word_count": "bigint"}

# These settings give a false positive rate of about 0.1%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 7

MAX_BROADCAST_WORDS = 1 << 21
_SATURATION_VALUES_PER_WORD = 20


def _hash_to_word_and_mask(value: str, word_count: int) -> tuple[str, str]:
    """Return SQL expressions for a value's word index and bitmask, using two independent hashes."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, {value}), {6 * i}) & 63))"
        for i in range(BITS_PER_VALUE)
    )
    return (
        f"pmod(xxhash64({value}), {word_count}) AS word_no",
        f"{' | '.join(bit_exprs)} AS mask",
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in ``words``, a table with schema `WORD_COLUMNS` that omits all-zero words."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, rows: DataFrame, value: str, capacity: int) -> BloomFilter:
        """Build a filter from the non-null values, sized for ``capacity`` distinct values."""
        word_count = capacity // VALUES_PER_WORD + 1
        hashed = rows.filter(f"{value} IS NOT NULL").selectExpr(
            *_hash_to_word_and_mask(value, word_count)
        )
        words = aggregate_by(hashed, ["word_no"], "bit_or(mask) AS bits").selectExpr(
            "*", f"{word_count}L AS word_count"
        )
        return cls(allow_skew_split(words), word_count)

    @classmethod
    def from_table(cls, words: DataFrame) -> BloomFilter:
        first_row = words.first()
        return cls(words, first_row.word_count if first_row else 1)

    def might_contain(self, rows: DataFrame, value: str) -> DataFrame:
        """Return all rows whose value is in the set, plus any false positives."""
        hashed = rows.filter(f"{value} IS NOT NULL").selectExpr(
            "*", *_hash_to_word_and_mask(value, self.word_count)
        )
        return (
            hashed.join(self.words, "word_no")
            .filter("bits & mask = mask")
            .selectExpr(*rows.columns)
        )

    def lacks(self, rows: DataFrame, value: str) -> DataFrame:
        """Return exactly the rows that `might_contain` filters out."""
        return self.probed(rows, value).filter("is_lacking").selectExpr(*rows.columns)

    def probed(self, rows: DataFrame, value: str) -> DataFrame:
        """Add an ``is_lacking`` flag that is true for the rows that `might_contain` filters out."""
        joined = rows.selectExpr(
            "*", *_hash_to_word_and_mask(value, self.word_count)
        ).join(self.words, "word_no", "left")
        return joined.selectExpr(
            *rows.columns,
            f"{value} IS NULL OR nvl(bits, 0) & mask != mask AS is_lacking",
        )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, key: str, spare: str | None = None
) -> DataFrame:
    """Prefilter ``rows`` for a join with the materialized table ``keys``, without shuffling them or losing matches.

    Rows that satisfy the SQL predicate ``spare`` are always kept.
    """
    if not (bloom := _build_broadcast_filter(keys, key)):
        return rows
    if spare:
        return (
            bloom.probed(rows, key)
            .filter(f"({spare}) OR NOT is_lacking")
            .selectExpr(*rows.columns)
        )
    return bloom.might_contain(rows, key)


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a materialized table that few rows match. Definite non-matches bypass the shuffle."""
    if not (bloom := _build_broadcast_filter(lookup, key)):
        return rows.join(lookup, key, "left")
    return union_all(
        [
            bloom.might_contain(rows, key).join(lookup, key, "left"),
            bloom.lacks(rows, key),
        ]
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into non-matches and possible matches of the materialized ``keys``. Equal keys stay together."""
    if not (bloom := _build_broadcast_filter(keys, key)):
        return rows.join(keys, key, "left_anti"), rows.join(keys, key, "left_semi")
    return bloom.lacks(rows, key), bloom.might_contain(rows, key)


def _build_broadcast_filter(keys: DataFrame, key: str) -> BloomFilter | None:
    """Build a filter of at most `MAX_BROADCAST_WORDS` words, or return None if the keys would saturate it."""
    key_count = keys.count()
    if key_count > MAX_BROADCAST_WORDS * _SATURATION_VALUES_PER_WORD:
        return None
    bloom = BloomFilter.of(
        keys, key, min(key_count, MAX_BROADCAST_WORDS * VALUES_PER_WORD - 1)
    )
    return BloomFilter(F.broadcast(bloom.words), bloom.word_count)
