"""A shareable Bloom filter of the passport blacklist. It stores only hash bits and has no false negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.bloom import WORD_COLUMNS, BloomFilter
from cardvigil.runtime.scratch import materialize
from cardvigil.warehouse.layout import Warehouse

_TABLE = "summary_blacklist"


def store_bloom_filter(warehouse: Warehouse, blacklist_df: DataFrame) -> None:
    """Store a Bloom filter of blacklisted passports, sized by their distinct count."""
    passports_df = materialize(blacklist_df.selectExpr("passport_num").distinct())
    warehouse.table(_TABLE, WORD_COLUMNS).replace(
        BloomFilter.of(passports_df, "passport_num", passports_df.count()).words
    )


def screen(warehouse: Warehouse, clients_df: DataFrame) -> DataFrame:
    """Return clients whose passport may be blacklisted, using only the stored Bloom filter."""
    bloom_filter = BloomFilter.from_table(warehouse.table(_TABLE, WORD_COLUMNS).read())
    return bloom_filter.might_contain(
        clients_df.selectExpr("client_id", "passport_num"), "passport_num"
    )
