"""Predefined approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import Dataset
from cardvigil.runtime.scratch import materialize
from cardvigil.sketches import active_cards, blacklist_screen, distributions
from cardvigil.specs import CLIENTS
from cardvigil.warehouse.layout import Warehouse


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct active cards per city from stored daily sketches."""
    data = Dataset(spark, sf_dir)
    summaries = active_cards.store_daily_summaries(
        Warehouse.temporary(spark), data.facts(), materialize(data.cities())
    )
    return active_cards.count_rolling_active_cards(summaries.read(), days=7)


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute amount percentiles, min and max per operation type and result, for setting transaction limits."""
    return distributions.compute_amount_quantiles(Dataset(spark, sf_dir).facts())


def approx_heavy_hitters(
    spark: SparkSession, sf_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent cards and terminals in the raw feed, before it is loaded."""
    return distributions.find_heavy_hitters(
        Dataset(spark, sf_dir).feed("transactions"), share
    )


def approx_blacklist_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find potentially blacklisted clients using a stored Bloom filter that holds no plaintext passport numbers."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    blacklist_screen.store_bloom_filter(warehouse, data.blacklist())
    return blacklist_screen.screen(warehouse, data.bank_table(CLIENTS))
