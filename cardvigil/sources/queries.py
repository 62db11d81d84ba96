"""Predefined inbox queries. Unreadable input is quarantined in a temporary warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import Dataset
from cardvigil.specs import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED, FeedSpec
from cardvigil.warehouse.layout import Warehouse
