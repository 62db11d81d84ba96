"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardvigil.runtime.frames import create_local_df
from tests.support import get_data_dir

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "token",
    "words",
    "start",
    "count",
    "score",
    "position",
    "row",
    "id",
    "a.b",
)


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(words: list[str], rng: Random, num_edits: int) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [f"x{rng.randrange(10**9)}"]
        words[index : index + 1] = rng.choice(
            [new_words, new_words + words[index : index + 1], []]
        )
    return words


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from texts or word lists, with ids starting at 0."""
    return create_docs_df(
        spark,
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts),
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, {"doc_id": "bigint", "text": "string"})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sample(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()
