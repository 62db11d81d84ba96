"""DataFrame and column helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitized_text_col(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"work_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_id(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null key and keep one row per key, the first in descending ``order_by`` order.

    Checks the key column for duplicates first, to avoid shuffling full rows when keys are already unique.
    """
    df = df.filter(quoted_col(key).isNotNull())
    if (
        df.select(quoted_col(key).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    rank_col = temp_column_name()
    window = Window.partitionBy(quoted_col(key)).orderBy(
        *(quoted_col(name).desc() for name in order_by)
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside lambdas, Spark would re-evaluate it at each reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending one element at a time would be quadratic."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            add_stride,
        )

    return let(values, scan)
