"""Helpers for creating and transforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardvigil.specs import Columns


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select columns by name in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the source columns in ``mapping`` and rename them to their target names."""
    return df.selectExpr(
        *(f"{source} AS {target}" for source, target in mapping.items())
    )


def aggregate_by(
    df: DataFrame, group_columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group and aggregate using SQL expression strings, analogous to ``selectExpr``."""
    return df.groupBy(*group_columns).agg(*map(F.expr, agg_exprs))


def row_hash(columns: Iterable[str]) -> str:
    """Build a SQL expression for a 64-bit row hash. Includes null flags because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"


def rows_digest(columns: Iterable[str]) -> str:
    """Build a SQL aggregate expression for an order-independent checksum of the rows."""
    hash_expr = row_hash(columns)
    return f"count(*) || '-' || hex(xxhash64(sum({hash_expr} & 16777215), bit_xor({hash_expr})))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_dates(df: DataFrame, date_expr: str) -> list[date]:
    """Collect the sorted distinct values of ``date_expr`` in years 1 to 9999. This range bounds the result size."""
    dates_df = (
        df.selectExpr(f"{date_expr} AS day")
        .where(f"year(day) BETWEEN {MINYEAR} AND {MAXYEAR}")
        .distinct()
    )
    return sorted(row.day for row in dates_df.collect())
